"""A Bloom filter on join keys, used to avoid shuffling rows that have no match.

The filter is a table of at most about a million rows regardless of key count, so it can always be
broadcast. Each row holds a 64-bit word for each of four lanes, and a key sets three bits of one
word. The false positive rate is about 1 in 400 at ten million keys and 1 in 20 at forty million,
so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.frames import quote_identifier

MIGHT_CONTAIN = "_maybe_listed"

BLOOM_FILTER_WORDS = 1 << 20
"""Number of words per filter lane. Affects the false positive rate, but not join results."""

_WORD = "_sieve_word"
_LANE = "_sieve_lane"
_BITS = "_sieve_bits"
_LANES = [f"{_LANE}_{i}" for i in range(4)]
_HASH_SAFE_TYPES = {"string", "int", "bigint", "date"}


def _word_lane_and_bits(
    key_cols: Sequence[Column | str],
) -> tuple[Column, Column, Column]:
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    bits = reduce(lambda a, b: a.bitwiseOR(b), masks)
    lane = F.pmod(F.shiftright(key_hash, 56), len(_LANES)).cast("int")
    return F.pmod(F.shiftright(key_hash, 18), BLOOM_FILTER_WORDS), lane, bits


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter from ``keys``, treating each row as one key."""
    hashed_keys = keys.select(
        *_word_lane_and_bits(list(map(quote_identifier, keys.columns)))
    )
    words = (
        F.bit_or(F.when(F.col(_LANE) == i, F.col(_BITS))).alias(name)
        for i, name in enumerate(_LANES)
    )
    return hashed_keys.toDF(_WORD, _LANE, _BITS).groupBy(_WORD).agg(*words)


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[Column | str], bloom: DataFrame
) -> DataFrame:
    """Add ``MIGHT_CONTAIN``, false only if the key is absent. Key types must match the filter's."""
    word, lane, bits = _word_lane_and_bits(key_cols)
    joined = df.join(F.broadcast(bloom), word == F.col(_WORD), "left")
    might_contain = (
        F.coalesce(F.get(F.array(*_LANES), lane), F.lit(0)).bitwiseAND(bits) == bits
    )
    return joined.select(
        *map(quote_identifier, df.columns), might_contain.alias(MIGHT_CONTAIN)
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match ``keys`` on its columns, plus false positives, without shuffling ``df``."""
    key_cols = list(map(quote_identifier, keys.columns))
    probe_types, build_types = (
        [dtype for _, dtype in side.select(key_cols).dtypes] for side in (df, keys)
    )
    if probe_types != build_types or not _HASH_SAFE_TYPES.issuperset(probe_types):
        return df
    return (
        probe_bloom_filter(df, key_cols, build_bloom_filter(keys))
        .filter(MIGHT_CONTAIN)
        .drop(MIGHT_CONTAIN)
    )
