"""Exact deduplication with deterministic block keys, using only Spark's built-in functions.

Each text is split into fixed-size blocks, which are sorted so that equal blocks get the same
integer surrogate key (the ``name`` column). Adjacent keys are then paired and the pairs keyed in
the same way, until one key identifies the whole text (Karp, Miller and Rosenberg, 1972). Keys come
from comparing values rather than hashes, so different texts cannot collide. The text is shuffled
once.
"""

import string
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.corpus import (
    CheckpointFn,
    doc_id,
    get_shuffle_partitions,
    add_id_prefilter,
    materialize_result,
    checkpoint_scope,
    row_as_struct,
)

BLOCK_BYTES = 4096

_NUM_BUCKETS = 1 << 24
_SAMPLES_PER_TASK = 100
_DOCUMENT_COLUMNS = ("key", "text_sha256", "width")


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but also changes other letters."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _row_key() -> Column:
    """Build a key that sorts by id and distinguishes rows with null or duplicate ids by text."""
    return F.struct(doc_id(), F.xxhash64("text").alias("variant")).alias("key")


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its ``position`` among the ``width`` blocks of its text."""
    texts_df = docs.select(
        _row_key(), _ascii_lower(F.col("text")).cast("binary").alias("bytes")
    )
    num_blocks = F.greatest(
        F.ceil(F.octet_length("bytes") / block_bytes), F.lit(1)
    ).cast("int")
    texts_df = texts_df.withColumns(
        {"text_sha256": F.sha2("bytes", 256), "width": num_blocks}
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda position: F.substring("bytes", position * block_bytes + 1, block_bytes),
    )
    exploded_blocks = F.posexplode(blocks).alias("position", "value")
    return texts_df.select(
        *_DOCUMENT_COLUMNS, F.lit(1).cast("long").alias("copies"), exploded_blocks
    )


def _sample_for_skew(df: DataFrame, row_count: int) -> DataFrame:
    """Sample about ``_SAMPLES_PER_TASK`` rows per shuffle partition for skew detection."""
    sample_size = _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)


def _assign_surrogate_keys(
    df: DataFrame, sample_df: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Replace each ``value`` with a surrogate key, ``name``, that is unique per distinct value.

    Hot values that would fill a task on their own are keyed up front, and their rows are salted
    across all tasks. The sample is only used to detect hot values and does not affect the result.
    """
    hot_values = (
        sample_df.groupBy("value")
        .count()
        .filter(F.col("count") > _SAMPLES_PER_TASK / 2)
    )
    hot_value_keys = checkpoint(
        hot_values.select("value", (-1 - F.monotonically_increasing_id()).alias("name"))
    )
    needs_key = F.col("name").isNull()
    salt = F.xxhash64("key", "position", F.spark_partition_id())
    bucket = F.pmod(
        F.when(needs_key, F.xxhash64("value")).otherwise(salt), _NUM_BUCKETS
    )
    bucketed_df = df.join(hot_value_keys, "value", "left").withColumns(
        {"bucket": bucket, "value": F.when(needs_key, F.col("value"))}
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    surrogate_key = F.coalesce("name", rank * _NUM_BUCKETS + F.col("bucket"))
    return bucketed_df.select(
        *_DOCUMENT_COLUMNS, "copies", "position", surrogate_key.alias("name")
    )


def _pair_adjacent_keys(keys_df: DataFrame) -> DataFrame:
    """Pair each even-position key with its successor, if any, to form the next level's ``value``."""
    is_even = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_even, ~is_even))
    return keys_df.groupBy(
        *_DOCUMENT_COLUMNS, F.shiftright("position", 1).alias("position")
    ).agg(
        F.sum(F.when(is_even, F.col("copies"))).alias("copies"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _compute_content_ids(
    docs: DataFrame, block_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return each row key's content id: its text's final surrogate key (``name``) and ``level``."""
    pending_df = _split_into_blocks(docs, block_bytes)
    sample_df = _split_into_blocks(_sample_for_skew(docs, docs.count()), block_bytes)
    completed_dfs = []
    for level in count():
        pairs_df = checkpoint(
            _pair_adjacent_keys(
                _assign_surrogate_keys(pending_df, sample_df, checkpoint)
            )
        )
        content_id_cols = [
            F.lit(level).alias("level"),
            F.col("value.left").alias("name"),
        ]
        completed_dfs.append(
            pairs_df.filter("width = 1").select(
                *_DOCUMENT_COLUMNS, "copies", *content_id_cols
            )
        )
        pending_df = pairs_df.filter("width > 1").withColumn(
            "width", F.shiftright(F.col("width") + 1, 1)
        )
        if not (pending_count := pending_df.count()):
            return union_all(completed_dfs)
        sample_df = _sample_for_skew(pending_df, pending_count)


def _select_survivors(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each row key's ``copies``, and the ``keeper`` and ``group_size`` of its duplicate group."""
    with checkpoint_scope() as checkpoint:
        content_ids = _compute_content_ids(docs, block_bytes, checkpoint)
        groups_df = content_ids.groupBy("level", "name").agg(
            F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
        )
        # Materialize both sides of the join so adaptive query execution can split a skewed group.
        return materialize_result(
            content_ids.join(checkpoint(groups_df), ["level", "name"])
        )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the largest id per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the lowercased text. Null texts are treated as empty, and all empty texts
    form one group. Exactly one row per group is kept, even with duplicate rows or ids. Null ids
    sort lowest. Empty input gives empty output. Texts of any length are split into blocks that are
    distributed across tasks, and each doubling of the maximum length adds one pairing pass.
    """
    survivors_df = _select_survivors(docs, block_bytes)
    exploded_df = survivors_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("key") == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, preserving all columns.

    A bitmap prefilter passes most unique texts straight through. The rest are shuffled once more.
    """
    duplicates_df = _select_survivors(docs, block_bytes).filter("group_size > 1")
    keyed_df = docs.select(doc_id(), _row_key(), row_as_struct(docs))
    flagged_df = add_id_prefilter(keyed_df, duplicates_df.select("key.doc_id"))
    # Deduplicate by key first: it reduces rows before the shuffle, and the join reuses the partitioning.
    distinct_df = flagged_df.filter("maybe_listed").dropDuplicates(["key"])
    survivors_df = distinct_df.join(
        duplicates_df.filter("key != keeper").select("key"), "key", "left_anti"
    )
    return survivors_df.select("row.*").union(
        flagged_df.filter("not maybe_listed").select("row.*")
    )
