"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm.corpus import map_batches
from riskmart.llm.texts import (
    MemoCache,
    Texts,
    ngram_hashes,
    split_batches_by_bytes,
    winnow,
)

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    values = words.values().to_pylist()
    assert values == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(zip(values, hashes))) == len(set(values)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.text("abc", min_size=1, max_size=1), max_size=30), st.integers(1, 5))
def test_winnow_selects_rightmost_minimum_hash_per_window(letters, window):
    words = Texts.of(pa.array(["x y", " ".join(letters)])).words()
    hashes = ngram_hashes(words.hashes(), 3)
    expected = {
        min(range(start, start + window), key=lambda i: (hashes[i], -i))
        for start in range(2, len(hashes) - window - 1)
    }
    assert winnow(hashes, words.room(), 3, window).tolist() == sorted(expected)


def test_batches_split_on_row_boundaries():
    batch = pa.record_batch({"text": [b"a" * size for size in (3, 3, 0, 50, 1, 1)]})
    chunks = list(split_batches_by_bytes([batch, batch.slice(0, 0)], "text", 5))
    assert [len(chunk) for chunk in chunks] == [2, 2, 2]


def test_memo_cache_computes_each_value_once_until_full():
    computed = []
    cache = MemoCache(
        lambda misses: computed.extend(misses) or list(map(len, misses)), capacity=2
    )
    for values in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"a"]):
        assert cache(pa.array(values), pa.int64()).to_pylist() == list(map(len, values))
    assert computed == [b"a", b"bb", b"ccc", b"a"]


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 << 20
