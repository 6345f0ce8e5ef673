"""Score document likelihood under a context-mixing language model of the corpus.

The texts are scanned twice. The first pass counts words, and each distinct word's spelling is then
scored once. The second pass counts (previous word, tag) pairs, called cells. Each cell is scored
once, in the shard that holds all counts for its word, and its cost in bits is joined back to the
text blocks that contain it.

Count tables have no size limit because the shard count scales with the corpus. Each shard has a
mixer that adapts on all of its training cells, so no training text is discarded.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.bit_predictors import (
    TAG_BITS,
    NUM_TAGS,
    Spelling,
    Tokens,
    Vocabulary,
    byte_counts,
)
from riskmart.llm.cell_counts import (
    DEFAULT_FANOUT,
    MESSAGE_SCHEMA,
    PARTIAL_COUNTS_SCHEMA,
    Cells,
    ShardRouter,
    tree_aggregate_counts,
    repartition_evenly,
    compress_array,
    unique_with_inverse,
    query_shards,
    decompress_arrays,
    join_responses,
    encode_partial_counts,
)
from riskmart.llm.corpus import (
    CheckpointFn,
    doc_id,
    map_batches,
    map_to_tables,
    broadcast_with_code,
    materialize_result,
    checkpoint_scope,
    text_bytes,
)
from riskmart.llm.texts import (
    Texts,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    segment_sums,
)

SHARD_TOKENS = 1 << 19
"""Upper bound on the average number of tokens, or bytes of distinct words, per shard's mixer."""

BROADCAST_WORDS = 1 << 20
"""Maximum number of word costs to broadcast. The rest are joined, so results are unaffected."""

_TEXT_BLOCK = 1 << 23
_MAX_HOT_WORDS = 1 << 14
_WORD_SCHEMA = "key long, count long, training long"
_SUMS_SCHEMA = (
    "n_tokens long, n_bytes long, n_known long, log_counts double, word_bits double"
)
_RARE_WORDS_SCHEMA = "rare array<struct<key long, recalled boolean>>"


def _iter_token_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Yield ids, training flags and tokens for blocks of whole texts of about ``size`` bytes."""

    def flush_buffer() -> tuple:
        ids, is_training, texts = pa.concat_batches(buffer).columns
        buffer.clear()
        return ids, np.array(is_training), Tokens.of(Texts.of(texts))

    buffer, filled_bytes = [], 0
    for batch in batches:
        offsets = filled_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        start, filled_bytes = 0, offsets[-1] % size
        for end in np.flatnonzero(np.diff(offsets // size)) + 1:
            buffer.append(batch.slice(start, end - start))
            start = end
            yield flush_buffer()
        buffer += [batch.slice(start)] if start < len(batch) else []
    if buffer:
        yield flush_buffer()


def _choose_shard_count(size: int, per_shard: int) -> int:
    """Choose a session-independent shard count. Small corpora get smaller shards for parallelism."""
    return max(-(-size // per_shard), min(1 + 4 * size // per_shard, 8))


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``key``, total ``count`` and ``training`` count."""

    def count_partition(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, is_training, tokens in _iter_token_blocks(batches, size):
            words = tokens.words
            train_mask = np.repeat(is_training, np.diff(tokens.offsets))
            counts = np.bincount(tokens.codes), np.bincount(
                tokens.codes[train_mask], None, len(words)
            )
            yield [words.cut(words.offsets), tokens.hashes.view(np.int64), *counts]

    counts_df = map_batches(
        docs, partial(count_partition, _TEXT_BLOCK), f"word binary, {_WORD_SCHEMA}"
    )
    sums = (F.sum(name).alias(name) for name in ("count", "training"))
    return counts_df.groupBy("word", "key").agg(*sums)


def _build_vocabulary(words_df: DataFrame, hot_from: int) -> Vocabulary:
    key = F.col("key")
    tag = F.greatest(F.shiftrightunsigned(key, 64 - TAG_BITS), (key != 0).cast("long"))
    singleton_count = F.count_if(F.col("training") == 1)
    tags, counts, singletons = (
        words_df.groupBy(tag).agg(F.sum("training"), singleton_count).toArrow().columns
    )
    hot_keys = words_df.filter(F.col("count") >= hot_from).orderBy(F.desc("count"), key)
    hot_keys = (
        hot_keys.limit(_MAX_HOT_WORDS)
        .select(key)
        .toArrow()["key"]
        .to_numpy()
        .view(np.uint64)
    )
    tag_counts = np.bincount(tags.to_numpy(), counts.to_numpy(), NUM_TAGS)
    return Vocabulary(
        tag_counts, 1 + int(singletons.to_numpy().sum()), np.sort(hot_keys)
    )


def _route_spellings(
    post: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for block_id, entries in zip(batch["block"].to_pylist(), batch["words"]):
            *numeric_cols, words = entries.values.sort(by="key").flatten()
            spelling, cells = Spelling.of(
                Texts.of(words), numeric_cols[-1].to_numpy() > 0
            )
            requests, positions = post.letters(block_id, cells)
            block_arrays = (
                np.stack([*numeric_cols, np.diff(spelling.offsets)]),
                positions[spelling.places],
            )
            yield "letters", requests
            yield "blocks", [
                [block_id],
                *([compress_array(array)] for array in block_arrays),
            ]


def _score_spellings(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        keys, counts, train_counts, lengths = decompress_arrays(
            [block["words"]], np.int64
        ).reshape(4, -1)
        positions = decompress_arrays([block["places"]], np.uint32).reshape(
            -1, lengths.sum()
        )
        spelling = Spelling(lengths_to_offsets(lengths), train_counts > 0, positions)
        spelling = spelling.bits(decompress_arrays(block["answers"], np.float32))
        costs = (
            vocabulary.bits_within_tag(keys, train_counts, spelling, own_count)
            for own_count in (0, 1)
        )
        yield [keys, counts, train_counts, *costs]


def _score_words(
    words_df: DataFrame,
    vocabulary: Vocabulary,
    post: ShardRouter,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Add each word's cost given its tag: ``bits`` if held out, ``training_bits`` if in training."""
    words_df = words_df.withColumn(
        "block", F.pmod("key", F.lit(post.shards)).cast("int")
    )
    entries = F.collect_list(F.struct("key", "count", "training", "word")).alias(
        "words"
    )
    blocks_df = (
        repartition_evenly(words_df, "block", post.shards).groupBy("block").agg(entries)
    )
    schemas = {
        "letters": MESSAGE_SCHEMA,
        "blocks": "block long, words binary, places binary",
    }
    requests_df, blocks_df = map_to_tables(
        blocks_df, partial(_route_spellings, post), schemas, checkpoint
    )
    joined_df = join_responses(
        blocks_df, query_shards(post, requests_df, byte_counts, np.float32, checkpoint)
    )
    output_schema = f"{_WORD_SCHEMA}, bits float, training_bits float"
    return map_batches(joined_df, partial(_score_spellings, vocabulary), output_schema)


def _find_frequency_cutoff(words_df: DataFrame, max_words: int) -> int:
    """Return the smallest power of two that at most ``max_words`` word counts reach."""
    histogram = (
        words_df.groupBy(F.length(F.bin("count")).alias("digits")).count().collect()
    )
    running_total = 0
    for bit_length, count in sorted(histogram, reverse=True):
        if (running_total := running_total + count) > max_words:
            return 1 << bit_length
    return 1


def _sum_frequent_words(
    tokens: Tokens, is_training: np.ndarray, frequent_words: list[np.ndarray]
) -> list:
    """Return each text's ``_SUMS_SCHEMA`` totals over frequent words, and its rare tokens."""
    keys = tokens.hashes.view(np.int64)
    codes = tokens.codes.astype(int)
    offsets = tokens.offsets
    sorted_keys, inverse = unique_with_inverse(keys)
    lookup_idx, found = (
        column[inverse] for column in lookup_sorted(frequent_words[0], sorted_keys)
    )
    train_counts, *costs = (np.zeros(len(keys)) for _ in frequent_words[1:])
    for column, values in zip([train_counts, *costs], frequent_words[1:]):
        column[found] = values[lookup_idx[found]]
    recalled, bits = tokens.confirmations()
    train_mask = np.repeat(is_training, np.diff(offsets))
    bits += ~recalled * np.where(train_mask, costs[1][codes], costs[0][codes])
    word_metrics = (
        np.diff(tokens.words.offsets) + 1,
        (train_counts > 0).astype(np.int64),
        np.log10(train_counts + 1),
    )
    sums = [segment_sums(metric[codes], offsets) for metric in word_metrics]
    rare_idx = np.flatnonzero(~found[codes])
    rare_tokens = pa.StructArray.from_arrays(
        [keys[codes[rare_idx]], recalled[rare_idx]], ["key", "recalled"]
    )
    rare_tokens = to_list_array(np.searchsorted(rare_idx, offsets), rare_tokens)
    return [np.diff(offsets), *sums, segment_sums(bits, offsets), rare_tokens]


def _route_texts(
    known: Broadcast, post: ShardRouter, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    vocabulary, frequent_words = known.value
    for block_idx, (ids, is_training, tokens) in enumerate(
        _iter_token_blocks(batches, size)
    ):
        block_id = block_idx << 32 | TaskContext.get().partitionId()
        row_keys = [np.full(len(ids), block_id), np.arange(len(ids))]
        yield "texts", [
            *row_keys,
            ids,
            is_training,
            *_sum_frequent_words(tokens, is_training, frequent_words),
        ]
        cells, token_to_cell = tokens.cells(is_training)
        yield "tallies", encode_partial_counts(
            block_id, *vocabulary.shared_counts(cells)
        )
        requests, positions = post.letters(block_id, cells)
        yield "letters", requests
        yield "blocks", [
            [block_id],
            [compress_array(tokens.offsets)],
            [compress_array(positions[token_to_cell])],
        ]


def _join_rare_words(texts_df: DataFrame, rare_words_df: DataFrame) -> DataFrame:
    """Add rare words to each text's totals, using a regular join so Spark can handle skew."""
    tokens_df = texts_df.select("block", "row", "is_training", F.inline("rare"))
    bits = F.when(F.col("is_training"), F.col("training_bits")).otherwise(F.col("bits"))
    aggregations = {
        "n_known": F.count_if(F.col("training") > 0),
        "log_counts": F.sum(F.log10(F.col("training") + 1)),
        "word_bits": F.sum(F.when(~F.col("recalled"), bits)),
    }
    rare_sums = tokens_df.join(rare_words_df, "key").groupBy("block", "row")
    rare_sums = rare_sums.agg(
        *(expr.alias(f"more_{name}") for name, expr in aggregations.items())
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in aggregations
    }
    sums_df = texts_df.drop("rare")
    return (
        sums_df.join(rare_sums, ["block", "row"], "left")
        .withColumns(totals)
        .select(*sums_df.columns)
    )


def _score_cells(predictors: Broadcast, cells: Cells) -> np.ndarray:
    """Return each cell's cost in bits as float16; three significant digits suffice per token."""
    return predictors.value.bits(cells).astype(np.float16)


def _sum_tag_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        costs = decompress_arrays(block["answers"], np.float16)[
            decompress_arrays([block["places"]], np.uint32)
        ]
        sums = segment_sums(
            costs.astype(np.float64), decompress_arrays([block["offsets"]], np.int64)
        )
        yield [np.full(len(sums), block["block"]), np.arange(len(sums)), sums]


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    *,
    shard_tokens: int = SHARD_TOKENS,
    broadcast_words: int = BROADCAST_WORDS,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Score every text with a model trained on rows where ``is_training`` is true (default: all).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one smoothed word
    counts), ``score`` (log10 probability under the mixing model) and ``bits_per_byte`` (a space
    and the end token count as one byte each). Training tokens are scored with leave-one-out
    counts, so low-quality text also scores poorly when it is in the training set.

    A null or empty text has only the end token. Every row is scored, even if its id is null or
    duplicated, and rows where ``is_training`` is null are held out. Without training text, the
    base score is 0 and each byte costs about 8 bits. Empty input gives empty output. Scores are
    independent of partitioning. Each text must fit in a single task's memory at about 30 times
    its size.
    """
    spark = docs.sparkSession
    is_training = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    docs = docs.select(
        doc_id(), is_training.alias("training"), text_bytes().alias("text")
    )
    schemas = {
        "texts": f"block long, row int, doc_id long, is_training boolean, {_SUMS_SCHEMA}, {_RARE_WORDS_SCHEMA}",
        "tallies": PARTIAL_COUNTS_SCHEMA,
        "letters": MESSAGE_SCHEMA,
        "blocks": "block long, offsets binary, places binary",
    }
    with checkpoint_scope() as checkpoint:
        with checkpoint_scope() as checkpoint_costs:
            with checkpoint_scope() as checkpoint_words:
                words_df = checkpoint_words(_count_words(docs))
                train_stats = F.sum("training"), F.count_if(F.col("training") > 0)
                workload = F.sum("count"), F.sum(F.length("word") + 1)
                train_tokens, vocab_size, *workload = (
                    n or 0 for n in words_df.agg(*train_stats, *workload).first()
                )
                vocabulary = _build_vocabulary(words_df, hot_from=shard_tokens // 4)
                tag_router = ShardRouter(
                    _choose_shard_count(workload[0], shard_tokens),
                    vocabulary.hot,
                    fanout,
                )
                byte_router = ShardRouter(
                    _choose_shard_count(workload[1], shard_tokens), fanout=fanout
                )
                word_costs_df = checkpoint_costs(
                    _score_words(words_df, vocabulary, byte_router, checkpoint_words)
                )

            is_frequent = F.col("count") >= _find_frequency_cutoff(
                word_costs_df, broadcast_words
            )
            frequent_words = (
                word_costs_df.filter(is_frequent).drop("count").toArrow().sort_by("key")
            )
            vocab_broadcast = broadcast_with_code(
                spark, (vocabulary, [c.to_numpy() for c in frequent_words])
            )
            route_partition = partial(
                _route_texts, vocab_broadcast, tag_router, _TEXT_BLOCK
            )
            texts_df, counts_df, requests_df, blocks_df = map_to_tables(
                docs, route_partition, schemas, checkpoint
            )
            texts_df = checkpoint(
                _join_rare_words(texts_df, word_costs_df.filter(~is_frequent))
            )

        predictors = vocabulary.predictors(
            *tree_aggregate_counts(counts_df, blocks_df.count(), fanout)
        )
        predictors = broadcast_with_code(spark, predictors)
        cell_costs_df = query_shards(
            tag_router,
            requests_df,
            partial(_score_cells, predictors),
            np.float16,
            checkpoint,
        )
        vocab_broadcast.destroy()
        predictors.destroy()
        tag_bits = "block long, row int, tag_bits double"
        tag_bits = map_batches(
            join_responses(blocks_df, cell_costs_df), _sum_tag_bits, tag_bits
        )
        total_bits = F.col("tag_bits") + F.col("word_bits")
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            train_tokens + vocab_size + 1
        )
        return materialize_result(
            texts_df.join(tag_bits, ["block", "row"]).select(
                "doc_id",
                (~F.col("is_training")).alias("held_out"),
                "n_tokens",
                "n_known",
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (-total_bits * math.log10(2)).alias("score"),
                (total_bits / F.col("n_bytes")).alias("bits_per_byte"),
            )
        )
