"""Detect exact and near-duplicate passages across documents by seeding, chaining and aligning.

Seeds are winnowed word k-mers. Each is joined only to its first occurrence, in the document with
the smallest id, so the number of matches is linear rather than quadratic in the number of documents
that share a passage. The matches between a document and each of its sources are chained in order,
and each chain is aligned using two excerpts that are only slightly longer than the passage.

A seed's first occurrence may contain only part of a passage. So wherever shared seeds could
indicate an exact passage that is not yet covered, its word windows are looked up in all documents.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.chaining import LOOKAHEAD_WORDS, Match, align_chain, iter_chains
from riskmart.llm.corpus import (
    CheckpointFn,
    doc_id,
    flat_map_texts,
    map_batches,
    add_id_prefilter,
    materialize_result,
    checkpoint_scope,
    text_bytes,
)
from riskmart.llm.texts import (
    Texts,
    Words,
    combine_hashes,
    factorize,
    ngram_hashes,
    split_batches_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    flatten_list_array,
    winnow,
)

MIN_WORDS = 50

SEED_WORDS, SEED_WINDOW = 6, 5
"""Seed length in words and winnowing window size. Any 10 consecutive shared words contain a seed.

Shorter runs may contain one by chance, e.g. about half of the seven-word runs between two edits.
"""

MARGIN_BYTES = 640
"""Initial context fetched beyond the outermost seeds of a chain. It is increased as needed."""

_COMMON_PHRASE_WORDS = 12
_TANDEM_REPEAT_WORDS = 32
_MAX_SEED_GAP = 75
_LOW_32_BITS_MASK = (1 << 32) - 1
_MAX_BITMAP_WORDS = 1 << 22
_MAX_BYTES = (1 << 31) - 1
_CHAIN_SCHEMA = (
    "doc_id long, source_id long, matches array<int>, "
    "place long, last_byte int, source_place long, source_last_byte int"
)
_ALIGNMENT_SCHEMA = (
    "doc_id long, start_word long, end_word long, start long, end long, "
    "source_id long, source_start long, source_end long, identity double, "
    "chain long, open_start boolean, open_end boolean"
)


def _extract_seeds(docs: DataFrame, *, first_only: bool) -> DataFrame:
    """Extract seeds, packing word index (high 32 bits) and byte offset (low 32) into ``place``.

    Tandem repeats produce the same seeds many times, so seeds are deduplicated within short spans
    (or the whole document if ``first_only``). The first occurrence is kept, and ``repeats`` is the
    distance in words to the last one.
    """

    def select_seeds(texts: Texts, _: pa.RecordBatch) -> tuple:
        words = texts.lower().words()
        ngrams = ngram_hashes(words.hashes(), SEED_WORDS)
        positions = winnow(ngrams, words.room(), SEED_WORDS, SEED_WINDOW)
        doc_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        word_idx = positions - words.offsets[doc_idx]
        span_ids = (
            np.zeros_like(word_idx) if first_only else word_idx // _TANDEM_REPEAT_WORDS
        )
        codes, representatives = factorize(
            combine_hashes([ngrams[positions], doc_idx, span_ids])
        )
        first_idx = representatives.copy()
        last_idx = representatives.copy()
        np.minimum.at(first_idx, codes, np.arange(len(codes)))
        np.maximum.at(last_idx, codes, np.arange(len(codes)))
        seed_pos = positions[first_idx]
        packed_pos = word_idx[first_idx] << 32 | (
            words.starts[seed_pos] - texts.offsets[doc_idx[first_idx]]
        )
        return (
            doc_idx[first_idx],
            ngrams[seed_pos].view(np.int64),
            packed_pos,
            positions[last_idx] - seed_pos,
        )

    return flat_map_texts(
        docs, ["doc_id"], select_seeds, "seed long, place long, repeats int"
    )


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return the first occurrence (lowest id, then position) of each seed shared by documents."""
    by_seed = _extract_seeds(docs, first_only=True).groupBy("seed")
    first_occurrences = by_seed.agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("source_place"),
        F.max("doc_id").alias("last_id"),
    )
    return first_occurrences.filter("source_id < last_id").drop("last_id")


def _find_run_bounds(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of breaks between neighbours."""
    first_idx = np.flatnonzero(np.append(True, breaks))
    return first_idx, np.append(first_idx[1:], len(breaks) + 1) - 1


def _merge_ranges(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_gap: int
) -> tuple:
    """Return the first and last index of each run of sorted word ranges within ``max_gap``."""
    doc_shift = np.append(0, np.cumsum(np.diff(ids) != 0)) << 33
    return _find_run_bounds(
        (starts + doc_shift)[1:]
        > np.maximum.accumulate(ends + doc_shift)[:-1] + max_gap
    )


def _run_lengths(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_gap: int
) -> np.ndarray:
    """Return, for each sorted word range, the length of the merged run that contains it."""
    first_idx, last_idx = _merge_ranges(ids, starts, ends, max_gap)
    return np.repeat(
        np.maximum.reduceat(ends, first_idx) - starts[first_idx],
        last_idx - first_idx + 1,
    )


def _chain_anchors(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Build chains from each document's anchors (seeds paired with their first occurrences).

    A chain is kept if it bridges an edit, spans half the minimum passage length, or belongs to a
    gapless run of anchors long enough to be an exact passage. The rest are common phrases.
    """
    min_exact_words = min_words - 2 * (SEED_WINDOW - 1)
    min_fuzzy_words = min(min_words // 2, min_exact_words)
    for batch in batches:
        offsets, anchors = flatten_list_array(batch["anchors"])
        ids = batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        *columns, repeats = (column.to_numpy() for column in anchors.flatten())
        starts = columns[0] >> 32
        ranges = ids, starts, starts + repeats + SEED_WORDS
        table = np.stack([ids, *columns, _run_lengths(*ranges, 0) >= min_exact_words])
        table = table[
            :,
            _run_lengths(*ranges, _MAX_SEED_GAP)
            >= min(2 * SEED_WORDS, min_fuzzy_words),
        ]
        if not table.size:
            continue

        diagonals = (table[1] >> 32) - (table[3] >> 32)
        order = np.lexsort([table[1], diagonals, table[2], table[0]])
        (ids, positions, source_ids, source_positions, gapless), diagonals = (
            table[:, order],
            diagonals[order],
        )
        word_idx = positions >> 32
        pair_changed = (np.diff(ids) != 0) | (np.diff(source_ids) != 0)
        first_idx, last_idx = _find_run_bounds(
            pair_changed | (np.diff(diagonals) != 0) | (np.diff(word_idx) > SEED_WORDS)
        )
        lengths = word_idx[last_idx] - word_idx[first_idx] + SEED_WORDS
        matches = np.stack(
            [word_idx[first_idx], source_positions[first_idx] >> 32, lengths], axis=1
        )

        is_significant = (np.maximum.reduceat(gapless, first_idx) > 0) | (
            lengths >= min_fuzzy_words
        )
        pair_bounds = np.stack(
            _find_run_bounds(pair_changed[first_idx[1:] - 1]), axis=1
        )
        flat_chains, head_idx, tail_idx = [], [], []
        for first, last in pair_bounds[
            (pair_bounds[:, 0] < pair_bounds[:, 1]) | is_significant[pair_bounds[:, 0]]
        ].tolist():
            pair_matches = list(map(Match._make, matches[first : last + 1].tolist()))
            for chain in iter_chains(pair_matches):
                if len(chain) > 1 or is_significant[first + chain[0]]:
                    flat_chains.append(
                        [value for index in chain for value in pair_matches[index]]
                    )
                    head_idx.append(first_idx[first + chain[0]])
                    tail_idx.append(last_idx[first + chain[-1]])
        bounds = [
            (side[head_idx], side[tail_idx] & _LOW_32_BITS_MASK)
            for side in (positions, source_positions)
        ]
        yield [ids[head_idx], source_ids[head_idx], flat_chains, *bounds[0], *bounds[1]]


def _join_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add an excerpt, its byte offset and whether more text follows, for each side of a chain.

    Both sides are fetched in one join, so the texts are shuffled once.
    """
    sides = {"": "doc_id", "source_": "source_id"}
    max_end = F.lit(_MAX_BYTES)
    requests = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(id_col).alias("doc_id"),
            F.greatest(F.col(f"{side}place") % (1 << 32) - margin, F.lit(0)).alias(
                "start"
            ),
            F.least(F.col(f"{side}last_byte").cast("long") + margin, max_end).alias(
                "end"
            ),
        )
        for side, id_col in sides.items()
    ]
    start, end = F.col("start"), F.col("end")
    excerpt = F.struct(
        start.alias("offset"),
        F.substring("text", (start + 1).cast("int"), (end - start).cast("int")).alias(
            "excerpt"
        ),
        (end < F.octet_length("text")).alias("continues"),
    )
    requests = chains.select("chain", F.inline(F.array(*requests)))
    prefiltered = add_id_prefilter(texts, requests.select("doc_id")).filter(
        "maybe_listed"
    )
    excerpts = requests.join(prefiltered, "doc_id")
    excerpts = excerpts.select("chain", "side", excerpt.alias("part")).repartition(
        "chain"
    )
    side_aggs = [
        F.first(F.when(F.col("side") == side, F.col("part")), True) for side in sides
    ]
    pivoted = (
        excerpts.groupBy("chain")
        .agg(*side_aggs)
        .toDF("chain", *(f"{side}part" for side in sides))
    )
    fields = ("offset", "excerpt", "continues")
    flat_cols = [
        F.col(f"{side}part.{field}").alias(side + field)
        for side in sides
        for field in fields
    ]
    return pivoted.select("chain", *flat_cols).join(chains, "chain")


class _Excerpts:
    """Tokenized excerpts for one side (document or source) of a batch of chains."""

    def __init__(self, batch: pa.RecordBatch, side: str):
        texts = Texts.of(batch[f"{side}excerpt"])
        offsets = batch[f"{side}offset"].to_numpy()
        positions = batch[f"{side}place"].to_numpy()
        self.words = texts.lower().words()
        self.hashes = self.words.hashes()
        self.to_byte = offsets - texts.offsets[:-1]
        first_seed_idx = np.searchsorted(
            self.words.starts, (positions & _LOW_32_BITS_MASK) - self.to_byte
        )
        # The first and last word of an excerpt may be truncated.
        self.preceded = offsets > 0
        self.continued = np.array(batch[f"{side}continues"])
        self.firsts = np.minimum(
            self.words.offsets[:-1] + self.preceded, first_seed_idx
        )
        self.ends = self.words.offsets[1:] - self.continued
        self.to_word = (positions >> 32) - first_seed_idx + self.firsts

    def of(self, row: int) -> list[int]:
        """Return the hashes of the complete words in a chain's excerpt."""
        return self.hashes[self.firsts[row] : self.ends[row]].tolist()

    def at_edges(self, row: int, start: int, end: int) -> np.ndarray:
        """Return, for each end of a word range, whether text beyond the excerpt could extend it."""
        edge_distances = np.array([start, self.ends[row] - self.firsts[row] - end])
        return (edge_distances < LOOKAHEAD_WORDS) & [
            self.preceded[row],
            self.continued[row],
        ]

    def byte_range(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Convert a word range in the excerpt to a byte range in the document."""
        first, shift = self.firsts[row], self.to_byte[row]
        return (
            self.words.starts[first + start] + shift,
            self.words.ends[first + end - 1] + shift,
        )


def _align_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in split_batches_by_bytes(batches, "excerpt"):
        doc_excerpts = _Excerpts(batch, "")
        source_excerpts = _Excerpts(batch, "source_")
        rows = []
        columns = ("doc_id", "source_id", "matches")
        for row, (copy_id, source_id, flat_matches) in enumerate(
            zip(*(batch[c].to_pylist() for c in columns))
        ):
            words = doc_excerpts.of(row)
            source_words = source_excerpts.of(row)
            shift = int(doc_excerpts.to_word[row])
            source_shift = int(source_excerpts.to_word[row])
            chain = []
            for start, source_start, length in zip(
                flat_matches[::3], flat_matches[1::3], flat_matches[2::3]
            ):
                start = start - shift
                source_start = source_start - source_shift
                length = min(
                    length, len(words) - start, len(source_words) - source_start
                )
                chain += [Match(start, source_start, length)] if length > 0 else []
            chain_id = batch["chain"][row].as_py()
            if not chain:
                # No seed word was fetched in full. Emit an empty row to retry with a larger margin.
                empty_span = flat_matches[0], flat_matches[0], 0, 0
                rows.append(
                    (copy_id, *empty_span, source_id, 0, 0, 0.0, chain_id, True, True)
                )
            for start, end, source_start, source_end, matched in align_chain(
                words, source_words, chain
            ):
                doc_span = (
                    start + shift,
                    end + shift,
                    *doc_excerpts.byte_range(row, start, end),
                )
                source_span = source_excerpts.byte_range(row, source_start, source_end)
                identity = matched / max(end - start, source_end - source_start)
                open_ends = doc_excerpts.at_edges(row, start, end)
                open_ends |= source_excerpts.at_edges(row, source_start, source_end)
                rows.append(
                    (
                        copy_id,
                        *doc_span,
                        source_id,
                        *source_span,
                        identity,
                        chain_id,
                        *open_ends.tolist(),
                    )
                )
        if rows:
            yield list(zip(*rows))


def _compute_alignments(
    chains: DataFrame, texts: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Align all chains, retrying with a longer excerpt when an alignment reaches an excerpt's edge.

    No retry is needed if another alignment with the same source continues from that point.
    """
    pair_window = Window.partitionBy("doc_id", "source_id")
    starts_earlier = pair_window.orderBy("start_word").rangeBetween(
        Window.unboundedPreceding, -1
    )
    ends_later = pair_window.orderBy(F.desc("end_word")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    start_covered = F.coalesce(
        F.max("end_word").over(starts_earlier) > F.col("start_word"), F.lit(False)
    )
    end_covered = F.coalesce(
        F.min("start_word").over(ends_later) < F.col("end_word"), F.lit(False)
    )
    is_truncated = (F.col("open_start") & ~start_covered) | (
        F.col("open_end") & ~end_covered
    )
    completed, margin = [], MARGIN_BYTES
    while True:
        attempt = map_batches(
            _join_excerpts(chains, texts, margin), _align_chains, _ALIGNMENT_SCHEMA
        )
        attempt = checkpoint(attempt.withColumn("cut_short", is_truncated))
        retry_ids = attempt.filter("cut_short").select("chain")
        completed.append(attempt.join(retry_ids, "chain", "left_anti"))
        if retry_ids.isEmpty():
            break
        chains = checkpoint(chains.join(retry_ids, "chain", "left_semi"))
        margin = 16 * margin
    # Drop short alignments: a common phrase in a passage first occurs in some unrelated document.
    alignments = union_all(completed).filter(
        f"end_word - start_word > {_COMMON_PHRASE_WORDS}"
    )
    return checkpoint(
        alignments.drop("chain", "open_start", "open_end", "cut_short").distinct()
    )


def _merge_alignments_into_passages(alignments: DataFrame, min_words: int) -> DataFrame:
    """Group overlapping or adjacent alignments into passages; keep those of ``min_words`` or more."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_start = F.when(
        prev_max_end.isNull() | (F.col("start_word") > prev_max_end),
        F.col("start_word"),
    )
    passages = alignments.withColumn("passage", passage_start)
    passages = passages.withColumn("passage", F.max("passage").over(doc_window))
    word_count = F.max("end_word").over(
        Window.partitionBy("doc_id", "passage")
    ) - F.col("passage")
    return passages.withColumn("passage_words", word_count).filter(
        F.col("passage_words") >= min_words
    )


def _exact_match_candidate_ranges(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the word ranges that could contain an exact passage: padded runs of gapless anchors."""
    padding = SEED_WINDOW - 1
    for batch in batches:
        offsets, anchors = flatten_list_array(batch["anchors"])
        if not len(anchors):
            continue
        ids = batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        starts = anchors.field("place").to_numpy() >> 32
        ends = starts + anchors.field("repeats").to_numpy() + SEED_WORDS
        first_idx, last_idx = _merge_ranges(ids, starts, ends, 0)
        starts = starts[first_idx] - padding
        ends = np.maximum.reduceat(ends, first_idx) + padding
        long_enough = ends - starts >= min_words
        yield [ids[last_idx][long_enough], starts[long_enough], ends[long_enough]]


def _hash_windows(docs: DataFrame, mask_fn: Callable, min_words: int) -> DataFrame:
    """Return the hash and position of each window of ``min_words`` selected by ``mask_fn``."""

    def select_windows(texts: Texts, batch: pa.RecordBatch) -> tuple:
        words = texts.lower().words()
        hashes = ngram_hashes(words.hashes(), min_words).view(np.int64)
        selected = np.flatnonzero(
            (words.room() >= min_words) & mask_fn(words, hashes, batch)
        )
        doc_idx = np.searchsorted(words.offsets, selected, side="right") - 1
        byte_bounds = words.starts[selected], words.ends[selected + min_words - 1]
        byte_bounds = (bound - texts.offsets[doc_idx] for bound in byte_bounds)
        ids = batch["doc_id"].to_numpy()[doc_idx]
        return ids, hashes[selected], selected - words.offsets[doc_idx], *byte_bounds

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            select_windows(Texts.of(batch["text"]), batch)
            for batch in split_batches_by_bytes(batches, "text")
        )

    return map_batches(
        docs,
        process_batches,
        "doc_id long, window long, start_word long, start long, end long",
    )


def _count_words_in_ranges(words: Words, ranges: pa.Array, width: int) -> np.ndarray:
    """For each window of ``width`` words, count the words that fall within its text's ranges."""
    offsets, ranges = flatten_list_array(ranges)
    doc_idx = offsets_to_segment_ids(offsets)
    doc_starts = words.offsets[doc_idx]
    doc_ends = words.offsets[doc_idx + 1]
    deltas = np.zeros(len(words.starts) + width, np.int64)
    for column, delta in zip(ranges.flatten(), (1, -1)):
        np.add.at(
            deltas, np.clip(doc_starts + column.to_numpy(), doc_starts, doc_ends), delta
        )
    prefix_sums = lengths_to_offsets(np.cumsum(deltas) > 0)
    return (prefix_sums[width:] - prefix_sums[:-width])[: len(words.starts)]


def _candidate_windows(
    texts: DataFrame, runs: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Return the windows that lie within ``runs`` and are not fully covered by ``passages``."""

    def is_candidate(words: Words, _: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        run_counts, covered_counts = (
            _count_words_in_ranges(words, batch[c], min_words)
            for c in ("runs", "covered")
        )
        return (run_counts == min_words) & (covered_counts < min_words)

    passage_range = F.struct(
        "passage", (F.col("passage") + F.col("passage_words")).alias("end_word")
    )
    covered_by_doc = passages.groupBy("doc_id").agg(
        F.collect_set(passage_range).alias("covered")
    )
    run_range = F.struct("start_word", "end_word")
    runs_by_doc = runs.groupBy("doc_id").agg(F.collect_list(run_range).alias("runs"))
    candidate_docs = add_id_prefilter(texts, runs.select("doc_id")).filter(
        "maybe_listed"
    )
    candidate_docs = candidate_docs.join(
        runs_by_doc.join(covered_by_doc, "doc_id", "left"), "doc_id"
    )
    return _hash_windows(candidate_docs, is_candidate, min_words)


def _find_exact_alignments(
    texts: DataFrame, candidates: DataFrame, min_words: int
) -> DataFrame:
    """Match each candidate window to its first occurrence, if that is in an earlier document.

    A bounded-size bitmap filters out most other windows before the shuffle. It does not affect the
    result.
    """
    bitmap_size = min(_MAX_BITMAP_WORDS, 1 << (4 * candidates.count()).bit_length())
    slot = F.shiftright("window", 6).bitwiseAND(bitmap_size - 1).alias("word")
    bit_mask = F.expr("shiftleft(1L, cast(`window` & 63 as int))")
    nonzero_slots = (
        candidates.groupBy(slot).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(bitmap_size, np.int64)
    bitmap[nonzero_slots["word"].to_numpy()] = nonzero_slots["bits"].to_numpy()

    def in_bitmap(_: Words, hashes: np.ndarray, __: pa.RecordBatch) -> np.ndarray:
        return (bitmap[(hashes >> 6) & (bitmap_size - 1)] >> (hashes & 63)) & 1 == 1

    aliases = {"doc_id": "source_id", "start": "source_start", "end": "source_end"}
    source = F.struct(*(F.col(name).alias(alias) for name, alias in aliases.items()))
    occurrences = _hash_windows(texts, in_bitmap, min_words)
    first_occurrences = occurrences.groupBy("window").agg(F.min(source).alias("source"))
    matches = candidates.join(
        first_occurrences.select("window", "source.*"), "window"
    ).filter("doc_id > source_id")

    # Among windows that start less than one window length apart, the first and last cover the rest.
    window = F.struct("start_word", "start", "end", "source_start", "source_end")
    buckets = matches.groupBy(
        "doc_id", "source_id", F.floor(F.col("start_word") / min_words)
    )
    outermost = buckets.agg(
        F.array_distinct(F.array(F.min(window), F.max(window))).alias("outer")
    )
    alignments = outermost.select("doc_id", "source_id", F.inline("outer"))
    return alignments.withColumns(
        {"end_word": F.col("start_word") + min_words, "identity": F.lit(1.0)}
    )


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in documents with smaller ids.

    Text is split on ASCII whitespace and only A-Z is lowercased. Matching tolerates substituted,
    inserted and deleted words. Parts of a passage may have different sources, and repeats within
    one document are ignored. Every word of an exact passage is found if ``min_words`` is 10 or
    more. An edited passage needs two intact seeds, which a 100-word passage almost always has if
    every eighth word is changed.

    Returns one row per alignment: ``doc_id`` with ``start_word``, ``end_word`` and the byte range
    ``start``, ``end``; ``source_id`` with ``source_start``, ``source_end``; ``identity`` (the
    fraction of matching words); and the enclosing ``passage`` (its first word index) with its
    length ``passage_words``. Null and short texts produce no rows. Duplicate rows count as one
    document. Rows whose id is null or shared with a different text cannot be referenced and are
    excluded. Each text is loaded whole in one task, using about 30 times its size in memory.
    """
    texts = docs.select(doc_id(), text_bytes().alias("text")).filter(
        "doc_id is not null"
    )
    with checkpoint_scope() as checkpoint:
        text_hash = F.xxhash64("text")
        id_conflicts = texts.groupBy("doc_id").agg(
            (F.min(text_hash) != F.max(text_hash)).alias("several")
        )
        texts = texts.join(
            checkpoint(id_conflicts.filter("several")), "doc_id", "left_anti"
        )

        first_occurrences = checkpoint(_find_first_occurrences(texts))
        anchors = (
            _extract_seeds(texts, first_only=False)
            .join(first_occurrences, "seed")
            .filter("doc_id > source_id")
        )
        anchor = F.struct("place", "source_id", "source_place", "repeats")
        anchors_by_doc = anchors.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(anchor)).alias("anchors")
        )
        anchors_by_doc = checkpoint(anchors_by_doc)
        chains = map_batches(
            anchors_by_doc, partial(_chain_anchors, min_words), _CHAIN_SCHEMA
        )
        chains = checkpoint(chains.withColumn("chain", F.monotonically_increasing_id()))
        alignments = _compute_alignments(chains, texts, checkpoint)

        range_schema = "doc_id long, start_word long, end_word long"
        runs = checkpoint(
            map_batches(
                anchors_by_doc,
                partial(_exact_match_candidate_ranges, min_words),
                range_schema,
            )
        )
        candidates = checkpoint(
            _candidate_windows(
                texts,
                runs,
                _merge_alignments_into_passages(alignments, min_words),
                min_words,
            )
        )
        alignments = alignments.unionByName(
            _find_exact_alignments(texts, candidates, min_words)
        )
        return materialize_result(
            _merge_alignments_into_passages(alignments, min_words)
        )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove sorted, non-overlapping byte ranges from a text."""
    starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
    ends = F.array_append(ranges["start"], F.octet_length(text).cast("long"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return F.array_join(segments.cast("array<string>"), "")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping only the first occurrence.

    Returns, for each input row: ``doc_id``; ``repeated`` (whether it shares a passage, as a copy or
    as the source); ``removed_passages`` and ``removed_words``; the ``source_ids`` of the removed
    passages; ``copied_by`` (the number of documents with at least ``min_words`` of one removed
    passage sourced from it); and the remaining ``text``. Texts with nothing to remove are
    unchanged, and null stays null. Empty input produces empty output.
    """
    alignments = find_repeated_passages(docs, min_words)
    passages = alignments.groupBy("doc_id", "passage", "passage_words").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("cut"),
        F.collect_set("source_id").alias("source_ids"),
    )
    removals = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("cut")).alias("cuts"),
        F.sum("passage_words").alias("words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("source_ids")))).alias(
            "source_ids"
        ),
    )
    copies = alignments.groupBy("doc_id", "passage", "source_id")
    copies = copies.agg(F.expr("sum(end_word - start_word) AS words")).filter(
        f"words >= {min_words:d}"
    )
    copy_counts = (
        copies.groupBy("source_id")
        .agg(F.count_distinct("doc_id"))
        .toDF("doc_id", "copied_by")
    )
    changes = materialize_result(removals.join(copy_counts, "doc_id", "full"))
    flagged_docs = add_id_prefilter(
        docs.select(doc_id(), "text"), changes.select("doc_id")
    )
    joined = flagged_docs.filter("maybe_listed").join(changes, "doc_id", "left")
    remaining_text = _remove_byte_ranges(F.col("text").cast("binary"), F.col("cuts"))
    return union_all([joined, flagged_docs.filter("not maybe_listed")]).select(
        "doc_id",
        (F.col("cuts").isNotNull() | F.col("copied_by").isNotNull()).alias("repeated"),
        F.coalesce(F.array_size("cuts"), F.lit(0)).alias("removed_passages"),
        F.coalesce("words", F.lit(0)).alias("removed_words"),
        F.coalesce("source_ids", F.array()).alias("source_ids"),
        F.coalesce("copied_by", F.lit(0)).alias("copied_by"),
        F.when(F.col("cuts").isNull(), F.col("text"))
        .otherwise(remaining_text)
        .alias("text"),
    )
