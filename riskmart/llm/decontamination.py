"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted by the smallest k-gram hash of each sliding window,
so any shared run of words as long as a window contains a shared fingerprint. Document fingerprints
are joined to the distinct benchmark fingerprints. Each hit is expanded to the few full windows that
contain it, and those are joined to the distinct benchmark windows. Neither join fans out, so the
cost of a phrase shared by many documents and many items is additive rather than multiplicative.

Each fingerprint is stored with its window hashes, so the texts are read once and never shuffled.
A bounded-size bitmap prefilter drops nearly all fingerprints that are absent from the benchmark.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.corpus import doc_id, flat_map_texts, map_texts, exclude_ids
from riskmart.llm.texts import (
    Texts,
    combine_hashes,
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    winnow,
)
from riskmart.sources.workspace import materialize

WINDOW_WORDS = 10

_WORD_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_PROBE_SCHEMA = (
    "fingerprint long, windows array<struct<start long, end long, window long>>"
)
_MAX_BITMAP_WORDS = 1 << 22


class _Fingerprints:
    """Computes winnowing fingerprints for a block of texts."""

    def __init__(self, texts: Texts, window_size: int):
        words = texts.lower().words(_WORD_BYTES)
        self.hashes = words.hashes()
        self.room = words.room()
        self.offsets = words.offsets
        self.window = window_size

    def width(self, run_length: int) -> int:
        """Return the n-gram size in words. A run shorter than a window is a single n-gram."""
        return (run_length + 1) // 2 if run_length == self.window else run_length

    def select(self, run_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint positions and values, at least one in every ``run_length`` words."""
        ngram_size = self.width(run_length)
        ngrams = ngram_hashes(self.hashes, ngram_size)
        positions = winnow(ngrams, self.room, ngram_size, run_length - ngram_size + 1)
        return positions, ngrams[positions].view(np.int64)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def windows(self, starts: np.ndarray, run_length: int) -> np.ndarray:
        """Hash the ``run_length`` words beginning at each start position."""
        return combine_hashes(
            [self.hashes[starts + shift] for shift in range(run_length)]
        ).view(np.int64)

    def around(self, positions: np.ndarray, run_length: int) -> pa.Array:
        """Return the ``start``, ``end`` and hash of every ``window`` containing each fingerprint."""
        text_indices = self.owners(positions)[:, None]
        starts = positions[:, None] - np.arange(run_length - self.width(run_length) + 1)
        local_starts = starts - self.offsets[text_indices]
        in_bounds = (local_starts >= 0) & (
            starts + run_length <= self.offsets[text_indices + 1]
        )
        columns = (
            local_starts[in_bounds],
            local_starts[in_bounds] + run_length,
            self.windows(starts[in_bounds], run_length),
        )
        windows = pa.StructArray.from_arrays(columns, ["start", "end", "window"])
        return to_list_array(lengths_to_offsets(in_bounds.sum(axis=1)), windows)


def _hash_benchmark_items(items: DataFrame, window_size: int) -> DataFrame:
    """Return the ``hash`` of each item's fingerprints and windows, with window length ``run``."""

    def compute_hashes(texts: Texts, _: pa.RecordBatch) -> np.ndarray:
        fingerprints = _Fingerprints(texts, window_size)
        item_run_lengths = np.minimum(np.diff(fingerprints.offsets), window_size)
        chunks = [np.zeros((4, 0), np.int64)]
        for run_length in np.unique(item_run_lengths[item_run_lengths > 0]).tolist():
            starts = np.flatnonzero(fingerprints.room >= run_length)
            hashes_by_type = fingerprints.select(run_length), (
                starts,
                fingerprints.windows(starts, run_length),
            )
            for is_window, (positions, values) in enumerate(hashes_by_type):
                columns = np.broadcast_arrays(
                    fingerprints.owners(positions), values, run_length, is_window
                )
                chunks.append(
                    np.array(columns)[:, item_run_lengths[columns[0]] == run_length]
                )
        return np.concatenate(chunks, axis=1)

    passthrough_cols = [F.col("item_id").cast("string")]
    return flat_map_texts(
        items, passthrough_cols, compute_hashes, "hash long, run int, is_window int"
    )


@dataclass(frozen=True)
class _Sieve:
    """A bitmap prefilter (at most 32 MB) of benchmark fingerprints, with the run lengths to scan."""

    runs: list[int]
    bitmap: np.ndarray

    @classmethod
    def of(cls, fingerprints_df: DataFrame) -> "_Sieve":
        count, run_lengths = fingerprints_df.agg(
            F.count("*"), F.collect_set("run")
        ).first()
        size = min(1 << (16 * count).bit_length(), _MAX_BITMAP_WORDS)
        slot = F.shiftright("fingerprint", 6).bitwiseAND(size - 1).alias("slot")
        bits = F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias(
            "bits"
        )
        occupied_slots = fingerprints_df.groupBy(slot).agg(bits).toArrow()
        bitmap = np.zeros(size, np.int64)
        bitmap[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
        return cls(sorted(run_lengths), bitmap)

    def passes(self, values: np.ndarray) -> np.ndarray:
        """Test fingerprints for membership. False positives are possible, false negatives are not."""
        return (
            self.bitmap[(values >> 6) & (len(self.bitmap) - 1)] >> (values & 63)
        ) & 1 == 1


def _scan(docs: DataFrame, prefilter: _Sieve, window_size: int) -> DataFrame:
    """Return each document's ``n_words`` and ``probes``, its fingerprints that pass the prefilter."""

    def extract_probes(texts: Texts) -> tuple:
        fingerprints = _Fingerprints(texts, window_size)
        probe_positions = []
        probes = []
        for run_length in prefilter.runs or [window_size]:
            positions, values = fingerprints.select(run_length)
            is_candidate = prefilter.passes(values)
            probe_positions.append(positions[is_candidate])
            columns = values[is_candidate], fingerprints.around(
                probe_positions[-1], run_length
            )
            probes.append(
                pa.StructArray.from_arrays(columns, ["fingerprint", "windows"])
            )
        probe_positions = np.concatenate(probe_positions)
        order = np.argsort(probe_positions)
        offsets = np.searchsorted(probe_positions[order], fingerprints.offsets)
        return np.diff(fingerprints.offsets), to_list_array(
            offsets, pa.concat_arrays(probes).take(order)
        )

    return map_texts(
        docs,
        [doc_id()],
        extract_probes,
        f"n_words long, probes array<struct<{_PROBE_SCHEMA}>>",
    )


def _find_matching_windows(
    docs: DataFrame, items: DataFrame, window_size: int
) -> tuple[DataFrame, ...]:
    """Return the scanned documents, candidate windows around fingerprint hits, and matched windows."""
    hashes_df = materialize(_hash_benchmark_items(items, window_size))
    fingerprints_df = (
        hashes_df.filter("is_window = 0")
        .selectExpr("hash AS fingerprint", "run")
        .distinct()
    )
    fingerprints_df = materialize(fingerprints_df)
    item_windows = hashes_df.filter("is_window = 1").groupBy(
        F.col("hash").alias("window")
    )
    item_windows = materialize(
        item_windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    scanned_df = _scan(docs, _Sieve.of(fingerprints_df), window_size)
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    matched_probes = scanned_df.select("row", F.inline("probes")).join(
        fingerprints_df, "fingerprint", "left_semi"
    )
    candidate_windows = matched_probes.select("row", F.inline("windows"))
    return scanned_df, candidate_windows, candidate_windows.join(item_windows, "window")


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans in linear time, given separately sorted starts and ends.

    There is a gap wherever ``ends[i] < starts[i + 1]``.
    """
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def find_contamination(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Find all spans where a document shares ``window_size`` consecutive words with a benchmark item.

    ``items`` has ``item_id`` and ``text`` columns. Shorter items must match in full, and items with
    no words are ignored. Words are runs of ASCII letters, digits and non-ASCII characters; matching
    is case-insensitive for ASCII letters only.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (the matched word count), the
    merged ``spans`` as word offsets, ``item_ids`` as sorted strings, and ``contaminated``. A null
    text has no words. Rows are evaluated independently, so ids may be null or duplicated. Duplicate
    items are listed once, and an item with a null id matches but is not listed. Either table may be
    empty. Windows are compared by 64-bit hashes. Time per text is linear in its words and hits, and
    each text is processed by a single task, using about 20 times its size in memory.
    """
    scanned_df, _, matched_windows = _find_matching_windows(docs, items, window_size)
    hits_df = matched_windows.groupBy("row").agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(bound)
            for bound in ("start", "end")
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    hits_df = hits_df.select(
        "row", "item_ids", _merge_spans(F.col("start"), F.col("end")).alias("spans")
    )
    spans = F.coalesce("spans", F.array())
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        scanned_df.drop("probes")
        .join(hits_df, "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop contaminated documents and any rows that share their ids, preserving all columns."""
    contamination_df = find_contamination(docs, items, window_size)
    return exclude_ids(
        docs, materialize(contamination_df.filter("contaminated").select("doc_id"))
    )
