"""Find near duplicates with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

A fingerprint is split into two segments, each the key of a hash table. Two fingerprints that differ
in at most three bits differ in at most one bit in one of the segments. Each fingerprint therefore
probes both tables within a small Hamming ball around its own key, and every candidate is verified
against the full Hamming distance.

Near duplicates skew the bucket sizes. An oversized bucket is never compared pairwise: its members
share one segment, so it is indexed recursively on the two halves of the other. Probes that reach it
continue with their remaining distance budget, so no edge is lost. Each task returns a spanning
forest of its edges instead of the full edge list.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskmart.frames import union_all
from riskmart.llm.corpus import (
    CheckpointFn,
    salted_left_join,
    doc_id,
    map_batches,
    map_texts,
    materialize_result,
    checkpoint_scope,
    exclude_ids,
)
from riskmart.llm.texts import (
    Texts,
    lengths_to_offsets,
    positions_in_segments,
    segment_sums,
    flatten_list_array,
)
from riskmart.operators.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3

BUCKET_SIZE = 256
"""Buckets with more fingerprints are indexed recursively. Affects performance, never the result."""

_BITS = 64
_MAX_SUPPORTED_DISTANCE = 7
_MAX_IN_MEMORY_EDGES = 1 << 20
_BUCKET_KEY = ["free_from", "key"]


def _shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and each text's offset into them."""
    words = texts.words()
    normalized = b" ".join(b" ".join(texts).lower().split())
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    start_words = np.repeat(words.offsets[:-1], shingle_counts) + positions_in_segments(
        offsets
    )
    end_words = start_words + np.repeat(np.minimum(word_counts, width), shingle_counts)
    spans = zip(
        byte_offsets[start_words].tolist(), (byte_offsets[end_words] - 1).tolist()
    )
    hashes = [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans]
    return np.array(hashes, np.uint64), offsets


def _compute_fingerprints(width: int, texts: Texts) -> tuple[np.ndarray]:
    hashes, offsets = _shingle_hashes(texts, width)
    majority_threshold = (np.diff(offsets) // 2).astype(np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(_BITS, dtype=np.uint64):
        votes = segment_sums((hashes >> bit) & np.uint64(1), offsets)
        fingerprints |= (votes > majority_threshold).astype(np.uint64) << bit
    return (fingerprints.view(np.int64),)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each shingle is joined with single
    spaces and hashed with XXH64. A text with fewer than ``shingle_words`` words has one shingle.
    """
    return map_texts(
        docs,
        [doc_id()],
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of ``num_bits`` bits."""
    bit_sets = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(num_bits), count)
    )
    return [sum(1 << bit for bit in positions) for positions in bit_sets]


def _expand_to_segment_buckets(
    df: DataFrame, segment_bits: int, radius: int, max_distance: int
) -> DataFrame:
    """Explode each row to the buckets within ``radius`` in the tables of its two free segments.

    ``key`` holds the segments that are already fixed, and the two free segments start at bit
    ``free_from``. ``slack`` is the remaining Hamming distance budget. When it is even, a smaller
    radius is enough for the second table.
    """
    mask_structs = ", ".join(
        f"({half}, {mask}L)"
        for half in (0, 1)
        for mask in _hamming_ball_masks(segment_bits, radius)
    )
    df = df.selectExpr("*", f"inline(array({mask_structs})) AS (half, flip)")
    start_bit = f"free_from + half * {segment_bits}"
    segment = (
        f"(shiftrightunsigned(fingerprint, {start_bit}) & {(1 << segment_bits) - 1}L)"
    )
    # Fingerprints that matched exactly so far would find each other, so probe in one direction only.
    should_probe = f"slack < {max_distance} OR ({segment} ^ flip) <= {segment}"
    return df.filter(
        f"2 * bit_count(flip) + half <= slack AND ({should_probe})"
    ).selectExpr(
        f"free_from + (1 - half) * {segment_bits} AS free_from",
        f"key | shiftleft({segment} ^ flip, {start_bit}) AS key",
        "slack - bit_count(flip) AS slack",
        "fingerprint",
    )


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    """Return a 2 x N array pairing each fingerprint with the smallest one in its component."""
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield spanning forests connecting each probe to bucket members within ``max_distance``."""
    edges, num_buffered = [], 0
    for batch in batches:
        offsets, members = flatten_list_array(batch["members"])
        probes = np.repeat(batch["fingerprint"].to_numpy(), np.diff(offsets))
        pairs = np.stack([probes, members.to_numpy()])
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        edges.append(pairs[:, (distances > 0) & (distances <= max_distance)])
        num_buffered += edges[-1].shape[1]
        if num_buffered > _MAX_IN_MEMORY_EDGES:
            yield _spanning_forest(edges)
            edges, num_buffered = [], 0
    if num_buffered:
        yield _spanning_forest(edges)


def _build_spanning_forests(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_size: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges with the same components as the full match graph."""
    initial_cols = (
        "0 AS free_from",
        "0L AS key",
        f"{max_distance:d} AS slack",
        "fingerprint",
    )
    entries = probes = fingerprints.selectExpr(*initial_cols)
    forests, segment_bits = [], _BITS
    while True:
        segment_bits //= 2
        entries = _expand_to_segment_buckets(entries, segment_bits, 0, max_distance)
        probes = _expand_to_segment_buckets(
            probes, segment_bits, max_distance // 2, max_distance
        )
        oversized_buckets = checkpoint(
            entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > bucket_size)
        )
        if is_last_level := oversized_buckets.isEmpty():
            leaf_entries = entries
        else:
            entries = checkpoint(entries.join(oversized_buckets, _BUCKET_KEY, "left"))
            leaf_entries = entries.filter("count IS NULL")
        buckets = checkpoint(
            leaf_entries.groupBy(*_BUCKET_KEY).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        # Spark estimates the probes' size from the unexploded fingerprints and would broadcast
        # them. A sort-merge join avoids that and also lets Spark split skewed buckets.
        candidates = probes.join(buckets.hint("merge"), _BUCKET_KEY).select(
            "fingerprint", "members"
        )
        forest = map_batches(
            candidates,
            partial(_verify_candidates, max_distance),
            "fingerprint long, hub long",
        )
        forests.append(checkpoint(forest))
        if is_last_level:
            return union_all(forests)
        entries = entries.filter("count IS NOT NULL").drop("count")
        probes = checkpoint(probes.join(oversized_buckets, _BUCKET_KEY, "left_semi"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster rows into connected components by Hamming distance of their 64-bit ``fingerprint``.

    Returns, for each input row, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    its component) and ``component_size`` (in rows). Fingerprints are deduplicated before searching.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE or bucket_size < 2:
        raise ValueError(
            f"the distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, and a bucket hold at least 2"
        )
    with checkpoint_scope() as checkpoint:
        doc_fingerprints = checkpoint(fingerprints.select(doc_id(), "fingerprint"))
        dedup_aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        distinct = checkpoint(doc_fingerprints.groupBy("fingerprint").agg(*dedup_aggs))
        forests = _build_spanning_forests(
            distinct, max_distance, bucket_size, checkpoint
        )
        groups = checkpoint(connected_components(forests, "fingerprint", "hub"))
        labeled = distinct.join(groups, "fingerprint", "left")
        labeled = checkpoint(
            labeled.withColumn("group_id", F.coalesce("group_id", "fingerprint"))
        )
        component_aggs = F.min("first_id").alias("component_id"), F.sum("copies").alias(
            "component_size"
        )
        components = checkpoint(labeled.groupBy("group_id").agg(*component_aggs))
        component_lookup = labeled.select("fingerprint", "group_id").join(
            components, "group_id"
        )
        clustered = salted_left_join(
            doc_fingerprints,
            checkpoint(component_lookup),
            ["fingerprint"],
            spread_by=["doc_id"],
        )
        return materialize_result(
            clustered.select("doc_id", "fingerprint", "component_id", "component_size")
        )


def simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Run ``fingerprint_documents`` and ``cluster_fingerprints``, with 16-digit hex fingerprints.

    A null or blank text has fingerprint zero and is matched like any other. A bit set in exactly
    half of the hashes is left unset. Duplicate rows and rows that share an id each produce an
    output row and are matched on their own text. Rows with a null id are clustered too, but
    ``component_id`` is null only if all ids in the component are null. Empty input produces empty
    output. Runtime is linear in text length. Each text is loaded whole in one task, using about 40
    times its size in memory.
    """
    clustered = cluster_fingerprints(
        fingerprint_documents(docs, shingle_words), max_distance
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop documents whose id is in a component with a smaller id, preserving all columns."""
    clustered = simhash_duplicates(docs, shingle_words, max_distance)
    return exclude_ids(
        docs,
        materialize_result(clustered.filter("doc_id != component_id").select("doc_id")),
    )
