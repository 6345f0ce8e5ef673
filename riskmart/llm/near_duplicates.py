"""Exact Jaccard similarity join on word shingle sets using a token-group matrix (Li et al., 2021).

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles (found in no other set) to reach the threshold.
3. Cluster the remaining sets by similarity. The members that match a cluster's pivot form its
   core, which is known to be connected regardless of its size.
4. Split clusters into cells of bounded size. The matrix stores the union of each cell's shingles.
5. Pair groups whose unions share one of their rarest shingles. Each set in the source group is a
   query against the target group's cells, and its overlap with a cell's union gives an upper bound
   on its similarity to every member. Only cells that pass this filter are fetched and verified,
   each yielding a spanning forest of its matches.

Each step prunes only pairs that cannot match or are already connected. Shingles are compared by
64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.corpus import (
    CheckpointFn,
    doc_id,
    flat_map_texts,
    map_batches,
    map_texts,
    materialize_result,
    checkpoint_scope,
    exclude_ids,
)
from riskmart.llm.texts import (
    Texts,
    ngram_hashes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    flatten_list_array,
)
from riskmart.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

MAX_CELL_SETS = 256
MAX_CELL_SHINGLES = 32_768
"""Upper bounds on the average cell size. A single large set can exceed the shingle limit."""

_SET_KEY_COLUMNS = ("digest", "check", "n_shingles")
_CORE = -1


def _build_shingle_sets(texts: Texts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = texts.lower().words()
    word_hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    ngrams = ngram_hashes(word_hashes, ngram_size)
    is_valid = words.room() >= ngram_size
    for text_idx in np.flatnonzero((word_counts > 0) & (word_counts < ngram_size)):
        start, end = words.offsets[text_idx : text_idx + 2]
        ngrams[start], is_valid[start] = (
            ngram_hashes(word_hashes[start:end], end - start)[0],
            True,
        )
    shingles = ngrams[is_valid]
    offsets = lengths_to_offsets(
        np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][word_counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(shingles, offsets).view(np.int64)


def _profile_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return the size of each row's shingle set and the two 64-bit halves of its hash."""

    def compute_profile(texts: Texts) -> tuple:
        shingles, offsets = _build_shingle_sets(texts, ngram_size)
        return (
            _compute_set_digests(shingles, offsets),
            _compute_set_digests(mix64(shingles), offsets),
            np.diff(offsets),
        )

    return map_texts(
        docs, [doc_id()], compute_profile, "digest long, check long, n_shingles long"
    )


def _count_unique_shingles(docs: DataFrame, ngram_size: int, percent: int) -> DataFrame:
    """Return a lower bound (``private``) on the number of shingles unique to each ``digest``.

    Only a fixed fraction of the hash space is sampled: 1.5 times the fraction of shingles that a
    matching set may lack. This prunes most sets at a fraction of the shuffle cost, and the
    remaining sets are compared in full.
    """
    max_hash = np.uint64(min((1 << 64) * 3 * (100 - percent) // 200, (1 << 64) - 1))

    def sample_shingles(texts: Texts, _: pa.RecordBatch) -> tuple:
        shingles, offsets = _build_shingle_sets(texts, ngram_size)
        in_range = shingles <= max_hash
        digests = _compute_set_digests(shingles, offsets)[
            offsets_to_segment_ids(offsets)[in_range]
        ]
        return None, shingles[in_range].view(np.int64), digests

    by_shingle = flat_map_texts(
        docs, [], sample_shingles, "shingle long, digest long"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("digest").alias("digest"), F.max("digest").alias("other")
    )
    return (
        by_shingle.filter("digest = other")
        .groupBy("digest")
        .agg(F.count("*").alias("private"))
    )


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return F.size(F.array_intersect(left, right)).cast("long")


def _sets_are_similar(left: Column, right: Column, percent: int) -> Column:
    overlap = _intersection_size(left["shingles"], right["shingles"])
    return _meets_jaccard_threshold(overlap, left["size"], right["size"], percent)


def _find_candidate_sets(
    docs: DataFrame,
    ids: DataFrame,
    ngram_size: int,
    percent: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the given documents' sets that could have a match, each with its shared shingles.

    Shingles are sorted rarest first, using one global order. The ``anchor`` is the smallest hash in
    the set's median frequency bucket, so near duplicates usually have the same anchor.
    """

    def compute_shingles(texts: Texts) -> tuple:
        shingles, offsets = _build_shingle_sets(texts, ngram_size)
        return np.diff(offsets), to_list_array(offsets, shingles.view(np.int64))

    texts = docs.select(doc_id(), "text").join(ids, "doc_id", "left_semi")
    sets = map_texts(
        texts, ["doc_id"], compute_shingles, "size long, shingles array<long>"
    )
    sets = checkpoint(sets.withColumn("set_id", F.monotonically_increasing_id()))

    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter("count > 1")
    shared = checkpoint(
        shared.select("shingle", F.floor(F.log2("count")).cast("byte").alias("rank"))
    )

    ranked = F.sort_array(F.collect_list(F.struct("rank", "shingle"))).alias("ranked")
    ranked_sets = postings.join(shared, "shingle").groupBy("set_id").agg(ranked)
    ranks = F.col("ranked.rank")
    median_rank = F.get(ranks, F.shiftright(F.size("ranked"), 1))
    anchor = F.get(
        "ranked.shingle", F.array_position(ranks, median_rank).cast("int") - 1
    )
    member = F.struct("doc_id", "size", F.col("ranked.shingle").alias("shingles"))
    return checkpoint(
        sets.drop("shingles")
        .join(ranked_sets, "set_id")
        .filter(100 * F.size("ranked").cast("long") >= percent * F.col("size"))
        .select("set_id", anchor.alias("anchor"), member.alias("member"))
    )


def _cluster_by_pivot(
    candidates: DataFrame, percent: int, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return one pivot per anchor, and all sets with a ``core`` flag for those matching the pivot.

    The pivot is the most representative member: the one with the highest ratio of shared shingles.
    """
    shared_ratio = F.size("member.shingles") / F.col("member.size")
    best = F.max(F.struct(shared_ratio, "set_id", "member")).alias("best")
    pivots = candidates.groupBy("anchor").agg(best)
    pivots = checkpoint(pivots.select("anchor", "best.set_id", "best.member"))
    joined = candidates.join(pivots.toDF("anchor", "pivot_set", "pivot"), "anchor")
    is_pivot = F.col("set_id") == F.col("pivot_set")
    is_core = is_pivot | _sets_are_similar(F.col("member"), F.col("pivot"), percent)
    pivot_id = F.col("pivot.doc_id").alias("pivot_id")
    members = checkpoint(
        joined.select("set_id", "anchor", "member", is_core.alias("core"), pivot_id)
    )
    return pivots.drop("set_id"), members


def _rarest_prefix(numerator: int, denominator: int) -> Column:
    """Return a member's rarest shingles for prefix filtering.

    Any set containing at least ``numerator / denominator`` of its shingles overlaps this prefix.
    """
    min_overlap = F.expr(
        f"(member.size * {numerator:d} + {denominator - 1:d}) div {denominator:d}"
    )
    prefix_length = F.greatest(F.size("member.shingles") - min_overlap + 1, F.lit(0))
    return F.slice("member.shingles", 1, prefix_length.cast("int"))


def _build_cells(
    members: DataFrame, percent: int, cell_sets: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per cell with its ``group``, ``members`` and the ``union`` of their shingles.

    All cells of a core form one group; every other cell is its own group. For any matching pair,
    the larger set's ``probing`` prefix overlaps the smaller set's ``indexed`` prefix.
    """
    cells_by_sets = F.count("*") / cell_sets
    cells_by_shingles = F.sum(F.size("member.shingles")) / MAX_CELL_SHINGLES
    num_cells = F.ceil(F.greatest(cells_by_sets, cells_by_shingles)).alias("cells")
    cell_counts = checkpoint(members.groupBy("anchor", "core").agg(num_cells))
    bucketed = members.join(cell_counts, ["anchor", "core"])
    bucketed = bucketed.withColumn("cell", F.pmod(F.xxhash64("set_id"), "cells"))
    part = F.when(F.col("core"), _CORE).otherwise(F.col("cell")).alias("part")

    def collect_union(shingles: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(shingles)))

    return checkpoint(
        bucketed.groupBy(F.struct("anchor", part).alias("group"), "cell").agg(
            F.collect_list("member").alias("members"),
            F.min("member.size").alias("smallest"),
            F.max("member.size").alias("largest"),
            F.sort_array(collect_union("member.shingles")).alias("union"),
            collect_union(_rarest_prefix(percent, 100)).alias("probing"),
            collect_union(_rarest_prefix(2 * percent, 100 + percent)).alias("indexed"),
        )
    )


def _find_candidate_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return group pairs that may contain a match. ``target`` is a core if either group is."""
    probing, indexed = (
        matrix.select(
            F.col("group").alias(side), F.explode(side).alias("shingle")
        ).distinct()
        for side in ("probing", "indexed")
    )
    left, right = F.col("probing"), F.col("indexed")
    pairs = probing.join(indexed, "shingle").filter(
        (left != right) | (left["part"] != _CORE)
    )
    is_ordered = F.struct(left["part"], left["anchor"]) >= F.struct(
        right["part"], right["anchor"]
    )
    return pairs.select(
        F.when(is_ordered, left).otherwise(right).alias("source"),
        F.when(is_ordered, right).otherwise(left).alias("target"),
    ).distinct()


def _add_pivot_links(pairs: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Add a ``link`` edge to core pairs whose pivots match, so they can skip verification."""
    core_pairs = pairs.filter(F.col("source.part") == _CORE)
    for side in ("source", "target"):
        side_pivots = pivots.toDF(f"{side}_anchor", f"{side}_pivot")
        core_pairs = core_pairs.join(
            side_pivots, F.col(f"{side}.anchor") == F.col(f"{side}_anchor")
        )
    left = F.col("source_pivot")
    right = F.col("target_pivot")
    link = F.when(
        _sets_are_similar(left, right, percent),
        F.array(left["doc_id"], right["doc_id"]),
    )
    non_core_pairs = pairs.filter(F.col("source.part") != _CORE)
    return union_all(
        [core_pairs.select("source", "target", link.alias("link")), non_core_pairs]
    )


@dataclass(frozen=True)
class _Sets:
    """The shingle sets of one cell, stored as a flat array with offsets."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray

    @classmethod
    def each(cls, column: pa.Array) -> Iterator["_Sets"]:
        cell_offsets, members = flatten_list_array(column)
        ids, sizes = (members.field(name).to_numpy() for name in ("doc_id", "size"))
        offsets, shingles = flatten_list_array(members.field("shingles"))
        shingles = shingles.to_numpy()
        for start, end in zip(cell_offsets, cell_offsets[1:]):
            bounds = offsets[start : end + 1]
            yield cls(
                ids[start:end],
                sizes[start:end],
                bounds - bounds[0],
                shingles[bounds[0] : bounds[-1]],
            )

    def _slots(self, union: np.ndarray) -> np.ndarray:
        """Return the index of each shingle in ``union``, or -1 if it is absent."""
        return pc.index_in(self.shingles, pa.array(union)).fill_null(-1).to_numpy()

    def overlaps(self, union: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with ``union``."""
        return segment_sums((self._slots(union) >= 0).astype(np.int64), self.offsets)

    def incidence(self, union: np.ndarray) -> np.ndarray:
        """Return a 0/1 incidence matrix with a row per set and a column per ``union`` shingle."""
        matrix = np.zeros((len(self.ids), len(union) + 1))
        matrix[offsets_to_segment_ids(self.offsets), self._slots(union)] = 1
        return matrix[:, :-1]


def _extract_unions(batch: pa.RecordBatch) -> list[np.ndarray]:
    offsets, shingles = flatten_list_array(batch["union"])
    return np.split(shingles.to_numpy(), offsets[1:-1])


def _prune_tiles(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Keep queries that could match a subset of the target cell's union within its size range."""
    for batch in batches:
        size_bounds = (batch[name].to_numpy() for name in ("smallest", "largest"))
        tiles, masks = (
            zip(_Sets.each(batch["queries"]), _extract_unions(batch), *size_bounds),
            [],
        )
        for query_sets, union, min_size, max_size in tiles:
            max_overlap = np.minimum(query_sets.overlaps(union), max_size)
            min_union_size = query_sets.sizes + np.maximum(min_size - max_overlap, 0)
            masks.append(100 * max_overlap >= percent * min_union_size)
        counts = np.array([mask.sum() for mask in masks])
        queries = batch["queries"].flatten().filter(np.concatenate(masks))
        columns = (
            batch["group"],
            batch["cell"],
            to_list_array(lengths_to_offsets(counts), queries),
        )
        yield [column.filter(counts > 0) for column in columns]


def _find_candidate_queries(
    pairs: DataFrame, matrix: DataFrame, percent: int
) -> DataFrame:
    """Return each source cell's ``queries`` to verify against a target ``group`` and ``cell``.

    The similarity bound needs one lookup per cell pair and does not read the target's members.
    """
    sources = matrix.select(
        F.col("group").alias("source"), F.col("members").alias("queries")
    )
    targets = matrix.select("group", "cell", "union", "smallest", "largest")
    tiles = pairs.join(sources, "source").join(
        targets, F.col("target") == F.col("group")
    )
    tiles = tiles.select(*targets.columns, "queries")
    schema = tiles.select("group", "cell", "queries").schema
    return map_batches(tiles, partial(_prune_tiles, percent), schema)


def _find_spanning_edges(
    queries: _Sets, members: _Sets, union: np.ndarray, percent: int
) -> np.ndarray:
    """Return id pairs, at most one per set, with the same connectivity as the full match graph."""
    overlap = queries.incidence(union) @ members.incidence(union).T
    is_match = 100 * overlap >= percent * (
        queries.sizes[:, None] + members.sizes - overlap
    )
    sentinel = len(queries.ids)
    labels = np.arange(sentinel)
    while True:
        member_labels = np.where(is_match, labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            labels, np.where(is_match, member_labels, sentinel).min(axis=1)
        )
        if (new_labels == labels).all():
            break
        labels = new_labels[new_labels]
    ids = np.concatenate([queries.ids, members.ids[member_labels < sentinel]])
    root_ids = queries.ids[
        np.concatenate([labels, member_labels[member_labels < sentinel]])
    ]
    return np.stack([ids, root_ids])[:, ids != root_ids]


def _verify_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        tiles = zip(
            _Sets.each(batch["queries"]),
            _Sets.each(batch["members"]),
            _extract_unions(batch),
        )
        edges = [_find_spanning_edges(*tile, percent) for tile in tiles]
        yield np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1)


def _build_similarity_edges(
    candidates: DataFrame, percent: int, cell_sets: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return (``doc_id``, ``hub``) edges with the same connectivity as the full match graph."""
    pivots, members = _cluster_by_pivot(candidates, percent, checkpoint)
    matrix = _build_cells(members, percent, cell_sets, checkpoint)
    pairs = checkpoint(
        _add_pivot_links(
            checkpoint(_find_candidate_group_pairs(matrix)), pivots, percent
        )
    )
    tiles = checkpoint(
        _find_candidate_queries(pairs.filter("link is null"), matrix, percent)
    )
    tiles = tiles.join(matrix, ["group", "cell"]).select("queries", "members", "union")
    return union_all(
        [
            members.filter("core").select(
                "member.doc_id", F.col("pivot_id").alias("hub")
            ),
            pairs.filter("link is not null").selectExpr(
                "link[0] as doc_id", "link[1] as hub"
            ),
            map_batches(
                tiles, partial(_verify_candidates, percent), "doc_id long, hub long"
            ),
        ]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
    cell_sets: int = MAX_CELL_SETS,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words has one shingle. A null or blank text has none and matches nothing.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the component) and ``component_size`` (the number of distinct ids). Rows that share an id are
    treated as versions of one document and belong to the same component. A row with a null id
    matches nothing and has a null component. Empty input produces empty output. Each text is
    processed by a single task, using about 20 times its size in memory, and its shingle set is
    stored in a single row.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("the threshold must be between 1 and 100 percent")
    ngram_size = shingle_words
    percent = threshold_percent
    with checkpoint_scope() as checkpoint:
        profiles = checkpoint(_profile_shingle_sets(docs, ngram_size))
        valid_profiles = profiles.filter("doc_id is not null and n_shingles > 0")
        sets = valid_profiles.groupBy(*_SET_KEY_COLUMNS).agg(
            F.min("doc_id").alias("hub")
        )
        sets = sets.join(
            _count_unique_shingles(docs, ngram_size, percent), "digest", "left"
        ).fillna(0)
        is_isolated = 100 * F.col("private") > (100 - percent) * F.col("n_shingles")
        # Don't prune on a digest collision: the colliding sets' unique shingle counts are summed.
        is_isolated &= F.count("*").over(Window.partitionBy("digest")) == 1
        sets = checkpoint(sets.withColumn("lone", is_isolated))

        candidate_ids = checkpoint(
            sets.filter("not lone").select(F.col("hub").alias("doc_id"))
        )
        candidates = _find_candidate_sets(
            docs, candidate_ids, ngram_size, percent, checkpoint
        )
        exact_edges = valid_profiles.join(sets, list(_SET_KEY_COLUMNS)).select(
            "doc_id", "hub"
        )
        edges = checkpoint(
            exact_edges.union(
                _build_similarity_edges(candidates, percent, cell_sets, checkpoint)
            )
        )
        components = connected_components(edges, "doc_id", "hub")
        return materialize_result(
            profiles.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("group_id", "doc_id").alias("component_id"),
                F.coalesce("group_size", F.lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, threshold_percent)
    return exclude_ids(
        docs,
        materialize_result(
            components.filter("doc_id != component_id").select("doc_id")
        ),
    )
