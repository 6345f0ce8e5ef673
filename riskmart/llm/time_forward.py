"""Merkle trees built with time-forward processing (Chiang et al., 1995).

A node is keyed by ``(end, level)``, where ``end`` is the 1-based position of the last leaf slot in
its subtree. Children sort before their parent. There are no node lookups: nodes send messages
through a priority queue, and a node's messages are at the head when it is processed. A forward
sweep passes digests to the parents, and a backward sweep passes each node the rest of its proof.

The queue is external. Messages are stored in shared tables, and Spark's shuffle and external sort
deliver them in key order. A task processes whole blocks (subtrees of a few levels) and keeps only
one block's messages in its heap. A tree of any size is therefore distributed evenly, and one with
60 billion leaves takes three passes in each direction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.frames import union_all
from riskmart.llm.corpus import CheckpointFn, map_batches
from riskmart.operators.ranks import running_totals

PROOF_TYPE = "array<struct<left: string, right: string>>"
"""The concatenated hex digests of the left and right siblings at each level, from a node upwards."""

_NODE_KEY = ("tree", "end", "level")
_NODE_SCHEMA = (
    "tree binary, end long, level int, size long, digest string, children string"
)
_DIGEST_HEX_LENGTH = 64
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and levels per block. Block size does not affect digests."""

    fanout: int = 16
    block_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs two children or more, and a block at least one level"
            )

    def ancestor(self, end: int, level: int) -> tuple[int, int]:
        """Return the key of the ancestor at ``level`` of the leaf at position ``end``."""
        span = self.fanout**level
        return -(-end // span) * span, level

    def bottoms(self, num_leaves: int) -> range:
        """Return the lowest level of each tier of blocks. There is always at least one tier."""
        height = next(level for level in count(1) if self.fanout**level >= num_leaves)
        return range(0, height, self.block_levels)

    def is_root(self) -> Column:
        """Return whether a node covers all ``size`` leaves of its tree, as a sole leaf does."""
        return F.pow(F.lit(self.fanout), "level") >= F.col("size")


def number_leaves(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the leaf key and tree size to materialized rows with a ``tree`` and a ``digest``.

    Positions come from prefix sums over ranges, so no single task has to sort a large tree.
    """
    keyed_df = df.withColumns({"order": F.struct(*order_by), "one": F.lit(1)})
    ranked_df = running_totals(keyed_df, ["tree"], "order", ["one"])
    return ranked_df.selectExpr(
        *df.columns, "one_upto AS end", "0 AS level", "one_total AS size"
    )


def _partition_and_sort_tier(
    df: DataFrame, shape: TreeShape, bottom: int, order_by: Sequence[Column]
) -> DataFrame:
    """Repartition one tier's rows by block and sort each partition into processing order."""
    block_id = F.expr(f"(end - 1) div {shape.fanout ** (bottom + shape.block_levels)}")
    return df.repartition("tree", block_id).sortWithinPartitions("tree", *order_by)


def _compute_inner_nodes(
    shape: TreeShape, bottom: int, messages: Iterator[tuple]
) -> Iterator[tuple]:
    top_level = bottom + shape.block_levels
    blocks = groupby(
        messages, lambda message: (*message[:2], shape.ancestor(message[2], top_level))
    )
    for (tree, size, _), block in blocks:
        # The messages arrive sorted, so the list is already a valid heap.
        queue = [
            (shape.ancestor(end, bottom + 1), end, digest)
            for _, _, end, digest in block
        ]
        while queue:
            end, level = node_key = queue[0][0]
            children = ""
            while queue and queue[0][0] == node_key:
                children += heappop(queue)[2]
            digest = sha256(children.encode()).hexdigest()
            yield tree, end, level, size, digest, children
            if level < top_level and shape.fanout**level < size:
                heappush(queue, (shape.ancestor(end, level + 1), end, digest))


def _sweep_forward(
    shape: TreeShape, bottom: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    messages = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    nodes = _compute_inner_nodes(shape, bottom, messages)
    while rows := list(islice(nodes, _ROWS_PER_BATCH)):
        yield list(zip(*rows))


def build_merkle_trees(
    leaves_df: DataFrame, max_leaves: int, shape: TreeShape, checkpoint: CheckpointFn
) -> DataFrame:
    """Build the inner nodes above numbered leaves. No tree may have more than ``max_leaves``.

    A node's ``digest`` is the SHA-256 of ``children``, the concatenated digests of its children.
    """
    tier_dfs, senders_df = [], leaves_df
    for bottom in shape.bottoms(max_leaves):
        messages_df = senders_df.filter((F.col("level") == bottom) & ~shape.is_root())
        sorted_df = _partition_and_sort_tier(
            messages_df.select("tree", "size", "end", "digest"), shape, bottom, ["end"]
        )
        senders_df = checkpoint(
            map_batches(sorted_df, partial(_sweep_forward, shape, bottom), _NODE_SCHEMA)
        )
        tier_dfs.append(senders_df)
    return union_all(tier_dfs)


def _enqueue_child_proofs(
    shape: TreeShape, queue: list, message: tuple, children: str
) -> None:
    """Enqueue each child's proof: its siblings, then its parent's proof. Node keys are negated."""
    neg_end, neg_level, root_digest, parent_proof = message
    span = shape.fanout ** (-neg_level - 1)
    for child_number, offset in enumerate(
        range(0, len(children), _DIGEST_HEX_LENGTH), start=1
    ):
        step = {
            "left": children[:offset],
            "right": children[offset + _DIGEST_HEX_LENGTH :],
        }
        child_key = neg_end + (shape.fanout - child_number) * span, neg_level + 1
        heappush(queue, (*child_key, root_digest, [step, *parent_proof]))


def _sweep_backward(
    shape: TreeShape,
    bottom: int,
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    queue = []
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for chunk in chunks:
        output_indices, root_digests, proofs = [], [], []
        columns = (
            chunk.select(["end", "level", "children", "top", "proof"])
            .to_pydict()
            .values()
        )
        for row_index, (end, level, children, root_digest, proof) in enumerate(
            zip(*columns)
        ):
            node_key = -end, -level
            if proof is not None:
                queue = [(*node_key, root_digest, proof)]
                continue
            while queue and queue[0][:2] < node_key:
                heappop(queue)
            if not queue or queue[0][:2] != node_key:
                raise ValueError(
                    f"the tree is damaged: place {end} of level {level} has no parent"
                )
            message = heappop(queue)
            if level > bottom:
                _enqueue_child_proofs(shape, queue, message, children)
            else:
                output_indices.append(row_index)
                root_digests.append(message[2])
                proofs.append(message[3])
        yield [
            *chunk.select(kept).take(pa.array(output_indices, pa.int64())).columns,
            root_digests,
            proofs,
        ]


def build_merkle_proofs(
    leaves_df: DataFrame,
    nodes_df: DataFrame,
    roots_df: DataFrame,
    max_leaves: int,
    shape: TreeShape,
) -> DataFrame:
    """Add the root digest (``top``) and the inclusion ``proof`` to any subset of the leaves.

    ``roots_df`` holds the key and ``digest`` of each tree's root, and the ``proof`` that continues
    above it. Leaf proofs are large, so they are built in the last stage and never shuffled.
    """
    level = F.col("level")
    root_messages_df = roots_df.select(
        *_NODE_KEY, F.col("digest").alias("top"), "proof"
    )
    order_by = [F.desc("end"), F.desc("level"), F.col("proof").isNull()]
    upper_tier_dfs = []
    for bottom in reversed(shape.bottoms(max_leaves)):
        in_tier = level.between(
            bottom + 1 if bottom else 0, bottom + shape.block_levels
        )
        receivers_df = (
            nodes_df.filter(level == bottom).filter(~shape.is_root()).select(*_NODE_KEY)
        )
        receivers_df = receivers_df if bottom else leaves_df
        inner_nodes_df = nodes_df.filter(in_tier).select(*_NODE_KEY, "children")
        tier_df = union_all(
            [
                receivers_df,
                inner_nodes_df,
                root_messages_df.filter(in_tier),
                *upper_tier_dfs,
            ]
        )
        sweep = partial(_sweep_backward, shape, bottom, receivers_df.columns)
        schema = StructType(
            [
                *receivers_df.schema,
                *StructType.fromDDL(f"top string, proof {PROOF_TYPE}"),
            ]
        )
        upper_tier_dfs = [
            map_batches(
                _partition_and_sort_tier(tier_df, shape, bottom, order_by),
                sweep,
                schema,
            )
        ]
    return upper_tier_dfs[0]


def compute_root_from_proof(digest: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf's digest and its proof."""
    return F.aggregate(
        proof,
        digest,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )
