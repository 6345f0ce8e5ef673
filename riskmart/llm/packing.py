"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of several thousand, enough for short pieces to fill the gaps. Spark sorts each group by
length and tasks pack the pieces as a stream, so a group's token ids are never all in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.corpus import doc_id, flat_map_texts, map_batches
from riskmart.llm.texts import (
    Texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
)
from riskmart.llm.tokenizer import ENCODER_BLOCK_BYTES, ID_TYPE, Encoder, ids_to_binary

SEQUENCE_LENGTH = 1024

PIECES_PER_GROUP = 16_384
"""Upper bound on the average number of pieces per group."""


class FirstFitPacker:
    """Bin packer that assigns each item to the first bin with enough free space.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so a lookup is one root-to-leaf traversal. The tree doubles in size when no bin fits.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.room = [0, capacity]

    def _double(self) -> None:
        num_leaves = len(self.room) // 2
        self.room = (
            [0] * (2 * num_leaves)
            + self.room[num_leaves:]
            + [self.capacity] * num_leaves
        )
        for node in range(2 * num_leaves - 1, 0, -1):
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])

    def place(self, length: int) -> tuple[int, int]:
        """Place an item of the given length and return its bin index and offset in that bin."""
        if length > self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit into {self.capacity}"
            )
        if self.room[1] < length:
            self._double()
        tree = self.room
        num_leaves = len(self.room) // 2
        node = 1
        while node < num_leaves:
            node = 2 * node + (tree[2 * node] < length)
        placement = node - num_leaves, self.capacity - tree[node]
        tree[node] -= length
        while node > 1 and tree[node >> 1] != (
            max_free := max(tree[node], tree[node ^ 1])
        ):
            node >>= 1
            tree[node] = max_free
        return placement


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers). Every input row is
    treated as a document, even if its id is null or duplicated. A null or empty text yields only
    ``end_id``. Runtime is linear in text length. Each text is processed by a single task, using
    about 20 times its size in memory.
    """
    encode = Encoder(tokenizer_path, end_id).per_worker(docs.sparkSession)

    def split_texts(texts: Texts, _: pa.RecordBatch) -> tuple:
        token_ids, offsets = encode(texts)
        token_counts = np.diff(offsets)
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = positions_in_segments(piece_offsets) * capacity
        bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
        return (
            doc_indices,
            starts,
            np.diff(bounds),
            token_counts[doc_indices],
            ids_to_binary(token_ids, bounds),
        )

    piece_schema = "start long, length long, doc_tokens long, token_ids binary"
    return flat_map_texts(
        docs, [doc_id()], split_texts, piece_schema, block_bytes=ENCODER_BLOCK_BYTES
    )


def estimate_group_count(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> int:
    """Estimate the number of groups needed, using byte count as an upper bound on token count."""
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return max(
        1, math.ceil((num_rows + (total_bytes or 0) / capacity) / pieces_per_group)
    )


def pack_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Other columns are passed through. Ties in length are broken by a hash, so the result does not
    depend on how the input is partitioned. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group_column = "_" * max(map(len, pieces.columns)) + "group"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_group = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch[group_column].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                bin_index, offset = packer.place(length)
                sequence_ids.append((group << 32) + bin_index)
                offsets.append(offset)
            yield [*batch.columns[:-1], sequence_ids, offsets]

    piece_hash = F.xxhash64("doc_id", "start", "doc_tokens")
    grouped = pieces.withColumn(
        group_column, F.pmod(piece_hash, F.lit(groups)).cast("int")
    )
    # Hash partitioning on the group id would cause skew: some tasks get several groups, some none.
    partitioned = grouped.repartitionById(groups, group_column)
    sorted_pieces = partitioned.sortWithinPartitions(
        group_column, F.desc("length"), piece_hash
    )
    output_schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_batches(sorted_pieces, pack_partition, output_schema)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and pack the result with ``pack_pieces``."""
    pieces = tokenize_and_split(docs, capacity, tokenizer_path, end_id)
    return pack_pieces(pieces, estimate_group_count(docs, capacity), capacity)


def build_padded_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``doc_ids``, piece ``lengths`` and concatenated ``token_ids`` per ``sequence_id``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(capacity)
        .cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, padded_length * ID_TYPE.itemsize, padding).alias("token_ids"),
    )
