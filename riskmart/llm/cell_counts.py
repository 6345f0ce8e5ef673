"""Sharded aggregation and lookup of hashed context counts over a corpus of any size.

A cell is a pair of a context and a value that follows it. Each block of text pre-aggregates its
cells, partitions them by context and sends one message per shard. Each shard merges its messages
and replies to each with one result per cell. Messages and replies are compressed arrays, taking
about five bytes per cell, compared with forty if each cell were its own row.

If every block wrote to each of a million shards, messages would degenerate to single cells. So
beyond a few hundred shards, messages are routed through relays, each of which merges a few hundred
messages and forwards the result like a block. This bounds the fan-out of every sender and the
fan-in of every receiver, and partially aggregates hot cells at each hop.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.corpus import (
    CheckpointFn,
    map_batches,
    map_to_tables,
    get_shuffle_partitions,
    checkpoint_scope,
    row_as_struct,
)
from riskmart.llm.texts import lookup_sorted, lengths_to_offsets

DEFAULT_FANOUT = 512
"""Maximum number of addresses a block or relay writes to. Does not affect results."""

MESSAGE_SCHEMA = "block long, address int, contexts binary, runs binary, values binary, counts binary"
PARTIAL_COUNTS_SCHEMA = "block long, page long, places binary, counts binary"

_RELAY_SCHEMA = (
    "block long, address int, senders array<long>, edges array<long>, places binary"
)
_REPLY_SCHEMA = "block long, address int, answer binary"
_VALUE_BITS = 32
_PAGES, _PAGE_BITS = 64, 19


def compress_array(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so its high-order bytes take almost no space."""
    byte_planes = numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.ravel()
    return numbers.size.to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_arrays(buffers: Sequence[bytes], kind: type) -> np.ndarray:
    """Decompress and concatenate ``compress_array`` buffers of dtype ``kind``."""
    itemsize = np.dtype(kind).itemsize
    offsets = _part_offsets(buffers).tolist()
    byte_planes = np.empty((itemsize, offsets[-1]), np.uint8)
    for buffer, start, end in zip(buffers, offsets, offsets[1:]):
        decompressed = pa.decompress(buffer[4:], (end - start) * itemsize, "zstd")
        byte_planes[:, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            itemsize, -1
        )
    return np.stack(byte_planes, axis=1).view(kind).ravel()


def _part_offsets(buffers: Sequence[bytes]) -> np.ndarray:
    return lengths_to_offsets([int.from_bytes(buffer[:4]) for buffer in buffers])


def fast_argsort(numbers: np.ndarray) -> np.ndarray:
    """Argsort 64-bit integers using a plain sort, which is several times faster than ``np.argsort``.

    Each value's high bits are packed with its index and sorted. If any low bits were dropped, a
    stable merge sort finishes the nearly sorted result.
    """
    index_bits = len(numbers).bit_length()
    dropped_bits = max(
        int(numbers.view(np.uint64).max()).bit_length() + index_bits - 63, 0
    )
    packed = (numbers >> dropped_bits).view(np.int64) << index_bits | np.arange(
        len(numbers)
    )
    packed.sort()
    packed &= (1 << index_bits) - 1
    return (
        packed[np.argsort(numbers[packed], kind="stable")] if dropped_bits else packed
    )


def unique_with_inverse(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    order = fast_argsort(numbers)
    numbers = numbers[order]
    inverse = np.empty(len(order), np.int32)
    is_new = np.append(True, numbers[1:] != numbers[:-1])
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return numbers.compress(is_new), inverse


def _run_starts(is_boundary: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, is_boundary))


@dataclass(frozen=True)
class Cells:
    """Distinct pairs of 64-bit ``contexts`` and ``values`` of up to 32 bits, with ``counts``."""

    contexts: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        codes: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
    ) -> tuple["Cells", np.ndarray]:
        """Sum counts by context and value; return the sorted cells and each input's cell index.

        ``codes`` holds each input's index into the distinct ``contexts``.
        """
        keys, inverse = unique_with_inverse(
            codes.astype(np.int64) << _VALUE_BITS | values
        )
        sums = np.bincount(inverse, counts).astype(np.int64)
        return cls(contexts[keys >> _VALUE_BITS], keys.astype(np.uint32), sums), inverse

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, index: np.ndarray | slice) -> "Cells":
        return Cells(self.contexts[index], self.values[index], self.counts[index])

    def bit_counts(self, symbols: np.ndarray, num_bits: int) -> np.ndarray:
        """For each symbol bit, count how often the context took the same and the opposite branch.

        The cells must be sorted and include every cell of each context. The result has shape
        (branch, bit, cell).
        """
        differences = (symbols[1:] ^ symbols[:-1]).astype(np.int64)
        differences[self.contexts[1:] != self.contexts[:-1]] = 1 << num_bits
        cumulative_counts = lengths_to_offsets(self.counts)

        def count_by_prefix(prefix_length: int) -> np.ndarray:
            offsets = np.append(
                _run_starts(differences >= 1 << (num_bits - prefix_length)), len(self)
            )
            return np.repeat(np.diff(cumulative_counts[offsets]), np.diff(offsets))

        branch_counts = np.empty((2, num_bits, len(self)), np.float32)
        parent_counts = count_by_prefix(0)
        for bit in range(num_bits):
            same_counts = count_by_prefix(bit + 1)
            branch_counts[0, bit], branch_counts[1, bit], parent_counts = (
                same_counts,
                parent_counts - same_counts,
                same_counts,
            )
        return branch_counts


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key_columns: slice
) -> Iterator[tuple]:
    """Group consecutive rows by the given key columns."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return groupby(rows, lambda row: row[key_columns])


def repartition_evenly(df: DataFrame, column: str, num_keys: int) -> DataFrame:
    """Spread integer keys below ``num_keys`` evenly across partitions, sorting each by key."""
    num_partitions = min(num_keys, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, column).sortWithinPartitions(column)


def join_responses(blocks_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Join replies to each stored ``block`` as an ``answers`` array for ``decompress_arrays``.

    Blocks are few and large, so they are assigned round-robin; hash partitioning would leave some
    tasks idle.
    """
    num_partitions = (
        min(blocks_df.count(), get_shuffle_partitions(blocks_df.sparkSession)) or 1
    )
    reply_structs_df = replies_df.select(
        "block", F.struct("address", "answer").alias("reply")
    )
    combined_df = union_all(
        [blocks_df.select("block", row_as_struct(blocks_df)), reply_structs_df]
    )
    combined_df = combined_df.withColumn(
        "task", F.pmod("block", F.lit(num_partitions)).cast("int")
    )
    sorted_answers = F.sort_array(F.collect_list("reply"))["answer"].alias("answers")
    grouped = combined_df.repartitionById(num_partitions, "task").groupBy(
        "task", "block"
    )
    return grouped.agg(F.first("row", True).alias("row"), sorted_answers).select(
        "row.*", "answers"
    )


def _merge_messages(messages: Iterable[tuple]) -> tuple[tuple, Cells, np.ndarray]:
    """Merge one address's messages; return the reply route, summed cells and inverse indices."""
    senders, addresses, contexts, run_lengths, values, counts, *_ = zip(*messages)
    reply_route = addresses[0], senders, _part_offsets(values)
    run_lengths = decompress_arrays(run_lengths, np.uint32)
    values = decompress_arrays(values, np.uint32)
    contexts, codes = unique_with_inverse(decompress_arrays(contexts, np.uint64))
    return reply_route, *Cells.of(
        contexts,
        np.repeat(codes, run_lengths),
        values,
        decompress_arrays(counts, np.int64),
    )


def _build_reply(
    reply_route: Sequence, results: np.ndarray, inverse: np.ndarray
) -> list:
    address, senders, offsets = reply_route
    payloads = [
        compress_array(results[indices]) for indices in np.split(inverse, offsets[1:-1])
    ]
    return [senders, [address] * len(senders), payloads]


def _process_shards(
    answer: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for _, messages in _iter_groups(batches, slice(1, 2)):
        reply_route, cells, inverse = _merge_messages(messages)
        yield _build_reply(reply_route, answer(cells), inverse)


def _relay_replies(kind: type, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for _, *reply_route, inverse, payloads in zip(*batch.to_pydict().values()):
            inverse = decompress_arrays([inverse], np.uint32)
            yield _build_reply(
                reply_route,
                decompress_arrays(payloads, kind).reshape(inverse.max() + 1, -1),
                inverse,
            )


@dataclass(frozen=True)
class ShardRouter:
    """Routes cells to ``shards`` shards and back. A task holds one shard or relay at a time.

    Cells are partitioned by context. Contexts in the sorted ``hot`` array are also salted with the
    high byte of the value to reduce skew.
    """

    shards: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    fanout: int = DEFAULT_FANOUT

    def span(self, hop: int) -> int:
        """Return the number of shards each address covers at a hop; 1 at the final hop."""
        num_hops = next(n for n in count(1) if self.fanout**n >= self.shards)
        fanout = next(n for n in count(1) if n**num_hops >= self.shards)
        return fanout ** (num_hops - 1 - hop)

    def letters(
        self, block_id: int, cells: Cells, hop: int = 0
    ) -> tuple[list, np.ndarray]:
        """Return a block's ``MESSAGE_SCHEMA`` columns and each cell's index in the replies."""
        salt = lookup_sorted(self.hot, cells.contexts)[1] * (
            cells.values >> _VALUE_BITS - 8
        )
        addresses = (
            (cells.contexts % self.shards + salt) % self.shards // self.span(hop)
        )
        relative_addresses = (addresses - addresses.min()).astype(
            np.min_scalar_type(self.fanout)
        )
        order = np.argsort(relative_addresses, kind="stable")
        cells = cells[order]
        addresses = addresses[order]
        messages = []
        offsets = [*_run_starts(addresses[1:] != addresses[:-1]), len(cells)]
        for start, end in zip(offsets, offsets[1:]):
            group = cells[start:end]
            run_starts = _run_starts(group.contexts[1:] != group.contexts[:-1])
            run_lengths = np.diff(run_starts, append=len(group)).astype(np.uint32)
            arrays = group.contexts[run_starts], run_lengths, group.values, group.counts
            messages.append(
                (block_id, int(addresses[start]), *map(compress_array, arrays))
            )
        reply_idx = np.empty(len(cells), np.uint32)
        reply_idx[order] = np.arange(len(cells))
        return list(zip(*messages)), reply_idx


def _relay_messages(
    post: ShardRouter, hop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for (relay_id,), messages in _iter_groups(batches, slice(-1, None)):
        reply_route, cells, inverse = _merge_messages(messages)
        messages, reply_idx = post.letters(relay_id, cells, hop + 1)
        yield "letters", messages
        yield "relayed", [
            [value]
            for value in (relay_id, *reply_route, compress_array(reply_idx[inverse]))
        ]


def query_shards(
    post: ShardRouter,
    messages_df: DataFrame,
    answer: Callable[[Cells], np.ndarray],
    kind: type,
    checkpoint: CheckpointFn,
    hop: int = 0,
) -> DataFrame:
    """Route messages to their shards, apply ``answer`` to each shard and checkpoint the replies.

    Each message gets one reply, holding a result row of dtype ``kind`` for each of its cells.
    """
    if (span := post.span(hop)) == 1:
        sharded_df = repartition_evenly(messages_df, "address", post.shards)
        return checkpoint(
            map_batches(sharded_df, partial(_process_shards, answer), _REPLY_SCHEMA)
        )
    relay_id = F.col("address") * span + F.pmod(F.hash("block"), F.lit(span))
    relay_input_df = repartition_evenly(
        messages_df.withColumn("relay", relay_id), "relay", post.shards
    )
    with checkpoint_scope() as temp_checkpoint:
        schemas = {"letters": MESSAGE_SCHEMA, "relayed": _RELAY_SCHEMA}
        forwarded_df, routes_df = map_to_tables(
            relay_input_df,
            partial(_relay_messages, post, hop),
            schemas,
            temp_checkpoint,
        )
        joined_df = join_responses(
            routes_df,
            query_shards(post, forwarded_df, answer, kind, temp_checkpoint, hop + 1),
        )
        return checkpoint(
            map_batches(joined_df, partial(_relay_replies, kind), _REPLY_SCHEMA)
        )


def encode_partial_counts(block_id: int, keys: np.ndarray, counts: np.ndarray) -> list:
    """Encode a block's counts as ``PARTIAL_COUNTS_SCHEMA`` columns. Keys must be below 2**25."""
    slots, pages = np.divmod(keys, _PAGES)
    keys, inverse = unique_with_inverse(pages << _PAGE_BITS | slots)
    counts, pages = np.bincount(inverse, counts).astype(np.int64), keys >> _PAGE_BITS
    page_starts = _run_starts(pages[1:] != pages[:-1])
    chunks = (
        np.split(column, page_starts[1:])
        for column in (keys % (1 << _PAGE_BITS), counts)
    )
    return [
        [block_id] * len(page_starts),
        pages[page_starts],
        *(list(map(compress_array, column)) for column in chunks),
    ]


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for (block_id, page), rows in _iter_groups(batches, slice(2)):
        sums = np.zeros(1 << _PAGE_BITS, np.int64)
        for *_, slots, counts in rows:
            sums[decompress_arrays([slots], np.int64)] += decompress_arrays(
                [counts], np.int64
            )
        yield [
            [block_id],
            [page],
            [compress_array(np.flatnonzero(sums))],
            [compress_array(sums[sums > 0])],
        ]


def tree_aggregate_counts(
    counts_df: DataFrame, num_blocks: int, fanout: int = DEFAULT_FANOUT
) -> tuple[np.ndarray, ...]:
    """Tree-aggregate the partial counts of ``num_blocks`` blocks; return the keys and totals."""
    while num_blocks > 1:
        num_blocks = -(-num_blocks // fanout)
        bucketed_df = counts_df.withColumn(
            "block", F.pmod(F.xxhash64("block"), F.lit(num_blocks))
        )
        bucketed_df = bucketed_df.repartition("block", "page").sortWithinPartitions(
            "block", "page"
        )
        counts_df = map_batches(bucketed_df, _sum_pages, PARTIAL_COUNTS_SCHEMA)
    _, pages, slots, counts = counts_df.toArrow().to_pydict().values()
    pages = np.repeat(np.array(pages, np.int64), np.diff(_part_offsets(slots)))
    return decompress_arrays(slots, np.int64) * _PAGES + pages, decompress_arrays(
        counts, np.int64
    )
