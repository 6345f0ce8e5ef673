"""Texts and their words as flat numpy arrays, for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are worked on in blocks of about this size, which bounds the memory of a task."""

NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
"""Marks the bytes of words that are separated by ASCII white space."""

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """For each element, how many come before it in its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment; zero for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of equally long integer arrays; order and number matter."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= _GOLDEN_GAMMA
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` values that start at each position, padded with zeros."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    return combine_hashes(
        [padded[shift : shift + len(values)] for shift in range(width)]
    )


def lookup_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted keys, and whether it is there at all."""
    if not len(keys):
        return np.zeros(len(wanted), np.intp), np.zeros(len(wanted), bool)
    slots = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return slots, keys[slots] == wanted


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code per value that equal values share, and per code one position that has it."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    positions = np.empty(len(encoded.dictionary), np.intp)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The offsets and the elements of Arrow lists."""
    return (
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        column.flatten(),
    )


@dataclass(frozen=True)
class Texts:
    """Texts as one run of UTF-8 bytes. Text ``i`` lies between offsets ``i`` and ``i + 1``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """From an Arrow array of strings or bytes, in which null counts as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        edges = self.offsets.tolist()
        return (self.data[start:end] for start, end in zip(edges, edges[1:]))

    @property
    def bytes(self) -> np.ndarray:
        """The bytes as an array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """The texts with A to Z, and no other letters, in lower case."""
        return Texts(self.data.lower(), self.offsets)

    def cut(self, edges: np.ndarray) -> pa.Array:
        """The bytes between each edge and the next, without a copy."""
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole text, as it would have as a word; 0 for an empty one."""
        return Words(
            self, self.offsets[:-1], self.offsets[1:], np.arange(len(self) + 1)
        ).hashes()

    def words(self, word_bytes=NOT_SPACE) -> "Words":
        """The longest runs of the bytes that a table of 256 zeros and ones marks."""
        inside = np.frombuffer(self.data.translate(word_bytes), bool)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        firsts = self.offsets[filled]
        lasts = self.offsets[filled + 1] - 1
        opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
        starts = np.flatnonzero(opens)
        ends = np.flatnonzero(closes) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The byte ranges of words. Those of text ``i`` lie between offsets ``i`` and ``i + 1``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.Array:
        """The words themselves."""
        edges = np.append(0, np.stack([self.starts, self.ends], axis=1))
        return self.texts.cut(edges).take(np.arange(1, len(edges) - 1, 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        data = self.texts.data + bytes(8)
        eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts

        def limbs(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            values = eight_from[starts] & _BYTE_PREFIX_MASKS[np.minimum(left, 8)]
            return mix64(mix64(values) + left.astype(np.uint64) * _GOLDEN_GAMMA)

        hashes = limbs(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        later = lengths_to_offsets((lengths[long] - 1) // 8)
        word = long[offsets_to_segment_ids(later)]
        skipped = 8 * (positions_in_segments(later) + 1)
        rest = limbs(self.starts[word] + skipped, lengths[word] - skipped)
        hashes[long] += segment_sums(rest, later)
        return hashes

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


def winnow(grams: np.ndarray, room: np.ndarray, width: int, window: int) -> np.ndarray:
    """The positions of the smallest hash in each ``window`` of grams that lies within one text.

    Of equal ones the last is taken. The choice depends on the window's words alone, so two texts
    that share ``width + window - 1`` words in a row choose the same gram among them.
    """
    ranked = (grams & ~_LOW_32_BITS_MASK) | (
        _LOW_32_BITS_MASK - np.arange(len(grams), dtype=np.uint64)
    )
    smallest = ranked.copy()
    for shift in range(1, window):
        np.minimum(smallest[:-shift], ranked[shift:], out=smallest[:-shift])
    chosen = (
        _LOW_32_BITS_MASK - (smallest[room >= width + window - 1] & _LOW_32_BITS_MASK)
    ).astype(np.int64)
    return chosen[np.diff(chosen, prepend=-1) > 0]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in slices whose values of a binary column have about ``size`` bytes."""
    for batch in batches:
        values = batch[column].cast(pa.large_binary())
        starts = np.frombuffer(
            values.buffers()[1], np.int64, len(values), values.offset * 8
        )
        edges = [*np.flatnonzero(np.diff(starts // size, prepend=-1)), len(batch)]
        for first, end in zip(edges, edges[1:]):
            yield batch.slice(first, end - first)


class MemoCache:
    """Remembers a function's results for the byte strings that a task has met lately."""

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int = 500_000):
        self.compute = compute
        self.capacity = capacity
        self.known = {}

    def __call__(self, values: pa.Array, kind: pa.DataType) -> pa.Array:
        """The result for each value. The function sees each distinct new one once."""
        encoded = values.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        if len(self.known) > self.capacity:
            self.known = {}
        new = [value for value in distinct if value not in self.known]
        self.known.update(zip(new, self.compute(new)))
        return pa.array(list(map(self.known.get, distinct)), kind).take(encoded.indices)
