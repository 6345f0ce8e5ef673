"""A bytes-to-bytes cache backed by flat arrays, avoiding a Python object per entry."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskmart.llm.texts import Texts

_SLOTS_PER_ENTRY = 2
_BYTES_PER_ENTRY = 24


class _Arena:
    """Byte strings stored contiguously in a fixed-size buffer. Index 0 is the empty string."""

    def __init__(self, capacity: int):
        self.data = np.empty(capacity * _BYTES_PER_ENTRY, np.uint8)
        self.offsets = np.zeros(capacity + 2, np.int32)
        self.count = 1

    def fits(self, values: Texts) -> bool:
        has_room = self.offsets[self.count] + len(values.data) <= len(self.data)
        return has_room and self.count + len(values) < len(self.offsets)

    def extend(self, values: Texts) -> None:
        start = self.offsets[self.count]
        self.data[start : start + len(values.data)] = values.bytes
        self.offsets[self.count : self.count + len(values) + 1] = start + values.offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        stored = pa.Array.from_buffers(pa.binary(), self.count, buffers)
        return stored.take(indices).cast(pa.large_binary())


class WordCache:
    """Memoizes a function's results for non-empty words, using at most 64 bytes per entry.

    The cache is direct-mapped: a word's hash selects one slot, which is a hit only if the stored
    bytes match. A full cache is cleared, and frequent words are cached again after one block.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 20
    ):
        self.compute = compute
        self.slots = np.zeros(capacity * _SLOTS_PER_ENTRY, np.int32)
        self.words = _Arena(capacity)
        self.results = _Arena(capacity)

    def _remember(self, slots: np.ndarray, words: Texts, results: Texts) -> None:
        if not (self.words.fits(words) and self.results.fits(results)):
            self.slots[:] = 0
            self.words.count = self.results.count = 1
        if self.words.fits(words) and self.results.fits(results):
            self.slots[slots] = self.words.count + np.arange(len(words))
            self.words.extend(words)
            self.results.extend(results)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing each distinct cache miss once."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        slots = (Texts.of(distinct_words).hashes() % np.uint64(len(self.slots))).view(
            np.int64
        )
        entry_indices = self.slots[slots]
        is_hit = pc.equal(self.words.take(entry_indices), distinct_words).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        uncached_words = distinct_words.take(misses)
        results = [self.results.take(entry_indices[hits]), self.compute(uncached_words)]
        self._remember(slots[misses], Texts.of(uncached_words), Texts.of(results[1]))
        result_indices = np.empty(len(distinct_words), np.int64)
        result_indices[np.append(hits, misses)] = np.arange(len(distinct_words))
        return pa.concat_arrays(results).take(
            result_indices[encoded.indices.to_numpy()]
        )
