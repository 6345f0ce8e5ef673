"""Text statistics from one pass of a table-driven finite-state transducer over UTF-8 bytes."""

import numpy as np
import pyarrow.compute as pc

from riskmart.llm.texts import (
    NOT_SPACE,
    Texts,
    Words,
    combine_hashes,
    offsets_to_segment_ids,
)

# States: between words, in a word, and in a word with one to three continuation bytes pending.
_GAP, _WORD, _STATES = 0, 1, 5

# Output flags that a transition can emit.
_OPENS, _CLOSES, _CONTINUES, _CAPITAL, _SYMBOL = (1 << bit for bit in range(5))

_LANE_BYTES = 128
_MEMORY_BYTES = 3
"""The number of preceding bytes that determine the state, regardless of any earlier state."""


def _transition(state: int, byte: int, symbols: bytes) -> tuple[int, int]:
    """Return the next state and output flags. A stray continuation byte counts as a character."""
    if state > _WORD and 0x80 <= byte < 0xC0:
        return state - 1, _CONTINUES
    if not NOT_SPACE[byte]:
        return _GAP, _CLOSES * (state != _GAP)
    pending_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    char_flags = _CAPITAL * (ord("A") <= byte <= ord("Z")) | _SYMBOL * (byte in symbols)
    return _WORD + pending_bytes, _OPENS * (state == _GAP) | char_flags


def count_distinct_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the distinct words in each text by inserting their spans into one hash table.

    Linear probing is vectorized over all spans. A span whose slot is occupied compares its bytes
    with the occupant's, and probes the next slot unless they are the same word in the same text.
    Collisions in ``hashes`` therefore cost time but never change a count.
    """
    text_ids = offsets_to_segment_ids(words.offsets)
    values = words.values()
    slot_mask = (1 << (2 * len(text_ids)).bit_length()) - 1
    table = np.full(slot_mask + 1, -1)
    pending = np.arange(len(text_ids))
    slots = combine_hashes([hashes, text_ids]).view(np.int64) & slot_mask
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        is_unresolved = occupants != pending
        candidates = np.flatnonzero(
            is_unresolved & (text_ids[occupants] == text_ids[pending])
        )
        is_different = pc.not_equal(
            values.take(occupants[candidates]), values.take(pending[candidates])
        )
        is_unresolved[candidates] = is_different.to_numpy(zero_copy_only=False)
        pending = pending[is_unresolved]
        slots = (slots[is_unresolved] + 1) & slot_mask
    return np.bincount(text_ids[table[table >= 0]], minlength=len(words.offsets) - 1)


class TextStatsTransducer:
    """Counts the words, distinct words, capitals, code points and ``symbols`` in each text.

    Words are split on ASCII whitespace and are case-sensitive. Capitals are A to Z.
    """

    COUNTS = "n_words long, n_distinct long, n_capitals long, n_code_points long, n_symbols long"

    def __init__(self, symbols: str):
        if not all("!" <= symbol <= "~" for symbol in symbols):
            raise ValueError("symbols must be visible ASCII characters")
        symbol_bytes = symbols.encode()
        transitions = (
            _transition(state, byte, symbol_bytes)
            for state in range(_STATES)
            for byte in range(256)
        )
        self.table = np.array(
            [state << 8 | output for state, output in transitions], np.uint16
        )

    def _run(self, data: np.ndarray) -> np.ndarray:
        """Return the output flags for every byte, processing fixed-size lanes in lockstep.

        Each lane derives its initial state from the last bytes of the previous lane.
        """
        columns = data.reshape(-1, _LANE_BYTES).T.astype(np.uint16, order="C")
        outputs = np.empty(columns.shape, np.uint8)
        entries = np.zeros(columns.shape[1], np.uint16)
        for column in np.roll(columns[-_MEMORY_BYTES:], 1, axis=1):
            entries = self.table.take(entries & 0xFF00 | column)
        for column, output in zip(columns, outputs):
            entries = self.table.take(entries & 0xFF00 | column)
            output[:] = entries & 0xFF
        return outputs.T.ravel()

    def __call__(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return each text's ``COUNTS``. An appended space ends its last word and resets the state."""
        offsets = texts.offsets + np.arange(len(texts.offsets))
        num_lanes = offsets[-1] // _LANE_BYTES + 1
        padded_texts = Texts(b" ".join(texts).ljust(num_lanes * _LANE_BYTES), offsets)
        outputs = self._run(padded_texts.bytes)

        def find_positions(flag: int) -> np.ndarray:
            return np.flatnonzero(outputs & flag != 0)

        def count_per_text(flag: int) -> np.ndarray:
            return np.diff(np.searchsorted(find_positions(flag), offsets))

        word_starts = find_positions(_OPENS)
        words = Words(
            padded_texts,
            word_starts,
            find_positions(_CLOSES),
            np.searchsorted(word_starts, offsets),
        )
        return (
            np.diff(words.offsets),
            count_distinct_words(words, words.hashes()),
            count_per_text(_CAPITAL),
            np.diff(texts.offsets) - count_per_text(_CONTINUES),
            count_per_text(_SYMBOL),
        )
