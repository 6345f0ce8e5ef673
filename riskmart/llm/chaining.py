"""Collinear chaining of exact matches between two word sequences, and alignment along a chain."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

GAP_COST = 0.04
"""Penalty per word that a chain skips in either text. Each matched word scores 1.

A single seed can therefore bridge 75 edited words. Alignment then checks the gap's similarity.
"""

_MAX_EDIT_WORDS = 8
_MIN_GAP_IDENTITY = 0.7
_RESUME_WORDS = 3
_SKIPS = sorted(
    ((a, b) for a in range(5) for b in range(5) if a or b), key=lambda s: (max(s), s)
)

LOOKAHEAD_WORDS = max(_SKIPS[-1]) + _RESUME_WORDS
"""Number of words beyond each end of an alignment that determine whether it is extended."""


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Aligned word ranges in a text and its source, with the number of matched words."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, slots: int, default: tuple):
        self.nothing = default
        self.tree = [default] * (slots + 1)

    def offer(self, slot: int, entry: tuple) -> None:
        slot += 1
        while slot < len(self.tree):
            self.tree[slot] = max(self.tree[slot], entry)
            slot += slot & -slot

    def best_through(self, slot: int) -> tuple:
        best = self.nothing
        slot += 1
        while slot:
            best = max(best, self.tree[slot])
            slot -= slot & -slot
        return best


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor index (or -1).

    Sweeps the text from left to right, inserting completed matches into a Fenwick tree keyed by
    their source end position. The gap cost is linear, so it splits into one term for each of the
    two matches, and finding the best predecessor becomes a prefix maximum query.
    """
    source_positions = sorted(
        {pos for _, begin, length in matches for pos in (begin, begin + length)}
    )
    slots = {pos: slot for slot, pos in enumerate(source_positions)}
    tree = _MaxFenwickTree(len(source_positions), (float("-inf"), -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    end_events = [
        (start + length, False, index)
        for index, (start, _, length) in enumerate(matches)
    ]
    start_events = [(match.start, True, index) for index, match in enumerate(matches)]
    for position, is_start, index in sorted(end_events + start_events):
        _, source_start, length = matches[index]
        if is_start:
            adjusted_score, prev_index = tree.best_through(slots[source_start])
            gain = adjusted_score - GAP_COST * (position + source_start)
            scores[index], predecessors[index] = (
                (length + gain, prev_index) if gain > 0 else (length, -1)
            )
        else:
            source_end = source_start + length
            adjusted_score = scores[index] + GAP_COST * (position + source_end)
            tree.offer(slots[source_end], (adjusted_score, index))
    return scores, predecessors


def iter_chains(matches: Sequence[Match]) -> Iterator[list[int]]:
    """Yield the match indices of each chain, best first. Each match is in exactly one chain."""
    scores, predecessors = score_chains(matches)
    visited = set()
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index >= 0 and index not in visited:
            visited.add(index)
            chain.append(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def lcs_length(words: Sequence, other_words: Sequence) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks = defaultdict(int)
    for position, word in enumerate(words):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(words)) - 1
    for word in other_words:
        match_bits = row & position_masks.get(word, 0)
        row = ((row + match_bits) | (row - match_bits)) & full_mask
    return len(words) - row.bit_count()


def _extend_alignment(words: list, source: list) -> tuple[int, int, int]:
    """Align two prefixes, allowing short edits. Return both lengths and the matched word count."""
    i = j = matched = 0
    while True:
        while i < len(words) and j < len(source) and words[i] == source[j]:
            i, j, matched = i + 1, j + 1, matched + 1
        for skip, source_skip in _SKIPS:
            lookahead = words[i + skip : i + skip + _RESUME_WORDS]
            next_j = j + source_skip
            if (
                len(lookahead) == _RESUME_WORDS
                and lookahead == source[next_j : next_j + _RESUME_WORDS]
            ):
                i, j = i + skip, next_j
                break
        else:
            return i, j, matched


def align_chain(
    words: list, source: list, chain: Sequence[Match]
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends, splitting it at low-similarity gaps."""
    span_start = None
    end = source_end = matched = 0
    for start, source_start, length in (*chain, Match(len(words), len(source), 0)):
        gap = words[end:start]
        source_gap = source[source_end:source_start]
        lcs_len = lcs_length(gap, source_gap)
        gap_len = max(len(gap), len(source_gap))
        is_similar = (
            gap_len - lcs_len <= _MAX_EDIT_WORDS
            or lcs_len >= _MIN_GAP_IDENTITY * gap_len
        )
        if span_start and length and is_similar:
            matched += lcs_len
        else:
            extension = source_extension = 0
            if span_start:
                extension, source_extension, extra_matched = _extend_alignment(
                    gap, source_gap
                )
                matched += extra_matched
                yield Alignment(
                    span_start[0],
                    end + extension,
                    span_start[1],
                    source_end + source_extension,
                    matched,
                )
            extension, source_extension, matched = _extend_alignment(
                gap[extension:][::-1], source_gap[source_extension:][::-1]
            )
            span_start = start - extension, source_start - source_extension
        end = start + length
        source_end = source_start + length
        matched = matched + length
