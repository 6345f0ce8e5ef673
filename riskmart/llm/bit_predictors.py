"""Bit-level predictors for the language model's next-word and spelling models.

A token is first encoded as its tag, 16 bits of its hash. Three predictors use corpus-wide counts
of each bit: unconditional, conditioned on a language cue, and conditioned on the previous word. A
fourth is a match model, which predicts the word that last followed the same two words in the same
document. The word is then distinguished from others with the same tag by its count. Rare and
out-of-vocabulary words back off to the spelling model, which predicts bits from preceding bytes.

All counts are leave-one-out, so training text is scored the same way as held-out text.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from riskmart.llm.cell_counts import Cells, unique_with_inverse
from riskmart.llm.context_mixing import (
    ContextMixer,
    MixerInput,
    magnitude_bucket,
    build_refinement_inputs,
)
from riskmart.llm.texts import (
    Texts,
    combine_hashes,
    lookup_sorted,
    mix64,
    offsets_to_segment_ids,
    positions_in_segments,
    segment_sums,
)

TAG_BITS = 16
NUM_TAGS = 1 << TAG_BITS
CONTEXT_ORDERS = (2, 3, 5)
"""Context lengths of the spelling model, in bytes. Words are left-padded with spaces."""

TAG_WEIGHTS = (1, 0.6, 0.2, 1)
"""Initial mixer weights of the four tag-bit predictors."""

FALSE_RECALL = 2.0**-10
"""Probability of a tag collision: a word has the predicted word's tag but is a different word."""

_SPACE_BYTE = 32
_LAST_LATIN_LEAD_BYTE = 0xC5
_MAX_STREAK = 4
_CUE_KEYS = 256 * NUM_TAGS
_QUARTERS = 4
_CUE_CLASSES = 6
_STREAKS = 8
_PAIR_CLASSES = 16
_BYTE_CLASSES, _PLACES = 8, 4
_BIT_POSITIONS = np.arange(TAG_BITS)[:, None]
_QUARTER_OF_BIT = (_BIT_POSITIONS * _QUARTERS // TAG_BITS).astype(np.int32)


def hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to tags. Tag 0 is reserved for the end-of-text token, whose hash is 0."""
    return np.maximum(
        hashes.view(np.uint64) >> np.uint64(64 - TAG_BITS), hashes != 0
    ).astype(int)


@dataclass(frozen=True)
class Tokens:
    """A tokenized block: each document's lowercased words, then an empty end-of-text token.

    Tokens are dictionary-encoded: each code is an index into the distinct ``words``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    words: Texts

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Lowercase the texts and tokenize them on ASCII whitespace."""
        tokenized = texts.lower().words()
        encoded = tokenized.values().dictionary_encode()
        words = pa.concat_arrays(
            [encoded.dictionary, pa.array([b""], pa.large_binary())]
        )
        codes = np.insert(
            encoded.indices.to_numpy(), tokenized.offsets[1:], len(words) - 1
        )
        return cls(
            codes,
            tokenized.offsets + np.arange(len(tokenized.offsets)),
            Texts.of(words),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return self.words.hashes()

    def cues(self) -> np.ndarray:
        """Return each token's language cue.

        The cue is one byte of the last non-ASCII character before the token in its document, or 0.
        """
        words = self.words
        data = np.append(self.words.bytes, np.uint8(0))
        lead_idx = np.flatnonzero(data >= 0xC0)
        word_idx = np.searchsorted(words.offsets, lead_idx, side="right") - 1
        is_last = np.diff(word_idx, append=-1) != 0
        lead_idx = lead_idx[is_last]
        word_idx = word_idx[is_last]
        use_next_byte = (data[lead_idx] <= _LAST_LATIN_LEAD_BYTE) & (
            lead_idx + 1 < words.offsets[word_idx + 1]
        )
        word_cues = np.zeros(len(words), np.uint8)
        word_cues[word_idx] = data[lead_idx + use_next_byte]
        prev_cues = np.roll(word_cues[self.codes], 1)
        run_starts = prev_cues > 0
        run_starts[self.offsets[:-1]] = True
        run_starts = np.flatnonzero(run_starts)
        return np.repeat(
            prev_cues[run_starts], np.diff(run_starts, append=len(prev_cues))
        )

    @cached_property
    def recall(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match model predictions for tokens whose preceding bigram repeats within the document.

        Returns the token positions, the code of the word that last followed each bigram, and the
        streak: one plus the number of consecutive correct predictions just before, capped at 4.
        """
        codes = self.codes
        positions = np.flatnonzero(positions_in_segments(self.offsets) >= 2)
        doc_idx = offsets_to_segment_ids(self.offsets).astype(codes.dtype)
        context = np.stack([doc_idx, np.roll(codes, 1), np.roll(codes, 2)])
        index_mask = (1 << len(codes).bit_length()) - 1
        sorted_keys = np.sort(
            combine_hashes(context).view(np.int64)[positions] & ~index_mask | positions
        )
        repeat_idx = np.flatnonzero(
            (sorted_keys[1:] ^ sorted_keys[:-1]) & ~index_mask == 0
        )
        pairs = (
            np.stack([sorted_keys[repeat_idx + 1], sorted_keys[repeat_idx]])
            & index_mask
        )
        match_idx, prev_idx = pairs[
            :, (context[:, pairs[0]] == context[:, pairs[1]]).all(axis=0)
        ]
        is_hit = np.zeros(len(codes), bool)
        is_hit[match_idx] = codes[match_idx] == codes[prev_idx]
        consecutive_hits = np.cumprod(
            [is_hit[match_idx - lag] for lag in range(1, _MAX_STREAK)], axis=0
        )
        return match_idx, codes[prev_idx], 1 + consecutive_hits.sum(axis=0)

    def confirmations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a match model hit flag per token, and the cost in bits of encoding that flag.

        The flag is only encoded when the token has the same tag as the predicted word.
        """
        (match_idx, predicted, _), tags = self.recall, hashes_to_tags(self.hashes)
        is_hit = np.zeros(len(self.codes), bool)
        bits = np.zeros(len(self.codes))
        is_hit[match_idx] = self.codes[match_idx] == predicted
        same_tag_idx = match_idx[tags[self.codes[match_idx]] == tags[predicted]]
        bits[same_tag_idx] = -np.log2(
            np.where(is_hit[same_tag_idx], 1 - FALSE_RECALL, FALSE_RECALL)
        )
        return is_hit, bits

    def cells(self, is_training: np.ndarray) -> tuple[Cells, np.ndarray]:
        """Return the aggregated cells and each token's cell index. Only training text is counted.

        The context is the previous word. From high bits to low, the value packs the tag, the cue,
        the streak with the number of correctly predicted leading tag bits, and the training flag.
        """
        hashes, (match_idx, predicted, streaks) = self.hashes, self.recall
        tags = hashes_to_tags(hashes)
        train_mask = np.repeat(is_training, np.diff(self.offsets))
        values = (
            tags[self.codes] << 16 | self.cues().astype(np.uint32) << 8 | train_mask
        )
        matched_bits = (
            TAG_BITS - np.frexp(tags[self.codes[match_idx]] ^ tags[predicted])[1]
        )
        values[match_idx] |= (streaks * (TAG_BITS + 1) + matched_bits) << 1
        return Cells.of(hashes, np.roll(self.codes, 1), values, train_mask)


def _build_sum_trees(leaves: np.ndarray) -> np.ndarray:
    """Build a binary sum tree for each row of counts. Node n has children 2n and 2n + 1."""
    levels = [leaves]
    while levels[0].shape[1] > 1:
        levels.insert(0, levels[0][:, ::2] + levels[0][:, 1::2])
    return np.hstack([levels[0], *levels], dtype=np.float32)


def _branch_counts(
    trees: np.ndarray, rows: np.ndarray | int, nodes: np.ndarray
) -> list[np.ndarray]:
    """Return the counts of the given nodes and of their siblings."""
    nodes = nodes + rows * trees.shape[1]
    return [trees.take(nodes, mode="wrap"), trees.take(nodes ^ 1, mode="wrap")]


@dataclass(frozen=True)
class Vocabulary:
    """What all tasks know of the training words; its size does not depend on theirs.

    That is the count of each tag, the ``novelty`` (how many new words would come in as much text
    again), and the sorted hashes of the ``hot`` words, which are too frequent for one shard.
    """

    tag_counts: np.ndarray
    novelty: int
    hot: np.ndarray

    def _priors(self) -> np.ndarray:
        """Return each tag's share of the novelty. The empty spelling has probability 1/256."""
        return self.novelty * np.append(1 / 256, np.full(NUM_TAGS - 1, 1 / NUM_TAGS))

    def bits_within_tag(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        spelling_bits: np.ndarray,
        self_count: int,
    ) -> np.ndarray:
        """Return the cost in bits of identifying each word among those that share its tag.

        A word's weight is its count minus ``self_count``, plus the novelty scaled by the
        probability of its spelling.
        """
        tags = hashes_to_tags(hashes)
        log_prior = np.log2(self.novelty) - spelling_bits
        self_count = np.minimum(counts, self_count)
        total = (
            self.tag_counts[tags]
            - self_count
            + np.maximum(self._priors()[tags], np.exp2(log_prior))
        )
        with np.errstate(divide="ignore"):
            return np.log2(total) - np.logaddexp2(
                np.log2(counts - self_count), log_prior
            )

    def shared_counts(self, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
        """Return cross-shard keys and counts: tags by cue, and high tag bytes by hot word."""
        hot_idx, is_hot = lookup_sorted(self.hot, cells.contexts)
        cue_keys = (cells.values >> 8 & 0xFF) << TAG_BITS | cells.values >> 16
        hot_word_keys = _CUE_KEYS + (hot_idx[is_hot] << 8 | cells.values[is_hot] >> 24)
        return np.append(cue_keys, hot_word_keys), np.append(
            cells.counts, cells.counts[is_hot]
        )

    def predictors(self, keys: np.ndarray, sums: np.ndarray) -> "TagPredictors":
        """Build the tag predictors from the aggregated ``shared_counts``."""
        is_cue_key = keys < _CUE_KEYS
        cues, tags = np.divmod(keys[is_cue_key], NUM_TAGS)
        cue_rows = np.zeros(256, np.intp)
        distinct_cues = np.unique(cues)
        cue_rows[distinct_cues] = np.arange(1, len(distinct_cues) + 1)
        by_cue = np.zeros((len(distinct_cues) + 1, NUM_TAGS))
        by_word = np.zeros((len(self.hot), 256))
        by_cue[cue_rows[cues], tags] = sums[is_cue_key]
        by_word.ravel()[keys[~is_cue_key] - _CUE_KEYS] = sums[~is_cue_key]
        uniform_prior = self.novelty / NUM_TAGS
        trees = map(
            _build_sum_trees,
            ((self.tag_counts + self._priors() - uniform_prior)[None], by_cue, by_word),
        )
        priors = (uniform_prior * (NUM_TAGS >> (_BIT_POSITIONS + 1))).astype(np.float32)
        return TagPredictors(priors, *trees, cue_rows, self.hot)


@dataclass(frozen=True)
class TagPredictors:
    """Cross-shard tag-bit counts stored as sum trees, with a node prior for each bit position."""

    priors: np.ndarray
    overall: np.ndarray
    by_cue: np.ndarray
    by_hot_word: np.ndarray
    cue_rows: np.ndarray
    hot: np.ndarray

    def bits(self, cells: Cells) -> np.ndarray:
        """Return the cost in bits of the tag of each cell in a shard."""
        bigram_counts = cells.bit_counts(cells.values >> 16, TAG_BITS)
        hot_idx, is_hot = lookup_sorted(self.hot, cells.contexts)

        def predict(batch_idx: np.ndarray) -> tuple:
            values = cells.values[batch_idx].astype(np.intp)
            hot_mask = is_hot[batch_idx]
            nodes = (NUM_TAGS + (values >> 16)) >> (TAG_BITS - 1 - _BIT_POSITIONS)
            bigram = bigram_counts.take(batch_idx, axis=2)
            if hot_mask.any():
                np.copyto(
                    bigram[:, :8],
                    _branch_counts(self.by_hot_word, hot_idx[batch_idx], nodes[:8]),
                    where=hot_mask,
                )
            cue = _branch_counts(self.by_cue, self.cue_rows[values >> 8 & 0xFF], nodes)
            unigram = _branch_counts(self.overall, 0, nodes)
            for same_counts, _ in (unigram, cue, bigram):
                same_counts -= (values & 1).astype(np.float32)
            inputs = build_refinement_inputs(
                unigram[0] + self.priors, unigram[1] + self.priors, [cue, bigram]
            )

            gates = (
                magnitude_bucket(cue[0] + cue[1], _CUE_CLASSES, coarse=True) * _QUARTERS
                + _QUARTER_OF_BIT
            )
            gates = gates * (_STREAKS * _PAIR_CLASSES) + magnitude_bucket(
                bigram[0] + bigram[1], _PAIR_CLASSES
            )
            match_idx = np.flatnonzero(values & 0xFE)
            streaks, matched_bits = np.divmod(
                values[match_idx] >> 1 & 0x7F, TAG_BITS + 1
            )
            match_input = 2 * (_BIT_POSITIONS < matched_bits) - 2 * (
                _BIT_POSITIONS == matched_bits
            )
            inputs.append(MixerInput(match_input.astype(np.float32), match_idx))
            gates[:, match_idx] += (
                (_BIT_POSITIONS <= matched_bits) * streaks * _PAIR_CLASSES
            )
            return inputs, gates

        num_maps = _STREAKS * _PAIR_CLASSES
        mixer = ContextMixer(TAG_WEIGHTS, _CUE_CLASSES * _QUARTERS * num_maps, num_maps)
        return mixer.code(predict, cells.counts)


@dataclass(frozen=True)
class Spelling:
    """Byte-level model of distinct, space-terminated words, with a cell per context order and byte.

    Each ``training`` word is counted once regardless of frequency, because unseen words are rare.
    """

    offsets: np.ndarray
    training: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: Texts, is_training: np.ndarray) -> tuple["Spelling", Cells]:
        """Build the spelling model and the cells that its ``places`` index into."""
        values = np.insert(words.bytes, words.offsets[1:], _SPACE_BYTE)
        offsets = words.offsets + np.arange(len(words.offsets))
        positions, history = positions_in_segments(offsets), np.zeros(
            len(values), np.uint64
        )
        for lag in range(max(CONTEXT_ORDERS), 0, -1):
            history = history << 8 | np.where(
                positions < lag, _SPACE_BYTE, np.roll(values, lag)
            )
        # A leading 1 bit keeps contexts of different orders from colliding.
        contexts = [history & (256**order - 1) | 256**order for order in CONTEXT_ORDERS]
        keys, inverse = unique_with_inverse((np.stack(contexts) << 8 | values).ravel())
        train_mask = np.tile(
            np.repeat(is_training, np.diff(offsets)), len(CONTEXT_ORDERS)
        )
        counts = np.bincount(inverse[train_mask], None, len(keys))
        cells = Cells(mix64(keys >> 8), (keys & 0xFF).astype(np.uint32), counts)
        return (
            cls(offsets, is_training, inverse.reshape(len(CONTEXT_ORDERS), -1)),
            cells,
        )

    def bits(self, counts: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each word, given the cells' corpus-wide ``byte_counts``."""
        counts, train_mask = counts.reshape(-1, 2, 8), np.repeat(
            self.training, np.diff(self.offsets)
        )
        position_gates = (
            np.minimum(positions_in_segments(self.offsets), _PLACES - 1)
            * _BYTE_CLASSES**2
        )

        def predict(batch_idx: np.ndarray) -> tuple:
            branch_counts = (
                counts.take(self.places[:, batch_idx], axis=0)
                .transpose(0, 2, 3, 1)
                .copy()
            )
            branch_counts[:, 0] -= train_mask[batch_idx]
            inputs = build_refinement_inputs(
                *(branch_counts[0] + np.float32(0.1)), branch_counts[1:]
            )
            mid_order_totals, high_order_totals = (
                branch_counts[-2:, 0] + branch_counts[-2:, 1]
            )
            gates = (
                magnitude_bucket(mid_order_totals, _BYTE_CLASSES, coarse=True)
                * _BYTE_CLASSES
            )
            return (
                inputs,
                gates
                + magnitude_bucket(high_order_totals, _BYTE_CLASSES)
                + position_gates[batch_idx],
            )

        mixer = ContextMixer(
            [1] * len(CONTEXT_ORDERS), _PLACES * _BYTE_CLASSES**2, _BYTE_CLASSES
        )
        return segment_sums(mixer.code(predict, train_mask), self.offsets)


def byte_counts(cells: Cells) -> np.ndarray:
    """Return the ``bit_counts`` for a shard of spelling cells, with one row per cell."""
    return np.ascontiguousarray(cells.bit_counts(cells.values, 8).transpose(2, 0, 1))
