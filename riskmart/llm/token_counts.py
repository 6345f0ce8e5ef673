"""Count greedy WordPiece tokens with a longest-match automaton, without building the tokens.

The vocabulary is stored as a trie. On a mismatch, a failure link gives the node at which matching
resumes and the number of tokens completed, so no byte is read twice (Song et al., "Fast WordPiece
Tokenization", 2021).
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmart.llm.corpus import doc_id, map_texts
from riskmart.llm.texts import MemoCache, Texts, segment_sums
from riskmart.llm.tokenizer import read_tokenizer

_WORD_START, _INSIDE, _NO_LINK = 0, 1, -1
_UNKNOWN = 0


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial pieces and continuation pieces."""

    opening: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_marked(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieces":
        """Build a vocabulary from a list with prefixed continuation pieces, as in ``vocab.txt``."""
        pieces, prefix = {
            piece.encode() for piece in pieces
        }, continuation_prefix.encode()
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces),
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def from_file(cls, tokenizer_path: str | None = None) -> "WordPieces":
        """Load a vocabulary from a WordPiece or byte-level tokenizer file.

        In a byte-level vocabulary, tokens with a leading space are word-initial and the rest are
        continuations. Every single byte is added to both sets, so that no word is unknown.
        """
        config = json.loads(read_tokenizer(tokenizer_path))
        model = config["model"]
        if model.get("type") == "WordPiece":
            return cls.from_marked(model["vocab"], model["continuing_subword_prefix"])
        if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("expected a word-piece or a byte-level tokenizer")
        # Byte-level files store visible bytes as is and remap the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        code_point_to_byte = {
            256 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        tokens = {
            token.translate(code_point_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        single_bytes = {bytes([byte]) for byte in range(256)}
        space_prefixed = {token for token in tokens if token.startswith(b" ")}
        word_initial = {token[1:] for token in space_prefixed} | single_bytes
        return cls(
            frozenset(word_initial), frozenset((tokens - space_prefixed) | single_bytes)
        )


class LongestMatchTrie:
    """A vocabulary trie with a failure link and a popped-token count for each node."""

    def __init__(self, vocab: WordPieces):
        children, terminal_nodes = [{}, {}], set()
        for root, pieces in ((_WORD_START, vocab.opening), (_INSIDE, vocab.continuing)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self.steps = {}
        self.links = [_NO_LINK] * len(children)
        self.popped = [0] * len(children)
        bfs_queue = deque([_WORD_START, _INSIDE])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for byte, node in children[parent].items():
                bfs_queue.append(node)
                self.steps[parent << 8 | byte] = node
                if node in terminal_nodes:
                    self.links[node], self.popped[node] = _INSIDE, 1
                    continue
                link = self.links[parent]
                popped = self.popped[parent]
                while link != _NO_LINK and byte not in children[link]:
                    link, popped = self.links[link], popped + self.popped[link]
                if link != _NO_LINK:
                    self.links[node], self.popped[node] = children[link][byte], popped

    def count(self, word: bytes) -> int:
        """Count a word's tokens by greedy longest match, or return 0 if it cannot be tokenized."""
        get_transition = self.steps.get
        links = self.links
        popped = self.popped
        node, num_tokens = _WORD_START, 0
        for byte in word:
            while (next_node := get_transition(node << 8 | byte)) is None:
                node, num_tokens = links[node], num_tokens + popped[node]
                if node == _NO_LINK:
                    return _UNKNOWN
            node = next_node
        while node != _INSIDE:
            node, num_tokens = links[node], num_tokens + popped[node]
            if node == _NO_LINK:
                return _UNKNOWN
        return num_tokens


def count_tokens(docs_df: DataFrame, vocab: WordPieces | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace and may be of any length. A word that cannot be tokenized
    is unknown and counts as one token. A null or empty text has zero counts. Rows are processed
    independently, so ids may be null or duplicated, and empty input gives empty output. There is no
    shuffle. Time is linear in the text length, and one task holds the whole text in memory, using
    about 15 times its size.
    """
    trie = LongestMatchTrie(vocab or WordPieces.from_file())
    token_count_cache = MemoCache(lambda words: list(map(trie.count, words)))

    def count_batch(texts: Texts) -> tuple:
        words = texts.words()
        tokens_per_word = token_count_cache(words.values(), pa.int64()).to_numpy()
        unknown_counts = segment_sums(
            (tokens_per_word == _UNKNOWN).astype(np.int64), words.offsets
        )
        token_counts = segment_sums(tokens_per_word, words.offsets) + unknown_counts
        return (
            np.diff(texts.offsets),
            np.diff(words.offsets),
            token_counts,
            unknown_counts,
        )

    counts_schema = "n_bytes long, n_words long, n_tokens long, n_unknown long"
    return map_texts(docs_df, [doc_id()], count_batch, counts_schema)
