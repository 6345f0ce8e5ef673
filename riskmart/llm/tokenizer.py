"""Encode whole texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskmart.llm.corpus import release_memory, broadcast_with_code
from riskmart.llm.texts import NOT_SPACE, Texts, lengths_to_offsets
from riskmart.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")
"""Token ids are passed between operators as binary: little-endian unsigned 32-bit integers."""

ENCODER_BLOCK_BYTES = 1 << 18
"""Texts are encoded in small blocks to leave memory for the tokenizer and its cache."""

_WORDS_PER_CALL = 128
_CALLS_PER_BATCH = 16


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def _encodes_words_independently(config: dict) -> bool:
    """Return whether tokens never depend on text across a word boundary, as in byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _ends_in_word(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each end offset is known not to be whitespace.

    Only visible ASCII characters and two-byte characters from U+00C0 upwards qualify.
    """
    last = data[end_offsets - 1]
    lead = data.take(end_offsets - 2, mode="clip")
    return ((last > 0x20) & (last < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF) & (last >= 0x80)
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Find offsets no token can span: whitespace after a word, or a period or comma after a letter."""
    data = texts.bytes
    space_offsets = (
        np.flatnonzero(~np.frombuffer(texts.data.translate(NOT_SPACE), bool)[2:]) + 2
    )
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    previous_lower = data[punctuation_offsets - 1] | 0x20
    after_letter = (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    return np.append(
        space_offsets[_ends_in_word(data, space_offsets)],
        punctuation_offsets[after_letter],
    )


class Encoder:
    """Encodes texts without special tokens, and appends ``end_id`` to each.

    If the tokenizer allows it, texts are split at word boundaries and the library encodes a word
    only on a cache miss. This produces the same ids many times faster.
    """

    def __init__(self, tokenizer_path: str | None = None, end_id: int = 0):
        config = json.loads(read_tokenizer(tokenizer_path))
        self.definition = json.dumps(config, separators=(",", ":"))
        self.end_id = end_id
        self.by_word = _encodes_words_independently(config)
        self.tokenizer = None
        self.encode_parts = None
        self.token_bytes = None

    def largest_id(self) -> int:
        """Return the largest possible token id, including ``end_id``."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def per_worker(
        self, spark: SparkSession
    ) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
        """Broadcast the encoder. Each worker loads it once and reuses its cache across tasks."""
        broadcast_encoder = broadcast_with_code(spark, self)
        return lambda texts: broadcast_encoder.value(texts)

    def _load(self) -> None:
        # Disable tokenizer parallelism because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.encode_parts = (
            WordCache(self._encode_words) if self.by_word else self._encode
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, parts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts with the library and return the concatenated ids and each part's offset."""
        strings = [part.decode(errors="replace") for part in parts]
        id_lists = []
        for start in range(0, len(strings), _CALLS_PER_BATCH):
            batch = strings[start : start + _CALLS_PER_BATCH]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += (encoding.ids for encoding in encodings)
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _encode(self, parts: pa.Array) -> pa.Array:
        return ids_to_binary(*self._ids(Texts.of(parts)))

    def _encode_joined(self, parts: pa.Array) -> pa.Array:
        """Like ``_encode``, but concatenate the parts and split the ids by token byte length."""
        words = Texts.of(parts)
        chunk_offsets = np.append(words.offsets[:-1:_WORDS_PER_CALL], len(words.data))
        ids, _ = self._ids(Texts(words.data, chunk_offsets))
        byte_offsets = lengths_to_offsets(self.token_bytes[ids])
        # The sizes differ if a text is not valid UTF-8, or the vocabulary lacks one of its bytes.
        if (
            byte_offsets[-1]
            == len(words.data)
            == len(words.data.decode(errors="replace").encode())
        ):
            return ids_to_binary(ids, np.searchsorted(byte_offsets, words.offsets))
        return self._encode(parts)

    def _encode_words(self, parts: pa.Array) -> pa.Array:
        """Like ``_encode``, but with far fewer calls, whose overhead rivals encoding a word.

        Parts that start with whitespace and end in non-whitespace can safely be concatenated.
        """
        words = Texts.of(parts)
        first_bytes = words.bytes[words.offsets[:-1]]
        is_joinable = np.isin(first_bytes, list(b" \n")) & _ends_in_word(
            words.bytes, words.offsets[1:]
        )
        ids = [
            self._encode(parts.filter(~is_joinable)),
            self._encode_joined(parts.filter(is_joinable)),
        ]
        result_indices = (
            np.where(
                is_joinable,
                len(ids[0]) + np.cumsum(is_joinable),
                np.cumsum(~is_joinable),
            )
            - 1
        )
        return pa.concat_arrays(ids).take(result_indices)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the offset at which each text's ids start."""
        if self.tokenizer is None:
            self._load()
            release_memory()
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self.by_word:
            is_boundary[_find_word_boundaries(texts)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_parts = Texts.of(self.encode_parts(texts.cut(boundaries)))
        offsets = (
            encoded_parts.offsets[np.searchsorted(boundaries, texts.offsets)]
            // ID_TYPE.itemsize
        )
        ids = np.insert(
            np.frombuffer(encoded_parts.data, ID_TYPE), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = offsets.astype(np.int64) * ID_TYPE.itemsize
    return Texts(ids.astype(ID_TYPE, copy=False).tobytes(), byte_offsets).cut(
        byte_offsets
    )
