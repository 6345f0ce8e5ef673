"""Test token files, packing and token counts against the tokenizers library and reference loops."""

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from riskmart.llm.packing import (
    FirstFitPacker,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
)
from riskmart.llm.texts import Texts
from riskmart.llm.token_counts import LongestMatchTrie, WordPieces, count_tokens
from riskmart.llm.token_files import read_token_files, write_token_files
from riskmart.llm.tokenizer import Encoder
from riskmart.llm.word_cache import WordCache
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from tests.support import assert_same_rows

hypothesis_settings = settings(deadline=None, database=None)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_token_ids(file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    rng = random.Random(0)
    fragments = [
        *"aé1. \n\t\r\x0b\x1c\x85  中😀'",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    docs = [
        (0, "".join(rng.choices(fragments, k=rng.randrange(12)))) for _ in range(3000)
    ] + EDGE_CASE_DOCS
    docs += [(0, "it's, Z.,'d. a.'s `.{, 1,5 é.")]
    encode = Encoder(path)
    for batch in (docs[:1500], docs, [(0, "")]):
        ids, offsets = encode(Texts.of(pa.array([text for _, text in batch])))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == brute_force.token_ids(batch, path)


@pytest.mark.parametrize("entries", [1, 30, 10_000])
def test_word_cache_is_correct_under_collisions_and_eviction(entries):
    def double_words(words):
        computed.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.large_binary())

    rng = random.Random(entries)
    computed = []
    cache = WordCache(double_words, entries)
    for _ in range(50):
        words = [b"%d" % rng.randrange(60) * rng.choice([1, 1, 20]) for _ in range(20)]
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == [
            2 * w for w in words
        ]
    # There are 120 distinct words; a few may collide and repeatedly evict each other.
    assert entries < 120 or len(computed) < 150


def test_token_files_round_trip_in_order(spark, corpus, tmp_path):
    docs = [
        (None, "no id"),
        (-5, generate_text(20_000, 1)),
        (3, "twice"),
        (3, "twice"),
        *EDGE_CASE_DOCS,
    ]
    output_dir = tmp_path / "with space"
    write_token_files(corpus(docs[::-1]), str(output_dir))
    ids = brute_force.token_ids(docs)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), brute_force.pack_ids(doc_tokens))
        for (doc_id, _), start, doc_tokens in zip(docs, starts, ids)
    ]
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)
    raw_bytes = b"".join(
        file.read_bytes() for file in sorted(output_dir.glob("*.tokens"))
    )
    assert np.frombuffer(raw_bytes, "<u2").tolist() == sum(ids, [])
    with pytest.raises(FileExistsError):
        write_token_files(corpus(docs), str(output_dir))


def test_large_ids_use_four_bytes_and_truncated_file_raises(spark, corpus, tmp_path):
    write_token_files(corpus([(1, None)]), str(tmp_path), end_id=70_000)
    stored_df = read_token_files(spark, str(tmp_path))
    assert_same_rows(stored_df, [(1, 0, 1, brute_force.pack_ids([70_000]))])
    # Simulate a truncated file.
    max(tmp_path.glob("*.tokens"), key=os.path.getsize).write_bytes(b"\0")
    with pytest.raises(Exception, match="does not match its manifest"):
        read_token_files(spark, str(tmp_path)).collect()


@hypothesis_settings
@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_packer_matches_linear_scan(lengths):
    bin_sizes, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(n for n, size in enumerate(bin_sizes) if size + length <= 10)
        expected.append((bin_index, bin_sizes[bin_index]))
        bin_sizes[bin_index] += length
    assert list(map(FirstFitPacker(10).place, lengths)) == expected


def test_packing_preserves_tokens_with_high_utilization(corpus):
    docs = [
        *((n, generate_text(n % 23, n)) for n in range(400)),
        (None, "no id"),
        *EDGE_CASE_DOCS,
    ]
    packed_df = pack_documents(corpus(docs), capacity=64)
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for piece in packed_df.orderBy("start").collect():
        assert len(by_document[piece.doc_id]) == 4 * piece.start
        by_document[piece.doc_id] += piece.token_ids
    for piece in packed_df.orderBy("offset").collect():
        assert len(by_sequence[piece.sequence_id]) == 4 * piece.offset
        by_sequence[piece.sequence_id] += piece.token_ids
    ids = brute_force.token_ids(docs)
    assert by_document == {
        doc[0]: brute_force.pack_ids(tokens) for doc, tokens in zip(docs, ids)
    }
    assert 0.98 < sum(map(len, ids)) / (64 * len(by_sequence)) <= 1
    for row in build_padded_sequences(packed_df, 64, pad_id=7).collect():
        tokens, length = by_sequence[row.sequence_id], sum(row.lengths)
        padding = [] if length.bit_count() == 1 else [7] * (64 - length)
        assert row.token_ids == tokens + brute_force.pack_ids(padding)


def test_groups_are_packed_independently_and_preserve_extra_columns(corpus):
    pieces_df = tokenize_and_split(corpus([(n, "a b") for n in range(50)])).selectExpr(
        "*", "'x' AS _group"
    )
    packed_df = (
        pack_pieces(pieces_df, groups=3).select("sequence_id", "_group").distinct()
    )
    assert_same_rows(packed_df, [(group << 32, "x") for group in range(3)])


def test_packing_keeps_duplicate_rows(corpus):
    packed_df = pack_documents(corpus([(1, None)] * 3))
    assert_same_rows(
        packed_df.select("sequence_id", "offset"), [(0, 0), (0, 1), (0, 2)]
    )


@hypothesis_settings
@given(
    st.sets(st.text("abc", min_size=1, max_size=4), max_size=12),
    st.sets(st.text("abc", min_size=1, max_size=4), max_size=12),
    st.text("abc", min_size=1, max_size=14),
)
def test_trie_count_matches_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, word
):
    vocab = ["[UNK]", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    tokenizer = Tokenizer(
        models.WordPiece(dict(zip(vocab, range(99))), unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    pieces = tokenizer.encode(word).tokens
    count = LongestMatchTrie(WordPieces.from_marked(vocab)).count(word.encode())
    assert count == (0 if pieces == ["[UNK]"] else len(pieces))


@pytest.mark.parametrize("marked", [None, ["a", "sa", "##me", "x", "##x", "##xxx"]])
def test_token_counts_match_greedy_reference(corpus, marked):
    pieces = WordPieces.from_marked(marked) if marked else WordPieces.from_file()
    docs = [*EDGE_CASE_DOCS, *[(None, generate_text(3000, 1))] * 2]
    expected = []
    for doc_id, text in docs:
        data = (text or "").encode()
        subword_counts = [
            brute_force.count_greedy_subwords(word, pieces) for word in data.split()
        ]
        num_unknown = subword_counts.count(0)
        expected.append(
            (
                doc_id,
                len(data),
                len(subword_counts),
                sum(subword_counts) + num_unknown,
                num_unknown,
            )
        )
    assert_same_rows(count_tokens(corpus(docs), pieces), expected)


def test_empty_input(spark, corpus, tmp_path):
    write_token_files(corpus([]), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_documents(corpus([])).collect() == count_tokens(corpus([])).collect() == []
    )
