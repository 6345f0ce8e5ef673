"""Test the context-mixing model against a bit-by-bit reference and check how it ranks texts."""

import math
import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm.bit_predictors import NUM_TAGS, Tokens, Vocabulary
from riskmart.llm.cell_counts import (
    Cells,
    ShardRouter,
    compress_array,
    unique_with_inverse,
    decompress_arrays,
)
from riskmart.llm.lm_scoring import score_documents
from tests.llm import brute_force, plain_mixing
from tests.llm.conftest import (
    EDGE_CASE_DOCS,
    generate_text,
    generate_language_text,
    make_texts,
)
from tests.support import assert_same_rows


def test_online_predictor_uses_only_preceding_tokens_of_same_text():
    tokens = Tokens.of(make_texts(b"a b cat A b cat a b cow", b"a b cat"))
    words = list(tokens.words)
    assert [
        (position, words[code], streak)
        for position, code, streak in sorted(zip(*tokens.recall))
    ] == [
        (5, b"cat", 1),
        (6, b"a", 2),
        (7, b"b", 3),
        (8, b"cat", 4),
    ]


def test_cue_is_last_accent_or_script_before_word():
    tokens = Tokens.of(make_texts("a éü b жа c".encode(), b"d"))
    umlaut, cyrillic = 0xBC, 0xD0
    assert tokens.cues().tolist() == [0, 0, umlaut, umlaut, cyrillic, cyrillic, 0, 0]


@pytest.mark.parametrize("kind", [np.int64, np.uint64])
def test_unique_and_compression_preserve_all_bits(kind):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 4, 500) << rng.integers(0, 63, 500) | rng.integers(
        0, 4, 500
    )
    values = values.view(kind)
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )
    assert np.array_equal(
        decompress_arrays(
            [compress_array(values[:7]), compress_array(values[7:])], kind
        ),
        values,
    )


def test_router_emits_requests_in_response_order_for_high_shard_ids():
    contexts = np.arange(259, 249, -1, dtype=np.uint64)
    cells = Cells(contexts, np.zeros(10, np.uint32), np.ones(10, np.int64))
    (_, destinations, *_), positions = ShardRouter(1000, fanout=10).letters(
        0, cells, hop=2
    )
    assert destinations == tuple(range(250, 260)) and positions.tolist() == list(
        range(9, -1, -1)
    )


def test_next_tag_probabilities_sum_to_one():
    seen_tags = np.array([0, 5, 6, 40_000, 65_535])
    counts = np.array([1, 4, 2, 2, 1]) * 10_000
    values = np.append(np.arange(NUM_TAGS) << 16, seen_tags << 16 | 1)
    weights = np.append(np.zeros(NUM_TAGS), counts)
    cells, cell_indices = Cells.of(
        np.ones(1, np.uint64), np.zeros_like(values), values, weights
    )
    vocabulary = Vocabulary(np.bincount(seen_tags, counts), 1, np.zeros(0, np.uint64))
    keys, weights = vocabulary.shared_counts(cells)
    keys, codes = unique_with_inverse(keys)
    bits = vocabulary.predictors(keys, np.bincount(codes, weights)).bits(cells)
    probabilities = np.exp2(-bits[cell_indices[:NUM_TAGS]])
    assert probabilities[seen_tags] == pytest.approx(
        [0.1, 0.4, 0.2, 0.2, 0.1], abs=0.03
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("fanout", [512, 3])
def test_scores_match_reference_implementation(corpus, shuffled, monkeypatch, fanout):
    monkeypatch.setattr("riskmart.llm.lm_scoring._TEXT_BLOCK", 400)
    line = generate_language_text("south", 12, -1)
    docs = [
        (n, generate_language_text("north" if n % 3 else "south", 60, n))
        for n in range(12)
    ]
    docs += [
        *EDGE_CASE_DOCS[:10],
        (20, f"{line} {line} and {line}"),
        (21, "same " * 80),
        docs[1],
    ]
    is_training = F.col("doc_id") % 4 != 0
    options = {"shard_tokens": 100, "broadcast_words": 20, "fanout": fanout}
    result_df = score_documents(corpus(docs), is_training, **options)
    expected = plain_mixing.scores(
        docs, lambda doc_id: doc_id % 4 != 0, shard_tokens=100
    )
    assert_same_rows(result_df.select("doc_id", "score"), expected, tolerance=1e-3)


def test_gibberish_in_training_set_costs_more_bits_than_prose(corpus):
    # Synthetic gibberish: random letters, as one long word and as words of typical length.
    rng = random.Random(0)
    gibberish = [
        "".join(rng.choices(ascii_lowercase + spaces, k=2000)) for spaces in ("", "   ")
    ]
    docs = [
        *enumerate(gibberish, start=-2),
        *((n, generate_language_text("south", 100, n)) for n in range(100)),
    ]
    costs = {
        row.doc_id: row.bits_per_byte for row in score_documents(corpus(docs)).collect()
    }
    assert min(costs.pop(-2), costs.pop(-1)) > 4.4 > 2 * max(costs.values())


def test_scores_rank_unseen_text_and_base_scores_match_unigram_reference(
    corpus, shuffled
):
    line = generate_language_text("south", 40, -1)
    unseen_texts = [
        generate_language_text("south", 200, -2),
        generate_language_text("foreign", 200, -2),
        " ".join([line] * 5),
    ]
    docs = [
        *((n, generate_language_text("south", 100, n)) for n in range(200)),
        *enumerate(unseen_texts, start=-3),
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (5, "repeated id"),
        (None, "no id"),
        (2000, generate_language_text("south", 30_000, 7)),
    ]
    is_training = F.col("doc_id").between(0, 1005)
    result_df = score_documents(corpus(docs), is_training)
    expected = brute_force.compute_unigram_scores(
        docs, lambda doc_id: doc_id in range(1006)
    )
    assert_same_rows(result_df.drop("score", "bits_per_byte"), expected)
    rows = {row.doc_id: row for row in result_df.collect()}
    assert all(math.isfinite(row.score) and row.score < 0 for row in rows.values())
    assert rows[-1].bits_per_byte < rows[-3].bits_per_byte < rows[-2].bits_per_byte / 2
    assert rows[-3].score > 1.05 * rows[-3].base_score


def test_shuffled_words_score_worse_than_fluent_text(corpus):
    vocabulary = generate_text(400, 1).split()

    def generate_fluent_words(seed: int) -> list[str]:
        rng = random.Random(seed)
        indices = [rng.randrange(400)]
        while len(indices) < 40:
            indices.append((7 * indices[-1] + rng.choice([1, 50, 200])) % 400)
        return [vocabulary[index] for index in indices]

    docs = [(n, " ".join(generate_fluent_words(n))) for n in range(300)]
    docs += [
        (-1, " ".join(generate_fluent_words(999))),
        (-2, " ".join(random.Random(0).sample(generate_fluent_words(999), 40))),
    ]
    result_df = score_documents(corpus(docs), F.col("doc_id") >= 0)
    rows = {row.doc_id: row for row in result_df.collect()}
    assert rows[-2].base_score == pytest.approx(rows[-1].base_score)
    assert rows[-2].score < 2 * rows[-1].score


def test_counts_do_not_leak_between_contexts_regardless_of_partitioning(
    corpus, monkeypatch
):
    # Synthetic gibberish that shares no bytes with the training text.
    gibberish = "".join(random.Random(0).choices("#$%&*+=?@", k=4000))
    texts = [
        f"{generate_text(30, n)} {generate_language_text('south', 70, n)}"
        for n in range(60)
    ]
    docs_df = corpus([(-1, gibberish), *enumerate(texts)])
    baseline_df = score_documents(docs_df, F.col("doc_id") >= 0)
    assert baseline_df.filter("held_out").first().bits_per_byte == pytest.approx(
        8, abs=0.02
    )
    monkeypatch.setattr("riskmart.llm.lm_scoring._TEXT_BLOCK", 1000)
    repartitioned_df = score_documents(
        docs_df.repartition(5), F.col("doc_id") >= 0, broadcast_words=10
    )
    assert_same_rows(repartitioned_df, baseline_df)


def test_scoring_with_empty_training_set_or_empty_input(corpus):
    row = score_documents(corpus([(1, "ab c")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8, abs=0.1)
    assert score_documents(corpus([])).collect() == []
