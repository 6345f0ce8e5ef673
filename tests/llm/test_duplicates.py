"""Test exact and near-duplicate detection against brute-force references."""

import random

import pytest

from riskmart.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from riskmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, replace_words, generate_text
from tests.support import assert_same_rows, rows_of


def test_small_blocks_group_only_identical_texts(corpus):
    # With two letters and tiny blocks, many texts share blocks, prefixes and whole halves.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abAB", k=rng.randrange(12))) for _ in range(300)]
    texts += ["one third of all rows"] * 150 + ["É" * 9, "é" * 9]
    docs = [
        *enumerate(texts),
        *((i, text) for i, text in EDGE_CASE_DOCS if len(text or "") < 40),
    ]
    assert_same_rows(
        find_exact_duplicates(corpus(docs), 3), brute_force.exact_duplicates(docs)
    )


def test_distinguishes_long_texts_that_differ_in_last_byte(corpus):
    long_text = generate_text(3000, 1)
    docs = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text.upper() + "A"),
        (4, long_text),
        *EDGE_CASE_DOCS,
    ]
    assert_same_rows(
        find_exact_duplicates(corpus(docs)), brute_force.exact_duplicates(docs)
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(corpus):
    docs_df = corpus(
        [(1, "a"), (1, "a"), (1, "A"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    )
    result_df = find_exact_duplicates(docs_df)
    kept_df = result_df.filter("kept").select("doc_id", "keep_id", "group_size")
    assert result_df.count() == 7 and rows_of(kept_df) == [
        (1, 1, 2),
        (1, 1, 3),
        (None, None, 2),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df.selectExpr("lower(text)")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_drop_exact_duplicates_matches_brute_force(corpus, shuffled):
    docs = [
        (doc_id, generate_text(8, doc_id % 150)) for doc_id in range(200)
    ] + EDGE_CASE_DOCS
    kept_ids = {row[0] for row in brute_force.exact_duplicates(docs) if row[3]}
    # Of the two repeated rows, one is kept and one is dropped; together they are a third of the input.
    deduplicated_df = drop_exact_duplicates(corpus(docs + [docs[3], docs[100]] * 55))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [doc for doc in docs if doc[0] in kept_ids],
    )


def make_near_duplicate_docs() -> list[tuple]:
    """Build clusters near the similarity threshold, chains, shared boilerplate and unrelated texts."""
    rng, texts = random.Random(1), []
    for seed, length, max_edits in [(1, 140, 2), (2, 140, 5), (3, 60, 2), (4, 400, 12)]:
        base = generate_text(length, seed)
        texts += [
            replace_words(
                base, *rng.sample(range(length), rng.randint(seed > 1, max_edits))
            )
            for _ in range(40)
        ]
    chain_words = generate_text(400, 5).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(60, 6)} {generate_text(suffix_length, 100 + suffix_length)}"
        for suffix_length in range(40)
    ]
    texts += [
        generate_text(44, 7),
        generate_text(36, 7),
        generate_text(35, 8),
        generate_text(44, 8),
    ]
    texts += [generate_text(length, 200 + length) for length in range(1, 30)] + [
        "w1 w2",
        "W1\nw2",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


@pytest.mark.parametrize("width, percent, cell_sets", [(5, 80, 4), (2, 55, 256)])
def test_components_match_all_pairs_comparison(
    corpus, shuffled, width, percent, cell_sets
):
    docs = make_near_duplicate_docs()
    result_df = find_near_duplicates(corpus(docs), width, percent, cell_sets)
    assert_same_rows(result_df, brute_force.similar_documents(docs, width, percent))


def test_boilerplate_texts_are_linked_only_when_similar(corpus):
    rng = random.Random(2)
    paragraphs = [generate_text(30, seed) for seed in range(14)]
    docs = [
        (doc_id, " ".join(sorted(rng.sample(paragraphs, 11)))) for doc_id in range(40)
    ]
    docs += [(doc_id, " ".join(rng.sample(paragraphs, 5))) for doc_id in range(40, 300)]
    expected = brute_force.similar_documents(docs)
    assert_same_rows(find_near_duplicates(corpus(docs), cell_sets=16), expected)
    assert 200 < len({row[2] for row in expected}) < 299


def test_near_duplicates_with_duplicate_and_null_ids(corpus):
    long_text = generate_text(20_000, 1)
    short_text = generate_text(100, 2)
    rows = [
        (5, long_text),
        (7, replace_words(long_text, 3)),
        (7, short_text),
        (9, short_text),
        (5, long_text),
        (None, long_text),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(corpus(rows))
    assert deduplicated_df.columns == corpus(rows).columns
    assert rows_of(deduplicated_df.select("doc_id")) == [(None,), (3,), (5,), (5,)]


@pytest.mark.parametrize("operator", [find_exact_duplicates, find_near_duplicates])
def test_empty_input(corpus, operator):
    assert operator(corpus([])).collect() == []
