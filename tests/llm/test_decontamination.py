"""Test winnowing against an exhaustive window search, using synthetic benchmark items."""

import random
import time

import pytest

from riskmart.llm.decontamination import (
    _find_matching_windows,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("window", [10, 7, 1])
def test_contamination_matches_brute_force(corpus, shuffled, window):
    # The tiny vocabulary produces many matches that are just shorter than a window.
    rng = random.Random(window)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(5, 25)))) for n in range(12)]
    items += [
        (12, "Été"),
        (13, "no break"),
        (14, "..."),
        (15, None),
        (None, "1234_5678"),
        items[0],
    ]
    docs = [
        (n, rng.choice(" ,\n").join(rng.choices("abAB c", k=n))) for n in range(120)
    ]
    docs += [*EDGE_CASE_DOCS, (None, items[1][1]), *[(7, items[2][1])] * 2]
    result_df = find_contamination(corpus(docs), corpus(items, "item_id"), window)
    assert_same_rows(
        result_df.drop("spans"), brute_force.compute_contamination(docs, items, window)
    )


def test_reports_spans_in_long_text_and_keeps_clean_documents(corpus):
    item_words = generate_text(30, 1).split()
    contaminated_text = f"{generate_text(50_000, 2)} {' '.join(item_words[:10])} x {' '.join(item_words[11:])}"
    docs_df = corpus(
        [
            (1, contaminated_text),
            (2, " ".join(item_words[3:12])),
            (3, None),
            (None, "clean"),
        ]
    )
    items_df = corpus(
        [(9, " ".join(item_words)), (10, " ".join(item_words[15:]))], "item_id"
    )
    row = find_contamination(docs_df, items_df).filter("contaminated").first()
    assert (row.spans, row.item_ids) == (
        [(50_000, 50_010), (50_011, 50_030)],
        ["10", "9"],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df.select("doc_id")) == [(None,), (2,), (3,)]


def test_phrase_shared_by_all_documents_and_items_does_not_explode_join(
    corpus, shuffled
):
    shared_phrase, size = generate_text(9, 0), 1000
    docs_df = corpus(
        [
            (n, f"{generate_text(3, n)} {shared_phrase} {generate_text(3, n)}")
            for n in range(1, size)
        ]
    )
    items_df = corpus(
        [(n, f"{shared_phrase} {generate_text(6, n + size)}") for n in range(size)],
        "item_id",
    )
    _, extended_df, matches_df = _find_matching_windows(docs_df, items_df, 10)
    assert size < extended_df.count() < 30 * size and matches_df.isEmpty()


def test_text_with_many_hits_finishes_within_time_limit(corpus):
    start_time, num_hits = time.monotonic(), 100_000
    result_df = find_contamination(
        corpus([(1, "a b c " * num_hits)]), corpus([(7, "A, b")], "item_id")
    )
    summary_df = result_df.filter("n_hit > 0").selectExpr(
        "n_hit", "size(spans)", "spans[99].end"
    )
    assert (
        rows_of(summary_df) == [(2 * num_hits, num_hits, 299)]
        and time.monotonic() - start_time < 60
    )


def test_handles_empty_corpus_or_benchmark(corpus):
    assert find_contamination(corpus([]), corpus([(1, "a")], "item_id")).collect() == []
    result_df = find_contamination(corpus([(1, "a b")]), corpus([], "item_id"))
    assert rows_of(result_df) == [(1, 2, 0, [], [], False)]
