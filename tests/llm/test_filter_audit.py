"""Test the byte transducer against regex counts and the audit against executed filter chains."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskmart.frames import create_literal_df
from riskmart.llm import queries
from riskmart.llm.filter_audit import SYMBOLS, audit_filters
from riskmart.llm.texts import Texts
from riskmart.llm.transducer import TextStatsTransducer, count_distinct_words
from riskmart.sql import build_statement
from tests.llm.conftest import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of


def compute_reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_uppercase, n_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(tokens), len(set(tokens)), n_uppercase, len(text), n_symbols


def find_reference_failures(doc_id, text, docs):
    n_words, n_distinct, n_uppercase, length, n_symbols = compute_reference_counts(
        text or ""
    )
    matching_ids = [
        other_id
        for other_id, body, _ in docs
        if (body or "") == (text or "") and other_id is not None
    ]
    is_duplicate = doc_id is not None and min(matching_ids) < doc_id
    failure_flags = (
        n_words < 200,
        2 * n_distinct < n_words,
        50 * n_uppercase > length,
        n_symbols,
        is_duplicate,
    )
    return {filter_id for filter_id, fails in zip("ABCDE", failure_flags) if fails}


def compute_reference_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (source or "", i, find_reference_failures(i, text, docs))
        for i, text, source in docs
    ]
    rows, shapley = [], Counter()
    for source in {doc[0] for doc in evaluated}:
        source_docs = [doc[1:] for doc in evaluated if doc[0] == source]
        for order in map("".join, permutations("ABCDE")):
            kept = source_docs
            for step, filter_id in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in kept if filter_id in failed]
                kept = [doc for doc in kept if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in source_docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in source_docs)
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        source,
                        order,
                        step,
                        len(kept),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[source, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


@pytest.fixture
def audit(spark):
    def run_audit(docs, labels=(), **options):
        column_names = [
            *CONFLICTING_COLUMN_NAMES,
            "part",
            "digest",
            "n_words",
            "failed",
            "good",
            "toxic",
            "step",
        ]
        docs_df = create_literal_df(
            spark, docs, "doc_id long, text string, source string"
        )
        docs_df = docs_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in column_names)
        )
        labels_df = create_literal_df(
            spark, labels, "doc_id long, quality int, toxic int"
        )
        return audit_filters(docs_df, labels_df.selectExpr("*", "1 AS part"), **options)

    return run_audit


def compute_text_counts(texts):
    columns = TextStatsTransducer(SYMBOLS)(Texts.of(pa.array(texts, pa.binary())))
    return list(zip(*(column.tolist() for column in columns)))


@given(st.lists(st.text("aAZ#| \t\n\x0b\x1c\x85\xa0é中😀\0", max_size=300), max_size=6))
@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_transducer_counts_match_regex_counts(texts):
    assert compute_text_counts([text.encode() for text in texts]) == list(
        map(compute_reference_counts, texts)
    )


def test_malformed_utf8_character_counts_once_and_does_not_affect_next_text():
    # Synthetic invalid UTF-8: a truncated character and unexpected continuation bytes.
    texts = [b"a\xf0\x9f", b"\x98\x80 \xc3B"]
    assert compute_text_counts(texts) == [(1, 1, 0, 2, 0), (2, 2, 1, 5, 0)]


def test_distinct_word_count_handles_hash_collisions():
    texts = ["a b a ab ba b", "", "a a", f"{'x' * 40}1 {'x' * 40}2 {'x' * 40}1"]
    spans = Texts.of(pa.array(texts)).words()
    assert count_distinct_words(
        spans, np.zeros(len(spans.starts), np.uint64)
    ).tolist() == [4, 0, 1, 2]


def test_audit_handles_thresholds_duplicates_and_edge_cases(audit, any_mode, shuffled):
    clean_text = generate_text(200, 1)
    base_words = words(100, 2)
    docs = [
        *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCS),
        (1, clean_text, "web"),
        (1, clean_text, "web"),
        (2, clean_text, None),
        (None, clean_text, ""),
        (3, clean_text + " ", "web"),
        (4, generate_text(199, 3), "web"),
        (5, " ".join(base_words * 2), "web"),
        (6, " ".join([*base_words, *base_words, base_words[0]]), "web"),
        (7, "A" + "é" * 49, "web"),
        (8, "A" + "é" * 48, "web"),
        (9, "NO NO NO # NO", "books"),
        (10, "NO NO NO # NO", "books"),
        (11, generate_text(300_000, 4) + " |", "books"),
    ]
    labels = [
        (2, 1, 0),
        (4, 1, 1),
        (4, 1, 0),
        (6, None, 1),
        (10, 0, None),
        (None, 1, 1),
    ]
    labels.append((77, 1, 1))
    assert_same_rows(audit(docs, labels), compute_reference_audit(docs, labels))


def test_audit_supports_custom_filters(audit):
    docs = [(1, "a", "web"), (2, "a b #", "web"), (3, "#", "web"), (4, "a b", "web")]
    result_df = audit(docs, filters={"s": "n_words < 2", "y": "n_symbols > 0"})
    assert rows_of(
        result_df.select("filter_order", "step", "kept", "redundant", "shapley")
    ) == [
        ("sy", 1, 2, 0, 3),
        ("sy", 2, 1, 1, 3),
        ("ys", 1, 2, 0, 3),
        ("ys", 2, 1, 1, 3),
    ]


def test_empty_input_and_invalid_settings(audit):
    assert rows_of(audit([])) == []
    with pytest.raises(ValueError, match="one letter"):
        audit([], filters={"short": "n_words < 2"})
    with pytest.raises(ValueError, match="ASCII"):
        TextStatsTransducer("€")


def test_filter_interactions_query_matches_sql_on_sample_corpus(
    spark, larger_sample_dir
):
    result_df = queries.filter_interactions(spark, larger_sample_dir)
    assert_matches_sql(
        result_df, larger_sample_dir, build_statement("filter_interactions")
    )
