"""Test chaining and alignment against brute-force references, and detection of injected passages."""

import random
from collections import Counter

import pytest

from riskmart.llm.chaining import (
    GAP_COST,
    Alignment,
    Match,
    align_chain,
    score_chains,
    lcs_length,
)
from riskmart.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, replace_words, generate_text
from tests.support import rows_of


@pytest.mark.parametrize("seed", range(20))
def test_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*(rng.randint(1, upper) for upper in (60, 60, 9))) for _ in range(25)
    )
    best_scores = []
    for start, source_start, length in matches:
        gains = [
            score - GAP_COST * (start - a - size + source_start - b - size)
            for (a, b, size), score in zip(matches, best_scores)
            if a + size <= start and b + size <= source_start
        ]
        best_scores.append(length + max([0, *gains]))
    assert score_chains(matches)[0] == pytest.approx(best_scores)


@pytest.mark.parametrize("seed", range(20))
def test_lcs_length_matches_dynamic_programming(seed):
    rng = random.Random(seed)
    words, other_words = (rng.choices("abc", k=rng.randrange(25)) for _ in range(2))
    row = [0] * (len(other_words) + 1)
    for word in words:
        prev_row, row = row, [0]
        for i, other in enumerate(other_words):
            row.append(
                prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(words, other_words) == row[-1]


def test_alignment_spans_small_edits_and_splits_at_dissimilar_text():
    source = list(range(100))
    words = [*source[:20], -1, *source[20:40], *range(-50, -20), *source[70:]]
    chain = [Match(5, 5, 10), Match(25, 24, 8), Match(80, 79, 8)]
    assert list(align_chain(words, source, chain)) == [
        Alignment(0, 41, 0, 40, 40),
        Alignment(71, 101, 70, 100, 30),
    ]


def test_keeps_only_first_occurrence_of_passage(corpus, shuffled):
    passage = generate_text(50, 1).replace("x", "é")
    short_passage = generate_text(49, 2)
    fuzzy_source = generate_text(120, 3)
    edited_words = replace_words(fuzzy_source, 20, 45, 70, 95).split()
    del edited_words[58]
    edited_words.insert(33, "added")
    rows = [
        (
            1,
            f"{generate_text(200, 10)} {passage} {generate_text(9, 11)} {short_passage} {generate_text(9, 12)} {fuzzy_source}",
        ),
        (2, f"before\n{passage.replace('w', 'W').replace(' ', '  ')}\nafter"),
        (3, f"{generate_text(30, 13)} {short_passage} {generate_text(30, 14)}"),
        (4, f"{generate_text(30_000, 15)} {' '.join(edited_words)} end"),
        (5, f"{generate_text(80, 16)} {generate_text(80, 16)}"),
        *[(6, passage)] * 2,
        *[(7, passage), (7, "another text under the same id"), (None, passage)],
        *EDGE_CASE_DOCS,
    ]
    actual = rows_of(remove_repeated_passages(corpus(rows)))
    removals = {
        2: (50, "before\n\nafter"),
        4: (120, f"{generate_text(30_000, 15)}  end"),
        6: (50, ""),
    }
    expected = [
        (
            (doc_id, True, 1, removals[doc_id][0], [1], 0, removals[doc_id][1])
            if doc_id in removals
            else (doc_id, doc_id == 1, 0, 0, [], len(removals) * (doc_id == 1), text)
        )
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_covers_all_exact_repeats_regardless_of_frequency(corpus):
    rng = random.Random(0)
    shared_words = generate_text(600, 1).split()
    docs = []
    for doc_id in range(150):
        start = rng.randrange(500) if doc_id % 3 else 7
        excerpt = " ".join(shared_words[start : start + rng.randint(30, 120)])
        prefix = generate_text(rng.randrange(40), doc_id + 10)
        suffix = generate_text(5, -doc_id)
        docs.append((doc_id, f"{prefix} {excerpt} {suffix}"))
    docs += [(200, "again " * 400), (201, "other " + "again " * 300)]
    alignments_df = find_repeated_passages(corpus(docs))
    covered = {doc_id: set() for doc_id, _ in docs}
    for row in alignments_df.collect():
        covered[row.doc_id].update(range(row.start_word, row.end_word))
        doc_bytes, source_bytes = (
            dict(docs)[doc_id].encode() for doc_id in (row.doc_id, row.source_id)
        )
        assert (
            doc_bytes[row.start : row.end]
            == source_bytes[row.source_start : row.source_end]
        )
    repeated = brute_force.find_repeated_words(docs)
    for doc_id, positions in repeated.items():
        assert positions <= covered[doc_id]
    assert alignments_df.count() < 10 * len(docs)


def test_earlier_partial_match_does_not_mask_duplicates(corpus, shuffled):
    docs, expected = [], {}
    for base_id in range(0, 80, 4):
        passage = generate_text(52, base_id).split()
        fragment = passage[:49] if base_id % 8 else passage[3:]
        docs += enumerate(
            map(" ".join, [fragment, passage, passage, passage]), start=base_id
        )
        expected |= enumerate([0, 0, 52, 52], start=base_id)
    actual = remove_repeated_passages(corpus(docs)).collect()
    assert {row.doc_id: row.removed_words for row in actual} == expected
    assert all(row.repeated for row in actual if row.doc_id % 4)


def test_document_with_short_overlap_is_not_flagged(corpus):
    passage = generate_text(80, 1).split()
    docs = list(
        enumerate(map(" ".join, [passage[10:21], passage[30:70], passage, passage]))
    )
    actual_df = remove_repeated_passages(corpus(docs)).select(
        "repeated", "copied_by", "source_ids"
    )
    assert rows_of(actual_df) == [
        (False, 0, []),
        (False, 0, []),
        (True, 0, [1, 2]),
        (True, 1, []),
    ]


def test_detects_long_run_of_repeated_phrase_after_short_run(corpus):
    docs = []
    for period in (1, 2, 5):
        for i, length in enumerate([20, 300, 300]):
            docs.append(
                (
                    10 * period + i,
                    " ".join([generate_text(period, period)] * (length // period)),
                )
            )
    actual = remove_repeated_passages(corpus(docs)).collect()
    removed = {row.doc_id: row.removed_words for row in actual}
    assert [removed[doc_id] for doc_id in (12, 22, 52)] == [300] * 3
    assert [removed[doc_id] for doc_id in (10, 20, 50)] == [0] * 3


def test_passages_with_long_words_are_removed_in_full(corpus):
    docs = []
    for word_length in (100, 900):
        passage = " ".join(
            word.ljust(word_length, "z")
            for word in generate_text(70, word_length).split()
        )
        docs += [
            (word_length, passage),
            (word_length + 1, replace_words(passage, 4, 9, 55, 60, 65)),
        ]
    actual = remove_repeated_passages(corpus(docs)).collect()
    assert {row.doc_id: row.removed_words for row in actual} == {
        100: 0,
        101: 70,
        900: 0,
        901: 70,
    }


def test_near_duplicate_recall_by_edit_rate(corpus):
    cases = [
        (length, edit_interval)
        for length in (100, 200)
        for edit_interval in (8, 10, 12, 15)
    ]
    docs, copies = [], {}
    for i, (length, edit_interval) in enumerate(cases * 40):
        source = generate_text(length, i)
        copy = replace_words(
            source, *range(i // len(cases) % edit_interval, length, edit_interval)
        )
        docs += [(2 * i, source), (2 * i + 1, copy)]
        copies[2 * i + 1] = (length, edit_interval), source.split(), copy.split()
    hits = Counter()
    for row in find_repeated_passages(corpus(docs)).collect():
        case, source, copy = copies[row.doc_id]
        copy_span, source_span = (
            words[row.start_word : row.end_word] for words in (copy, source)
        )
        assert row.identity == pytest.approx(
            sum(map(str.__eq__, copy_span, source_span)) / len(copy_span)
        )
        hits[case] += len(copy_span) >= 0.9 * len(copy)
    assert all(hits[case] >= 0.9 * 40 for case in cases), hits


def test_empty_input(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []
