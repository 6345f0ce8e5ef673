"""Test the language and quality models for numerical correctness and accuracy on unseen text."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.frames import create_literal_df
from riskmart.llm.language_id import (
    CharacterModel,
    drop_rejected,
    fit_language_models,
    identify_languages,
)
from riskmart.llm.quality import (
    CHUNK,
    QualityModel,
    split_into_chunks,
    fit_quality_model,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.conftest import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_language_text,
    make_texts,
)
from tests.support import assert_same_rows, rows_of


def test_kneser_ney_matches_recursive_definition():
    code_points = [ord(char) for char in generate_language_text("south", 40, 0)]
    counts = Counter(zip(code_points, code_points[1:], code_points[2:]))
    orders, order_counts = [], counts
    for _ in range(3):
        totals = [
            sum(n for key, n in order_counts.items() if key[:-1] == ngram[:-1])
            for ngram in order_counts
        ]
        orders.append(
            (
                np.array(list(order_counts)),
                np.array(list(order_counts.values())),
                np.array(totals),
            )
        )
        order_counts = Counter(key[1:] for key in order_counts)
    model = CharacterModel.estimate(orders)

    def compute_probability(ngram: tuple, ngram_counts: Counter) -> float:
        if not ngram:
            return 1 / 4096
        backoff_prob = compute_probability(
            ngram[1:], Counter(key[1:] for key in ngram_counts)
        )
        successor_counts = [
            count for key, count in ngram_counts.items() if key[:-1] == ngram[:-1]
        ]
        mass = (
            max(ngram_counts[ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * backoff_prob
        )
        return mass / sum(successor_counts) if successor_counts else backoff_prob

    ngrams = [
        tuple(map(ord, ngram)) for ngram in ("la ", "lam", "lax", "xla", "xyz", " ta")
    ]
    expected = [compute_probability(ngram, counts) for ngram in ngrams]
    assert model.probability(np.array(ngrams)) == pytest.approx(expected)
    la_continuations = np.array(
        [[ord("l"), ord("a"), code_point] for code_point in range(4096)]
    )
    assert model.probability(la_continuations).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown_language(spark, corpus):
    train_rows = [
        (generate_language_text(lang, 60, n), lang)
        for lang in ("north", "south")
        for n in range(150)
    ]
    train_rows += [
        (None, "north"),
        ("123", "digits"),
        (generate_language_text("foreign", 500, 0), None),
    ]
    models = fit_language_models(
        create_literal_df(spark, train_rows, "text string, lang string")
    )
    assert list(models.models) == ["north", "south"]

    test_cases = [(lang, size) for lang in SYLLABLES for size in (8, 40, 20_000)]
    docs = [
        (n, generate_language_text(lang, size, 999).upper())
        for n, (lang, size) in enumerate(test_cases)
    ]
    docs = corpus([*docs, *EDGE_CASE_DOCS, (None, docs[0][1])])
    predictions = {
        row.doc_id: row for row in identify_languages(docs, models).collect()
    }
    for index, (lang, _) in enumerate(test_cases):
        assert predictions[index].rejected == (lang == "foreign")
        assert lang in (predictions[index].lang_pred, "foreign")
    for doc_id, text in EDGE_CASE_DOCS:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predictions[doc_id].lang_pred != "und")
            == has_letter
            == (predictions[doc_id].score >= 0.5)
        )
    assert predictions[None][1:] == predictions[0][1:]
    accepted_df = drop_rejected(docs, models)
    assert accepted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert accepted_df.count() == sum(not row.rejected for row in predictions.values())


def test_cross_entropy_matches_brute_force_and_ties_break_by_name(spark, corpus):
    train_texts = {
        lang: [generate_language_text(lang, 30, n % 9) for n in range(12)]
        for lang in ("north", "south")
    }
    train_texts["twin"] = train_texts["south"]
    rows = [(text, lang) for lang, texts in train_texts.items() for text in texts]
    models = fit_language_models(
        create_literal_df(spark, rows, "text string, lang string")
    )
    docs = (
        list(
            enumerate(
                [
                    *(generate_language_text(lang, 20, 99) for lang in SYLLABLES),
                    "ÖR, 12 ta-an!",
                    "a",
                ]
            )
        )
        * 2
    )
    expected = [
        (
            doc_id,
            *min(
                (brute_force.cross_entropy(text, train_texts[lang]), lang)
                for lang in train_texts
            ),
        )
        for doc_id, text in docs
    ]
    result_df = identify_languages(corpus(docs), models)
    assert_same_rows(result_df.select("doc_id", "cross_entropy", "lang_pred"), expected)
    assert result_df.filter("doc_id = 1").first().score == pytest.approx(0.5)


def test_samples_whole_rows_when_ngram_limit_is_exceeded(spark):
    # The synthetic texts use disjoint characters, so the model reveals which ones were sampled.
    texts = [
        "".join(chr(0x4E00 + 20 * n + offset) for offset in range(20))
        for n in range(100)
    ]
    rows = [*((text, "large") for text in texts), ("abc", "small"), ("abd", "small")]
    docs_df = create_literal_df(spark, rows, "text string, lang string")
    full_models, sampled_models = (
        fit_language_models(docs_df, sample_grams=n).models for n in (5000, 1000)
    )

    def count_texts_by_coverage(model) -> Counter:
        ngrams_by_text = (
            [list(map(ord, ngram)) for ngram in brute_force.extract_char_ngrams(t)]
            for t in texts
        )
        return Counter(
            (model.probability(np.array(ngrams[1:])) > 0.5).mean()
            for ngrams in ngrams_by_text
        )

    assert count_texts_by_coverage(full_models["large"]) == {1: 100}
    coverage_counts = count_texts_by_coverage(sampled_models["large"])
    assert set(coverage_counts) == {0, 1} and 250 < 21 * coverage_counts[1] <= 500
    assert (
        sampled_models["small"].probabilities.tolist()
        == full_models["small"].probabilities.tolist()
    )


def test_empty_training_set_rejects_only_texts_without_letters(corpus):
    models = fit_language_models(corpus([]).withColumn("lang", F.lit("none")))
    result_df = identify_languages(corpus([(1, "word"), (2, None)]), models)
    assert rows_of(result_df.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(corpus([]), models).collect() == []


@pytest.mark.parametrize("length", [0, 1, CHUNK, CHUNK + 1, 1000])
def test_chunks_cover_every_convolution_window(length):
    data = random.Random(length).randbytes(length)
    chunks, offsets = split_into_chunks(make_texts(b"before", data, b"after"))
    data_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert data_chunks and all(chunk in data for chunk in data_chunks)
    assert all(
        any(data[n : n + 16] in chunk for chunk in data_chunks) for n in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = QualityModel(
        *(weights.astype(float) for weights in QualityModel.initial(rng).weights())
    )
    model.output += rng.normal(0, 0.1, model.output.shape)
    texts = make_texts(rng.bytes(300), rng.bytes(200))
    labels = np.array([0, 1])
    gradients = model.gradients(*split_into_chunks(texts), labels)
    for weights, gradient in zip(model.weights(), gradients):
        direction = rng.normal(size=weights.shape)
        losses = []
        for step in (1e-7, -2e-7):
            weights += step * direction
            losses.append(-np.log(np.abs(1 - labels - model.score(texts))).mean())
        weights += 1e-7 * direction
        assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_quality_model_generalizes_and_scores_full_text(spark, corpus):
    def make_text(doc_id: int) -> str:
        clean_text = generate_language_text("south", 10 + doc_id % 90, doc_id)
        return (
            clean_text
            if doc_id % 3
            else clean_text.replace(" ", " ### " if doc_id % 2 else " | ")
        )

    docs = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (1, 1),
        (None, 0),
        (250, None),
        (999, 0),
    ]
    labels = create_literal_df(spark, labels, "doc_id long, quality int")
    model = fit_quality_model(corpus(docs), labels, sample_docs=60, steps=150)
    long_text = generate_language_text("south", 5000, 0)
    extra_docs = [
        (-1, long_text),
        (-2, long_text + " ### |" * 10_000),
        (None, long_text),
        *EDGE_CASE_DOCS,
    ]
    scores = {
        row.doc_id: row
        for row in score_quality(corpus(docs + extra_docs), model).collect()
    }
    assert all(scores[n].predicted == (n % 3 > 0) for n in range(200, 300))
    assert (
        scores[-1].predicted == scores[None].predicted == 1
        and scores[-2].predicted == 0
    )
    assert all(0 <= row.score <= 1 for row in scores.values())


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_quality_falls_back_to_class_prior_when_a_class_is_missing(
    spark, corpus, labels, score
):
    docs_df = corpus([(1, "text"), (2, None)])
    model = fit_quality_model(
        docs_df, create_literal_df(spark, labels, "doc_id long, quality int")
    )
    assert_same_rows(
        score_quality(docs_df, model), [(1, score, 1), (2, score, 1)], tolerance=1e-6
    )
    assert score_quality(corpus([]), model).collect() == []


def test_cnn_scores_match_brute_force(corpus):
    rng = np.random.default_rng(1)
    model = QualityModel.initial(rng)
    for weights in (model.thresholds, model.output, model.bias):
        weights += rng.normal(0, 0.1, weights.shape)
    docs = [
        *EDGE_CASE_DOCS[:10],
        *(
            (size, generate_language_text("south", 99, 0)[:size])
            for size in (127, 128, 129, 400)
        ),
    ] * 2
    scores = [
        (doc_id, brute_force.compute_cnn_score(text, model)) for doc_id, text in docs
    ]
    expected = [(doc_id, score, int(score >= 0.5)) for doc_id, score in scores]
    assert_same_rows(score_quality(corpus(docs), model), expected, tolerance=1e-5)
