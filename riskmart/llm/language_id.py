"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of the labelled texts. Each language's counts are stored as two
sorted hash arrays that tasks use for lookups. A text is assigned the language with the lowest
per-character cross-entropy, and is rejected if that value exceeds the threshold calibrated for the
language and text length.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.corpus import (
    doc_id,
    flat_map_texts,
    map_texts,
    checkpoint_scope,
    row_as_struct,
)
from riskmart.llm.texts import (
    Texts,
    combine_hashes,
    factorize,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

UNDETERMINED = "und"
NGRAM_ORDER = 4

MAX_SAMPLE_NGRAMS = 1 << 21
"""Limit on the total number of distinct n-grams in the training sample."""

FALSE_REJECTION_RATE = 0.001
"""Acceptable fraction of texts in a supported language that are wrongly rejected."""

_DISCOUNT = 0.75
_ALPHABET_SIZE = 4096
_START, _SPACE = 0, 32
_CALIBRATION_FOLDS = 16
_TIERS_PER_HALVING = 4
_SHORT_TEXT_CHARS = 200
_MIN_EXCESS_BITS = 1.0
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_chars long, rejected boolean"


def _normalize_code_point(code_point: int) -> int:
    char = chr(code_point)
    return ord(char.lower()[0]) if char.isalpha() else _SPACE


@dataclass(frozen=True)
class _Characters:
    """Normalized texts: letters are lowercased and each run of non-letters becomes one space."""

    symbols: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, order: int) -> "_Characters":
        padded = [" " * order + text.decode(errors="replace") + " " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = 1
        distinct_points = np.flatnonzero(char_map)
        char_map[distinct_points] = [
            _normalize_code_point(point) for point in distinct_points.tolist()
        ]
        symbols = char_map[code_points]
        text_offsets = lengths_to_offsets([len(string) for string in padded])
        symbols[text_offsets[:-1, None] + np.arange(order)] = _START
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] > _SPACE
        symbols = symbols[keep_mask]
        n_chars = segment_sums(keep_mask.astype(np.int32), text_offsets) - order
        return cls(symbols, np.flatnonzero(symbols), lengths_to_offsets(n_chars))

    def hashes(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each character."""
        n_ngrams = len(self.symbols) - order + 1
        ngram_hashes = combine_hashes(
            [self.symbols[shift : shift + n_ngrams] for shift in range(order)]
        )
        return ngram_hashes[self.positions - (order - 1)]

    def grams(self, char_indices: np.ndarray, order: int) -> np.ndarray:
        """Return the n-grams ending at the given character indices, one per row."""
        return self.symbols[
            self.positions[char_indices, None] + np.arange(1 - order, 1)
        ]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return combine_hashes([np.ones(len(ngrams), np.uint64), *ngrams.T])


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for all orders."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def estimate(
        cls, counts_by_order: Iterable[tuple[np.ndarray, ...]]
    ) -> "CharacterModel":
        """Estimate a model from each order's distinct n-grams, counts and context totals.

        A context's remaining probability mass backs off to the next lower order.
        """
        levels = []
        for ngrams, counts, totals in counts_by_order:
            contexts, context_idx = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            probs = (counts - _DISCOUNT) / totals
            levels.append(
                (
                    _hash_ngrams(ngrams),
                    probs,
                    contexts,
                    1 - np.bincount(context_idx, probs),
                )
            )
        hashes, probs, contexts, backoffs = map(np.concatenate, zip(*levels))
        by_ngram = np.argsort(hashes)
        by_context = np.argsort(contexts)
        return cls(
            hashes[by_ngram],
            probs[by_ngram],
            contexts[by_context],
            backoffs[by_context],
        )

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            context_idx, context_found = lookup_sorted(
                self.contexts, _hash_ngrams(ngrams[:, start:-1])
            )
            ngram_idx, ngram_found = lookup_sorted(
                self.grams, _hash_ngrams(ngrams[:, start:])
            )
            probs *= np.where(context_found, self.backoffs[context_idx], 1)
            probs += np.where(ngram_found, self.probabilities[ngram_idx], 0)
        return probs


def _short_text_scale(n_chars):
    """Return a scale factor that accounts for the noisier cross-entropy of short texts."""
    return (1 + _SHORT_TEXT_CHARS / n_chars) ** 0.5


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their median cross-entropy (``typical``) and the rejection tolerance."""

    models: dict[str, CharacterModel]
    order: int
    typical: dict[str, float] = field(default_factory=dict)
    tolerance: float = math.inf

    def predict(self, texts: Texts) -> tuple:
        """Return the prediction columns documented in ``identify_languages``."""
        characters = _Characters.of(texts, self.order)
        n_chars = np.diff(characters.offsets)
        is_scorable = (n_chars > 0) & bool(self.models)
        codes, unique_idx = factorize(characters.hashes(self.order))
        ngrams = characters.grams(unique_idx, self.order)
        bits = np.zeros((max(len(self.models), 1), len(texts)))
        for row, model in zip(bits, self.models.values()):
            row[:] = segment_sums(
                -np.log2(model.probability(ngrams))[codes], characters.offsets
            )

        best_idx = bits.argmin(axis=0)
        lengths = np.maximum(n_chars, 1)
        cross_entropy = bits.min(axis=0) / lengths
        posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        labels = [*self.models, UNDETERMINED]
        medians = np.array([self.typical.get(label, math.inf) for label in labels])
        is_outlier = cross_entropy > medians[
            best_idx
        ] + self.tolerance * _short_text_scale(lengths)
        return (
            pa.array(labels).take(np.where(is_scorable, best_idx, len(labels) - 1)),
            np.where(is_scorable, posterior, 0.0),
            pa.array(cross_entropy, mask=~is_scorable),
            n_chars,
            (n_chars == 0) | is_outlier,
        )


def _sampling_tier() -> Column:
    """Hash the text to a non-negative tier. Raising the cutoff by four tiers halves the sample."""
    uniform = (F.shiftrightunsigned(F.xxhash64("text"), 11) + 1) / float(1 << 53)
    return F.floor(-_TIERS_PER_HALVING * F.log2(uniform))


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Aggregate ``count``, ``fitted`` and the maximum ``tier`` by language and n-gram.

    ``fitted`` is the count excluding calibration rows.
    """

    def count_batch(texts: Texts, batch: pa.RecordBatch) -> tuple:
        characters = _Characters.of(texts, order)
        lang_ids = (
            batch["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        group_hashes = mix64(
            lang_ids * np.uint64(2) + np.array(batch["calibrating"], np.uint64)
        )
        row_idx = offsets_to_segment_ids(characters.offsets)
        codes, unique_idx = factorize(characters.hashes(order) ^ group_hashes[row_idx])
        ngrams = characters.grams(unique_idx, order).astype("<u4")
        offsets = np.arange(len(ngrams) + 1) * 4 * order
        return (
            row_idx[unique_idx],
            Texts(ngrams.tobytes(), offsets).cut(offsets),
            np.bincount(codes),
        )

    passthrough_cols = ["lang", "calibrating", "tier"]
    counts_df = flat_map_texts(
        labelled_df, passthrough_cols, count_batch, "gram binary, count long"
    )
    return counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"),
        F.sum(F.when(F.col("calibrating"), 0).otherwise(F.col("count"))).alias(
            "fitted"
        ),
        F.max("tier").alias("tier"),
    )


def _find_tier_cutoffs(counts_df: DataFrame, sample_grams: int) -> DataFrame:
    """Return each language's ``lowest`` tier cutoff that fits its quota, or else its top tier."""
    quota = sample_grams // counts_df.select("lang").distinct().count()
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("tier"))
    )
    tiers_df = (
        counts_df.groupBy("lang", "tier")
        .count()
        .withColumn("fits", running_total <= quota)
    )
    cutoff = F.coalesce(F.min(F.when(F.col("fits"), F.col("tier"))), F.max("tier"))
    return tiers_df.groupBy("lang").agg(cutoff.alias("lowest"))


def _expand_ngram_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders with context totals. Lower orders use continuation counts."""
    order_dfs = [counts_df.drop("tier")]
    for _ in range(order - 1):
        by_suffix = order_dfs[-1].groupBy(
            "lang", F.expr("substring(gram, 5)").alias("gram")
        )
        continuation_counts = (
            F.count_if(F.col(name) > 0).alias(name) for name in ("count", "fitted")
        )
        order_dfs.append(by_suffix.agg(*continuation_counts))
    context_window = Window.partitionBy(
        "lang", F.expr("substring(gram, 1, length(gram) - 4)")
    )
    totals = {
        f"{name}_total": F.sum(name).over(context_window)
        for name in ("count", "fitted")
    }
    return union_all(order_dfs).withColumns({**totals, "order": F.length("gram") / 4})


def _estimate_models(counts: pa.Table, count_col: str, order: int) -> LanguageModels:
    counts = counts.filter(pc.field(count_col) > 0)

    def get_order_counts(language: str, length: int) -> tuple:
        rows = counts.filter(
            (pc.field("lang") == language) & (pc.field("order") == length)
        )
        ngrams = np.frombuffer(Texts.of(rows["gram"].combine_chunks()).data, "<u4")
        return (
            ngrams.reshape(-1, length),
            rows[count_col].to_numpy(),
            rows[f"{count_col}_total"].to_numpy(),
        )

    models = {
        language: CharacterModel.estimate(
            get_order_counts(language, n) for n in range(1, order + 1)
        )
        for language in sorted(counts["lang"].unique().to_pylist())
    }
    return LanguageModels(models, order)


def fit_language_models(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    sample_grams: int = MAX_SAMPLE_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train on the ``text`` of rows with a non-null ``lang``. Rows are not deduplicated.

    The models are shipped to every task, so the training data is limited to ``sample_grams``
    distinct n-grams. Above that limit, each language uses the largest random sample of its rows
    that fits an equal quota, and at least one text. N-grams of the sampled rows are never pruned.

    The rejection threshold is calibrated on a 1/16 holdout, scored by models trained on the rest.
    A language with no holdout texts is never rejected. If no labelled text contains a letter, the
    result has no models.
    """
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = docs.select(
        F.col("lang").cast("string"), "text", is_calibration.alias("calibrating")
    )
    labelled_df = labelled_df.dropna().withColumn("tier", _sampling_tier())
    with checkpoint_scope() as checkpoint:
        counts_df = checkpoint(_count_ngrams(labelled_df, order))
        if counts_df.count() > sample_grams:
            tiered_df = labelled_df.join(
                checkpoint(_find_tier_cutoffs(counts_df, sample_grams)), "lang"
            )
            counts_df = checkpoint(
                _count_ngrams(tiered_df.filter("tier >= lowest"), order)
            )
        ngram_table = _expand_ngram_orders(counts_df, order).toArrow()

        calibration_models = _estimate_models(ngram_table, "fitted", order)
        predictions_df = identify_languages(
            labelled_df.filter("calibrating"), calibration_models, ["lang"]
        )
        correct_df = checkpoint(
            predictions_df.filter("lang = lang_pred and n_chars > 0")
        )
        medians_df = checkpoint(
            correct_df.groupBy("lang").agg(
                F.percentile_approx("cross_entropy", 0.5).alias("typical")
            )
        )
        excess = (F.col("cross_entropy") - F.col("typical")) / _short_text_scale(
            F.col("n_chars")
        )
        threshold = F.percentile_approx(excess, 1 - false_rejection_rate)
        tolerance = max(
            correct_df.join(medians_df, "lang").agg(threshold).first()[0] or 0,
            _MIN_EXCESS_BITS,
        )
        models = _estimate_models(ngram_table, "count", order)
        return replace(models, typical=dict(medians_df.collect()), tolerance=tolerance)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    passthrough_cols: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return ``doc_id`` (or ``passthrough_cols``) and the language prediction for each row.

    The prediction columns are ``lang_pred``, its posterior ``score``, ``cross_entropy`` in bits,
    ``n_chars`` (characters scored) and ``rejected`` (the text matches no supported language). Ties
    are broken by language name. A text that is null or has no letters is ``und`` with score 0 and
    is rejected. If there are no models, all other texts are ``und`` but are not rejected.

    Rows are scored independently without a shuffle, so ids may be null or duplicated. Empty input
    gives empty output. Runtime is linear in text length, and each text must fit in a single task's
    memory at about 60 times its size.
    """
    return map_texts(
        docs,
        [doc_id()] if passthrough_cols is None else passthrough_cols,
        models.predict,
        _PREDICTION_SCHEMA,
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out documents that match no supported language, preserving all columns."""
    predictions_df = identify_languages(docs, models, [row_as_struct(docs)])
    return predictions_df.filter(~F.col("rejected")).select("row.*")
