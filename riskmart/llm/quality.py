"""Document quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks that cover it completely. Bytes are embedded, convolved
with learned filters and max-pooled within each chunk. The chunk features are then mean- and
max-pooled per text and combined into a single probability. Scoring requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import union_all
from riskmart.llm.corpus import doc_id, map_texts, text_bytes
from riskmart.llm.texts import (
    Texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
)

SAMPLE_DOCS = 1500
SAMPLE_BYTES = 8 << 20
"""Per-label training sample limits. Sampling stops once either limit is reached."""

TRAINING_STEPS = 600

CHUNK, CHUNK_STEP = 128, 112
_EMBEDDING = 8
_WIDTH = 8
_STRIDE = 2
_FILTERS = 48
_PAD_ID = 256
_CHUNK_BATCH_SIZE = 512
_BATCH_DOCS, _BATCH_CHUNKS = 32, 8
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02


def split_into_chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts, one chunk per row, with per-text offsets.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    lengths = np.diff(texts.offsets)
    offsets = lengths_to_offsets(1 + -(-np.maximum(lengths - CHUNK, 0) // CHUNK_STEP))
    doc_indices = offsets_to_segment_ids(offsets)
    starts = np.minimum(
        positions_in_segments(offsets) * CHUNK_STEP,
        np.maximum(lengths - CHUNK, 0)[doc_indices],
    )
    padded = np.frombuffer(texts.data + bytes(CHUNK), np.uint8)
    chunks = sliding_window_view(padded, CHUNK)[
        texts.offsets[doc_indices] + starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK) >= lengths[doc_indices, None]] = _PAD_ID
    return chunks, offsets


@dataclass
class QualityModel:
    """Weights of the convolutional quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "QualityModel":
        """Create a model with random filters and a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.5, (_PAD_ID + 1, _EMBEDDING)),
            rng.normal(
                0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
            ),
            np.zeros(_FILTERS),
            np.zeros(2 * _FILTERS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [self.embedding, self.filters, self.thresholds, self.output, self.bias]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)
        return windows[:, :: _STRIDE * _EMBEDDING].swapaxes(0, 1) @ self.filters

    def _pool(
        self, max_responses: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-chunk ReLU features and their mean- and max-pooled values per text."""
        features = np.maximum(max_responses + self.thresholds, 0)
        sums = np.add.reduceat(features, offsets[:-1], dtype=np.float64)
        means = sums / np.diff(offsets)[:, None]
        return features, np.hstack([means, np.maximum.reduceat(features, offsets[:-1])])

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((pooled @ self.output + self.bias) / 2)

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks, offsets = split_into_chunks(texts)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        max_responses = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._probabilities(self._pool(max_responses, offsets)[1])

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return the gradient of the mean log loss with respect to each array in ``weights``."""
        responses = self._responses(chunks)
        max_responses = responses.max(axis=0)
        features, pooled = self._pool(max_responses, offsets)
        logit_grad = (self._probabilities(pooled) - labels) / len(labels)

        doc_indices = offsets_to_segment_ids(offsets)
        is_max = features == pooled[doc_indices, _FILTERS:]
        mean_pool_grad = self.output[:_FILTERS] / np.diff(offsets)[doc_indices, None]
        tie_counts = np.add.reduceat(is_max, offsets[:-1])[doc_indices]
        max_pool_grad = self.output[_FILTERS:] * is_max / np.maximum(tie_counts, 1)
        response_grad = (
            logit_grad[doc_indices, None]
            * (mean_pool_grad + max_pool_grad)
            * (features > 0)
        ).astype(np.float32)

        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        positions = responses.argmax(axis=0)[:, :, None] * _STRIDE + np.arange(_WIDTH)
        window_bytes = chunks[np.arange(len(chunks))[:, None, None], positions]
        tap_indices = np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH)
        per_byte_grad = np.bincount(
            (tap_indices * (_PAD_ID + 1) + window_bytes).ravel(),
            np.repeat(response_grad.ravel(), _WIDTH),
            _FILTERS * _WIDTH * (_PAD_ID + 1),
        ).reshape(-1, _PAD_ID + 1)
        embedding_grad = per_byte_grad.T @ self.filters.T.reshape(-1, _EMBEDDING)
        filter_grad = (per_byte_grad @ self.embedding).reshape(_FILTERS, -1).T
        bias_grad = logit_grad.sum(keepdims=True)
        return [
            embedding_grad,
            filter_grad,
            response_grad.sum(axis=0),
            pooled.T @ logit_grad,
            bias_grad,
        ]


def _train(
    model: QualityModel, texts_by_label: Sequence[Texts], steps: int, rng
) -> None:
    """Train the model in place with Adam on class-balanced mini-batches.

    Each step samples a few random chunks per text to reduce overfitting.
    """
    chunks_by_label = [split_into_chunks(texts) for texts in texts_by_label]
    labels = np.repeat([0, 1], _BATCH_DOCS // 2)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.weights()] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled_chunks, counts = [], []
        for chunks, offsets in chunks_by_label:
            doc_indices = rng.integers(len(offsets) - 1, size=_BATCH_DOCS // 2)
            chunks_per_doc = np.diff(offsets)[doc_indices]
            counts.append(
                np.minimum(
                    chunks_per_doc, rng.integers(2, 2 * _BATCH_CHUNKS, len(doc_indices))
                )
            )
            chunk_indices = rng.integers(np.repeat(chunks_per_doc, counts[-1]))
            sampled_chunks.append(
                chunks[np.repeat(offsets[doc_indices], counts[-1]) + chunk_indices]
            )
        grads = model.gradients(
            np.concatenate(sampled_chunks),
            lengths_to_offsets(np.concatenate(counts)),
            labels,
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, first_moment, second_moment in zip(
            model.weights(), grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            param -= learning_rate * (
                first_moment / (1 - 0.9**step) / scale + _WEIGHT_DECAY * param
            )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample texts for each label in id hash order. Only the sampled texts are shuffled."""
    id_hash = F.xxhash64("doc_id")
    sampled_labels = union_all(
        labels.filter(F.col("label") == label).orderBy(id_hash).limit(max_docs)
        for label in (0, 1)
    )
    texts = docs.select(doc_id(), text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    label_window = Window.partitionBy("label").orderBy(id_hash, "text")
    preceding_bytes = F.sum(F.octet_length("text")).over(label_window) - F.octet_length(
        "text"
    )
    ranked = texts.distinct().select(
        "label",
        "text",
        preceding_bytes.alias("before"),
        F.row_number().over(label_window).alias("rank"),
    )
    sample = ranked.filter(
        (F.col("before") < max_bytes) & (F.col("rank") <= max_docs)
    ).toArrow()
    return sample.sort_by([("label", "ascending"), ("rank", "ascending")])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> QualityModel:
    """Train on a bounded sample of the documents whose ``label_column`` in ``labels`` is 0 or 1.

    Other label values, null ids and labels with no matching document are ignored. Duplicate labels
    count once, and a document with both labels is an example of both classes. The output bias is
    adjusted to the class prior over all valid labels. If either class is missing, training is
    skipped and every text scores that prior.
    """
    valid_labels = labels.select(
        doc_id(), F.col(label_column).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("label in (0, 1)").join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.distinct()
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    rng = np.random.default_rng(seed)
    model = QualityModel.initial(rng)
    if len(label_counts) == 2:
        sample = _sample_labelled_texts(docs, valid_labels, sample_docs, sample_bytes)
        texts = sample["text"].combine_chunks()
        is_positive = sample["label"].to_numpy() == 1
        _train(
            model,
            [Texts.of(texts.filter(mask)) for mask in (~is_positive, is_positive)],
            steps,
            rng,
        )
    model.bias += math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    A null or empty text is scored as one chunk of padding. Rows are scored independently, so ids
    may be null or duplicated, and empty input produces empty output. Runtime is linear in text
    length. Each text is processed by a single task, using about 10 times its size in memory.
    """
    scored = map_texts(
        docs, [doc_id()], lambda texts: [model.score(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
