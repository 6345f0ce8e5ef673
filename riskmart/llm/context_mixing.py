"""Online logistic mixing of bit predictors, with gated weights and an adaptive probability map.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). All log
odds refer to the observed bit. The opposite bit has negated inputs and therefore negated log
odds, so the two probabilities sum to one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np


class MixerInput(NamedTuple):
    """A predictor's log odds, with one row per bit and one column per symbol in ``speaks_on``."""

    odds: np.ndarray
    speaks_on: np.ndarray | slice = slice(None)


PredictFn = Callable[[np.ndarray], tuple[Sequence[MixerInput], np.ndarray]]
"""Maps symbol indices to the mixer inputs and the gate for each bit."""

BACKOFF = np.float32(1.5)
"""Pseudocount given to a coarser context's estimate when smoothing a finer context."""

LIMIT, KNOTS_PER_NAT, MAP_PRIOR = 12, 4, 200.0
FIRST_EVIDENCE, LARGEST_STEP = 4.0, 0.25

_KNOTS = (
    np.arange(-LIMIT * KNOTS_PER_NAT, LIMIT * KNOTS_PER_NAT + 1)[:, None]
    / KNOTS_PER_NAT
)
_FIRST_SLAB, _SLAB = 32, 2048


def build_refinement_inputs(
    observed: np.ndarray, opposite: np.ndarray, finer_counts: Iterable[tuple]
) -> list[MixerInput]:
    """Return the log odds of the positive base counts, then the residual of each finer context."""
    log_odds = np.log(observed / opposite)
    inputs = [MixerInput(log_odds)]
    for finer_observed, finer_opposite in finer_counts:
        prior_scale = BACKOFF / (observed + opposite)
        observed = finer_observed + observed * prior_scale
        opposite = finer_opposite + opposite * prior_scale
        prev_log_odds = log_odds
        log_odds = np.log(observed / opposite)
        inputs.append(MixerInput(log_odds - prev_log_odds))
    return inputs


def magnitude_bucket(
    counts: np.ndarray, num_buckets: int, *, coarse: bool = False
) -> np.ndarray:
    """Bucket counts for gating by bit length (read from the float exponent), halved if ``coarse``."""
    bit_lengths = ((counts + np.float32(0.5)).view(np.int32) >> 23) - 126
    return np.minimum(
        (bit_lengths + 1) >> 1 if coarse else bit_lengths, num_buckets - 1
    )


def iter_minibatches(
    symbols: np.ndarray, min_size: int = _FIRST_SLAB
) -> Iterator[np.ndarray]:
    """Yield minibatches of symbols that grow as training converges, capped to fit the cache."""
    start = 0
    while start < len(symbols):
        yield symbols[start : (start := start + min(max(min_size, start // 8), _SLAB))]


class ContextMixer:
    """A logistic mixer with one weight per input and gate, followed by adaptive probability maps.

    ``evidence`` accumulates each weight's squared gradients. The low bits of a gate select one of
    ``num_maps`` maps, which must be a power of two. Each map counts how often the mixed log odds
    fall on each knot, and calibrates them against the count at the opposite knot.
    """

    def __init__(self, initial_weights: Sequence[float], num_gates: int, num_maps: int):
        self.weights = np.array(initial_weights, np.float32)[:, None].repeat(
            num_gates, axis=1
        )
        self.evidence = np.full(self.weights.shape, FIRST_EVIDENCE)
        self.hits = (MAP_PRIOR / (1 + np.exp(-_KNOTS))).repeat(num_maps, axis=1)

    def _mix(self, inputs: Sequence[MixerInput], gates: np.ndarray) -> tuple:
        """Return the mixed log odds and the flat index of the nearest knot in the selected map."""
        log_odds = np.zeros(gates.shape, np.float32)
        num_maps = self.hits.shape[1]
        for weights, (values, active) in zip(self.weights, inputs):
            log_odds[:, active] += weights.take(gates[:, active], mode="wrap") * values
        log_odds.clip(-LIMIT, LIMIT, out=log_odds)
        knots = (np.rint(log_odds * KNOTS_PER_NAT) + len(_KNOTS) // 2) * num_maps
        return log_odds, knots.astype(np.intp) + (gates & num_maps - 1)

    def _adapt(
        self,
        inputs: Sequence[MixerInput],
        gates: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Update each weight by its gradient divided by its accumulated squared gradients."""
        log_odds, knots = self._mix(inputs, gates)
        errors = 1 / (1 + np.exp(log_odds))
        for weights, squared_grad_sum, (values, active) in zip(
            self.weights, self.evidence, inputs
        ):
            grads = errors[:, active] * values
            active_gates = gates[:, active].ravel()
            weighted_grads = grads * sample_weights[active]
            squared_grad_sum += np.bincount(
                active_gates, (weighted_grads * grads).ravel(), len(weights)
            )
            steps = (
                np.bincount(active_gates, weighted_grads.ravel(), len(weights))
                / squared_grad_sum
            )
            weights += np.clip(steps, -LARGEST_STEP, LARGEST_STEP)
        knot_counts = np.bincount(
            knots.ravel(), np.tile(sample_weights, len(log_odds)), self.hits.size
        )
        self.hits += knot_counts.reshape(self.hits.shape)

    def code(self, predict: PredictFn, sample_weights: np.ndarray) -> np.ndarray:
        """Train on the symbols with ``sample_weights``, then return each one's code length in bits.

        Training is a single pass that alternates between predicting a minibatch and updating.
        """
        train_batches = []
        for batch in iter_minibatches(np.flatnonzero(sample_weights)):
            inputs, gates = predict(batch)
            self._adapt(
                inputs, gates.astype(np.intp), sample_weights[batch].astype(np.float32)
            )
            train_batches.append((batch, inputs, gates.astype(np.uint16)))
        eval_batches = (
            (batch, *predict(batch))
            for batch in iter_minibatches(np.flatnonzero(sample_weights == 0), _SLAB)
        )

        corrections = (np.log(self.hits / self.hits[::-1]) - _KNOTS).astype(np.float32)
        code_lengths = np.empty(len(sample_weights))
        for batch, inputs, gates in chain(train_batches, eval_batches):
            log_odds, knots = self._mix(inputs, gates.astype(np.intp))
            inverse_probs = 1 + np.exp(-log_odds - corrections.take(knots, mode="wrap"))
            code_lengths[batch] = np.log2(inverse_probs.prod(axis=0, dtype=np.float64))
        return code_lengths
