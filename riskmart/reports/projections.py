"""Roll-rate projections based on a Markov chain.

Spark aggregates the loan book into transition counts between seven buckets. Only those counts, at
most 84 rows, are collected to the driver for the matrix algebra.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import create_literal_df, union_all
from riskmart.functions.delinquency import DPD_BUCKETS, WORST, dpd_bucket
from riskmart.reports.histories import (
    GONE,
    bucket_transitions,
    loan_months,
    unidentified_balance,
)

STATES = (*DPD_BUCKETS, GONE)

IMPAIRMENT_STAGES = {
    "current": 1,
    "1-29": 1,
    "30-59": 2,
    "60-89": 2,
    "unknown": 2,
    "90+": 3,
}
"""IFRS 9-style stages, with thresholds at 30 and 90 days past due. Undated arrears are stage 2."""

LOSS_GIVEN_DEFAULT = 0.45
"""Assumed fraction of a defaulted balance that is lost. The feeds have no recovery data."""


@dataclass(frozen=True)
class _Chain:
    """Markov chain over the delinquency states.

    ``moves[a, b]`` is the number of transitions from ``a`` to ``b``, pooled over all months.
    ``book`` is the number of loans per state in the latest month.
    """

    moves: np.ndarray
    book: np.ndarray

    @classmethod
    def observe(cls, loans: DataFrame, last_date: date) -> "_Chain":
        latest = (F.col(SNAPSHOT_DATE) == last_date).alias("latest")
        counts = (
            bucket_transitions(loans)
            .groupBy(latest, "from_bucket", "to_bucket")
            .sum("loans")
        )
        transition_counts = np.zeros((len(STATES), len(STATES)), np.int64)
        latest_counts = np.zeros(len(STATES))
        for is_latest, from_bucket, to_bucket, count in counts.collect():
            if is_latest:
                latest_counts[STATES.index(from_bucket)] += count
            else:
                transition_counts[
                    STATES.index(from_bucket), STATES.index(to_bucket)
                ] += count
        return cls(transition_counts, latest_counts)

    def transitions(self) -> np.ndarray:
        """Return the transition matrix. States with no observed transitions are absorbing."""
        counts = self.moves + np.diag(self.moves.sum(axis=1) == 0)
        return counts / counts.sum(axis=1, keepdims=True)

    def default_within(self, months: int) -> np.ndarray:
        """Return each state's probability of reaching the worst bucket within ``months`` months."""
        matrix = self.transitions()
        worst_idx = STATES.index(WORST)
        matrix[worst_idx] = np.eye(len(STATES))[worst_idx]
        return np.linalg.matrix_power(matrix, months)[:, worst_idx]

    def default_ever(self) -> np.ndarray:
        """Return each state's probability of ever reaching the worst bucket."""
        matrix = self.transitions()
        worst_idx = STATES.index(WORST)
        # States that cannot reach it have probability 0. Exclude them so the system is nonsingular.
        reachable = np.linalg.matrix_power(
            (matrix > 0) | np.eye(len(STATES), dtype=bool), len(STATES)
        )
        at_risk = [
            state
            for state in np.flatnonzero(reachable[:, worst_idx])
            if state != worst_idx
        ]
        probabilities = np.eye(len(STATES))[worst_idx]
        probabilities[at_risk] = np.linalg.solve(
            np.eye(len(at_risk)) - matrix[np.ix_(at_risk, at_risk)],
            matrix[at_risk, worst_idx],
        )
        return probabilities.clip(0, 1)


def lifetime_default_probabilities(loans: DataFrame, last_date: date) -> DataFrame:
    """Return, per bucket, the probability that a loan reaches 90 days past due before it exits."""
    chain = _Chain.observe(loans, last_date)
    rows = [
        (bucket, int(transition_count), float(probability))
        for bucket, transition_count, probability in zip(
            STATES, chain.moves.sum(axis=1), chain.default_ever()
        )
        if transition_count and bucket != WORST
    ]
    schema = "bucket string, moves long, default_probability double"
    return create_literal_df(loans.sparkSession, rows, schema)


def compute_provisions(
    loans: DataFrame, last_date: date, loss_given_default: float = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Compute stage, exposure, probability of default (PD) and expected loss per bucket.

    Covers the latest snapshot. Stage 1 uses the 12-month PD and the other stages the lifetime PD.
    A loan's exposure is its maximum balance in the month, floored at zero. No discounting is
    applied. ``book_balance`` includes negative balances and reconciles with the closing balance of
    the balance bridge. Rows with a null loan ID are not provisioned; their balance is reported as
    ``unidentified``.
    """
    chain = _Chain.observe(loans, last_date)
    pd_12m = chain.default_within(12)
    pd_lifetime = chain.default_ever()
    stage_rows = [
        (
            bucket,
            stage,
            float((pd_12m if stage == 1 else pd_lifetime)[STATES.index(bucket)]),
        )
        for bucket, stage in IMPAIRMENT_STAGES.items()
    ]
    schema = "bucket string, stage int, default_probability double"
    latest_df = loans.filter(F.col(SNAPSHOT_DATE) == last_date)
    unidentified_df = latest_df.filter(F.col("loan_id").isNull())
    unidentified_df = unidentified_df.select(
        "dpd", unidentified_balance().alias("unidentified")
    )
    bucket_totals = (
        union_all([loan_months(latest_df), unidentified_df])
        .groupBy(dpd_bucket(F.col("dpd")).alias("bucket"))
        .agg(
            F.count("loan_id").alias("loans"),
            F.sum(F.greatest("balance", F.lit(0.0))).alias("exposure"),
            F.sum("balance").alias("book_balance"),
            F.sum("unidentified").alias("unidentified"),
        )
        .fillna(0)
    )
    expected_loss = (
        F.col("exposure") * F.col("default_probability") * loss_given_default
    )
    stages_df = create_literal_df(loans.sparkSession, stage_rows, schema)
    output_cols = [
        *stages_df.columns,
        "loans",
        "exposure",
        expected_loss.alias("expected_loss"),
    ]
    return stages_df.join(bucket_totals, "bucket").select(
        *output_cols, "book_balance", "unidentified"
    )


def forecast_bucket_counts(
    loans: DataFrame, last_date: date, months: int = 12
) -> DataFrame:
    """Forecast the expected loan count per bucket and month, assuming no new originations."""
    chain = _Chain.observe(loans, last_date)
    matrix, loan_counts, rows = chain.transitions(), chain.book, []
    for months_ahead in range(months + 1):
        rows += [
            (months_ahead, bucket, float(expected))
            for bucket, expected in zip(STATES, loan_counts)
        ]
        loan_counts = loan_counts @ matrix
    schema = "months_ahead int, bucket string, expected_loans double"
    return create_literal_df(loans.sparkSession, rows, schema)
