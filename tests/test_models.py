"""Test models against NumPy reference implementations and on out-of-time data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from riskmart.frames import create_literal_df
from riskmart.models import queries, segmentation
from riskmart.operators.features import MAIN_FEATURES
from riskmart.sources.feeds import CLICK_MEASURES
from tests.support import load_sql_as_pandas

LAST_SEEN = pd.Timestamp("2024-06-01")


class ReferenceBaselineModel:
    """Reference baseline model: L2-regularised logistic regression fitted by Newton's method."""

    def __init__(self, rows: pd.DataFrame):
        features = rows[list(MAIN_FEATURES)].astype(float)
        self.mean = features.mean()
        self.stddev = features.std().replace(0, np.nan)
        x, y = self.design(rows), rows.label.to_numpy()
        penalty = np.diag([0.01] * len(MAIN_FEATURES) + [0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(50):
            p = self.predict(rows)
            gradient = x.T @ (p - y) / len(y) + penalty @ self.weights
            self.weights -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x / len(y) + penalty, gradient
            )

    def design(self, rows):
        scaled = (rows[list(MAIN_FEATURES)].astype(float) - self.mean) / self.stddev
        return scaled.fillna(0).assign(intercept=1.0).to_numpy()

    def log_odds(self, rows):
        return (self.design(rows) * self.weights).sum(axis=1)

    def predict(self, rows):
        return np.exp(-np.logaddexp(0, -self.log_odds(rows)))


def compute_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return (
        ((positives > negatives) + 0.5 * (positives == negatives)).mean()
        if positives.size and negatives.size
        else None
    )


@pytest.fixture(scope="module")
def training(odd_dir):
    return load_sql_as_pandas(odd_dir, "training_table")


def assign_segments(spark, points):
    rows = [(f"C{n}", 0, *point) for n, point in enumerate(points)]
    measures_ddl = ", ".join(f"{name} int" for name in CLICK_MEASURES)
    clicks = create_literal_df(
        spark, rows, f"customer_id string, clickstream_total int, {measures_ddl}"
    )
    rows_by_customer = {
        row.customer_id: row for row in segmentation.segment_customers(clicks).collect()
    }
    return [rows_by_customer[f"C{n}"] for n in range(len(points))]


def test_recovers_synthetic_clusters_despite_extreme_outlier(spark):
    rng = np.random.default_rng(0)
    true_clusters = rng.choice(4, 400, p=[0.7, 0.2, 0.07, 0.03])
    points = (
        rng.normal(0, 200, (4, 20))[true_clusters] + rng.normal(0, 10, (400, 20))
    ).astype(int)
    assignments = assign_segments(spark, [*points.tolist(), [2**31 - 1] + [0] * 19])
    assert (
        len(
            {
                (row.segment, cluster)
                for row, cluster in zip(assignments, [*true_clusters, 4])
            }
        )
        == 5
    )
    assert {row.segment for row in assignments} == set(range(5))


@pytest.mark.parametrize("different", [1, 3, 5])
def test_segment_count_matches_distinct_point_count(spark, different):
    points = [[0] * 20] * 50 + [
        [100**power] + [0] * 19 for power in range(1, different)
    ]
    assignments = assign_segments(spark, points)
    assert len({row.segment for row in assignments}) == different
    assert all(row.distance == 0 for row in assignments)
