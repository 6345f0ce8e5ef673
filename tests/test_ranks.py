"""Test running totals and exact quantiles against an in-memory sort."""

import math
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from riskmart.frames import create_literal_df
from riskmart.operators.ranks import quantile_steps, running_totals
from tests.support import assert_same_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_and_quantiles_across_range_partitions(spark):
    rng = random.Random(0)
    samples = {
        "ties": [
            rng.choice([0.0, 0.0, 0.0, round(rng.gauss(0, 9))]) * 1.0
            for _ in range(500)
        ],
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(333)],
        "tiny": [2.0, 1.0],
    }
    counts = {
        group: sorted(Counter(values).items()) for group, values in samples.items()
    }
    rows = [(group, value, n) for group, pairs in counts.items() for value, n in pairs]
    with settings(spark, NO_COALESCE_CONF):
        counts_df = create_literal_df(spark, rows, "g string, v double, n long")
        totals = running_totals(counts_df, ["g"], "v", ["n"])

    assert_same_rows(
        totals.select("g", "v", "n_upto", "n_total"),
        [
            (group, value, cumulative, len(samples[group]))
            for group, pairs in counts.items()
            for (value, _), cumulative in zip(pairs, accumulate(n for _, n in pairs))
        ],
    )
    assert_same_rows(
        totals.select("g", F.explode(quantile_steps("n", 20)), "v"),
        [
            (group, step, sorted(values)[math.ceil(step * len(values) / 20) - 1])
            for group, values in samples.items()
            for step in range(1, 21)
        ],
    )
