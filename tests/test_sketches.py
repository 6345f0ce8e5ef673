"""Compare sketch estimates with exact results on inputs that exceed the sketches' capacity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.audits import queries
from riskmart.audits.sketches import (
    PERCENTILES,
    estimate_distinct_customers,
    find_heavy_hitter_customers,
    estimate_numeric_quantiles,
)
from riskmart.sources.feeds import FINANCIALS


def assert_distinct_counts(estimates_df, pdfs_by_feed):
    exact = {}
    for feed, pdf in pdfs_by_feed.items():
        pdf = pdf.dropna(subset="customer_id")
        dates = pdf.snapshot_date.astype(str)
        for periods in (dates.str[:7], dates.str[:4], dates.map(lambda _: "all")):
            for period, ids in pdf.customer_id.groupby(periods):
                exact[feed, period] = (len(ids), ids.nunique())
    estimates = {(row.feed, row.period): row for row in estimates_df.collect()}
    assert estimates.keys() == exact.keys()
    for key, (row_count, distinct_count) in exact.items():
        assert estimates[key].row_count == row_count
        assert estimates[key].customers == pytest.approx(
            distinct_count, rel=0.03, abs=1
        )


def assert_quantiles(estimates_df, pdf):
    rows = estimates_df.collect()
    columns = [
        f.name for f in FINANCIALS.fields if f.numeric and pdf[f.name].notna().any()
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (c, p) for c in columns for p in PERCENTILES
    )
    for name, percentile, count, value in rows:
        values = np.sort(pdf[name].dropna().to_numpy(float))
        first = np.searchsorted(values, value) + 1
        last = np.searchsorted(values, value, "right")
        target_rank = percentile * count / 100
        tolerance = 0.001 * count + 1
        assert count == len(values) and first <= last
        assert first - tolerance <= target_rank <= last + tolerance


def assert_heavy_hitters(estimates_df, customer_ids):
    exact = customer_ids.dropna().value_counts()
    estimates = estimates_df.collect()
    total = exact.sum()
    reported_ids = {row.customer_id for row in estimates}
    assert set(exact[exact >= 0.005 * total].index) <= reported_ids
    assert reported_ids <= set(exact[exact >= 0.0025 * total].index)
    for customer_id, estimate, total_rows in estimates:
        assert (
            total_rows == total
            and abs(estimate - exact[customer_id]) <= 0.001 * total + 1
        )


def test_heavy_hitters_and_distinct_counts_on_skewed_input(spark):
    df = spark.range(300_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 199 = 1 THEN NULL
            WHEN id > 298400 AND id % 3 > 0 OR id < 700 THEN 'just enough'
            WHEN id % 301 = 2 THEN 'too few' ELSE string(id div 2) END AS customer_id""",
        "add_months(DATE '2023-01-01', int(id % 14)) AS snapshot_date",
    )
    pdf = df.toArrow().to_pandas()
    assert_heavy_hitters(find_heavy_hitter_customers(df), pdf.customer_id)
    assert_distinct_counts(estimate_distinct_customers({"feed": df}), {"feed": pdf})


def test_approximate_quantiles_on_large_input(spark):
    income = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 1_000_000)
    df = spark.range(200_000, numPartitions=7).withColumns(
        {
            **dict.fromkeys(FINANCIALS.columns, F.lit(None).cast("int")),
            "annual_income": income,
        }
    )
    assert_quantiles(
        estimate_numeric_quantiles(df, FINANCIALS), df.toArrow().to_pandas()
    )
