"""Single-pass approximate aggregates that shuffle small sketches, not rows, regardless of skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import union_all
from riskmart.sources.feeds import Feed

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_HLL_PRECISION = 14
"""Gives a standard error of 0.8% at 8 kB per sketch."""

_QUANTILE_ACCURACY = 2_000
"""Bounds the rank error to 0.05% of the value count."""

_MAX_TRACKED_ITEMS = 6_000
"""Bounds the error in a frequent item's count to 0.05% of the row count."""

_MERGE_BUCKETS = 256


def estimate_distinct_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and estimated distinct customers per month, year and overall.

    Only the monthly HyperLogLog sketches are built from rows. Years and the total are their unions.
    """
    # Hash ids first because the sketch would skip the empty string, which is a valid customer id.
    hashed_ids = union_all(
        df.dropna(subset="customer_id").select(
            F.lit(name).alias("feed"),
            SNAPSHOT_DATE,
            F.xxhash64("customer_id").alias("id"),
        )
        for name, df in tables.items()
    )
    monthly_sketches = hashed_ids.groupBy("feed", SNAPSHOT_DATE).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
    )
    date_str = F.col(SNAPSHOT_DATE).cast("string")
    periods = F.array(
        F.substring(date_str, 1, 7), F.substring(date_str, 1, 4), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("feed", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_numeric_quantiles(
    bronze: DataFrame, feed: Feed, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of a feed's numeric columns after parsing and before validation."""
    fields = [field for field in feed.fields if field.numeric]
    typed_df = bronze.select(*(feed.typed(field).alias(field.name) for field in fields))
    numeric_values = F.array(*(F.col(field.name).cast("double") for field in fields))
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        typed_df.select(F.posexplode(numeric_values).alias("column", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("column")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "column", "value_count", F.posexplode("estimates").alias("step", "value")
        )
        .select(
            F.lit([field.name for field in fields])[F.col("column")].alias(
                "column_name"
            ),
            F.lit(list(percentiles))[F.col("step")].alias("percentile"),
            "value_count",
            "value",
        )
    )


def find_heavy_hitter_customers(
    loans: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all customers with at least ``min_share`` of the rows, and none below half that share.

    The sketch's error is too large for a share below 0.2%.
    """
    threshold = 0.75 * min_share
    max_items = F.lit(_MAX_TRACKED_ITEMS)
    # Merge partition sketches in buckets first, so that no single task has to merge all of them.
    bucket_sketches = (
        loans.dropna(subset="customer_id")
        .select("customer_id", (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(
            F.call_function("approx_top_k_accumulate", "customer_id", max_items).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    merged_sketch = bucket_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(1 / threshold) + 1)
    )
    estimates = merged_sketch.select(
        F.inline(top_k).alias("customer_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
