"""Join key quality checks for the gold layer.

None of these checks executes the join it audits. Each counts rows per key and multiplies the
counts, so it stays cheap even when duplicate keys would make the join itself explode.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, fill_missing_dates, shift_months
from riskmart.frames import quote_identifier, union_all
from riskmart.functions.features import binary_flag
from riskmart.functions.months import month_number, months_before
from riskmart.operators.assembly import CUSTOMER_MONTH, LABEL_OFFSET_MONTHS
from riskmart.sources.workspace import materialize

RECENT_MONTHS = 6
"""Customers are reviewed twice a year, so an older record has missed a review."""


def find_duplicate_keys(silver: DataFrame, entity_col: str) -> DataFrame:
    """Return duplicate (entity, date) keys with their total and distinct (``versions``) row counts."""
    key_cols = [entity_col, SNAPSHOT_DATE]
    duplicate_keys = materialize(
        silver.dropna(subset=entity_col).groupBy(*key_cols).count().filter("count > 1")
    )
    grouped = silver.join(duplicate_keys, key_cols, "left_semi").groupBy(
        *map(quote_identifier, silver.columns)
    )
    return (
        grouped.agg(F.count("*").alias("_copies"))
        .groupBy(F.col(entity_col).alias("entity_id"), SNAPSHOT_DATE)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
    )


def _count_rows_per_customer_month(
    loans: DataFrame, other_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per customer and month in ``loans`` and in each of the other tables."""
    joinable_tables = {
        name: df.dropna(subset="customer_id") for name, df in other_tables.items()
    }
    tables = {"loans": loans, **joinable_tables}
    tagged_df = union_all(
        df.select(*CUSTOMER_MONTH, F.lit(i).alias("table"))
        for i, df in enumerate(tables.values())
    )
    count_exprs = [
        F.count_if(F.col("table") == i).alias(name) for i, name in enumerate(tables)
    ]
    return tagged_df.groupBy(*CUSTOMER_MONTH).agg(*count_exprs)


def audit_join_coverage(
    loans: DataFrame, customer_tables: Mapping[str, DataFrame], dates: Sequence[date]
) -> DataFrame:
    """Count, per month, the loan rows that match each customer table and the join's output rows."""
    loan_rows = F.col("loans")
    match_flags = {name: binary_flag(F.col(name) > 0) for name in customer_tables}
    fan_out = reduce(
        operator.mul, (F.greatest(name, F.lit(1)) for name in customer_tables)
    )
    counts = (
        _count_rows_per_customer_month(loans, customer_tables)
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.sum(loan_rows).alias("loan_rows"),
            *(
                F.sum(loan_rows * flag).alias(f"with_{name}")
                for name, flag in match_flags.items()
            ),
            F.sum(reduce(operator.mul, match_flags.values(), loan_rows)).alias(
                "with_all"
            ),
            F.sum(F.when(loan_rows > 0, loan_rows * fan_out)).alias(
                "feature_store_rows"
            ),
        )
    )
    return fill_missing_dates(counts, dates)


def audit_record_staleness(loans: DataFrame, records: DataFrame) -> DataFrame:
    """Count loan rows per month, bucketed by the age in months of the customer's latest record."""
    month = month_number(F.col(SNAPSHOT_DATE))
    age = F.col("age")
    loan_rows = F.col("loans")
    # Each window partition has one row per month, regardless of how many loans the customer has.
    customer_window = Window.partitionBy("customer_id").orderBy(SNAPSHOT_DATE)
    latest_record_month = F.max(F.when(F.col("records") > 0, month)).over(
        customer_window
    )
    age_buckets = {
        "same_month": age == 0,
        "recent": age.between(1, RECENT_MONTHS),
        "stale": age > RECENT_MONTHS,
        "never": age.isNull(),
    }
    rows_with_record = F.sum(loan_rows * binary_flag(age.isNotNull()))
    return (
        _count_rows_per_customer_month(loans, {"records": records})
        .withColumn("age", month - latest_record_month)
        .filter(loan_rows > 0)
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.sum(loan_rows).alias("loan_rows"),
            *(
                F.sum(loan_rows * binary_flag(condition)).alias(name)
                for name, condition in age_buckets.items()
            ),
            F.try_divide(F.sum(loan_rows * age), rows_with_record).alias("mean_age"),
        )
    )


def _find_join_fan_outs(customer_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fan-out factor of the few customer-months whose duplicates multiply loan rows."""
    empty_df = next(iter(customer_tables.values())).limit(0)
    fan_out = reduce(
        operator.mul, (F.greatest(name, F.lit(1)) for name in customer_tables)
    )
    counts = _count_rows_per_customer_month(empty_df, customer_tables).withColumn(
        "fan_out", fan_out
    )
    return materialize(counts.filter("fan_out > 1").select(*CUSTOMER_MONTH, "fan_out"))


def audit_training_pairs(
    labels: DataFrame,
    loans: DataFrame,
    customer_tables: Mapping[str, DataFrame],
    dates: Sequence[date],
    offset: int = LABEL_OFFSET_MONTHS,
) -> DataFrame:
    """Count unmatched labels, rows after join fan-out and suspect pairs per label date.

    A pair is suspect if its features are not from the loan's first month, are already overdue, or
    belong to a different customer than the label. ``dates`` must be month starts. ``loans`` holds
    the loan features; each row is weighted by the number of feature store rows that joining it to
    ``customer_tables`` would produce.
    """
    weight = F.coalesce("fan_out", F.lit(1))
    fan_outs = _find_join_fan_outs(customer_tables)
    weighted_loans = loans.dropna(subset="loan_id").join(
        fan_outs, list(CUSTOMER_MONTH), "left"
    )
    label_side = labels.select("loan_id", *CUSTOMER_MONTH, F.lit(1).alias("labels"))
    feature_side = weighted_loans.select(
        "loan_id",
        "customer_id",
        months_before(F.col(SNAPSHOT_DATE), -offset).alias(SNAPSHOT_DATE),
        weight.alias("features"),
        (weight * binary_flag(F.col("mob") != 0)).alias("not_at_start"),
        (weight * F.col("is_overdue")).alias("already_overdue"),
    )
    suspect_cols = ["not_at_start", "already_overdue"]
    sum_exprs = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("labels", "features", *suspect_cols)
    ]
    label_rows = F.col("labels")
    pair_count = F.col("labels") * F.col("features")
    counts = (
        union_all([label_side, feature_side])
        .groupBy("loan_id", *CUSTOMER_MONTH)
        .agg(*sum_exprs)
        .groupBy("loan_id", SNAPSHOT_DATE)
        .agg(*sum_exprs, F.sum(pair_count).alias("same_customer"))
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.sum(label_rows).alias("labels"),
            F.sum(label_rows * binary_flag(F.col("features") == 0)).alias(
                "unpaired_labels"
            ),
            F.sum(pair_count).alias("training_rows"),
            *(F.sum(label_rows * F.col(name)).alias(name) for name in suspect_cols),
            F.sum(pair_count - F.col("same_customer")).alias("other_customer"),
        )
    )
    return fill_missing_dates(
        counts, [day for day in dates if shift_months(day, -offset) in dates]
    )
