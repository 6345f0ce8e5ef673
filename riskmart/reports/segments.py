"""Default rates by borrower segment, and the impact of credit policy cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.functions.features import ratio, recode
from riskmart.functions.months import month_number
from riskmart.operators.assembly import CUSTOMER_MONTH
from riskmart.operators.features import CREDIT_MIX_SCORES
from riskmart.operators.ranks import unpivot_numeric, quantile_steps, running_totals
from riskmart.sources.workspace import materialize

AFFORDABILITY_MEASURES = ("debt_to_income", "emi_to_income")

MIN_DEALER_LABELS = 10
"""Minimum labelled loans for a customer to count as a dealer. No private borrower has this many."""


def _outcome_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum("label").alias("defaults")]


def _outcome_rollup_aggregates() -> list[Column]:
    row_count = F.sum("row_count")
    defaults = F.sum("defaults")
    default_rate = (defaults / row_count).alias("default_rate")
    return [row_count.alias("row_count"), defaults.alias("defaults"), default_rate]


def default_rate_cube(training_df: DataFrame) -> DataFrame:
    """Cube default rates by age group, credit mix and payday loan flag; ``all`` marks subtotals."""
    credit_mix_by_score = {score: name for name, score in CREDIT_MIX_SCORES.items()}
    dimensions = {
        "age_group": F.col("age_group"),
        "credit_mix": recode(F.col("credit_mix_score"), credit_mix_by_score),
        "payday": recode(F.col("has_payday_loan"), {1: "yes", 0: "no"}),
    }
    group_cols = [
        F.coalesce(value, F.lit("unknown")).alias(name)
        for name, value in dimensions.items()
    ]
    segment_counts = training_df.groupBy(*group_cols).agg(*_outcome_aggregates())
    return (
        segment_counts.cube(*dimensions)
        .agg(*_outcome_rollup_aggregates())
        .fillna("all")
    )


def loan_type_default_rates(training_df: DataFrame) -> DataFrame:
    """Return the default rate per loan type held, and its ``lift`` over the overall rate."""
    counts = training_df.groupBy("type_of_loan").agg(*_outcome_aggregates())
    overall_rate = counts.agg(ratio(F.sum("defaults"), F.sum("row_count"))).scalar()
    loan_types = F.transform(
        F.split("type_of_loan", ","), lambda loan_type: F.trim(loan_type)
    )
    return (
        counts.withColumn(
            "loan_type", F.explode(F.array_remove(F.array_distinct(loan_types), ""))
        )
        .groupBy("loan_type")
        .agg(*_outcome_rollup_aggregates())
        .withColumn("lift", F.try_divide("default_rate", overall_rate))
    )


def dealer_outcomes(
    labels: DataFrame, least_labels: int = MIN_DEALER_LABELS
) -> DataFrame:
    """Compare actual and expected defaults for customers with at least ``least_labels`` labels.

    Labels are deduplicated per loan and month, keeping the worst, and null loan IDs are dropped.
    ``z_score`` is the excess defaults in standard deviations, assuming each loan defaults at the
    rate of all other customers' loans in the same month. Months with no such loans are excluded
    from the comparison. A score above 3 is unlikely to be due to chance. Only the portfolio totals,
    one row per month, are broadcast.
    """
    loans = labels.dropna(subset="loan_id").groupBy("loan_id", SNAPSHOT_DATE)
    loans = loans.agg(
        F.min("customer_id").alias("customer_id"), F.max("label").alias("label")
    )
    customer_months = materialize(
        loans.groupBy(*CUSTOMER_MONTH).agg(*_outcome_aggregates())
    )
    row_count = F.col("row_count")
    defaults = F.col("defaults")
    monthly_totals = customer_months.groupBy(SNAPSHOT_DATE).agg(
        F.sum(row_count).alias("book_rows"), F.sum(defaults).alias("book_defaults")
    )
    peer_rate = ratio(F.col("book_defaults") - defaults, F.col("book_rows") - row_count)
    excess = F.sum(defaults - row_count * peer_rate)
    variance = F.sum(row_count * peer_rate * (1 - peer_rate))
    return (
        customer_months.dropna(subset="customer_id")
        .join(F.broadcast(monthly_totals), SNAPSHOT_DATE)
        .groupBy("customer_id")
        .agg(
            *_outcome_rollup_aggregates(),
            F.sum(row_count * peer_rate).alias("expected_defaults"),
            ratio(excess, F.sqrt(variance)).alias("z_score"),
        )
        .filter(row_count >= least_labels)
    )


def approval_cutoffs(
    training_df: DataFrame,
    measures: Sequence[str] = AFFORDABILITY_MEASURES,
    steps: int = 20,
) -> DataFrame:
    """Return the exact cutoff and approved/declined defaults per measure and approval target."""
    long_df = unpivot_numeric(training_df, measures, "measure", keep=["label"]).dropna(
        subset="value"
    )
    counts = long_df.groupBy("measure", "value").agg(*_outcome_aggregates())
    approved = F.col("row_count_upto")
    approved_defaults = F.col("defaults_upto")
    return (
        running_totals(counts, ["measure"], "value", ["row_count", "defaults"])
        .withColumn("step", F.explode(quantile_steps("row_count", steps)))
        .select(
            "measure",
            (F.col("step") * 100 / steps).cast("int").alias("target_percent"),
            F.col("value").alias("cutoff"),
            approved.alias("approved"),
            approved_defaults.alias("approved_defaults"),
            (F.col("defaults_total") - approved_defaults).alias("declined_defaults"),
            (approved_defaults / approved).alias("default_rate"),
        )
    )


def activity_before_label(
    labels: DataFrame, clicks: DataFrame, lookback_months: int = 9
) -> DataFrame:
    """Summarize clickstream activity by label and number of months before the label date.

    Both sides are pre-aggregated by customer and month before the join, with label counts used as
    weights. This avoids join skew from dealers with very many loans.
    """
    decimal_type = "decimal(38,0)"
    click_total = F.col("clickstream_total").cast("long")
    month = month_number(F.col(SNAPSHOT_DATE))
    weights = (
        labels.groupBy(*CUSTOMER_MONTH, "label")
        .agg(F.count("*").alias("weight"))
        .select("customer_id", "label", "weight", month.alias("label_month"))
    )
    activity = (
        clicks.groupBy(*CUSTOMER_MONTH)
        .agg(
            F.count(click_total).alias("pairs"),
            F.sum(click_total.cast(decimal_type)).alias("sum"),
            F.sum((click_total * click_total).cast(decimal_type)).alias("squares"),
        )
        .filter(F.col("pairs") > 0)
    )
    moments = (
        weights.join(activity, "customer_id")
        .withColumn("months_before", F.col("label_month") - month)
        .filter(F.col("months_before").between(0, lookback_months))
        .groupBy("label", "months_before")
        .agg(
            *(
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in ("pairs", "sum", "squares")
            ),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("mean_total", F.col("sum").cast("double") / F.col("pairs"))
    )
    # Shift by an integer near the mean so the subtraction is exact (no catastrophic cancellation).
    pairs = F.col("pairs")
    shift = F.col("mean_total").cast("decimal(11,0)")
    sum_dev = (F.col("sum") - pairs * shift).cast("double")
    sum_sq_dev = (
        F.col("squares") - 2 * shift * F.col("sum") + pairs * shift * shift
    ).cast("double")
    stddev = F.sqrt(ratio(sum_sq_dev - sum_dev * sum_dev / pairs, pairs - 1))
    return moments.select(
        "label",
        "months_before",
        "pairs",
        "customers",
        "mean_total",
        stddev.alias("stddev_total"),
    )
