"""Feature monitoring reports: information value, population stability and correlation."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import quote_identifier
from riskmart.functions.features import binary_flag
from riskmart.operators.features import MAIN_FEATURES
from riskmart.operators.ranks import unpivot_numeric, quantile_steps, running_totals

DRIFT_FEATURES = (
    "annual_income",
    "interest_rate",
    "num_credit_inquiries",
    "outstanding_debt",
    "debt_to_income",
    "emi_to_income",
)

_DECILES = 10
_SMOOTHING = 0.5
"""Pseudocount added to every bin to avoid log(0) for empty bins."""


def _smoothed_share(
    bin_count: Column, total_count: Column, num_bins: Column | int
) -> Column:
    return (bin_count + _SMOOTHING) / (total_count + _SMOOTHING * num_bins)


def information_values(
    training_df: DataFrame, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Compute each feature's weight of evidence per exact decile, and its information value.

    Nulls are assigned to bin 0, and equal values always share a bin.
    """
    value_counts = (
        unpivot_numeric(training_df, features, "feature", keep=["label"])
        .groupBy("feature", "value")
        .agg(
            F.count("value").alias("known"),
            F.count_if(F.col("label") == 0).alias("goods"),
            F.count_if(F.col("label") == 1).alias("bads"),
        )
    )
    decile = F.expr(f"1 + {_DECILES} * (known_upto - known) div known_total").cast(
        "int"
    )
    bin_counts = (
        running_totals(value_counts, ["feature"], "value", ["known"])
        .groupBy(
            "feature", F.when(F.col("value").isNull(), 0).otherwise(decile).alias("bin")
        )
        .agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    )
    feature_window = Window.partitionBy("feature")
    good_share, bad_share = (
        _smoothed_share(
            F.col(name),
            F.sum(name).over(feature_window),
            F.count("*").over(feature_window),
        )
        for name in ("goods", "bads")
    )
    return (
        bin_counts.withColumns(
            {"woe": F.ln(good_share / bad_share), "gap": good_share - bad_share}
        )
        .withColumn(
            "information_value", F.sum(F.col("gap") * F.col("woe")).over(feature_window)
        )
        .drop("gap")
    )


def _decile_edges(values_df: DataFrame) -> DataFrame:
    """Return an array of the nine exact decile cut points for each feature with non-null values."""
    value_counts = (
        values_df.dropna(subset="value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )
    return (
        running_totals(value_counts, ["feature"], "value", ["n"])
        .withColumn("step", F.explode(quantile_steps("n", _DECILES)))
        .filter(F.col("step") < _DECILES)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")).alias("edges"))
    )


def population_stability(
    df: DataFrame, baseline_end: date, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month after the baseline.

    The bins are the baseline's exact deciles, plus one bin for nulls.
    """
    values_df = unpivot_numeric(df, features, "feature", keep=[SNAPSHOT_DATE])
    in_baseline = F.col(SNAPSHOT_DATE) <= baseline_end
    edges_df = F.broadcast(_decile_edges(values_df.filter(in_baseline)))
    value, bins = F.col("value"), range(_DECILES + 1)
    bin_index = sum(binary_flag(F.col("edges")[i] < value) for i in range(_DECILES - 1))
    histograms = (
        values_df.join(edges_df, "feature")
        .withColumn("bin", F.when(value.isNull(), _DECILES).otherwise(bin_index))
        .groupBy(
            "feature", F.when(~in_baseline, F.col(SNAPSHOT_DATE)).alias(SNAPSHOT_DATE)
        )
        .agg(
            F.count("*").alias("row_count"),
            F.array(*(F.count_if(F.col("bin") == i) for i in bins)).alias("counts"),
        )
        .withColumn(
            "shares",
            F.transform(
                "counts", lambda n: _smoothed_share(n, F.col("row_count"), len(bins))
            ),
        )
    )
    baseline_first_window = Window.partitionBy("feature").orderBy(
        F.asc_nulls_first(SNAPSHOT_DATE)
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x)
    return (
        histograms.withColumn("baseline", F.first("shares").over(baseline_first_window))
        .filter(F.col(SNAPSHOT_DATE).isNotNull())
        .select("feature", SNAPSHOT_DATE, "row_count", psi.alias("psi"))
    )


def correlation_matrix(
    training_df: DataFrame, columns: Sequence[str] = ("label", *MAIN_FEATURES)
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are non-null."""
    numeric_df = training_df.select(*(F.col(name).cast("double") for name in columns))

    def build_correlation_sql(a: str, b: str) -> str:
        x, y = quote_identifier(a), quote_identifier(b)
        both_vary = " AND ".join(
            f"min({column}) FILTER (WHERE {other} IS NOT NULL) "
            f"< max({column}) FILTER (WHERE {other} IS NOT NULL)"
            for column, other in ((x, y), (y, x))
        )
        pearson = f"try_divide(regr_sxy({x}, {y}), sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})))"
        return f"struct(count({x}, {y}) AS pairs, if({both_vary}, {pearson}, NULL) AS correlation)"

    pairs = list(combinations(sorted(columns), 2))
    stats_df = numeric_df.selectExpr(
        f"array({', '.join(build_correlation_sql(*pair) for pair in pairs)}) AS found"
    )
    name_cols = (F.lit(list(names))[F.col("pos")] for names in zip(*pairs))
    correlations_df = stats_df.select(F.posexplode("found")).select(*name_cols, "col.*")
    return correlations_df.toDF("column_a", "column_b", "pairs", "correlation")
