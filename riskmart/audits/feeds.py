"""Feed audits: ingest reconciliation, volume checks, column profiling and cleaning outcomes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, fill_missing_dates
from riskmart.frames import quote_identifier, create_literal_df, union_all
from riskmart.functions.features import ratio
from riskmart.functions.rules import null_if_invalid
from riskmart.functions.text import parse_date_column
from riskmart.operators.ingest import INGEST_OUTCOMES, ingest_outcome, snapshot_text
from riskmart.sources.feeds import SSN_PATTERN, Feed, Field


def audit_ssn_formats(bronze_attributes: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count valid, malformed and missing social security numbers per snapshot."""
    is_valid = F.col("ssn").rlike(SSN_PATTERN)
    counts = bronze_attributes.groupBy(SNAPSHOT_DATE).agg(
        F.count_if(is_valid).alias("valid"),
        F.count_if(~is_valid).alias("malformed"),
        F.count_if(F.col("ssn").isNull()).alias("missing"),
    )
    return fill_missing_dates(counts, dates)


def reconcile_ingest(
    raw_feeds: Mapping[Feed, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Count each feed's raw rows by outcome: ingested, or the reason they were excluded."""
    outcome = ingest_outcome(F.col("text"), F.col("day"), months)
    # Aggregate first so that each of the few distinct date strings is parsed once, not once per row.
    date_strings = union_all(
        df.select(F.lit(feed.name).alias("feed"), snapshot_text().alias("text"))
        for feed, df in raw_feeds.items()
    )
    counts = (
        date_strings.groupBy("feed", "text")
        .count()
        .withColumn("day", parse_date_column(F.col("text")))
        .select("feed", outcome.alias("outcome"), "count")
    )
    zero_counts = [
        (feed.name, name, 0) for feed in raw_feeds for name in INGEST_OUTCOMES
    ]
    return (
        counts.union(create_literal_df(counts.sparkSession, zero_counts, counts.schema))
        .groupBy("feed", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )


def check_volumes(
    tables: Mapping[str, DataFrame],
    dates: Sequence[date],
    lookback: int = 3,
    tolerance: float = 0.3,
) -> DataFrame:
    """Compare each snapshot's row count with the median of the previous ``lookback`` snapshots.

    A partial or duplicated export loads without error, but is flagged here as a ``drop`` or a
    ``surge``. Using the median stops one anomalous month from causing a false alert in the next.
    """

    def count_rows(name: str) -> DataFrame:
        row_counts = (
            tables[name].groupBy(SNAPSHOT_DATE).agg(F.count("*").alias("row_count"))
        )
        return fill_missing_dates(row_counts, dates).select(
            F.lit(name).alias("feed"), "*"
        )

    counts = union_all(map(count_rows, tables))
    window = (
        Window.partitionBy("feed").orderBy(SNAPSHOT_DATE).rowsBetween(-lookback, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "empty")
        .when(baseline.isNull(), "no_history")
        .when(row_count - baseline > baseline * tolerance, "surge")
        .when(baseline - row_count > baseline * tolerance, "drop")
        .otherwise("ok")
    )
    return counts.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(window)
    ).withColumns({"change": ratio(row_count - baseline, baseline), "verdict": status})


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and maximum length in one pass.

    Empty strings count as null. Map-side aggregation keeps constant columns cheap to shuffle.
    """
    spark, value = df.sparkSession, F.col("value")
    string_values = F.array(
        *(F.col(quote_identifier(name)).cast("string") for name in df.columns)
    )
    is_non_empty = value != ""
    profile = (
        df.select(F.posexplode(string_values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_non_empty, 0).otherwise(F.col("count"))).alias(
                "null_count"
            ),
            F.count_if(is_non_empty).alias("distinct_count"),
            F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
        )
    )
    names_df = create_literal_df(
        spark, enumerate(df.columns), "index int, column_name string"
    )
    return (
        names_df.join(profile, "index", "left")
        .drop("index")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("is_constant", F.col("distinct_count") <= 1)
    )


def _count_cleaning_outcomes(field: Field) -> Column:
    """Build an aggregate struct that counts a field's values by cleaning outcome."""
    typed_col = F.col(f"{field.name}_typed")
    non_null_count = F.count(field.name)
    parsed_count = F.count(typed_col)
    valid_count = (
        F.count(null_if_invalid(field.rule, typed_col)) if field.rule else parsed_count
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (F.count("*") - non_null_count).alias("missing"),
        (non_null_count - parsed_count).alias("unreadable"),
        (parsed_count - valid_count).alias("rejected"),
        valid_count.alias("kept"),
    )


def audit_cleaning(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, unreadable, rejected and kept values for each column cleaning can set to null.

    Uses the feed's own parsers and validation rules, so it cannot drift from the silver tables.
    """
    fields = [
        field for field in feed.fields if field.stored and (field.numeric or field.rule)
    ]
    typed_df = bronze.withColumns(
        {f"{field.name}_typed": feed.typed(field) for field in fields}
    )
    return typed_df.agg(
        F.array(*map(_count_cleaning_outcomes, fields)).alias("fates")
    ).select(F.inline("fates"))
