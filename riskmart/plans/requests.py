"""Dry-run checks for backfill requests. No tables are built or written."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, date_spine, fill_missing_dates
from riskmart.frames import union_all
from riskmart.functions.months import month_number, month_starts_between
from riskmart.functions.text import BARE_DATE_PATTERN, parse_date_column
from riskmart.operators.assembly import LABEL_OFFSET_MONTHS
from riskmart.operators.ingest import with_snapshot_date

_RANGE_COLUMNS = ("start_date", "end_date")


def _parse_date_range(requests: DataFrame) -> DataFrame:
    """Parse the start and end dates as strictly as a backfill: no time component or padding."""
    return requests.withColumns(
        {
            name: parse_date_column(F.col(name), BARE_DATE_PATTERN)
            for name in _RANGE_COLUMNS
        }
    )


def _explode_months(requests: DataFrame) -> DataFrame:
    months = month_starts_between(*map(F.col, _RANGE_COLUMNS))
    return _parse_date_range(requests).select(
        "*", F.posexplode(months).alias("index", SNAPSHOT_DATE)
    )


def requested_months(requests: DataFrame) -> DataFrame:
    """Return each request's numbered snapshot dates. Invalid or reversed ranges yield no rows."""
    position = (F.col("index") + 1).alias("position")
    return _explode_months(requests).select("request_id", SNAPSHOT_DATE, position)


def validate_requests(
    requests: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each request's status and, if valid, how many snapshots and rows it would ingest.

    ``sources`` maps source names to raw DataFrames. Each source is counted once for all requests.
    """
    monthly_counts = (
        union_all(
            with_snapshot_date(df).select(F.lit(name).alias("feed"), SNAPSHOT_DATE)
            for name, df in sources.items()
        )
        .filter(F.day(SNAPSHOT_DATE) == 1)
        .groupBy("feed", SNAPSHOT_DATE)
        .count()
    )
    start, end = map(F.col, _RANGE_COLUMNS)
    status = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(F.col("source_name").isin(*sources), "ok")
        .otherwise("unknown_source")
    )
    month_count = F.greatest(month_number(end) - month_number(start) + 1, F.lit(0))
    in_range = F.col(SNAPSHOT_DATE).between(F.trunc(start, "month"), end)
    is_valid = F.col("status") == "ok"
    return (
        _parse_date_range(requests)
        .withColumn("status", status)
        .withColumn("snapshots", F.when(is_valid, month_count))
        .join(
            monthly_counts, (F.col("feed") == F.col("source_name")) & in_range, "left"
        )
        .groupBy("request_id", "status", "snapshots")
        .agg(F.when(is_valid, F.coalesce(F.sum("count"), F.lit(0))).alias("row_count"))
    )


def trainable_label_dates(
    requests: DataFrame, labels: DataFrame, stored_dates: Sequence[date]
) -> DataFrame:
    """Return each request's label dates that have a matching feature date, with label counts.

    Both dates must be in ``stored_dates``, and the feature date must not precede the start date.
    """
    label_counts = labels.groupBy(SNAPSHOT_DATE).agg(F.count("*").alias("label_rows"))
    feature_dates = (
        date_spine(labels.sparkSession, stored_dates)
        .toDF("feature_date")
        .filter(F.day("feature_date") == 1)
    )
    # Use month numbers because date arithmetic can overflow with a very large offset.
    offset = F.coalesce("label_offset_months", F.lit(LABEL_OFFSET_MONTHS)).cast("long")
    feature_month = month_number(F.col(SNAPSHOT_DATE)) - offset
    return (
        _explode_months(requests)
        .join(fill_missing_dates(label_counts, stored_dates), SNAPSHOT_DATE)
        .join(feature_dates, month_number(F.col("feature_date")) == feature_month)
        .filter(F.col("feature_date") >= F.col("start_date"))
        .withColumnRenamed(SNAPSHOT_DATE, "label_date")
        .select("request_id", "label_date", "feature_date", "label_rows")
    )
