"""Raw-to-bronze ingestion: select the requested snapshots and otherwise leave the data as is."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, Calendar, MonthsFrom, is_in_dates, parse_dates
from riskmart.frames import quote_identifier
from riskmart.functions.text import MIDNIGHT_PATTERN
from riskmart.operators.cleaning import to_silver
from riskmart.sources.feeds import Feed

INGEST_OUTCOMES = ("no_date", "outside_range", "not_month_start", "ingested")
NO_DATE, OUTSIDE_RANGE, NOT_MONTH_START, INGESTED = INGEST_OUTCOMES


def snapshot_text() -> Column:
    """Return the raw snapshot date as a string."""
    return F.col(SNAPSHOT_DATE).cast("string")


def _parse_snapshot_text() -> tuple[Column, Column]:
    """Return the date string and whether it is at midnight, as a valid snapshot must be."""
    # Given a nullable string, Spark infers a filter that makes the CSV reader skip short records
    # before it can reject them as malformed.
    date_str = F.coalesce(snapshot_text(), F.lit(""))
    return date_str, date_str.rlike(MIDNIGHT_PATTERN)


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Cast ``snapshot_date`` to a date, dropping rows that do not match the midnight pattern."""
    date_str, is_midnight = _parse_snapshot_text()
    return df.filter(is_midnight).withColumn(SNAPSHOT_DATE, date_str.try_cast("date"))


def is_on_snapshot_dates(dates: Calendar) -> Column:
    """Return a non-null predicate that is true for the raw rows ``select_snapshots`` keeps."""
    date_str, is_midnight = _parse_snapshot_text()
    return (is_midnight & is_in_dates(dates, date_str.try_cast("date"))).eqNullSafe(
        True
    )


def ingest_outcome(date_str: Column, parsed_date: Column, months: Calendar) -> Column:
    """Classify a date string and its parsed date as the first matching ``INGEST_OUTCOMES`` value."""
    month = F.trunc(parsed_date, "month")
    if isinstance(months, MonthsFrom) or not (months := parse_dates(months)):
        in_range = is_in_dates(months, month)
    else:
        in_range = month.between(months[0].replace(day=1), months[-1])
    return (
        F.when(parsed_date.isNull(), NO_DATE)
        .when(~in_range, OUTSIDE_RANGE)
        .when(
            is_in_dates(months, parsed_date) & date_str.rlike(MIDNIGHT_PATTERN),
            INGESTED,
        )
        .otherwise(NOT_MONTH_START)
    )


def select_snapshots(df: DataFrame, dates: Calendar) -> DataFrame:
    """Filter to raw rows whose snapshot date exactly matches one of ``dates``."""
    return with_snapshot_date(df).filter(is_in_dates(dates))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def to_bronze(df: DataFrame, dates: Calendar) -> DataFrame:
    """Select the given snapshots, lowercase column names and replace empty strings with null."""
    return select_snapshots(_lowercase_column_names(df), dates).replace("", None)


def raw_to_silver(df: DataFrame, feed: Feed, dates: Calendar) -> DataFrame:
    """Apply the equivalent of ``to_bronze`` then ``to_silver``, for when bronze is not persisted.

    Empty strings already parse to null as numbers, so they are replaced only in the other columns.
    """
    selected = select_snapshots(_lowercase_column_names(df), dates)
    numeric_cols = {field.name for field in feed.fields if field.numeric}
    non_numeric_cols = [
        quote_identifier(name) for name in selected.columns if name not in numeric_cols
    ]
    return to_silver(selected.replace("", None, non_numeric_cols), feed)
