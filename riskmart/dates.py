"""Parse date arguments and build snapshot date ranges, filters and date spines."""

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_DATE = "snapshot_date"

HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2024, 12, 1)
"""Default range of months covered by jobs and reports."""

START_SETTING = "spark.riskmart.history.start"
END_SETTING = "spark.riskmart.history.end"
"""Spark session config keys that override the default range."""

DateLike = date | str

_DATE_ARGUMENT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def parse_date(value: DateLike) -> date:
    """Parse a date argument. Raises ``ValueError`` unless it is a valid year-month-day date."""
    match = _DATE_ARGUMENT.fullmatch(str(value))
    if match is None:
        raise ValueError(
            f"malformed date {value!r}: expected year-month-day, like 2023-01-01"
        )
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"malformed date {value!r}: {error}") from error


def parse_dates(values: Iterable[DateLike]) -> list[date]:
    """Parse date arguments and return the distinct dates in ascending order."""
    return sorted({parse_date(value) for value in values})


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_starts(
    start: DateLike = HISTORY_START, end: DateLike = HISTORY_END
) -> list[date]:
    """Return the first day of each month from ``start`` through ``end``; empty if reversed."""
    start_date = parse_date(start).replace(day=1)
    end_date = parse_date(end)
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [shift_months(start_date, offset) for offset in range(num_months)]


def get_history_months(spark: SparkSession) -> list[date]:
    """Return the months to ingest from raw feeds, according to the session config."""
    start = spark.conf.get(START_SETTING, str(HISTORY_START))
    return month_starts(start, spark.conf.get(END_SETTING, str(HISTORY_END)))


@dataclass(frozen=True)
class MonthsFrom:
    """An open-ended range of month start dates, beginning with the month of ``start``."""

    start: DateLike = HISTORY_START


Calendar = Iterable[DateLike] | MonthsFrom
"""The dates a job processes: either explicit dates or an open-ended monthly range."""


def date_range(start: DateLike, end: DateLike) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start_date = parse_date(start)
    end_date = parse_date(end)
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _date_literals(dates: Iterable[DateLike]) -> str:
    return ", ".join(f"DATE '{day}'" for day in parse_dates(dates))


def _date_array(dates: Iterable[DateLike]) -> Column:
    return F.expr(f"CAST(array({_date_literals(dates)}) AS ARRAY<DATE>)")


def is_in_dates(dates: Calendar, column: Column | str = SNAPSHOT_DATE) -> Column:
    """Build a predicate that checks whether a date column is one of the given dates."""
    if isinstance(dates, MonthsFrom):
        date_col = F.col(column) if isinstance(column, str) else column
        return (date_col >= parse_date(dates.start).replace(day=1)) & (
            F.dayofmonth(date_col) == 1
        )
    if not isinstance(column, str):
        return F.array_contains(_date_array(dates), column)
    literals = _date_literals(dates)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def collect_distinct_dates(df: DataFrame, column: str = SNAPSHOT_DATE) -> list[date]:
    """Collect the sorted distinct dates of a DataFrame already filtered to specific snapshots."""
    return parse_dates(day for (day,) in df.select(column).distinct().collect())


def date_spine(spark: SparkSession, dates: Iterable[DateLike]) -> DataFrame:
    """Build one ``snapshot_date`` row per date, so reports can include months with no data."""
    return spark.sql("SELECT 1").select(
        F.explode(_date_array(dates)).alias(SNAPSHOT_DATE)
    )


def fill_missing_dates(counts_df: DataFrame, dates: Iterable[DateLike]) -> DataFrame:
    """Left join per-``snapshot_date`` counts onto a date spine, filling gaps with zeros."""
    return (
        date_spine(counts_df.sparkSession, dates)
        .join(counts_df, SNAPSHOT_DATE, "left")
        .fillna(0)
    )
