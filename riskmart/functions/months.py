"""Calendar-month arithmetic on date columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: Column) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_before(date_col: Column, months: Column | int) -> Column:
    """Subtract ``months`` from a date, clamping to the last day of the target month."""
    return F.add_months(date_col, -months)


def month_starts_between(start: Column, end: Column) -> Column:
    """Return an array of the first day of each month from ``start`` through ``end``.

    Returns null, which explodes to no rows, if the range is reversed or either bound is null.
    """
    month_diff = month_number(end) - month_number(start)
    first_month = F.trunc(start, "month")
    offsets = F.when(month_diff >= 0, F.sequence(F.lit(0), month_diff))
    return F.transform(offsets, lambda offset: F.add_months(first_month, offset))
