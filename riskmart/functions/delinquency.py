"""Loan delinquency metrics derived from the amounts on a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.functions.features import bucketize

DEFAULT_DPD = 30
"""Days past due (DPD) at or above which a loan is considered in default."""

CURRENT = "current"
WORST = "90+"
UNKNOWN = "unknown"
DPD_BANDS = (CURRENT, "1-29", "30-59", "60-89", WORST)
DPD_EDGES = (1, 30, 60, 90)
DPD_BUCKETS = (*DPD_BANDS, UNKNOWN)


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of missed installments, rounded up; negative if the borrower prepaid.

    Returns 0 when nothing is due or the count overflows a 32-bit integer.
    """
    count = F.ceil(
        F.try_divide(overdue_amount.cast("double"), due_amount.cast("double"))
    )
    return F.coalesce(count.try_cast("int"), F.lit(0))


def first_missed_date(snapshot_date: Column, num_missed: Column) -> Column:
    """Return the date ``num_missed`` months earlier; null if none missed or before year 1."""
    months_since_year_one = (
        (F.year(snapshot_date) - 1) * 12 + F.month(snapshot_date) - 1
    )
    return F.when(
        num_missed.between(1, months_since_year_one),
        F.add_months(snapshot_date, -num_missed),
    )


def days_past_due(
    snapshot_date: Column, first_missed: Column, overdue_amount: Column
) -> Column:
    """Return days since the first missed installment; null if overdue but that date is unknown."""
    return F.when(
        overdue_amount > 0, F.datediff(snapshot_date, first_missed)
    ).otherwise(0)


def dpd_bucket(dpd: Column) -> Column:
    """Map days past due to one of the reporting buckets in ``DPD_BUCKETS``."""
    return F.coalesce(bucketize(dpd, DPD_EDGES, DPD_BANDS), F.lit(UNKNOWN))
