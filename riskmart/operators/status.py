"""Per-loan status summaries, whose merge is idempotent and order-independent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.functions.delinquency import DEFAULT_DPD

LAST_SNAPSHOT = "last_snapshot"


def to_row_statuses(loans: DataFrame) -> DataFrame:
    """Convert each silver loan row to a partial status for ``merge_statuses``."""
    default_dates = F.when(F.col("dpd") >= DEFAULT_DPD, F.array(SNAPSHOT_DATE))
    return loans.filter(F.col("loan_id").isNotNull()).select(
        "loan_id",
        F.col(SNAPSHOT_DATE).alias(LAST_SNAPSHOT),
        F.col("dpd").alias("current_dpd"),
        F.col("dpd").alias("max_dpd"),
        default_dates.alias("default_dates"),
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge to one status per loan. ``default_dates`` holds distinct snapshots, so it stays small."""
    latest = F.max(F.struct(LAST_SNAPSHOT, "current_dpd"))
    default_dates = F.array_distinct(F.flatten(F.collect_set("default_dates")))
    return statuses.groupBy("loan_id").agg(
        latest[LAST_SNAPSHOT].alias(LAST_SNAPSHOT),
        latest["current_dpd"].alias("current_dpd"),
        F.max("max_dpd").alias("max_dpd"),
        F.array_min(default_dates).alias("first_default_date"),
        F.size(default_dates).alias("months_in_default"),
        F.sort_array(default_dates).alias("default_dates"),
    )
