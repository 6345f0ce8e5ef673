"""Upsert late-arriving and corrected rows, keeping the latest correction per customer and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.frames import quote_identifier, union_all
from riskmart.operators.assembly import CUSTOMER_MONTH

CORRECTION_ID = "correction_id"
RECEIVED_AT = "received_at"
INTAKE_TYPES = {CORRECTION_ID: "bigint", RECEIVED_AT: "timestamp_ntz"}


def with_intake_types(corrections: DataFrame) -> DataFrame:
    """Cast the correction ID and received timestamp, which would sort as strings if read from CSV."""
    return corrections.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in INTAKE_TYPES.items()}
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per customer and month, breaking ties by highest ID.

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    latest_first = Window.partitionBy(*CUSTOMER_MONTH).orderBy(
        F.desc(RECEIVED_AT), F.desc(CORRECTION_ID)
    )
    return (
        corrections.filter(F.col("customer_id").isNotNull())
        .withColumn("_place", F.row_number().over(latest_first))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections, replacing all stored rows of a corrected key with its latest correction.

    Corrected rows keep their ``correction_id`` and ``received_at`` and are ranked again on the
    next run, so applying corrections is idempotent and order-independent.
    """
    stored = union_all([stored, corrections.limit(0)])
    is_original = F.col(CORRECTION_ID).isNull()
    unchanged = stored.filter(is_original).join(
        corrections, list(CUSTOMER_MONTH), "left_anti"
    )
    latest = latest_corrections(union_all([stored.filter(~is_original), corrections]))
    return union_all([latest, unchanged])


def replace_rows_by_key(
    df: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Remove the rows that match ``keys`` on its columns, then append ``replacements``."""
    unchanged = df.join(keys, keys.columns, "left_anti")
    return union_all([unchanged, replacements]).select(
        *map(quote_identifier, df.columns)
    )
