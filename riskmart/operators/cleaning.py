"""Bronze-to-silver transformations. Cleaning nulls out invalid values and never drops a row."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.functions.delinquency import (
    days_past_due,
    first_missed_date,
    installments_missed,
)
from riskmart.functions.rules import null_if_invalid
from riskmart.sources.feeds import LOANS, Feed


def require_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``ValueError`` if any feed column is missing."""
    missing = [name for name in feed.columns if name not in rows.columns]
    if missing:
        raise ValueError(f"source {feed.name} lacks the columns {', '.join(missing)}")
    return rows


# Cached because building an expression takes many JVM calls and the result is session-independent.
@cache
def _typed_columns(feed: Feed) -> dict[str, Column]:
    return {field.name: feed.typed(field) for field in feed.fields}


@cache
def _validated_columns(feed: Feed) -> dict[str, Column]:
    fields_with_rules = [field for field in feed.fields if field.rule]
    return {
        field.name: null_if_invalid(field.rule, F.col(field.name))
        for field in fields_with_rules
    }


def enforce_schema(rows: DataFrame, feed: Feed) -> DataFrame:
    """Cast each feed column to its declared type. Other columns pass through."""
    return require_columns(rows, feed).withColumns(_typed_columns(feed))


def apply_rules(rows: DataFrame, feed: Feed) -> DataFrame:
    """Null out typed values that fail the feed's validation rules."""
    return rows.withColumns(_validated_columns(feed))


def fill_defaults(rows: DataFrame, feed: Feed) -> DataFrame:
    """Fill defaults in columns where null has a known meaning: nothing paid, or no other loan."""
    defaults = {
        field.name: field.default for field in feed.fields if field.default is not None
    }
    return rows.fillna(defaults) if defaults else rows


def drop_unstored_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Drop PII columns, and loan terms that no downstream table uses."""
    return rows.drop(*(field.name for field in feed.fields if not field.stored))


def add_delinquency(loans: DataFrame) -> DataFrame:
    """Add months on book, installments missed, the first missed date and days past due."""
    snapshot = F.col(SNAPSHOT_DATE)
    overdue = F.col("overdue_amt")
    return (
        loans.withColumns(
            {
                "mob": F.col("installment_num"),
                "installments_missed": installments_missed(overdue, F.col("due_amt")),
            }
        )
        .withColumn(
            "first_missed_date",
            first_missed_date(snapshot, F.col("installments_missed")),
        )
        .withColumn("dpd", days_past_due(snapshot, F.col("first_missed_date"), overdue))
    )


def to_silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Transform a feed from bronze to silver, producing one output row per input row."""
    df = bronze
    for step in (enforce_schema, apply_rules, fill_defaults, drop_unstored_columns):
        df = step(df, feed)
    return add_delinquency(df) if feed is LOANS else df
