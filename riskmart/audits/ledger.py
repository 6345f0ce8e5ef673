"""Month-over-month consistency checks on loan histories.

Rows are first aggregated to one per loan and month, so the number of months bounds each window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import filter_without_pushdown, quote_identifier
from riskmart.functions.features import binary_flag
from riskmart.functions.months import month_number
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition

BALANCE_TOLERANCE = 0.05
"""Amounts are 32-bit floats, so a correct ledger may still be off by a few cents."""


def find_ledger_breaks(
    loans: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return ledger inconsistencies, one row per loan, date and ``issue``.

    ``conflict`` means differing rows for one month, and ``gap`` a missing month. For consecutive
    conflict-free months, ``mob_step`` and ``balance`` mean that months on book or the balance did
    not roll forward correctly.
    """
    key_cols = ["loan_id", SNAPSHOT_DATE]
    row_struct = F.struct(
        *(quote_identifier(name) for name in loans.columns if name not in key_cols)
    )
    monthly_df = (
        loans.filter(F.col("loan_id").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.min(row_struct).alias("row"),
            (F.min(row_struct) == F.max(row_struct)).alias("sound"),
        )
        .select(
            *key_cols,
            "sound",
            month_number(F.col(SNAPSHOT_DATE)).alias("month"),
            F.col("row.mob").cast("long").alias("mob"),
            *(
                F.col(f"row.{name}").cast("double").alias(name)
                for name in ("balance", "paid_amt")
            ),
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    prev_row = F.col("before")
    month_diff = F.col("month") - prev_row["month"]
    is_comparable = (month_diff == 1) & F.col("sound") & prev_row["sound"]
    balance_discrepancy = F.abs(
        prev_row["balance"] - F.col("paid_amt") - F.col("balance")
    )
    issue_conditions = {
        "conflict": ~F.col("sound"),
        "gap": month_diff > 1,
        "mob_step": is_comparable & (F.col("mob") != prev_row["mob"] + 1),
        "balance": is_comparable & (balance_discrepancy > tolerance),
    }
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    lag_expr = F.lag(F.struct("month", "sound", "mob", "balance")).over(loan_window)
    return (
        monthly_df.withColumn("before", lag_expr)
        .select(*key_cols, F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def audit_label_blind_spots(
    loans: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Count good (non-default) labels per month and the potential false negatives among them.

    The label is based on a single month. It misses arrears with unknown days past due, arrears
    below the threshold, and defaults in any other month of the same loan.
    """
    dpd = F.col("dpd")
    snapshot_date = F.col(SNAPSHOT_DATE)
    good_count = F.col("good_labels")
    is_default = binary_flag(dpd >= definition.dpd) == 1
    is_good = (F.col("mob") == definition.mob) & ~is_default
    monthly_df = (
        filter_without_pushdown(loans, is_good | is_default)
        .groupBy("loan_id", SNAPSHOT_DATE)
        .agg(
            F.count_if(is_good).alias("good_labels"),
            F.count_if(is_good & dpd.isNull()).alias("unknown_dpd"),
            F.count_if(is_good & (dpd > 0)).alias("just_short"),
            F.bool_or(is_default & F.col("loan_id").isNotNull()).alias("defaulted"),
        )
    )
    loan_window = Window.partitionBy("loan_id")
    default_date = F.when(F.col("defaulted"), snapshot_date)
    other_month_defaults = {
        "defaulted_before": good_count
        * binary_flag(F.min(default_date).over(loan_window) < snapshot_date),
        "defaulted_after": good_count
        * binary_flag(F.max(default_date).over(loan_window) > snapshot_date),
    }
    count_cols = ["good_labels", "unknown_dpd", "just_short", *other_month_defaults]
    return (
        monthly_df.withColumns(other_month_defaults)
        .filter(good_count > 0)
        .groupBy(SNAPSHOT_DATE)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
