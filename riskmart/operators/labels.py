"""Loan default labels, based on days past due at a given number of months on book."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.functions.delinquency import DEFAULT_DPD
from riskmart.functions.features import binary_flag

LABEL_COLUMNS = ("loan_id", "customer_id", "label", "label_def", SNAPSHOT_DATE)


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is at least ``dpd`` days past due at ``mob`` months on book."""

    dpd: int = DEFAULT_DPD
    mob: int = 6

    @property
    def name(self) -> str:
        """The identifier stored with each label, such as ``30dpd_6mob``."""
        return f"{self.dpd}dpd_{self.mob}mob"


STANDARD_LABEL = LabelDefinition()


def filter_by_months_on_book(loans: DataFrame, mob: int) -> DataFrame:
    """Filter to loan rows at exactly ``mob`` months on book."""
    return loans.filter(F.col("mob") == mob)


def label_loans(
    loans: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return one label per silver loan row at the definition's months on book.

    Only that row is evaluated: a loan that was delinquent earlier but has cured is labelled good,
    as is one with null days past due.
    """
    label_cols = {
        "label": binary_flag(F.col("dpd") >= definition.dpd),
        "label_def": F.lit(definition.name),
    }
    return (
        filter_by_months_on_book(loans, definition.mob)
        .withColumns(label_cols)
        .select(*LABEL_COLUMNS)
    )


def preview_labels(labels: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first labels in deterministic order, with the label store's total ``row_count``."""
    sort_cols = (SNAPSHOT_DATE, "loan_id", "customer_id", "label")
    total_count = labels.agg(F.count("*")).scalar()
    preview = labels.orderBy(*(F.asc_nulls_last(name) for name in sort_cols)).limit(
        num_rows
    )
    return preview.withColumn("row_count", total_count)


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the labels that differ between two versions of a label store, by loan and date.

    If a version has several labels for one loan and date, the maximum is used.
    """
    keys = ["loan_id", SNAPSHOT_DATE]
    combined = old.select(*keys, F.col("label").alias("old_label")).unionByName(
        new.select(*keys, F.col("label").alias("new_label")), allowMissingColumns=True
    )
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    change_type = (
        F.when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .when(new_label > old_label, "to_default")
        .otherwise("to_good")
    )
    return (
        combined.filter(F.col("loan_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max(old_label).alias("old_label"), F.max(new_label).alias("new_label"))
        .filter(~old_label.eqNullSafe(new_label))
        .withColumn("change", change_type)
    )
