"""Point-in-time lookback features, which use no data from after the snapshot date.

Loan rows are aggregated to one per customer and month before any window function runs, so a dealer
with a million loans does not skew the window partitions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import quote_identifier, union_all
from riskmart.functions.delinquency import DEFAULT_DPD
from riskmart.functions.features import ratio
from riskmart.functions.months import month_number
from riskmart.operators.assembly import CUSTOMER_MONTH, join_customer_features
from riskmart.operators.skew import ROWS_PER_TASK, find_hot_keys
from riskmart.sources.workspace import materialize

RECENT_MONTHS = 6

_OWNER, _UNTIL = "_owner", "_until"


def _latest_record_dates(
    loans: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's latest record date as of each customer and month in ``loans``."""
    tables = {"_loan_date": loans, **records}
    record_dates = union_all(
        df.select(*CUSTOMER_MONTH, F.col(SNAPSHOT_DATE).alias(name))
        for name, df in tables.items()
    )
    running_window = Window.partitionBy("customer_id").orderBy(SNAPSHOT_DATE)
    return (
        record_dates.dropna(subset="customer_id")
        .groupBy(*CUSTOMER_MONTH)
        .agg(*(F.max(name).alias(name) for name in tables))
        .withColumns({name: F.max(name).over(running_window) for name in records})
        .dropna(subset="_loan_date")
    )


def _forward_fill_by_customer(
    loans: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """As-of join with one shuffle per table, by customer. A record is valid until the next one."""
    snapshot = F.col(SNAPSHOT_DATE)
    latest_first = Window.partitionBy(_OWNER).orderBy(F.unix_date(snapshot).desc())
    valid_to = F.min(snapshot).over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    for name, df in records.items():
        intervals = df.withColumnRenamed("customer_id", _OWNER).withColumn(
            _UNTIL, valid_to
        )
        in_interval = (F.col(name) <= snapshot) & F.coalesce(
            snapshot < F.col(_UNTIL), F.lit(True)
        )
        same_customer = F.col("customer_id") == F.col(_OWNER)
        loans = loans.join(
            intervals.withColumnRenamed(SNAPSHOT_DATE, name),
            same_customer & in_interval,
            "left",
        )
        loans = loans.drop(_OWNER, _UNTIL)
    return loans


def _forward_fill_by_month(
    loans: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Replicate each record to the months it is valid in, so a customer can span partitions."""
    latest_dates = materialize(_latest_record_dates(loans, records))
    filled_tables = [
        latest_dates.select(*CUSTOMER_MONTH, name).join(
            df.withColumnRenamed(SNAPSHOT_DATE, name), ["customer_id", name]
        )
        for name, df in records.items()
    ]
    return join_customer_features(loans, filled_tables)


def forward_fill_features(
    loans: DataFrame,
    customer_features: Mapping[str, DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """As-of join each loan row to its customer's latest record in each table, with no age limit.

    ``<name>_date`` is the date of the matched record. Whole records are filled, including nulls,
    and duplicates on that date fan out the loan row. If no record exists yet, its columns are null.
    Customers with more than ``rows_per_task`` rows are joined by month, with identical results.
    """
    records = {f"{name}_date": df for name, df in customer_features.items()}
    if hot := find_hot_keys([loans, *records.values()], ["customer_id"], rows_per_task):
        hot_ids = hot.shards.select(F.col("customer_id").alias(_OWNER))
        same_customer = F.col("customer_id").eqNullSafe(F.col(_OWNER))

        def fill_subset(fill_fn: Callable, how: str) -> DataFrame:
            subset = {
                name: df.join(hot_ids, same_customer, how)
                for name, df in records.items()
            }
            return fill_fn(loans.join(hot_ids, same_customer, how), subset)

        non_hot = fill_subset(_forward_fill_by_customer, "left_anti")
        filled = non_hot.unionByName(fill_subset(_forward_fill_by_month, "left_semi"))
    else:
        filled = _forward_fill_by_customer(loans, records)
    other_cols = filled.drop(*CUSTOMER_MONTH, *records).columns
    return filled.select(*CUSTOMER_MONTH, *map(quote_identifier, other_cols), *records)


def borrower_history(
    loans: DataFrame, clicks: DataFrame, months: int = RECENT_MONTHS
) -> DataFrame:
    """Compute history features from prior months, for each customer and month with a loan row.

    The features are the counts of earlier and defaulted loans, months since last overdue and, over
    the preceding ``months``, maximum days past due, repayment ratio and mean clickstream activity.
    """
    snapshot = F.col(SNAPSHOT_DATE)
    loans = loans.dropna(subset="customer_id")
    # A loan counts as opened in the month of its first row, and failed in that of its first default.
    lifecycles = loans.dropna(subset="loan_id").groupBy("customer_id", "loan_id")
    lifecycles = lifecycles.agg(
        F.min(snapshot).alias("opened"),
        F.min(F.when(F.col("dpd") >= DEFAULT_DPD, snapshot)).alias("failed"),
    )
    milestones = lifecycles.unpivot(
        "customer_id", ["opened", "failed"], "milestone", SNAPSHOT_DATE
    )
    events = [
        loans.select(
            *CUSTOMER_MONTH, "dpd", "overdue_amt", "paid_amt", "due_amt"
        ).withColumn("milestone", F.lit("seen")),
        milestones.dropna(),
        clicks.select(*CUSTOMER_MONTH, "clickstream_total").dropna(),
    ]
    monthly = (
        union_all(events)
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            *(
                F.count_if(F.col("milestone") == n).alias(n)
                for n in ("seen", "opened", "failed")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("paid_amt", "due_amt", "clickstream_total")
            ),
            *(F.max(name).alias(name) for name in ("dpd", "overdue_amt")),
            F.count("clickstream_total").alias("click_rows"),
        )
        .withColumn("month", month_number(snapshot))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prior_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = customer_window.rangeBetween(-months, -1)
    last_overdue = F.max(F.when(F.col("overdue_amt") > 0, F.col("month"))).over(
        prior_window
    )
    paid, due, click_total, click_rows = (
        F.sum(name).over(recent_window)
        for name in ("paid_amt", "due_amt", "clickstream_total", "click_rows")
    )
    features = {
        "earlier_loans": F.coalesce(F.sum("opened").over(prior_window), F.lit(0)),
        "defaulted_loans": F.coalesce(F.sum("failed").over(prior_window), F.lit(0)),
        "months_since_overdue": F.col("month") - last_overdue,
        "recent_max_dpd": F.max("dpd").over(recent_window),
        "recent_repayment_ratio": ratio(paid, due),
        "recent_clickstream_mean": ratio(click_total, click_rows),
    }
    return (
        monthly.withColumns(features)
        .filter("seen > 0")
        .select(*CUSTOMER_MONTH, *features)
    )
