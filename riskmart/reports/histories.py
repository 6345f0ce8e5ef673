"""Loan lifecycle reports: vintages, roll rates, balance movements, delinquency and survival.

Rows are aggregated before any window function is applied, so a window partition holds one loan's
months or one curve's points, never raw rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, fill_missing_dates
from riskmart.frames import union_all
from riskmart.functions.delinquency import DEFAULT_DPD, dpd_bucket
from riskmart.functions.features import binary_flag
from riskmart.functions.months import month_number, months_before
from riskmart.operators.ranks import running_totals

GONE = "gone"


def _filter_non_null_loan_ids(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("loan_id").isNotNull())


def unidentified_balance() -> Column:
    """Return the balance where ``loan_id`` is null, else 0. Such rows cannot be deduplicated."""
    return (
        F.when(F.col("loan_id").isNull(), F.col("balance")).otherwise(0).cast("double")
    )


def _loan_history_window():
    return Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)


def _is_defaulted() -> Column:
    return F.col("dpd") >= DEFAULT_DPD


def loan_months(loans: DataFrame) -> DataFrame:
    """Return one row per loan and month with its maximum DPD, overdue amount and balance.

    ``follows`` is true if the loan also has a row in the next month.
    """
    month = month_number(F.col(SNAPSHOT_DATE))
    return (
        _filter_non_null_loan_ids(loans)
        .groupBy("loan_id", SNAPSHOT_DATE)
        .agg(*(F.max(name).alias(name) for name in ("dpd", "overdue_amt", "balance")))
        .withColumn(
            "follows", F.lead(month).over(_loan_history_window()).eqNullSafe(month + 1)
        )
    )


def vintages(loans: DataFrame) -> DataFrame:
    """Compute the current and cumulative default rates by origination month and months on book."""
    status_by_mob = (
        _filter_non_null_loan_ids(loans)
        .filter(F.col("loan_start_date").isNotNull())
        .groupBy(F.trunc("loan_start_date", "month").alias("vintage"), "loan_id", "mob")
        .agg(F.max(binary_flag(_is_defaulted())).alias("bad"))
    )
    # Add one outcome row per loan, at its first default MOB, or its first MOB if it never defaulted.
    first_default_mob = F.min(F.when(F.col("bad") == 1, F.col("mob")))
    loan_outcomes = status_by_mob.groupBy("vintage", "loan_id").agg(
        F.coalesce(first_default_mob, F.min("mob")).alias("mob"),
        F.max("bad").alias("went_bad"),
    )
    vintage_window = Window.partitionBy("vintage")
    return (
        union_all([status_by_mob, loan_outcomes])
        .groupBy("vintage", "mob")
        .agg(
            F.count("bad").alias("loans"),
            F.sum("bad").alias("bad_loans"),
            F.count_if(F.col("went_bad") == 1).alias("ever_bad_loans"),
            F.count("went_bad").alias("vintage_loans"),
        )
        .withColumns(
            {
                "ever_bad_loans": F.sum("ever_bad_loans").over(
                    vintage_window.orderBy("mob")
                ),
                "vintage_loans": F.sum("vintage_loans").over(vintage_window),
            }
        )
        .withColumns(
            {
                "bad_rate": F.col("bad_loans") / F.col("loans"),
                "cumulative_bad_rate": F.col("ever_bad_loans") / F.col("vintage_loans"),
            }
        )
    )


def bucket_transitions(loans: DataFrame) -> DataFrame:
    """Count monthly loan transitions between DPD buckets. Loans that exit move to ``gone``."""
    bucket = F.col("from_bucket")
    next_bucket = F.when(
        F.col("follows"), F.lead(bucket).over(_loan_history_window())
    ).otherwise(GONE)
    return (
        loan_months(loans)
        .withColumn("from_bucket", dpd_bucket(F.col("dpd")))
        .withColumn("to_bucket", next_bucket)
        .groupBy(SNAPSHOT_DATE, "from_bucket", "to_bucket")
        .agg(F.count("*").alias("loans"))
    )


def monthly_roll_rates(loans: DataFrame, last_date: date) -> DataFrame:
    """Compute bucket roll rates, excluding the last month, whose transitions are not yet known."""
    from_bucket_total = F.sum("loans").over(
        Window.partitionBy(SNAPSHOT_DATE, "from_bucket")
    )
    transitions = bucket_transitions(loans).filter(F.col(SNAPSHOT_DATE) < last_date)
    return transitions.withColumn("roll_rate", F.col("loans") / from_bucket_total)


def balance_movements(loans: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Reconcile the book's opening and closing balances for each month after the first.

    A loan is ``new`` in its first month and ``returned`` after a gap. A continuing loan's balance
    change is ``repaid`` or ``raised``, and a loan with no row in the month is ``gone``. Each loan
    counts once, at its maximum balance for the month. Rows with a null loan id are excluded from
    these categories and reported as ``unidentified``.
    """
    balance = F.col("balance").cast("double")
    month = month_number(F.col(SNAPSHOT_DATE))
    month_gap = month - F.lag(month).over(_loan_history_window())
    balance_change = F.when(
        month_gap == 1, balance - F.lag(balance).over(_loan_history_window())
    )
    amounts = {
        "new": F.when(month_gap.isNull(), balance),
        "returned": F.when(month_gap > 1, balance),
        "raised": F.when(balance_change > 0, balance_change),
        "repaid": F.when(balance_change < 0, -balance_change),
        "gone": F.when(~F.col("follows"), balance),
        "closing": balance,
    }
    totals = (
        loan_months(loans)
        .withColumns(amounts)
        .groupBy(SNAPSHOT_DATE)
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
    # Shift the closing balance and the balance of exiting loans to the next month.
    carried_forward = totals.select(
        months_before(F.col(SNAPSHOT_DATE), -1).alias(SNAPSHOT_DATE),
        F.col("closing").alias("opening"),
        "gone",
    )
    movements = carried_forward.join(totals.drop("gone"), SNAPSHOT_DATE, "full")
    unidentified = loans.filter(F.col("loan_id").isNull()).groupBy(SNAPSHOT_DATE)
    unidentified = unidentified.agg(F.sum(unidentified_balance()).alias("unidentified"))
    report = fill_missing_dates(
        movements.join(unidentified, SNAPSHOT_DATE, "full"), dates[1:]
    )
    return report.select(SNAPSHOT_DATE, "opening", *amounts, "unidentified")


def find_delinquency_episodes(loans: DataFrame, last_date: date) -> DataFrame:
    """Return each run of consecutive overdue months and its outcome: open, cured or gone."""
    # Gaps and islands: the month number minus the row number is constant within an episode.
    episode_key = month_number(F.col(SNAPSHOT_DATE)) - F.row_number().over(
        _loan_history_window()
    )
    outcome = (
        F.when(F.max(SNAPSHOT_DATE) == last_date, "open")
        .when(F.bool_and("follows"), "cured")
        .otherwise(GONE)
    )
    return (
        loan_months(loans)
        .filter(F.col("overdue_amt") > 0)
        .withColumn("run", episode_key)
        .groupBy("loan_id", "run")
        .agg(
            F.min(SNAPSHOT_DATE).alias("start_date"),
            F.max(SNAPSHOT_DATE).alias("end_date"),
            F.count("*").cast("int").alias("months"),
            F.max("overdue_amt").alias("max_overdue"),
            F.max("dpd").alias("max_dpd"),
            outcome.alias("outcome"),
        )
        .drop("run")
    )


def survival_curve(loans: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of surviving each month on book without a default.

    Only loans observed from origination are included. Loans that close or are still open without
    having defaulted are right-censored.
    """
    durations = (
        _filter_non_null_loan_ids(loans)
        .groupBy("loan_id")
        .agg(
            F.bool_or(F.col("mob") == 0).alias("seen_from_start"),
            F.min(F.when(_is_defaulted(), F.col("mob"))).alias("default_mob"),
            F.max("mob").alias("last_mob"),
        )
        .filter("seen_from_start")
    )
    event_counts = durations.groupBy(
        F.coalesce("default_mob", "last_mob").alias("mob")
    ).agg(
        F.count("default_mob").alias("defaults"),
        F.count_if(F.col("default_mob").isNull()).alias("censored"),
    )
    exit_counts = event_counts.withColumns(
        {"curve": F.lit(0), "ends": F.col("defaults") + F.col("censored")}
    )
    at_risk = F.col("ends_total") - F.col("ends_upto") + F.col("ends")
    risk_table = running_totals(exit_counts, ["curve"], "mob", ["ends"]).withColumn(
        "at_risk", at_risk
    )
    # Compute the cumulative product as a sum of logs. Only the last duration can have a zero factor.
    all_defaulted = F.col("defaults") == F.col("at_risk")
    log_factor = F.when(all_defaulted, 0.0).otherwise(
        F.log1p(-F.col("defaults") / F.col("at_risk"))
    )
    cumulative = running_totals(
        risk_table.withColumn("step", log_factor), ["curve"], "mob", ["step"]
    )
    survival = F.when(all_defaulted, 0.0).otherwise(F.exp("step_upto"))
    return cumulative.select(
        "mob", "at_risk", "defaults", "censored", survival.alias("survival")
    )
