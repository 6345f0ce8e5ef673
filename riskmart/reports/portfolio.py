"""Loan portfolio reports by month and by customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, fill_missing_dates
from riskmart.frames import filter_without_pushdown, union_all
from riskmart.functions.delinquency import DEFAULT_DPD, dpd_bucket
from riskmart.functions.features import binary_flag, ratio
from riskmart.functions.months import months_before
from riskmart.operators.assembly import CUSTOMER_MONTH
from riskmart.reports.histories import unidentified_balance

AMOUNTS = ("due_amt", "paid_amt", "overdue_amt", "balance")
PROFILE_ATTRIBUTES = ("age", "occupation")
PROFILE_FINANCIALS = ("annual_income", "outstanding_debt", "credit_mix")


def monthly_default_rates(
    labels: DataFrame, dates: Sequence[date], window_months: int = 3
) -> DataFrame:
    """Compute each month's default rate and its trailing rate over ``window_months`` months."""
    lag = F.col("lag")
    label_count = F.col("labels")
    default_count = F.col("defaults")
    counts = (
        labels.groupBy(SNAPSHOT_DATE)
        .agg(F.count("*").alias("labels"), F.sum("label").alias("defaults"))
        .withColumn("lag", F.explode(F.lit(list(range(window_months)))))
        .groupBy(months_before(F.col(SNAPSHOT_DATE), -lag).alias(SNAPSHOT_DATE))
        .agg(
            F.sum(label_count * binary_flag(lag == 0)).alias("labels"),
            F.sum(default_count * binary_flag(lag == 0)).alias("defaults"),
            F.sum(label_count).alias("window_labels"),
            F.sum(default_count).alias("window_defaults"),
        )
    )
    return fill_missing_dates(counts, dates).select(
        SNAPSHOT_DATE,
        label_count,
        default_count,
        ratio(default_count, label_count).alias("default_rate"),
        ratio(F.col("window_defaults"), F.col("window_labels")).alias("trailing_rate"),
    )


def bucket_totals(loans: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by month and days-past-due bucket."""
    return loans.groupBy(SNAPSHOT_DATE, dpd_bucket(F.col("dpd")).alias("bucket")).agg(
        F.count("*").alias("loan_rows"), *(F.sum(name).alias(name) for name in AMOUNTS)
    )


def merge_bucket_totals(totals: DataFrame) -> DataFrame:
    """Sum partial bucket totals into one row per month and bucket."""
    sums = (F.sum(name).alias(name) for name in ("loan_rows", *AMOUNTS))
    return totals.groupBy(SNAPSHOT_DATE, "bucket").agg(*sums)


def delinquency_report(loans: DataFrame) -> DataFrame:
    """Return the bucket totals with each bucket's collection rate and share of the balance."""
    book_balance = F.sum("balance").over(Window.partitionBy(SNAPSHOT_DATE))
    return bucket_totals(loans).withColumns(
        {
            "collection_rate": ratio(F.col("paid_amt"), F.col("due_amt")),
            "balance_share": ratio(F.col("balance"), book_balance),
        }
    )


def exposure_by_customer(loans: DataFrame, financials: DataFrame) -> DataFrame:
    """Aggregate loans by customer and month, with the ratio of balance to that month's income."""
    exposures = (
        loans.dropna(subset="customer_id")
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            F.count_distinct("loan_id").alias("loans"),
            F.sum("balance").alias("balance"),
            F.sum("overdue_amt").alias("overdue_amt"),
            F.max("dpd").alias("worst_dpd"),
        )
    )
    incomes = financials.groupBy(*CUSTOMER_MONTH).agg(
        F.max("annual_income").alias("annual_income")
    )
    return exposures.join(incomes, list(CUSTOMER_MONTH), "left").withColumn(
        "balance_to_income", ratio(F.col("balance"), F.col("annual_income"))
    )


def balance_concentration(loans: DataFrame) -> DataFrame:
    """Compute the monthly concentration of ``balance`` across identified debtors.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of their squared shares. Its reciprocal,
    ``effective_customers``, is the equivalent number of equal-sized debtors. ``book_balance`` also
    includes loans with no customer id and customers in credit. Like the closing balance in
    ``balance_movements``, it counts each loan once, at its maximum balance for the month, and
    excludes the ``unidentified`` rows with a null loan id.
    """
    has_loan_id = F.col("loan_id").isNotNull()
    owed = F.col("owed")
    debt = F.when(F.col("customer_id").isNotNull() & (owed > 0), owed)
    hhi = F.sum(debt * debt) / (F.sum(debt) * F.sum(debt))
    return (
        loans.groupBy("loan_id", SNAPSHOT_DATE)
        .agg(
            F.min(F.when(has_loan_id, F.col("customer_id"))).alias("customer_id"),
            F.max(F.when(has_loan_id, F.col("balance"))).alias("owed"),
            F.sum(unidentified_balance()).alias("unidentified"),
        )
        .groupBy(*CUSTOMER_MONTH)
        .agg(F.sum("owed").alias("owed"), F.sum("unidentified").alias("unidentified"))
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.count(debt).alias("customers"),
            F.sum(debt).alias("balance"),
            (F.max(debt) / F.sum(debt)).alias("largest_share"),
            hhi.alias("hhi"),
            (1 / hhi).alias("effective_customers"),
            F.sum(owed).alias("book_balance"),
            F.sum("unidentified").alias("unidentified"),
        )
        .fillna(0, ["balance", "book_balance"])
    )


def build_worklist(loans: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's ``top_n`` defaulted loans by overdue amount, ranked for collections.

    For ``top_n`` up to 1,000, Spark applies a per-task window group limit before the final ranking.
    """
    priority_window = Window.partitionBy(SNAPSHOT_DATE).orderBy(
        F.desc("overdue_amt"), F.desc("dpd"), "loan_id"
    )
    return (
        filter_without_pushdown(loans, F.col("dpd") >= DEFAULT_DPD)
        .dropna(subset="loan_id")
        .groupBy(SNAPSHOT_DATE, "loan_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("overdue_amt").alias("overdue_amt"),
            F.max("dpd").alias("dpd"),
        )
        .withColumn("position", F.row_number().over(priority_window))
        .filter(F.col("position") <= top_n)
        .select(
            SNAPSHOT_DATE, "position", "loan_id", "customer_id", "overdue_amt", "dpd"
        )
    )


def latest_profiles(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the latest non-null value of each profile column for each customer."""
    records = union_all(
        [
            attributes.select(*CUSTOMER_MONTH, *PROFILE_ATTRIBUTES),
            financials.select(*CUSTOMER_MONTH, *PROFILE_FINANCIALS),
        ]
    )
    latest_values = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(SNAPSHOT_DATE, name)))[
            name
        ].alias(name)
        for name in (*PROFILE_ATTRIBUTES, *PROFILE_FINANCIALS)
    ]
    return (
        records.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.max(SNAPSHOT_DATE).alias("last_seen"), *latest_values)
    )
