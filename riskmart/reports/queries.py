"""Report entry points. Each runs on a directory containing a built datamart or the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans.datamart import LABEL_STORE, TRAINING_TABLE, open_tables
from riskmart.reports import histories, monitoring, portfolio, projections, segments
from riskmart.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS

DRIFT_BASELINE_MONTHS = 6


def default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per label month, with a trailing three-month rate."""
    tables = open_tables(spark, data_dir)
    return portfolio.monthly_default_rates(tables.read(LABEL_STORE), tables.dates())


def delinquency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, collected, overdue and outstanding amounts per month and DPD bucket."""
    return portfolio.delinquency_report(open_tables(spark, data_dir).read(LOANS.silver))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly exposure relative to their income."""
    tables = open_tables(spark, data_dir)
    return portfolio.exposure_by_customer(
        tables.read(LOANS.silver), tables.read(FINANCIALS.silver)
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration of each month's balance among the largest customers."""
    return portfolio.balance_concentration(
        open_tables(spark, data_dir).read(LOANS.silver)
    )


def collections_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 defaulted loans by arrears for each month."""
    return portfolio.build_worklist(open_tables(spark, data_dir).read(LOANS.silver))


def customer_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known attributes and financials for each customer."""
    tables = open_tables(spark, data_dir)
    return portfolio.latest_profiles(
        tables.read(ATTRIBUTES.silver), tables.read(FINANCIALS.silver)
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default curves by origination month and loan age."""
    return histories.vintages(open_tables(spark, data_dir).read(LOANS.silver))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month transition rates between days-past-due buckets."""
    tables = open_tables(spark, data_dir)
    return histories.monthly_roll_rates(tables.read(LOANS.silver), max(tables.dates()))


def balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's closing balance with new, repaid and exited loans."""
    tables = open_tables(spark, data_dir)
    return histories.balance_movements(tables.read(LOANS.silver), tables.dates())


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive overdue months and its outcome."""
    tables = open_tables(spark, data_dir)
    return histories.find_delinquency_episodes(
        tables.read(LOANS.silver), max(tables.dates())
    )


def time_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve: the share of loans not yet defaulted at each month on book."""
    return histories.survival_curve(open_tables(spark, data_dir).read(LOANS.silver))


def eventual_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per bucket, the probability that a loan ever reaches 90 days past due."""
    tables = open_tables(spark, data_dir)
    return projections.lifetime_default_probabilities(
        tables.read(LOANS.silver), max(tables.dates())
    )


def delinquency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest loan book's bucket counts over the next twelve months."""
    tables = open_tables(spark, data_dir)
    return projections.forecast_bucket_counts(
        tables.read(LOANS.silver), max(tables.dates())
    )


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected credit loss of the latest loan book by impairment stage and bucket."""
    tables = open_tables(spark, data_dir)
    return projections.compute_provisions(
        tables.read(LOANS.silver), max(tables.dates())
    )


def dealer_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates of customers with many loans to the portfolio's in the same months."""
    return segments.dealer_outcomes(open_tables(spark, data_dir).read(LABEL_STORE))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by age group, credit mix and payday loan flag, with all subtotals."""
    return segments.default_rate_cube(open_tables(spark, data_dir).read(TRAINING_TABLE))


def loan_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by the other loan types that borrowers hold."""
    return segments.loan_type_default_rates(
        open_tables(spark, data_dir).read(TRAINING_TABLE)
    )


def affordability_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals and defaults at candidate debt-to-income and EMI-to-income cutoffs."""
    return segments.approval_cutoffs(open_tables(spark, data_dir).read(TRAINING_TABLE))


def clickstream_before_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clickstream activity by label for the nine months up to the label date."""
    tables = open_tables(spark, data_dir)
    labels = tables.read(LABEL_STORE)
    clicks = tables.read(CLICKSTREAM.features)
    return segments.activity_before_label(labels, clicks)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the information value (IV) of each main feature for predicting default."""
    return monitoring.information_values(
        open_tables(spark, data_dir).read(TRAINING_TABLE)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly drift (PSI) of the financial features against the first six months."""
    tables = open_tables(spark, data_dir)
    baseline_end = max(tables.dates()[:DRIFT_BASELINE_MONTHS])
    return monitoring.population_stability(
        tables.read(FINANCIALS.features), baseline_end
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among the main features and label, to detect redundancy and leakage."""
    return monitoring.correlation_matrix(
        open_tables(spark, data_dir).read(TRAINING_TABLE)
    )
