"""Entry points for running the audits on a data directory.

Audits of source data require a directory of raw feeds. The others also accept a built datamart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.audits import feeds, identities, joins, ledger, sketches
from riskmart.dates import get_history_months
from riskmart.frames import union_all
from riskmart.plans.datamart import LABEL_STORE, open_tables, read_raw
from riskmart.sources.branch_files import BranchFiles
from riskmart.sources.feeds import (
    ATTRIBUTES,
    CUSTOMER_FEEDS,
    FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)


def _for_each_feed(audit_fn: Callable[[Feed], DataFrame]) -> DataFrame:
    return union_all(
        audit_fn(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )


def csv_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in every branch file as a string, with its header column name."""
    return BranchFiles(read_raw(spark, data_dir, "feed_lines")).values()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each branch file from its uncleaned values."""
    return BranchFiles(read_raw(spark, data_dir, "feed_lines")).column_types()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each branch file can be loaded, and count lines with the wrong field count."""
    return BranchFiles(read_raw(spark, data_dir, "feed_lines")).check()


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: ingested, or the reason they were excluded."""
    raw_feeds = {feed: read_raw(spark, data_dir, feed.raw) for feed in FEEDS}
    return feeds.reconcile_ingest(raw_feeds, get_history_months(spark))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and maximum length of every raw column."""
    return _for_each_feed(
        lambda feed: feeds.profile_columns(read_raw(spark, data_dir, feed.raw))
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a feed's row count is far above or below its recent median."""
    tables = open_tables(spark, data_dir)
    bronze_tables = {feed.name: tables.read(feed.bronze) for feed in FEEDS}
    return feeds.check_volumes(bronze_tables, tables.dates())


def ssn_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed and missing social security numbers per month without exposing them."""
    tables = open_tables(spark, data_dir)
    return feeds.audit_ssn_formats(tables.read(ATTRIBUTES.bronze), tables.dates())


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that cleaning keeps, and those it sets to null by reason."""
    tables = open_tables(spark, data_dir)
    return _for_each_feed(
        lambda feed: feeds.audit_cleaning(tables.read(feed.bronze), feed)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate silver keys, which cause join fan-out in the feature and training tables."""
    tables = open_tables(spark, data_dir)
    return _for_each_feed(
        lambda feed: joins.find_duplicate_keys(tables.read(feed.silver), feed.entity)
    )


def feature_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loan rows per month with matching attributes, financials and web activity."""
    tables = open_tables(spark, data_dir)
    customer_tables = {feed.name: tables.read(feed.silver) for feed in CUSTOMER_FEEDS}
    return joins.audit_join_coverage(
        tables.read(LOANS.silver), customer_tables, tables.dates()
    )


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of borrowers' latest financial records per month."""
    tables = open_tables(spark, data_dir)
    return joins.audit_record_staleness(
        tables.read(LOANS.silver), tables.read(FINANCIALS.silver)
    )


def training_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels that the training join drops, duplicates or pairs with suspect features."""
    tables = open_tables(spark, data_dir)
    labels = tables.read(LABEL_STORE)
    loans = tables.read(LOANS.features)
    customer_tables = {feed.name: tables.read(feed.silver) for feed in CUSTOMER_FEEDS}
    return joins.audit_training_pairs(
        labels, loans, customer_tables, tables.dates(), tables.offset
    )


def loan_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts, gaps, skipped instalments and balance discrepancies in loan histories."""
    return ledger.find_ledger_breaks(open_tables(spark, data_dir).read(LOANS.silver))


def label_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans labelled good despite signs of default."""
    tables = open_tables(spark, data_dir)
    return ledger.audit_label_blind_spots(tables.read(LOANS.silver), tables.definition)


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are connected through shared social security numbers."""
    return identities.link_identities(
        open_tables(spark, data_dir).read(ATTRIBUTES.bronze)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct customers per month, per year and overall."""
    tables = open_tables(spark, data_dir)
    return sketches.estimate_distinct_customers(
        {feed.name: tables.read(feed.silver) for feed in FEEDS}
    )


def approx_financial_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the uncleaned financials, for reviewing the validation bounds."""
    bronze = open_tables(spark, data_dir).read(FINANCIALS.bronze)
    return sketches.estimate_numeric_quantiles(bronze, FINANCIALS)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who account for at least 0.5% of all loan rows."""
    return sketches.find_heavy_hitter_customers(
        open_tables(spark, data_dir).read(LOANS.silver)
    )
