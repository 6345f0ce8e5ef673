"""Batch job entry points that run on a folder of raw feeds.

Each job builds its own datamart in the shared workspace for the session's history months and
returns the stored output. Upstream tables for the stage being run are materialized in one step.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.dates import (
    SNAPSHOT_DATE,
    date_spine,
    date_range,
    get_history_months,
    shift_months,
)
from riskmart.frames import run_concurrently, union_all
from riskmart.operators.assembly import FEATURE_STORE_VIEW, TRAINING_VIEW
from riskmart.operators.ingest import raw_to_silver
from riskmart.operators.labels import (
    LabelDefinition,
    diff_labels,
    label_loans,
    preview_labels,
)
from riskmart.plans import requests, stages, variants
from riskmart.plans.backfill import add_snapshot, backfill
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    CARRIED_FEATURE_STORE,
    FEATURE_STORE,
    LABEL_STORE,
    TRAINING_TABLE,
    Datamart,
    DerivedTables,
    read_raw,
)
from riskmart.plans.rebuild import rebuild_stage
from riskmart.plans.retention import purge_lapsed
from riskmart.sources.branch_files import BranchFiles
from riskmart.sources.csv import CsvSource, export_csv
from riskmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_FEEDS,
    FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)
from riskmart.sources.workspace import materialize, create_workspace

RESTATED_MONTHS = (date(2023, 5, 1), date(2024, 2, 1), date(2024, 10, 1))
"""The loan snapshot dates covered by the ``loan_restatements`` export."""

LABEL_DEFINITIONS = (
    LabelDefinition(30, 6),
    LabelDefinition(60, 9),
    LabelDefinition(90, 12),
)

RETENTION_CUTOFF = date(2024, 1, 1)
"""Customers with no activity since this date are purged."""


def create_datamart(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> Datamart:
    """Create a datamart in the workspace with only the given tables, built from the raw feeds."""
    mart = Datamart(spark, create_workspace(spark, "datamart"))
    derived = DerivedTables(spark, data_dir)
    dates = get_history_months(spark)

    def write_table(name: str) -> None:
        is_feature_store = name == FEATURE_STORE
        df = (
            stages.feature_store_rows(derived, dates)
            if is_feature_store
            else derived.read(name)
        )
        mart.table(name).replace(df, dates, rebalance=False)

    run_concurrently(spark, [partial(write_table, name) for name in tables])
    return mart


def export_feeds_as_csv(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, CsvSource]:
    """Export the raw feeds as CSV, the format the source systems send, with gzip compression."""
    landing_dir = create_workspace(spark, "deliveries")

    def export_feed(feed: Feed) -> tuple[str, CsvSource]:
        df = read_raw(spark, data_dir, feed.raw)
        return feed.name, export_csv(df, f"{landing_dir}/{feed.name}", gzip=True)

    return dict(run_concurrently(spark, [partial(export_feed, feed) for feed in feeds]))


def _history_date_range(spark: SparkSession) -> tuple[date, date]:
    months = get_history_months(spark)
    return months[0], months[-1]


def _history_days(spark: SparkSession) -> list[date]:
    first, last = _history_date_range(spark)
    return date_range(first, shift_months(last, 1))[:-1]


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.name: read_raw(spark, data_dir, feed.raw) for feed in FEEDS}


def _build_backfilled_mart(spark: SparkSession, data_dir: str) -> Datamart:
    mart = create_datamart(spark, data_dir)
    backfill(mart, _read_raw_feeds(spark, data_dir), *_history_date_range(spark))
    return mart


def _build_bronze_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    mart = create_datamart(spark, data_dir)
    sources = export_feeds_as_csv(spark, data_dir, [feed])
    stages.ingest_bronze(mart, feed.name, sources[feed.name], get_history_months(spark))
    return mart.read(feed.bronze)


def _build_silver_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    mart = create_datamart(spark, data_dir, [feed.bronze])
    stages.build_silver(mart, feed.name, get_history_months(spark))
    return mart.read(feed.silver)


def _build_feature_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    mart = create_datamart(spark, data_dir, [feed.silver])
    stages.build_features(mart, feed.name, get_history_months(spark))
    return mart.read(feed.features)


def bronze_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loan feed from CSV without cleaning."""
    return _build_bronze_table(spark, data_dir, LOANS)


def bronze_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer attributes from CSV. Only the bronze layer contains PII."""
    return _build_bronze_table(spark, data_dir, ATTRIBUTES)


def bronze_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer financials from CSV, keeping malformed values and placeholders."""
    return _build_bronze_table(spark, data_dir, FINANCIALS)


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clickstream metrics from CSV without cleaning."""
    return _build_bronze_table(spark, data_dir, CLICKSTREAM)


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed loan snapshots with months on book and days past due."""
    return _build_silver_table(spark, data_dir, LOANS)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed customer attributes, dropping names and social security numbers."""
    return _build_silver_table(spark, data_dir, ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed customer financials, setting invalid values and placeholders to null."""
    return _build_silver_table(spark, data_dir, FINANCIALS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed clickstream metrics."""
    return _build_silver_table(spark, data_dir, CLICKSTREAM)


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the repayment ratio and overdue flag to silver loans."""
    return _build_feature_table(spark, data_dir, LOANS)


def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an age group to silver attributes."""
    return _build_feature_table(spark, data_dir, ATTRIBUTES)


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add affordability ratios, a credit mix score and loan type flags to silver financials."""
    return _build_feature_table(spark, data_dir, FINANCIALS)


def clickstream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total activity to the silver clickstream metrics."""
    return _build_feature_table(spark, data_dir, CLICKSTREAM)


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan by whether it is 30 days past due at six months on book."""
    mart = create_datamart(spark, data_dir, [LOANS.silver])
    report_input = partial(mart.report, [LOANS.silver], get_history_months(spark))
    run_concurrently(
        spark,
        [report_input, partial(stages.build_labels, mart, get_history_months(spark))],
    )
    return mart.read(LABEL_STORE)


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan row to same-month customer features and return the summary columns."""
    mart = create_datamart(spark, data_dir, [feed.features for feed in FEEDS])
    stages.build_feature_store(mart, get_history_months(spark))
    return mart.read(FEATURE_STORE).select(*FEATURE_STORE_VIEW)


def feature_store_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill customer features onto loan rows; return summary columns and as-of dates."""
    mart = create_datamart(spark, data_dir, [feed.features for feed in FEEDS])
    stages.build_carried_feature_store(mart, get_history_months(spark))
    date_columns = [f"{feed.name}_date" for feed in CUSTOMER_FEEDS]
    return mart.read(CARRIED_FEATURE_STORE).select(*FEATURE_STORE_VIEW, *date_columns)


def borrower_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each borrower's loan, repayment and clickstream history as known before each month."""
    mart = create_datamart(spark, data_dir, [LOANS.silver, CLICKSTREAM.features])
    stages.build_borrower_history(mart, get_history_months(spark))
    return mart.read(BORROWER_HISTORY)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its loan's features six months earlier and return the summary columns."""
    mart = create_datamart(
        spark, data_dir, [LABEL_STORE, *(feed.features for feed in FEEDS)]
    )
    stages.build_feature_store(mart, get_history_months(spark))
    stages.build_training_table(mart, get_history_months(spark))
    return mart.read(TRAINING_TABLE).select(*TRAINING_VIEW)


def datamart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all 15 tables from CSV and return the row count of every stored snapshot."""
    mart = create_datamart(spark, data_dir)
    return backfill(
        mart, export_feeds_as_csv(spark, data_dir), *_history_date_range(spark)
    )


def label_store_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored labels and the total label count."""
    return preview_labels(
        create_datamart(spark, data_dir, [LABEL_STORE]).read(LABEL_STORE)
    )


def monthly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows added by the first incremental load after the backfill."""
    mart = create_datamart(spark, data_dir)
    sources = _read_raw_feeds(spark, data_dir)
    backfill(mart, sources, *_history_date_range(spark))
    next_month = shift_months(get_history_months(spark)[-1], 1)
    add_snapshot(mart, sources, next_month)
    return mart.read(TRAINING_TABLE, [next_month]).select(*TRAINING_VIEW)


def _label_counts(mart: Datamart) -> DataFrame:
    """Return the label definition, row count and default count per snapshot of labelled tables."""

    def count_labels(name: str) -> DataFrame:
        counts = mart.read(name).groupBy(SNAPSHOT_DATE)
        counts = counts.agg(
            F.max("label_def").alias("label_def"),
            F.count("*").alias("row_count"),
            F.sum("label").alias("defaults"),
        )
        df = date_spine(mart.spark, mart.table(name).dates()).join(
            counts, SNAPSHOT_DATE, "left"
        )
        return df.fillna(0).select(F.lit(name).alias("table_name"), "*")

    return union_all(map(count_labels, (LABEL_STORE, TRAINING_TABLE)))


def stage_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly default counts before and after relabelling a mart at 60 days past due."""
    mart = _build_backfilled_mart(spark, data_dir)
    keys = ["table_name", SNAPSHOT_DATE]
    defaults = F.col("defaults").alias("defaults_before")
    before_df = materialize(_label_counts(mart).select(*keys, defaults))
    rebuild_stage(mart, LABEL_STORE, get_history_months(spark), dpd=60, mob=6)
    rebuild_stage(mart, TRAINING_TABLE, get_history_months(spark), offset=6)
    joined_df = _label_counts(mart).join(before_df, keys)
    return joined_df.select(
        *keys,
        "label_def",
        "row_count",
        "defaults_before",
        F.col("defaults").alias("defaults_after"),
    )


def offset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a stored training table with a feature offset of three months instead of six."""
    mart = create_datamart(spark, data_dir, [LABEL_STORE, FEATURE_STORE])
    stages.build_training_table(mart, get_history_months(spark))
    rebuild_stage(mart, TRAINING_TABLE, offset=3)
    return mart.read(TRAINING_TABLE).select(*TRAINING_VIEW)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge inactive customers and return each snapshot's row counts before and after."""
    return purge_lapsed(_build_backfilled_mart(spark, data_dir), RETENTION_CUTOFF)


def restatement_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that the restatement would add, remove or flip. Nothing is written."""
    old_labels = DerivedTables(spark, data_dir, RESTATED_MONTHS).read(LABEL_STORE)
    restated_df = read_raw(spark, data_dir, "loan_restatements")
    return diff_labels(
        old_labels, label_loans(raw_to_silver(restated_df, LOANS, RESTATED_MONTHS))
    )


def silver_loans_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver loans for every day of the history, rather than only month starts."""
    mart = create_datamart(spark, data_dir)
    loans = read_raw(spark, data_dir, LOANS.raw)
    return variants.build_daily_silver(
        mart, LOANS.name, loans, _history_days(spark)
    ).read()


def daily_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily loan table, then overwrite three days from the restatement export."""
    mart = create_datamart(spark, data_dir)
    loans = read_raw(spark, data_dir, LOANS.raw)
    variants.build_daily_silver(mart, LOANS.name, loans, _history_days(spark))
    restated_df = read_raw(spark, data_dir, "loan_restatements")
    return variants.build_daily_silver(
        mart, LOANS.name, restated_df, RESTATED_MONTHS
    ).read()


def label_store_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a label variant for each of three definitions of default."""
    mart = create_datamart(spark, data_dir, [LOANS.silver])
    variants.build_label_variants(mart, LABEL_DEFINITIONS, get_history_months(spark))
    return variants.read_label_variants(mart)


def training_table_behavioural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows for active loans: month-6 features, 60 days past due in month 9."""
    mart = create_datamart(spark, data_dir)
    tables = DerivedTables(spark, data_dir)
    table = variants.build_training_variant(
        mart, tables, LabelDefinition(dpd=60, mob=9), offset=3
    )
    return table.read().select(*TRAINING_VIEW)


def csv_files_to_silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the branch loan files, regardless of their column order."""
    files = BranchFiles(read_raw(spark, data_dir, "feed_lines"))
    mart = create_datamart(spark, data_dir)
    return variants.load_branch_files(
        mart, LOANS.name, files, get_history_months(spark)
    ).read()


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request into its snapshot dates."""
    return requests.requested_months(read_raw(spark, data_dir, "backfill_requests"))


def backfill_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backfill request and count the snapshots and rows it would ingest."""
    requests_df = read_raw(spark, data_dir, "backfill_requests")
    return requests.validate_requests(requests_df, _read_raw_feeds(spark, data_dir))


def trainable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label dates in each backfill request that would produce training rows."""
    requests_df = read_raw(spark, data_dir, "backfill_requests")
    labels = DerivedTables(spark, data_dir).read(LABEL_STORE)
    return requests.trainable_label_dates(
        requests_df, labels, get_history_months(spark)
    )
