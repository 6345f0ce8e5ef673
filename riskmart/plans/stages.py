"""Datamart pipeline stages. Each builds one table for any set of dates, reading its input once.

A stage reads only stored tables, overwrites only its own snapshots, and logs their row counts.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskmart.dates import DateLike, parse_dates, shift_months
from riskmart.frames import run_concurrently, union_all
from riskmart.operators.assembly import join_labels_to_features, join_customer_features
from riskmart.operators.cleaning import to_silver
from riskmart.operators.corrections import INTAKE_TYPES
from riskmart.operators.dealing import batch_dates
from riskmart.operators.features import add_features
from riskmart.operators.ingest import to_bronze
from riskmart.operators.labels import LabelDefinition, label_loans
from riskmart.operators.lookback import borrower_history, forward_fill_features
from riskmart.operators.skew import ROWS_PER_TASK
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    CARRIED_FEATURE_STORE,
    FEATURE_STORE,
    LABEL_STORE,
    TRAINING_TABLE,
    Datamart,
    Tables,
)
from riskmart.plans.layouts import admitted
from riskmart.sources.csv import CsvSource
from riskmart.sources.feeds import (
    CLICKSTREAM,
    CUSTOMER_FEEDS,
    FEEDS,
    LOANS,
    get_feed_by_name,
)

log = logging.getLogger(__name__)

Source = str | CsvSource | DataFrame
"""Input data for a feed: a CSV path, a CSV path with reader options, or a DataFrame."""

Dates = Sequence[DateLike]


def read_source(mart: Datamart, source: Source) -> DataFrame:
    """Return the source data as a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    return (source if isinstance(source, CsvSource) else CsvSource(source)).read(
        mart.spark
    )


def ingest_bronze(mart: Datamart, feed_name: str, source: Source, dates: Dates) -> None:
    """Write the raw source rows for the given dates to bronze, in one pass and without a shuffle.

    A schema incompatible with downstream stages is rejected before any snapshot is overwritten.
    """
    feed = get_feed_by_name(feed_name)
    dates = parse_dates(dates)
    bronze_df = to_bronze(read_source(mart, source), dates)
    with admitted(mart, feed, bronze_df):
        mart.store(feed.bronze, bronze_df, dates, rebalance=False)


def build_silver(mart: Datamart, feed_name: str, dates: Dates) -> None:
    """Cast and clean the bronze snapshots, file by file and without a shuffle."""
    feed = get_feed_by_name(feed_name)
    silver_df = to_silver(mart.read(feed.bronze, dates), feed)
    mart.store(feed.silver, silver_df, dates, rebalance=False)


def build_features(mart: Datamart, feed_name: str, dates: Dates) -> None:
    """Compute the feed's features from its silver snapshots, file by file and without a shuffle.

    Correction metadata (source and arrival time) is dropped so that it cannot leak into models.
    """
    feed = get_feed_by_name(feed_name)
    features_df = add_features(mart.read(feed.silver, dates).drop(*INTAKE_TYPES), feed)
    mart.store(feed.features, features_df, dates, rebalance=False)


def build_labels(
    mart: Datamart,
    dates: Dates,
    definition: LabelDefinition | None = None,
    table: str = LABEL_STORE,
) -> None:
    """Label silver loans at the months on book set by ``definition`` (default: the mart's)."""
    definition = definition or mart.definition
    labels_df = label_loans(mart.read(LOANS.silver, dates), definition)
    with mart.table(table).built_with(asdict(definition), dates):
        mart.store(table, labels_df, dates)


def feature_store_rows(tables: Tables, dates: Dates) -> DataFrame:
    """Return the feature store rows, partitioned so each task writes one file without spilling."""
    loans, *customer_dfs = tables.read_all([feed.features for feed in FEEDS], dates)
    return join_customer_features(loans, customer_dfs, by_date=True)


def build_feature_store(mart: Datamart, dates: Dates) -> None:
    """Join the loan features for the given dates to the three customer feature tables, in one job.

    The join tasks write the output directly, so the wide rows are never shuffled. Large tables are
    joined in date batches, each reading only its own files, so the shuffle map tasks do not spill.
    """
    dates = parse_dates(dates)
    size_jobs = [partial(mart.snapshot_sizes, feed.features, dates) for feed in FEEDS]
    feed_sizes = run_concurrently(mart.spark, size_jobs)
    total_sizes = {day: sum(sizes.get(day, 0) for sizes in feed_sizes) for day in dates}
    batch_dfs = [
        feature_store_rows(mart, batch)
        for batch in batch_dates(total_sizes, ROWS_PER_TASK)
    ]
    mart.store(FEATURE_STORE, union_all(batch_dfs), dates, rebalance=False)


def _read_up_to(mart: Datamart, table_name: str, dates: Dates) -> DataFrame:
    """Read all stored snapshots up to and including the latest of ``dates``."""
    last_date = max(parse_dates(dates), default=date.min)
    return mart.read(
        table_name, [day for day in mart.table(table_name).dates() if day <= last_date]
    )


def build_carried_feature_store(mart: Datamart, dates: Dates) -> None:
    """Join the loan features for the given dates to forward-filled customer features."""
    customer_dfs = {
        feed.name: _read_up_to(mart, feed.features, dates) for feed in CUSTOMER_FEEDS
    }
    features_df = forward_fill_features(mart.read(LOANS.features, dates), customer_dfs)
    mart.store(CARRIED_FEATURE_STORE, features_df, dates, rebalance=False)


def build_borrower_history(mart: Datamart, dates: Dates) -> None:
    """Build borrower history features for the given dates from all earlier stored months."""
    loans, clicks = (
        _read_up_to(mart, n, dates) for n in (LOANS.silver, CLICKSTREAM.features)
    )
    mart.store(BORROWER_HISTORY, borrower_history(loans, clicks), dates)


def refresh_lookbacks(mart: Datamart, changed_dates: Dates) -> None:
    """Rebuild the mart's existing lookback tables from the earliest changed date onward."""
    start_date = min(parse_dates(changed_dates), default=date.max)
    dates = [day for day in mart.dates() if day >= start_date]
    stages = {
        CARRIED_FEATURE_STORE: build_carried_feature_store,
        BORROWER_HISTORY: build_borrower_history,
    }
    for name, stage in stages.items():
        if dates and mart.table(name).exists():
            stage(mart, dates)


def training_parameters(definition: LabelDefinition, offset: int) -> dict:
    """Return the build parameters of a training table: its label definition and offset."""
    return {**asdict(definition), "offset": offset}


def validate_settings(
    mart: Datamart,
    dates: Dates = (),
    definition: LabelDefinition | None = None,
    offset: int | None = None,
) -> None:
    """Raise ``ValueError`` if a run on these dates would mix label definitions or offsets in a table.

    With the default arguments, this detects a partially applied settings change.
    """
    definition = definition or mart.definition
    offset = mart.offset if offset is None else offset
    mart.table(LABEL_STORE).check_parameters(asdict(definition), dates)
    mart.table(TRAINING_TABLE).check_parameters(
        training_parameters(definition, offset), dates
    )


def build_training_table(
    mart: Datamart, dates: Dates, offset: int | None = None
) -> list[date]:
    """Join the labels for the given dates to earlier features, and return the dates written.

    A label date with no feature snapshot ``offset`` months earlier is skipped, and any rows it has
    from a run with a different offset are cleared. ``offset`` defaults to the mart's offset.
    """
    offset = mart.offset if offset is None else offset
    training_table = mart.table(TRAINING_TABLE)
    definition = mart.definition
    available_dates = set(mart.table(FEATURE_STORE).dates())
    mart.table(LABEL_STORE).check_parameters(asdict(definition), ())
    feature_dates = {}
    for label_date in parse_dates(dates):
        feature_date = shift_months(label_date, -offset)
        if feature_date in available_dates:
            feature_dates[label_date] = feature_date
        else:
            log.info(
                "%s %s: skipped, no features of %s",
                TRAINING_TABLE,
                label_date,
                feature_date,
            )
    labels_df = mart.read(LABEL_STORE, feature_dates.keys())
    features_df = mart.read(FEATURE_STORE, feature_dates.values())
    dates_to_write = {*feature_dates, *training_table.stored_among(dates)}
    with training_table.built_with(training_parameters(definition, offset), dates):
        mart.store(
            TRAINING_TABLE,
            join_labels_to_features(labels_df, features_df, offset),
            dates_to_write,
            rebalance=False,
        )
    return list(feature_dates)
