"""The datamart's 15 tables, either stored in a folder or derived on demand from raw feeds."""

import copy
import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.dates import (
    SNAPSHOT_DATE,
    DateLike,
    date_spine,
    is_in_dates,
    get_history_months,
    parse_dates,
    shift_months,
)
from riskmart.frames import run_concurrently, union_all
from riskmart.operators.assembly import (
    CUSTOMER_MONTH,
    LABEL_OFFSET_MONTHS,
    assemble_training_rows,
    join_labels_to_features,
    join_customer_features,
)
from riskmart.operators.corrections import (
    INTAKE_TYPES,
    apply_corrections,
    replace_rows_by_key,
)
from riskmart.operators.features import add_features
from riskmart.operators.ingest import raw_to_silver, to_bronze
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition, label_loans
from riskmart.operators.lookback import forward_fill_features
from riskmart.plans.run_log import Run, read_log
from riskmart.sources.batches import PendingMergeBuffer
from riskmart.sources.feeds import CUSTOMER_FEEDS, FEEDS, FINANCIALS, LOANS, Feed
from riskmart.sources.folder import Folder
from riskmart.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

LABEL_STORE = "label_store"
FEATURE_STORE = "feature_store"
TRAINING_TABLE = "training_table"
TABLES = (
    *(feed.bronze for feed in FEEDS),
    *(feed.silver for feed in FEEDS),
    *(feed.features for feed in FEEDS),
    LABEL_STORE,
    FEATURE_STORE,
    TRAINING_TABLE,
)

CARRIED_FEATURE_STORE = "feature_store_carried_forward"
BORROWER_HISTORY = "borrower_history"
"""Optional feature tables, built on demand and kept up to date once they exist."""

_SINGLE_STAGE = "stage"
_FINANCIALS_DOWNSTREAM_TABLES = (
    FINANCIALS.silver,
    FINANCIALS.features,
    FEATURE_STORE,
    TRAINING_TABLE,
    CARRIED_FEATURE_STORE,
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Tables(ABC):
    """Interface for reading tables by name, whether they are stored or derived on demand.

    ``definition`` is the label definition, and ``offset`` is the number of months by which a
    training row's features precede its label.
    """

    spark: SparkSession
    definition: LabelDefinition = STANDARD_LABEL
    offset: int = LABEL_OFFSET_MONTHS

    @abstractmethod
    def dates(self) -> list[date]:
        """Return the snapshot dates that the tables cover."""

    @abstractmethod
    def read(self, name: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given snapshot dates."""

    def read_all(
        self, names: Sequence[str], dates: Sequence[DateLike] | None = None
    ) -> list[DataFrame]:
        """Read several tables concurrently, since file listing is slow."""
        return run_concurrently(
            self.spark, [partial(self.read, name, dates) for name in names]
        )

    def training_rows(self, definition: LabelDefinition, offset: int) -> DataFrame:
        """Build training rows for any label and offset directly from the four feature tables."""
        dates = self.dates()
        feature_dates = [
            day for day in dates if shift_months(day, offset) <= max(dates)
        ]
        loans, *customer_dfs = self.read_all(
            [feed.features for feed in FEEDS], feature_dates
        )
        labels = label_loans(self.read(LOANS.silver), definition)
        return assemble_training_rows(labels, loans, customer_dfs, offset)


class Datamart(Tables):
    """A folder of named snapshot tables.

    The label definition and offset are persisted so that later runs and reports use the same
    settings. The row counts of every snapshot written are recorded in a run log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.run = Run(_SINGLE_STAGE)
        self._applies_waiting = True

    def running(self, name: str) -> "Datamart":
        """Return a copy of this datamart that logs its writes under the given run name.

        If a named run is already active, return ``self`` so that nested jobs stay in that run.
        """
        if self.run.name != _SINGLE_STAGE:
            return self
        mart = copy.copy(self)
        mart.run = Run(name)
        return mart

    def waiting_corrections(self) -> PendingMergeBuffer:
        """Return the buffer of streamed corrections that ``read`` applies until they are merged."""
        return PendingMergeBuffer(self.spark, f"{self.root}/waiting_corrections")

    def as_stored(self) -> "Datamart":
        """Return a copy of this datamart whose reads ignore pending corrections."""
        mart = copy.copy(self)
        mart._applies_waiting = False
        return mart

    def table(self, name: str) -> SnapshotTable:
        """Return a handle to the named table, which may not exist yet."""
        sort_key = "loan_id" if name in (LABEL_STORE, FEATURE_STORE) else None
        return SnapshotTable(self.spark, f"{self.root}/{name}", sorted_by=sort_key)

    @property
    def definition(self) -> LabelDefinition:
        return LabelDefinition(**self.table(LABEL_STORE).parameters())

    @property
    def offset(self) -> int:
        return (
            self.table(TRAINING_TABLE).parameters().get("offset", LABEL_OFFSET_MONTHS)
        )

    def dates(self) -> list[date]:
        return self.table(LOANS.silver).dates()

    def read(self, name: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
        dates = None if dates is None else parse_dates(dates)
        df = self.table(name).read(dates)
        use_overlay = self._applies_waiting and name in _FINANCIALS_DOWNSTREAM_TABLES
        if use_overlay and (months := self.waiting_corrections().months()):
            df = _CorrectionOverlay(self, months).apply(name, df)
            return df if dates is None else df.filter(is_in_dates(dates))
        return df

    def row_counts(
        self, names: Sequence[str] = TABLES, dates: Sequence[DateLike] | None = None
    ) -> DataFrame:
        """Count the rows in each stored snapshot (0 if empty) without reading any data columns."""

        def get_count_rows(name: str) -> DataFrame:
            table = self.table(name)
            stored_dates = table.dates() if dates is None else table.stored_among(dates)
            ones = table.read(stored_dates).select(
                SNAPSHOT_DATE, F.lit(1).alias("row_count")
            )
            zeros = date_spine(self.spark, stored_dates).withColumn(
                "row_count", F.lit(0)
            )
            return ones.union(zeros).withColumn("table_name", F.lit(name))

        count_dfs = run_concurrently(
            self.spark, [partial(get_count_rows, name) for name in names]
        )
        by_snapshot = union_all(count_dfs).groupBy("table_name", SNAPSHOT_DATE)
        return by_snapshot.agg(F.sum("row_count").alias("row_count"))

    def snapshot_sizes(self, name: str, dates: Iterable[DateLike]) -> dict[date, int]:
        """Return row counts for the dates that are stored, reusing this run's cached counts."""
        table = self.table(name)
        cached = {
            day: self.run.counts.get((name, day)) for day in table.stored_among(dates)
        }
        return cached | table.row_counts(
            day for day, count in cached.items() if count is None
        )

    def report(self, names: Sequence[str], dates: Sequence[DateLike]) -> None:
        """Log the row count of each of the given snapshots."""
        for name in names:
            for day, count in self.table(name).row_counts(dates).items():
                log.info("%s %s: %d rows", name, day, count)

    def _log_folder(self) -> Folder:
        return Folder(self.spark, f"{self.root}/run_log")

    def read_log(self) -> DataFrame:
        """Read the run log of row counts before and after every snapshot write."""
        return read_log(self._log_folder())

    def record(
        self, name: str, counts: Mapping[date, tuple[int, int]], step: str | None = None
    ) -> None:
        """Record a table's snapshot row counts before and after a write in the run log."""
        self.run.record(self._log_folder(), name, counts, step)

    @contextmanager
    def writing(self, name: str, dates: Iterable[DateLike]) -> Iterator[SnapshotTable]:
        """Yield a table for writing the given snapshots, then log their row counts.

        Any interrupted rewrite is recovered first, so it cannot overwrite these writes later.
        """
        table = self.table(name)
        table.recover()
        before = table.row_counts(dates, strict=False)
        yield table
        self.record(
            name, {day: (before[day], n) for day, n in table.row_counts(before).items()}
        )

    def store(
        self, name: str, df: DataFrame, dates: Iterable[DateLike], **options
    ) -> None:
        """Overwrite the given snapshots of a table and log their row counts."""
        dates = parse_dates(dates)
        with self.writing(name, dates) as table:
            table.replace(df, dates, **options)


class _CorrectionOverlay:
    """Apply pending corrections to stored rows at read time (merge-on-read).

    Only rows for corrected customers are recomputed. The result is the same whether or not the
    stored rows already include a correction, so a partially failed merge does not affect reads.
    """

    def __init__(self, mart: Datamart, months: list[date]):
        self.mart = mart
        self.months = months
        self.corrections = mart.waiting_corrections().read()
        self.keys = self.corrections.select(*CUSTOMER_MONTH)

    def _rows(self, name: str, keys: DataFrame, dates: list[date] | None) -> DataFrame:
        """Return the table's rows that match ``keys``, with corrections applied."""
        table = self.mart.table(name)
        df = self.apply(
            name, table.read(None if dates is None else table.stored_among(dates))
        )
        return df.join(keys, keys.columns, "left_semi")

    def _touched(self, name: str) -> DataFrame:
        return self._rows(name, self.keys, self.months)

    def _training_rows(self, df: DataFrame) -> DataFrame:
        offset = self.mart.offset
        loans = self._touched(LOANS.features)
        stored_dates = self.mart.table(TRAINING_TABLE).dates()
        label_dates = [
            day for day in stored_dates if shift_months(day, -offset) in self.months
        ]
        labels = self.mart.read(LABEL_STORE, label_dates)
        features = self._rows(
            FEATURE_STORE, loans.select("loan_id", SNAPSHOT_DATE), self.months
        )
        keys = join_labels_to_features(labels, loans, offset).select(
            "loan_id", SNAPSHOT_DATE
        )
        return replace_rows_by_key(
            df, keys, join_labels_to_features(labels, features, offset)
        )

    def _carried_rows(self, df: DataFrame) -> DataFrame:
        ids = self.keys.select("customer_id")
        table = self.mart.table(CARRIED_FEATURE_STORE)
        customer_dfs = {
            feed.name: self._rows(feed.features, ids, None) for feed in CUSTOMER_FEEDS
        }
        loans = self._rows(LOANS.features, ids, table.dates())
        return replace_rows_by_key(df, ids, forward_fill_features(loans, customer_dfs))

    def apply(self, name: str, df: DataFrame) -> DataFrame:
        """Upsert the rows for all corrected keys into ``df``, read from the named table."""
        if name == FINANCIALS.silver:
            return apply_corrections(df, self.corrections)
        if name == FINANCIALS.features:
            silver = self._touched(FINANCIALS.silver).drop(*INTAKE_TYPES)
            return replace_rows_by_key(df, self.keys, add_features(silver, FINANCIALS))
        if name == FEATURE_STORE:
            loans, *customer_dfs = (self._touched(feed.features) for feed in FEEDS)
            return replace_rows_by_key(
                df, self.keys, join_customer_features(loans, customer_dfs)
            )
        if name == TRAINING_TABLE:
            return self._training_rows(df)
        return self._carried_rows(df) if name == CARRIED_FEATURE_STORE else df


class DerivedTables(Tables):
    """Datamart tables derived lazily from a folder of raw feeds, with the standard label settings.

    Nothing is materialized, so a report reads and cleans only the columns it uses. ``dates``
    defaults to ``get_history_months(spark)``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dates: Iterable[DateLike] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._dates = get_history_months(spark) if dates is None else parse_dates(dates)
        self._plans: dict[str, DataFrame] = {}

    def dates(self) -> list[date]:
        return self._dates

    def raw(self, feed: Feed) -> DataFrame:
        """Read the raw feed without filtering by date."""
        return read_raw(self.spark, self.folder, feed.raw)

    def read(self, name: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._derive(name)
        return (
            self._plans[name]
            if dates is None
            else self._plans[name].filter(is_in_dates(dates))
        )

    def _derive(self, name: str) -> DataFrame:
        for feed in FEEDS:
            if name == feed.bronze:
                return to_bronze(self.raw(feed), self._dates)
            if name == feed.silver:
                return raw_to_silver(self.raw(feed), feed, self._dates)
            if name == feed.features:
                return add_features(self.read(feed.silver), feed)
        if name == LABEL_STORE:
            return label_loans(self.read(LOANS.silver), self.definition)
        if name == FEATURE_STORE:
            loans, *customer_dfs = self.read_all([feed.features for feed in FEEDS])
            return join_customer_features(loans, customer_dfs)
        if name == TRAINING_TABLE:
            return self.training_rows(self.definition, self.offset)
        raise ValueError(f"unknown table {name!r}")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in a folder that contains either a built datamart or the raw feeds."""
    mart = Datamart(spark, folder)
    return mart if mart.table(LOANS.silver).exists() else DerivedTables(spark, folder)
