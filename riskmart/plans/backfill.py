"""Build all 15 tables from the four feeds, for a range of months or for a single snapshot."""

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.dates import DateLike, month_starts, parse_date, shift_months
from riskmart.frames import run_concurrently, create_literal_df
from riskmart.operators.labels import LabelDefinition
from riskmart.plans import stages
from riskmart.plans.amendments import settle_corrections
from riskmart.plans.datamart import (
    FEATURE_STORE,
    LABEL_STORE,
    TABLES,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.stages import Source
from riskmart.sources.csv import CsvSource
from riskmart.sources.feeds import FEEDS, LOANS, Feed, get_feed_by_name
from riskmart.sources.folder import Folder

log = logging.getLogger(__name__)

_RUNS, _OPEN_RUN = "_runs", "open_run"
_RUN_ID_PATTERN = re.compile(r"\w[\w.-]*")


def _source_fingerprint(spark: SparkSession, source: Source) -> list:
    """Fingerprint a source from the paths, sizes and modification times of its files.

    File contents are not read. A DataFrame with no input files gets a random fingerprint, so it is
    always treated as changed.
    """
    if isinstance(source, DataFrame):
        paths = list(map(unquote, source.inputFiles()))
        read_config = source.columns
    else:
        csv = source if isinstance(source, CsvSource) else CsvSource(source)
        paths = [str(csv.path)]
        read_config = dict(csv.options)
    if not paths:
        return [uuid.uuid4().hex]
    file_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return [
        spark.read.format("binaryFile").load(paths).agg(file_hash).first()[0],
        read_config,
    ]


class _RunCheckpoint:
    """Track the tables an open run has completed, along with their source fingerprints.

    A restarted run skips completed tables unless their source files have changed. Once the run is
    closed, reusing its ID starts a new run.
    """

    def __init__(
        self,
        mart: Datamart,
        sources: Mapping[str, Source],
        run_id: str | None,
        parameters: dict,
    ):
        self._origin_of = cache(
            lambda feed: _source_fingerprint(mart.spark, sources[feed.name])
        )
        self._notes = (
            Folder(mart.spark, f"{mart.root}/{_RUNS}/{run_id}") if run_id else None
        )
        if self._notes:
            self._run = self._notes.read_note(_OPEN_RUN)
            if self._run is None:
                self._run = {"id": uuid.uuid4().hex, "parameters": parameters}
                self._notes.write_note(_OPEN_RUN, self._run)
            elif self._run["parameters"] != parameters:
                raise ValueError(f"run {run_id!r} was started with other parameters")

    def build(self, table: str, feeds: Sequence[Feed], stage: Callable, *args) -> None:
        if not self._notes:
            stage(*args)
            return
        expected_marker = [self._run["id"], *map(self._origin_of, feeds)]
        stored_marker = self._notes.read_note(table)
        if stored_marker == expected_marker:
            log.info("%s: already finished by this run", table)
            return
        if stored_marker:
            self._notes.write_note(table, None)
        stage(*args)
        self._notes.write_note(table, expected_marker)

    def close(self) -> None:
        if self._notes:
            self._notes.write_note(_OPEN_RUN, None)


def list_unfinished_runs(mart: Datamart) -> dict[str, list[str]]:
    """Map the ID of each unfinished run to the tables it has not completed."""
    pending_tables = {}
    for run_id in sorted(Folder(mart.spark, mart.root).names(_RUNS)):
        run_dir = Folder(mart.spark, f"{mart.root}/{_RUNS}/{run_id}")
        if run := run_dir.read_note(_OPEN_RUN):
            finished = [
                name for name in TABLES if run["id"] in (run_dir.read_note(name) or [])
            ]
            pending_tables[run_id] = [name for name in TABLES if name not in finished]
    return pending_tables


def get_row_counts(
    mart: Datamart, names: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return row counts for the snapshots stored on the given dates, reusing cached counts."""
    counts = []
    for name in names:
        counts += [
            (name, day, count)
            for day, count in mart.snapshot_sizes(name, dates).items()
        ]
    return create_literal_df(
        mart.spark, counts, "table_name string, snapshot_date date, row_count long"
    )


def _validate_arguments(sources: Mapping[str, Source], run_id: str | None) -> None:
    if run_id and not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"malformed run id {run_id!r}: expected letters, digits, dots and dashes"
        )
    provided_feeds = {get_feed_by_name(name) for name in sources}
    missing = [feed.name for feed in FEEDS if feed not in provided_feeds]
    if missing:
        raise ValueError(f"no source given for {', '.join(missing)}")


def _build_tables(
    mart: Datamart,
    sources: Mapping[str, Source],
    dates: Sequence[date],
    label_dates: Sequence[date],
    definition: LabelDefinition,
    offset: int,
    run_id: str | None,
) -> DataFrame:
    _validate_arguments(sources, run_id)
    stages.validate_settings(mart, dates, definition, offset)
    settle_corrections(Datamart(mart.spark, mart.root))
    parameters = {
        "dates": list(map(str, dates)),
        "label": definition.name,
        "offset": offset,
    }
    checkpoint = _RunCheckpoint(mart, sources, run_id, parameters)

    def build_feed(feed: Feed) -> None:
        def build(table: str, stage: Callable, *args) -> None:
            checkpoint.build(table, [feed], stage, mart, *args)

        build(feed.bronze, stages.ingest_bronze, feed.name, sources[feed.name], dates)
        build(feed.silver, stages.build_silver, feed.name, dates)
        gold_tasks = [
            partial(build, feed.features, stages.build_features, feed.name, dates)
        ]
        if feed is LOANS:
            gold_tasks.append(
                partial(build, LABEL_STORE, stages.build_labels, dates, definition)
            )
        run_concurrently(mart.spark, gold_tasks)

    run_concurrently(mart.spark, [partial(build_feed, feed) for feed in FEEDS])
    checkpoint.build(FEATURE_STORE, FEEDS, stages.build_feature_store, mart, dates)
    checkpoint.build(
        TRAINING_TABLE, FEEDS, stages.build_training_table, mart, label_dates, offset
    )
    stages.refresh_lookbacks(mart, dates)
    checkpoint.close()
    return get_row_counts(mart, TABLES, dates)


def resolve_label_settings(
    mart: Datamart, dpd: int | None, mob: int | None, offset: int | None
) -> tuple[LabelDefinition, int]:
    """Return the label definition and offset, defaulting to the datamart's stored settings."""
    overrides = {
        key: value
        for key, value in {"dpd": dpd, "mob": mob}.items()
        if value is not None
    }
    return replace(mart.definition, **overrides), (
        mart.offset if offset is None else offset
    )


def backfill(
    mart: Datamart,
    sources: Mapping[str, Source],
    start: DateLike,
    end: DateLike,
    *,
    dpd: int | None = None,
    mob: int | None = None,
    offset: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build every table for the first day of each month from ``start`` through ``end``.

    ``sources`` maps each feed name to its source. Each source is read once and each table is
    written once, regardless of the range length. The backfill is idempotent. If a run with a
    ``run_id`` fails, restarting it with the same ID also skips completed tables whose source files
    are unchanged.

    A loan is labelled by whether it is ``dpd`` days past due at ``mob`` months on book, and joined
    to its features from ``offset`` months earlier. These default to the datamart's stored
    settings, or to 30, 6 and 6 for a new datamart.

    Returns the row count of each stored snapshot in the range.
    """
    dates, start = month_starts(start, end), parse_date(start)
    definition, offset = resolve_label_settings(mart, dpd, mob, offset)
    # A mid-month start still ingests that month, but labels are not joined to features dated
    # before the requested start.
    dates_before_start = [day for day in dates if day < start]
    label_dates = [
        day for day in dates if shift_months(day, -offset) not in dates_before_start
    ]
    mart = mart.running("backfill")
    return _build_tables(mart, sources, dates, label_dates, definition, offset, run_id)


def add_snapshot(
    mart: Datamart,
    sources: Mapping[str, Source],
    snapshot_date: DateLike,
    *,
    dpd: int | None = None,
    mob: int | None = None,
    offset: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the monthly incremental load: add one snapshot to every table and return its row counts.

    The new labels are joined to the existing feature store. Earlier snapshots are not rewritten.
    Accepts the same options as ``backfill``.
    """
    dates = [parse_date(snapshot_date)]
    definition, offset = resolve_label_settings(mart, dpd, mob, offset)
    return _build_tables(
        mart.running("add"), sources, dates, dates, definition, offset, run_id
    )
