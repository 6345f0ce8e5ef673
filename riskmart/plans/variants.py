"""Optional tables beyond the standard 15: label variants, daily loans and branch file loads."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import (
    SNAPSHOT_DATE,
    Calendar,
    MonthsFrom,
    collect_distinct_dates,
    shift_months,
)
from riskmart.frames import run_concurrently, union_all
from riskmart.operators.ingest import raw_to_silver
from riskmart.operators.labels import LabelDefinition
from riskmart.plans import stages
from riskmart.plans.datamart import Datamart, Tables
from riskmart.plans.stages import Dates, Source
from riskmart.sources.branch_files import OK, UNKNOWN_FEED, BranchFiles
from riskmart.sources.feeds import get_feed_by_name
from riskmart.sources.folder import Folder
from riskmart.sources.tables import SnapshotTable
from riskmart.sources.workspace import temporary_materialization

log = logging.getLogger(__name__)

LABEL_VARIANTS = "label_variants"
TRAINING_VARIANTS = "training_variants"


def build_label_variants(
    mart: Datamart, definitions: Sequence[LabelDefinition], dates: Dates
) -> None:
    """Write a separate label table per definition, so variants do not overwrite each other."""
    jobs = [
        partial(
            stages.build_labels,
            mart,
            dates,
            definition,
            f"{LABEL_VARIANTS}/{definition.name}",
        )
        for definition in dict.fromkeys(definitions)
    ]
    run_concurrently(mart.spark, jobs)


def read_label_variants(mart: Datamart) -> DataFrame:
    """Return the union of all stored label variants, distinguished by ``label_def``."""
    variant_names = Folder(mart.spark, f"{mart.root}/{LABEL_VARIANTS}").names()
    if not variant_names:
        raise FileNotFoundError(f"no label variants in {mart.root}")
    return union_all(
        mart.read(f"{LABEL_VARIANTS}/{name}") for name in sorted(variant_names)
    )


def build_training_variant(
    mart: Datamart, tables: Tables, definition: LabelDefinition, offset: int
) -> SnapshotTable:
    """Write a training table for the given label definition and offset, named after both.

    It is built directly from the feature tables, so no label store or feature store is required.
    Label dates whose feature date is not among the tables' dates are skipped.
    """
    dates = tables.dates()
    training_df = tables.training_rows(definition, offset)
    table = mart.table(f"{TRAINING_VARIANTS}/{definition.name}_offset{offset}")
    table.pin(stages.training_parameters(definition, offset), dates)
    table.replace(
        training_df, [day for day in dates if shift_months(day, -offset) in dates]
    )
    return table


def build_daily_silver(
    mart: Datamart, feed_name: str, source: Source, days: Dates
) -> SnapshotTable:
    """Build a feed's daily silver table. Days with no rows are not stored and read as empty."""
    feed = get_feed_by_name(feed_name)
    silver_df = raw_to_silver(stages.read_source(mart, source), feed, days)
    table = mart.table(f"{feed.silver}_daily")
    table.replace(silver_df, days, keep_empty=False)
    return table


def _upsert_files(table: SnapshotTable, df: DataFrame) -> None:
    with temporary_materialization(df) as new_df:
        table.declare(new_df.schema)
        key_cols = ["file_id", SNAPSHOT_DATE]
        new_keys = new_df.select(*key_cols).distinct()
        table.rewrite(
            collect_distinct_dates(new_df),
            lambda existing_df: union_all(
                [new_df, existing_df.join(new_keys, key_cols, "anti")]
            ),
        )


def load_branch_files(
    mart: Datamart, feed_name: str, files: BranchFiles, dates: Calendar
) -> SnapshotTable:
    """Clean a feed's branch files and load them into a table with ``file_id`` and ``line_no``.

    Loads are incremental. Reloading a file replaces its rows for the months it now contains.

    A file with a missing column or an unknown feed is rejected without failing the load. It is
    recorded, with the reason and a timestamp, in a Parquet directory at ``<table path>_rejected``.
    """
    feed = get_feed_by_name(feed_name)
    table = mart.table(f"{feed.silver}_from_branches")
    status = F.col("status")
    rejected_path = f"{table.path}_rejected"
    rejected_df = files.header_verdicts().filter(
        ((F.col("feed") == feed.name) & (status != OK)) | (status == UNKNOWN_FEED)
    )

    def report_rejected_files() -> None:
        rejected_df.withColumn("rejected_at", F.now()).write.mode("append").parquet(
            rejected_path
        )
        if count := rejected_df.count():
            log.warning(
                "%d files were rejected; they are listed in %s", count, rejected_path
            )

    def load_valid_files() -> None:
        silver_df = raw_to_silver(files.rows_of(feed), feed, dates)
        if table.exists() or isinstance(dates, MonthsFrom):
            _upsert_files(table, silver_df)
            table.open_snapshots([] if isinstance(dates, MonthsFrom) else dates)
        else:
            table.replace(silver_df, dates)

    run_concurrently(mart.spark, [report_rejected_files, load_valid_files])
    return table
