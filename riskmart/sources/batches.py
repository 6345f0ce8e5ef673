"""Micro-batch sinks whose write cost scales with the batch size rather than the table size."""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskmart.dates import collect_distinct_dates, parse_date, parse_dates
from riskmart.frames import run_concurrently, union_all
from riskmart.sources.folder import Folder
from riskmart.sources.tables import COMPRESSION, SnapshotTable
from riskmart.sources.workspace import temporary_materialization

BATCHES_PER_MERGE = 16
SECONDS_PER_MERGE = 900
"""Batch count and age thresholds that trigger a merge. Neither affects results."""

_STATE_FILE = "_state.json"


def _is_replay(batch_id: int, last_batch_id: int, path: str) -> bool:
    if batch_id < last_batch_id:
        raise ValueError(
            f"{path} already holds batch {last_batch_id}: its stream's checkpoint was lost"
        )
    return batch_id == last_batch_id


class PendingMergeBuffer:
    """Buffer of dated rows pending a merge into a table. The merge must be idempotent.

    A state file lists the pending months, so readers can check for rows without a Spark job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._rows = f"{self.folder.path}/rows"

    def _state(self) -> dict:
        return self.folder.read_note(_STATE_FILE) or {"months": [], "batches": 0}

    def months(self) -> list[date]:
        """Return the snapshot dates of the pending rows, or an empty list if there are none."""
        return parse_dates(self._state()["months"])

    def add(self, df: DataFrame) -> list[date]:
        """Append a batch to the buffer and return its snapshot dates."""
        with temporary_materialization(df) as batch_df:
            if months := collect_distinct_dates(batch_df):
                batch_df.write.mode("append").parquet(self._rows)
                state = {
                    "since": time.time(),
                    **self._state(),
                    "schema": df.schema.jsonValue(),
                }
                state["months"] = sorted({*state["months"], *map(str, months)})
                state["batches"] += 1
                self.folder.write_note(_STATE_FILE, state)
        return months

    def read(self) -> DataFrame:
        """Read the pending rows. The buffer must not be empty."""
        schema = StructType.fromJson(self._state()["schema"])
        return self.spark.read.schema(schema).parquet(self._rows)

    def is_due(
        self,
        max_batches: int = BATCHES_PER_MERGE,
        max_age_seconds: float = SECONDS_PER_MERGE,
    ) -> bool:
        """Return whether the pending batch count or oldest batch's age calls for a merge."""
        state, now = self._state(), time.time()
        return (
            state["batches"] >= max_batches
            or now - state.get("since", now) > max_age_seconds
        )

    def mark_merged(self) -> None:
        """Truncate the buffer and reset its state once the rows are merged into the table."""
        self.read().limit(0).write.mode("overwrite").parquet(self._rows)
        self.folder.write_note(_STATE_FILE, None)


class MergeTable:
    """Merge-on-read table for rows that ``merge`` can combine in any grouping, e.g. per-key totals.

    Each batch writes only its own rows, to one of a fixed number of reusable slot directories.
    When all slots are full, the table is compacted into a directory alongside the previous
    version, so readers always see a complete table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        slots: int = BATCHES_PER_MERGE,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.merge = merge
        self.slots = slots

    def _state(self) -> dict:
        return self.folder.read_note(_STATE_FILE) or {"last": -1, "waiting": []}

    def _update(self, **changes) -> None:
        self.folder.write_note(_STATE_FILE, self._state() | changes)

    def _read(self, *subdirs: str) -> DataFrame:
        if "schema" not in (state := self._state()):
            raise FileNotFoundError(f"no table at {self.folder.path}")
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*(f"{self.folder.path}/{subdir}" for subdir in subdirs))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping replays. ``df`` must be in the form that ``merge`` returns."""
        state = self._state()
        if not _is_replay(batch_id, state["last"], self.folder.path):
            slot = f"batch-{len(state['waiting'])}"
            df.write.mode("overwrite").parquet(f"{self.folder.path}/{slot}")
            state["waiting"].append(slot)
            self._update(
                last=batch_id, waiting=state["waiting"], schema=df.schema.jsonValue()
            )
        if len(state["waiting"]) >= self.slots:
            merged_dir = "merged-1" if state.get("merged") == "merged-0" else "merged-0"
            self.read().write.mode("overwrite").parquet(
                f"{self.folder.path}/{merged_dir}"
            )
            self._update(merged=merged_dir, waiting=[])

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        state = self._state()
        merged_df = self._read(*filter(None, [state.get("merged")]))
        pending_slots = state["waiting"]
        return (
            self.merge(union_all([merged_df, self._read(*pending_slots)]))
            if pending_slots
            else merged_df
        )


class SnapshotAppender:
    """Appends a batch to multiple snapshot tables exactly once, without rewriting existing rows.

    All new rows are staged before any table is modified, then the staged files are moved into
    place. After a crash, retrying the call either restages the batch or moves the remaining files.
    There is no shuffle: each task writes its own files, and ``compact`` merges them later.
    """

    def __init__(
        self, spark: SparkSession, path: str, get_table: Callable[[str], SnapshotTable]
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.table_of = get_table

    def _state(self) -> dict:
        return {"last": -1, "appends": {}, "files": {}} | (
            self.folder.read_note(_STATE_FILE) or {}
        )

    def _stage(self, name: str, df: DataFrame) -> dict[str, tuple[int, int]]:
        """Stage a table's rows and return each affected snapshot's (before, after) row counts."""
        table = self.table_of(name)
        staging_path = f"{self.folder.path}/{name}"
        table.recover()
        table.declare(df.schema)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(table.date_column).parquet(
            staging_path, compression=COMPRESSION
        )
        staged_df = self.spark.read.schema(df.schema).parquet(staging_path)
        added = dict(staged_df.groupBy(table.date_column).count().collect())
        return {
            str(day): (before, before + added[day])
            for day, before in table.row_counts(added).items()
        }

    def _staged_files(self, name: str, days: Iterable[str]) -> Counter:
        partition_col = self.table_of(name).date_column
        return Counter(
            {
                day: self.folder.file_count(f"{name}/{partition_col}={day}")
                for day in days
            }
        )

    def _move_in(self, name: str) -> None:
        staging_dir = Folder(self.spark, f"{self.folder.path}/{name}")
        table = self.table_of(name)
        for partition in staging_dir.names():
            if partition.startswith(f"{table.date_column}="):
                for file in staging_dir.names(partition):
                    staging_dir.move_into(f"{partition}/{file}", table.folder)

    def append(
        self, batch_id: int, get_new_rows: Callable[[], Mapping[str, DataFrame]]
    ) -> dict[str, dict[date, tuple[int, int]]]:
        """Append the rows that ``get_new_rows`` returns per table. It runs before any table changes.

        Returns (before, after) row counts per table and affected snapshot. A replay returns the
        same counts.
        """
        state = self._state()
        if not _is_replay(batch_id, state["last"], self.folder.path):
            dfs_by_table = get_new_rows()
            jobs = [partial(self._stage, *item) for item in dfs_by_table.items()]
            row_counts = dict(zip(dfs_by_table, run_concurrently(self.spark, jobs)))
            append_counts = state["appends"]
            file_counts = state["files"]
            for name, counts_by_day in row_counts.items():
                append_counts[name] = Counter(append_counts.get(name)) + Counter(
                    counts_by_day.keys()
                )
                file_counts[name] = Counter(file_counts.get(name)) + self._staged_files(
                    name, counts_by_day
                )
            state = {
                "last": batch_id,
                "tables": row_counts,
                "appends": append_counts,
                "files": file_counts,
            }
            self.folder.write_note(_STATE_FILE, state)
        run_concurrently(
            self.spark, [partial(self._move_in, name) for name in state["tables"]]
        )
        return {
            name: {
                parse_date(day): tuple(counts) for day, counts in counts_by_day.items()
            }
            for name, counts_by_day in state["tables"].items()
        }

    def compact(self, min_batches: int = BATCHES_PER_MERGE) -> None:
        """Compact snapshots with at least ``min_batches`` appends into evenly sized files.

        A large snapshot is deferred until at least half of its files come from those appends.
        """
        state = self._state()
        for name, append_counts in state["appends"].items():
            table = self.table_of(name)
            candidates = [
                day for day, count in append_counts.items() if count >= min_batches
            ]
            if candidates:
                table.recover()
            file_counts = Counter(state["files"].get(name)) | Counter(append_counts)
            if to_compact := [
                day
                for day in candidates
                if 2 * file_counts[day] >= table.file_count(day)
            ]:
                table.rewrite(to_compact, lambda df: df)
                state["appends"][name] = {
                    day: n for day, n in append_counts.items() if day not in to_compact
                }
                state["files"][name] = {
                    day: n for day, n in file_counts.items() if day not in to_compact
                }
                self.folder.write_note(_STATE_FILE, state)
