"""Parquet tables with one partition per snapshot date."""

import operator
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskmart.dates import SNAPSHOT_DATE, DateLike, is_in_dates, parse_dates
from riskmart.frames import run_concurrently, quote_identifier
from riskmart.sources.folder import Folder

COMPRESSION = "zstd"
"""Compression codec for the tables' Parquet files."""

MAX_CONCURRENT_WRITERS = 32
"""Maximum partitions a task writes concurrently before it falls back to sorting remaining rows."""

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer buffers a row group in memory, plus a page and a dictionary per column.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.dictionary.page.size": 128 << 10,
}

_SCHEMA_FILE = "_schema.json"
_REWRITE_MARKER_FILE = "_rewrite.json"
_PARAMETERS_FILE = "_parameters.json"
_COVERAGE_FILE = "_covered.json"
_BATCH_ID = "batch_id"
_STAGING_PREFIX = "_staged-"
_MAX_IN_LIST_KEYS = 64
_UNFINISHED = "unfinished"

_schema_lock = threading.Lock()
"""Guards the schema file, which is shared by concurrent jobs for different dates of a table."""


def build_key_pushdown_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate covering the keys in ``rows``: a value list if few, otherwise a range.

    Parquet evaluates it against each page's min/max statistics, so a join with a table that is
    ``sorted_by`` the key reads only the pages that may contain a match.
    """
    key_col = F.col(key)
    distinct_keys = (
        rows.select(key).dropna().distinct().limit(_MAX_IN_LIST_KEYS + 1).collect()
    )
    if len(distinct_keys) > _MAX_IN_LIST_KEYS:
        return key_col.between(*rows.agg(F.min(key), F.max(key)).first())
    return reduce(
        operator.or_, (key_col == value for (value,) in distinct_keys), F.lit(False)
    )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers to skip the sort by date, which spills all rows on large inputs.

    A limit already set on the session is preserved. The setting is never reverted, because a write
    that another thread has planned with it would fail without it.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)


class DatePartitionedTable:
    """A Parquet directory partitioned by a date column, readable by any Parquet reader.

    A schema file next to the partitions records the columns in order. It keeps an empty table
    readable and lets later snapshots add columns, without opening a file footer on every read.
    Use ``sorted_by`` to sort the rows within each file by a common lookup column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str = SNAPSHOT_DATE,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.date_column = date_column
        self.sorted_by = sorted_by
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self.folder.has_note(_SCHEMA_FILE)

    def dates(self) -> list[date]:
        """Return the dates of the stored snapshots in ascending order."""
        prefix = f"{self.date_column}="
        partitions = [name for name in self.folder.names() if name.startswith(prefix)]
        return parse_dates(name.removeprefix(prefix) for name in partitions)

    def stored_among(self, dates: Iterable[DateLike]) -> list[date]:
        """Return the subset of ``dates`` that have a stored snapshot."""
        return sorted(set(parse_dates(dates)) & set(self.dates()))

    def schema(self) -> StructType:
        """Return the table schema. Raises ``FileNotFoundError`` if the table does not exist."""
        schema_json = self.folder.read_note(_SCHEMA_FILE)
        if schema_json is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(schema_json)

    def _partition(self, day: date) -> str:
        return f"{self.date_column}={day}"

    def _scan(
        self, schema: StructType, dates: Iterable[DateLike] | None, **options
    ) -> DataFrame:
        """Read the whole table, or only the partitions for ``dates``, which must exist."""
        reader = self.spark.read.schema(schema).options(basePath=self.path, **options)
        if dates is None:
            return reader.parquet(self.path)
        partitions = [self._partition(day) for day in parse_dates(dates)]
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

    def declare(self, new_schema: StructType) -> None:
        """Add new columns to the schema, rejecting type changes that would break old snapshots."""
        with _schema_lock:
            self._merge_schema(new_schema)

    def _merge_schema(self, new_schema: StructType, *, afresh: bool = False) -> None:
        schema_json = self.folder.read_note(_SCHEMA_FILE)
        stored_types = (
            {field.name: field.dataType for field in StructType.fromJson(schema_json)}
            if schema_json
            else {}
        )
        merged_types = {} if afresh else dict(stored_types)
        for field in new_schema:
            stored_type = merged_types.setdefault(field.name, field.dataType)
            if stored_type.simpleString() != field.dataType.simpleString():
                raise ValueError(
                    f"column {field.name} of {self.path} is {stored_type.simpleString()}, "
                    f"not {field.dataType.simpleString()}"
                )
        if merged_types != stored_types:
            schema = StructType(
                [StructField(name, dtype) for name, dtype in merged_types.items()]
            )
            self.folder.write_note(_SCHEMA_FILE, schema.jsonValue())

    def _overwrite_partitions(
        self, rows: DataFrame, rebalance: bool, *subpartition_cols: str
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Rebalancing produces evenly sized files by coalescing small dates and splitting large ones
        across tasks. It costs a full shuffle, several times the size of the output files. Without
        it, each task writes one file for each date that it has rows for.
        """
        if rebalance:
            rows = rows.hint("rebalance", self.date_column)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(
                self.date_column, *subpartition_cols, self.sorted_by
            )
        _enable_concurrent_writers(rows.sparkSession)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.options(**_PARQUET_BUFFER_OPTIONS)
        writer.partitionBy(self.date_column, *subpartition_cols).parquet(
            self.path, compression=COMPRESSION
        )


class SnapshotTable(DatePartitionedTable):
    """A table whose snapshots are overwritten in full, so that jobs on it are safe to rerun."""

    def read(self, dates: Iterable[DateLike] | None = None) -> DataFrame:
        """Read all snapshots, or only those for ``dates``, as one DataFrame.

        Requesting a date that no run has covered is an error.
        """
        schema = self.schema()
        if dates is not None and (covered_dates := self._covered()):
            dates = set(parse_dates(dates)) - (covered_dates - set(self.dates()))
        return self._scan(schema, dates).select(*map(quote_identifier, schema.names))

    def _covered(self) -> set[date]:
        return set(parse_dates(self.folder.read_note(_COVERAGE_FILE) or []))

    def row_counts(
        self, dates: Iterable[DateLike], *, strict: bool = True
    ) -> dict[date, int]:
        """Count the rows per date (0 if not stored). Corrupt files are skipped unless strict."""
        counts = dict.fromkeys(parse_dates(dates), 0)
        if stored_dates := self.stored_among(counts):
            df = self._scan(self.schema(), stored_dates, ignoreCorruptFiles=not strict)
            counts.update(df.groupBy(self.date_column).count().collect())
        return counts

    def open_snapshots(self, dates: Iterable[DateLike]) -> None:
        """Create an empty partition for each date that has no snapshot."""
        for day in set(parse_dates(dates)) - set(self.dates()):
            self.folder.ensure(self._partition(day))

    def parameters(self) -> dict:
        """Return the table's build parameters, or an empty dict if it has none."""
        stored_params = self.folder.read_note(_PARAMETERS_FILE) or {}
        return {
            name: value for name, value in stored_params.items() if name != _UNFINISHED
        }

    def check_parameters(self, parameters: dict, dates: Iterable[DateLike]) -> None:
        """Raise ``ValueError`` if snapshots outside ``dates`` may use different parameters."""
        stored_params = self.folder.read_note(_PARAMETERS_FILE) or {}
        if not stored_params.items() <= parameters.items() and set(self.dates()) - set(
            parse_dates(dates)
        ):
            state = "was being rebuilt" if _UNFINISHED in stored_params else "was built"
            raise ValueError(
                f"{self.path} {state} with {self.parameters()}. To use {parameters}, "
                "rebuild all of its snapshots, or use another folder"
            )

    def pin(self, parameters: dict, dates: Iterable[DateLike]) -> None:
        """Validate the build parameters for ``dates`` with ``check_parameters`` and save them."""
        self.check_parameters(parameters, dates)
        if self.folder.read_note(_PARAMETERS_FILE) != parameters:
            self.folder.write_note(_PARAMETERS_FILE, parameters)

    @contextmanager
    def built_with(self, parameters: dict, dates: Iterable[DateLike]) -> Iterator[None]:
        """Context manager version of ``pin``, for a block that builds the snapshots.

        A parameter change is marked as unfinished until the block exits. If the job fails with
        only some snapshots replaced, this stops later runs from adding to the inconsistent table.
        """
        dates = parse_dates(dates)
        params_changed = not self.parameters().items() <= parameters.items()
        self.check_parameters(parameters, dates)
        if params_changed:
            self.pin(parameters | {_UNFINISHED: True}, dates)
        yield
        self.pin(parameters, dates)

    def replace(
        self,
        rows: DataFrame,
        dates: Iterable[DateLike],
        *,
        rebalance: bool = True,
        keep_empty: bool = True,
    ) -> None:
        """Overwrite the snapshots for ``dates`` with the rows of those dates, in one job.

        Other snapshots are untouched. A date without rows becomes an empty, readable snapshot.
        Sparse tables can disable ``keep_empty``: no partition is then created for such a date, but
        it is recorded as covered and still reads as empty.

        The rows may have more or fewer columns than other snapshots. If they replace all snapshots,
        their schema replaces the table schema.
        """
        dates, stored_dates = parse_dates(dates), set(self.dates())
        is_full_overwrite = bool(stored_dates) and stored_dates <= set(dates)
        if not is_full_overwrite:
            self.declare(rows.schema)
        if not dates:
            return
        old_files = {
            day: self._any_file(day) for day in sorted(stored_dates.intersection(dates))
        }
        self._overwrite_partitions(
            rows.filter(is_in_dates(dates, self.date_column)), rebalance
        )

        # Dynamic overwrite skips partitions that receive no rows, so their old files remain.
        empty_dates = [
            day
            for day, old_file in old_files.items()
            if (self.folder.has(old_file) if old_file else not self._any_file(day))
        ]
        if keep_empty:
            empty_dates += set(dates) - set(self.dates())
        else:
            self.folder.write_note(
                _COVERAGE_FILE, sorted(map(str, self._covered() | set(dates)))
            )
        empty_df = rows.drop(self.date_column).limit(0)
        run_concurrently(
            self.spark, [partial(self._put, empty_df, day) for day in empty_dates]
        )
        if is_full_overwrite:
            with _schema_lock:
                self._merge_schema(rows.schema, afresh=set(self.dates()) <= set(dates))

    def rewrite(
        self,
        dates: Iterable[DateLike],
        transform: Callable[[DataFrame], DataFrame],
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the snapshots for ``dates`` with ``transform`` applied to their current rows.

        The table holds the only copy of those rows, so the result is fully staged before anything
        is overwritten. If the job fails after that, ``recover`` resumes from the staged copy.
        Partial updates can skip ``rebalance``, which also compacts a snapshot's small files.
        """
        self.recover()
        dates = parse_dates(dates)
        if not dates:
            return
        transformed_df = transform(self.read(self.stored_among(dates)))
        self.declare(transformed_df.schema)
        staging_name = f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        with self.folder.staging(staging_name) as staging_dir:
            transformed_df.write.parquet(f"{staging_dir}/rows", compression=COMPRESSION)
            marker = {
                "rows": staging_name,
                "dates": list(map(str, dates)),
                "rebalance": rebalance,
            }
            self.folder.write_note(_REWRITE_MARKER_FILE, marker)
            self.recover()

    def recover(self) -> None:
        """Finish a rewrite that was staged but not completed; do nothing if there is none."""
        marker = self.folder.read_note(_REWRITE_MARKER_FILE)
        if marker:
            staged_df = self.spark.read.schema(self.schema()).parquet(
                f"{self.path}/{marker['rows']}/rows"
            )
            self.replace(
                staged_df, marker["dates"], rebalance=marker.get("rebalance", True)
            )
            self.folder.write_note(_REWRITE_MARKER_FILE, None)

    def leftovers(self) -> list[str]:
        """Return the paths of staging directories left behind by failed rewrites."""
        return [
            f"{self.path}/{name}"
            for name in self.folder.names()
            if name.startswith(_STAGING_PREFIX)
        ]

    def file_count(self, day: date) -> int:
        """Return the number of files in a stored snapshot."""
        return self.folder.file_count(self._partition(day))

    def _any_file(self, day: date) -> str | None:
        return self.folder.any_data_file(self._partition(day))

    def _put(self, rows: DataFrame, day: date) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{self._partition(day)}")


class AppendTable(DatePartitionedTable):
    """A table that a stream appends to, partitioned by date and then by micro-batch ID.

    Appends are idempotent: a batch replayed after a crash overwrites its own files. Once a date has
    more than ``max_batches`` subpartitions, they are compacted into one. Compaction waits until the
    newer ones hold a fifth of the date's bytes, so a row is rewritten only a few times on average.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_batches: int = 32,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, sorted_by=sorted_by)
        self.max_batches = max_batches

    def append(self, rows: DataFrame, batch_id: int, *, rebalance: bool = True) -> None:
        """Append the rows of one micro-batch to their date partitions."""
        self.declare(rows.schema)
        self._finish_compaction()
        if batch_id >= self.max_batches:
            for day in self.dates_of(batch_id - 1):
                self._compact(day, batch_id)
        batch_df = rows.withColumn(_BATCH_ID, F.lit(batch_id))
        self._overwrite_partitions(batch_df, rebalance, _BATCH_ID)

    def _compact(self, day: date, batch_id: int) -> None:
        """Compact a date's earlier batches under the previous batch ID, if the thresholds are met.

        This also deletes any files of the current batch, which come from a failed attempt and will
        be written again.
        """
        partition = self._partition(day)
        prefix = f"{_BATCH_ID}="
        batch_dirs = [
            name for name in self.folder.names(partition) if name.startswith(prefix)
        ]
        oldest_id = min(int(name.removeprefix(prefix)) for name in batch_dirs)
        if len(batch_dirs) < self.max_batches:
            return
        if 5 * self.folder.size(
            f"{partition}/{prefix}{oldest_id}"
        ) > 4 * self.folder.size(partition):
            return
        df = self.read([day], before=batch_id).drop(self.date_column).hint("rebalance")
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        staging_name = f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        with self.folder.staging(staging_name) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            marker = {"rows": staging_name, "date": str(day), "batch": batch_id - 1}
            self.folder.write_note(_REWRITE_MARKER_FILE, marker)
            self._finish_compaction()

    def _finish_compaction(self) -> None:
        if marker := self.folder.read_note(_REWRITE_MARKER_FILE):
            staged_df = self.spark.read.parquet(f"{self.path}/{marker['rows']}/rows")
            writer = staged_df.withColumn(_BATCH_ID, F.lit(marker["batch"])).write.mode(
                "overwrite"
            )
            writer.option("partitionOverwriteMode", "static").partitionBy(
                _BATCH_ID
            ).parquet(f"{self.path}/{self._partition(marker['date'])}")
            self.folder.write_note(_REWRITE_MARKER_FILE, None)

    def dates_of(self, batch_id: int) -> list[date]:
        """Return the dates to which a batch appended rows."""
        batch_dir = f"{_BATCH_ID}={batch_id}"
        return [
            day
            for day in self.dates()
            if self.folder.has(f"{self._partition(day)}/{batch_dir}")
        ]

    def read(
        self, dates: Iterable[DateLike] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``dates`` and to batch IDs below ``before``."""
        stored_dates = None if dates is None else self.stored_among(dates)
        return self._read(
            stored_dates, F.lit(True) if before is None else F.col(_BATCH_ID) < before
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by one batch."""
        return self._read(self.dates_of(batch_id), F.col(_BATCH_ID) == batch_id)

    def _read(self, dates: list[date] | None, batch_filter: Column) -> DataFrame:
        schema = self.schema()
        df = self._scan(
            StructType([*schema, StructField(_BATCH_ID, LongType())]), dates
        )
        return df.filter(batch_filter).select(*map(quote_identifier, schema.names))
