"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from riskmart.dates import month_starts
from riskmart.frames import create_literal_df
from riskmart.plans.backfill import backfill
from riskmart.plans.datamart import Datamart, read_raw
from riskmart.sources.feeds import FEEDS, Feed
from riskmart.sql import build_statement

SHORT_BACKFILL_MONTHS = month_starts("2023-01-01", "2023-04-01")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_raw_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Build a raw, all-string DataFrame for a feed. Columns missing from a row are null."""
    string_rows = [
        [None if row.get(c) is None else str(row[c]) for c in feed.columns]
        for row in rows
    ]
    return create_literal_df(
        spark, string_rows, ", ".join(f"{name} string" for name in feed.columns)
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors do not affect the order."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            (value is None, isinstance(value, float) and value + 0.0) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert the rows match in any order, counting duplicates. Floats match within ``tolerance``."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_close = both_floats and math.isclose(
                left, right, rel_tol=tolerance, abs_tol=1e-12
            )
            assert is_close or left == right, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_same_rows(actual, expected.fetchall())


def load_sql_as_pandas(data_dir: str, name: str):
    """Run one of the library's SQL statements and return the result as a pandas DataFrame."""
    return run_sql(data_dir, build_statement(name)).df()


def list_parquet_files(path: str) -> set[str]:
    """List Parquet files under ``path`` recursively. Rewriting a snapshot changes its file names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def find_rewritten_partitions(
    files_before: set[str], mart: Datamart
) -> dict[str, list[str]]:
    """Return, per table, the monthly partitions whose files differ from ``files_before``."""
    changed = {
        tuple(file.split("/")[:2])
        for file in files_before ^ list_parquet_files(mart.root)
    }
    return {
        table: sorted(
            partition_dir[-10:-3] for name, partition_dir in changed if name == table
        )
        for table, _ in changed
    }


def read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw feeds in ``data_dir`` as backfill sources, keyed by feed name."""
    return {feed.name: read_raw(spark, data_dir, feed.raw) for feed in FEEDS}


def run_short_backfill(mart: Datamart, sources: str | dict, **options) -> Datamart:
    """Backfill four months, by default with labels at one month on book and features at origination."""
    sources = (
        read_raw_feeds(mart.spark, sources) if isinstance(sources, str) else sources
    )
    backfill(
        mart,
        sources,
        SHORT_BACKFILL_MONTHS[0],
        SHORT_BACKFILL_MONTHS[-1],
        **{"mob": 1, "offset": 1, **options},
    )
    return mart


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
