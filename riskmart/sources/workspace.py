"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskmart.sources.folder import Folder

Materializer = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to storage and reads it back."""

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        # Local mode runs on one machine. The directory is private because deliveries contain PII.
        spark.sparkContext.setCheckpointDir(
            f"file://{tempfile.mkdtemp(prefix='riskmart-')}"
        )
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _generate_unique_name(purpose: str) -> str:
    return f"riskmart-{purpose}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    return Folder(spark, _get_shared_dir(spark)).create_temporary(
        _generate_unique_name(purpose)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so that it broadcasts the result only if it is small.
    """
    return _write_and_read_back(rows, create_workspace(rows.sparkSession, "rows"))


@contextmanager
def temporary_materialization(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block so that streams do not leak files."""
    spark = rows.sparkSession
    with Folder(spark, _get_shared_dir(spark)).staging(
        _generate_unique_name("rows")
    ) as directory:
        yield _write_and_read_back(rows, directory)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_materialization(rows))
