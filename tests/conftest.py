"""Shared test fixtures."""

import os
import shutil
from pathlib import Path

import pytest

from riskmart.plans.datamart import Datamart
from riskmart.session import start_session
from tests.odd_feeds import write_edge_case_feeds
from tests.support import settings, run_short_backfill

# The tests run thousands of tiny jobs, dominated by code compilation and spawning chmod.
SHORT_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.minPartitionNum": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a non-UTC time zone, since no result may depend on the time zone."""
    session = start_session(
        {
            **SHORT_JOB_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    """The SparkSession, parametrized with ANSI mode enabled and disabled."""
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The directory of sample feeds at the smallest scale factor."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """A directory of sample feeds with enough labels to evaluate model quality."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A directory of small feeds in which most rows are edge cases."""
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A directory of feeds with no rows."""
    return write_edge_case_feeds(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    """An empty datamart."""
    return Datamart(spark, str(tmp_path / "mart"))


@pytest.fixture(scope="session")
def short_original(spark, odd_dir, tmp_path_factory) -> Datamart:
    """The result of ``run_short_backfill`` on the edge-case feeds. Tests must not modify it."""
    return run_short_backfill(
        Datamart(spark, str(tmp_path_factory.mktemp("short"))), odd_dir
    )


@pytest.fixture
def short(short_original, mart) -> Datamart:
    """A per-test copy of ``short_original`` that is safe to modify."""
    shutil.copytree(short_original.root, mart.root)
    return mart
