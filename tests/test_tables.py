"""Tests for snapshot table storage and the shared workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskmart.frames import run_concurrently, create_literal_df
from riskmart.sources.batches import MergeTable, SnapshotAppender
from riskmart.sources.folder import Folder
from riskmart.sources.tables import (
    AppendTable,
    SnapshotTable,
    build_key_pushdown_filter,
)
from riskmart.sources.workspace import (
    materialize,
    temporary_materialization,
    create_workspace,
)
from tests.support import assert_same_rows, list_parquet_files, rows_of, settings

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(
        spark, values, "snapshot_date date, value string"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    table.replace(
        rows((JANUARY, "a"), (JANUARY, "a"), (FEBRUARY, "b")),
        [JANUARY, FEBRUARY, MARCH],
    )
    return table


def test_round_trip_preserves_rows_and_column_order(table):
    assert table.read().columns == ["snapshot_date", "value"]
    assert_same_rows(table.read(), [(JANUARY, "a"), (JANUARY, "a"), (FEBRUARY, "b")])
    assert_same_rows(table.read(["2023-2-1"]), [(FEBRUARY, "b")])


def test_table_and_empty_snapshot_are_readable_as_plain_parquet(spark, table):
    assert table.dates() == [JANUARY, FEBRUARY, MARCH]
    assert spark.read.parquet(table.path).count() == 3
    empty_df = spark.read.parquet(f"{table.path}/snapshot_date={MARCH}")
    assert (empty_df.columns, empty_df.count()) == (["value"], 0)


def test_rerun_overwrites_only_target_partitions(table, rows):
    other_files = {
        file for file in list_parquet_files(table.path) if str(JANUARY) not in file
    }
    table.replace(rows((JANUARY, "new"), (FEBRUARY, "stray")), [JANUARY])
    assert_same_rows(table.read(), [(JANUARY, "new"), (FEBRUARY, "b")])
    assert other_files <= list_parquet_files(table.path)


def test_rerun_can_truncate_a_snapshot_and_populate_an_empty_one(table, rows):
    table.replace(rows((MARCH, "c")), [JANUARY, MARCH])
    assert_same_rows(table.read(), [(FEBRUARY, "b"), (MARCH, "c")])
    assert table.read([JANUARY]).count() == 0


def test_sparse_table_truncates_only_existing_partitions(table, rows):
    table.replace(rows(), [JANUARY, date(2023, 1, 2)], keep_empty=False)
    assert table.dates() == [JANUARY, FEBRUARY, MARCH]
    assert_same_rows(table.read(), [(FEBRUARY, "b")])


def test_sparse_table_supports_repeated_partition_overwrites(table, rows):
    days = [date(2023, 1, day) for day in (2, 3, 4)]
    table.replace(rows((days[0], "x"), (days[1], "y")), days, keep_empty=False)
    table.replace(rows((days[2], "z")), days[1:], keep_empty=False)
    table.replace(rows((days[0], "X")), days[:1], keep_empty=False)
    assert_same_rows(table.read(days), [(days[0], "X"), (days[2], "z")])


@pytest.mark.parametrize("new_rows", [[], [(JANUARY, "new")]])
def test_corrupt_snapshot_is_overwritten(table, rows, new_rows):
    # Simulate a truncated file left by a crash.
    (Path(table.path) / f"snapshot_date={JANUARY}" / "part-torn.parquet").write_bytes(
        b"PAR1"
    )
    table.replace(rows(*new_rows), [JANUARY])
    assert_same_rows(table.read([JANUARY]), new_rows)


def test_failed_write_preserves_existing_snapshots(table, rows):
    failing_df = (
        rows((JANUARY, "x")).repartition(2).withColumn("value", F.raise_error("value"))
    )
    failing_df = failing_df.withColumn("value", F.col("value").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, [JANUARY, FEBRUARY])
    assert table.read().count() == 3


def test_reading_missing_table_or_snapshot_raises(spark, table):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, f"{table.path}_absent").read()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read(["2023-04-01"])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.replace(rows((MARCH, "c")).withColumn("a.b", F.lit(1)), [MARCH])
    assert_same_rows(
        table.read([FEBRUARY, MARCH]), [(FEBRUARY, "b", None), (MARCH, "c", 1)]
    )
    with pytest.raises(ValueError, match="column value"):
        table.replace(rows((MARCH, "c")).withColumn("value", F.lit(1)), [MARCH])


def test_full_overwrite_can_change_types_and_drop_columns(table, rows):
    new_schema_df = rows((JANUARY, "a")).withColumns(
        {"value": F.lit(1), "note": F.lit("n")}
    )
    table.replace(new_schema_df, table.dates())
    assert_same_rows(table.read(), [(JANUARY, 1, "n")])
    table.replace(new_schema_df.drop("value"), table.dates())
    assert_same_rows(table.read(), [(JANUARY, "n")])


def test_interrupted_parameter_change_blocks_incremental_writes(table):
    table.pin({"dpd": 30}, table.dates())
    with pytest.raises(OSError), table.built_with({"dpd": 60}, table.dates()):
        raise OSError("died")
    for dpd in (30, 60):
        with pytest.raises(ValueError, match="was being rebuilt"):
            table.pin({"dpd": dpd}, [MARCH])
    with table.built_with(table.parameters(), table.dates()):
        pass
    table.pin({"dpd": 60}, [MARCH])


def test_consecutive_rewrites_apply_and_clean_up_staging_files(table):
    table.rewrite([JANUARY], lambda df: df.distinct())
    table.rewrite([JANUARY, FEBRUARY], lambda df: df.replace("b", "B"))
    assert_same_rows(table.read(), [(JANUARY, "a"), (FEBRUARY, "B")])
    assert not any(file.startswith("_") for file in list_parquet_files(table.path))


def test_rewrite_recovers_from_failure_during_replace(spark, table, rows):
    class FailingSnapshotTable(SnapshotTable):
        def replace(self, staged_df, dates, **options):
            super().replace(rows(), dates)
            raise OSError("lost the old rows and died")

    with pytest.raises(OSError):
        FailingSnapshotTable(spark, table.path).rewrite(
            [JANUARY], lambda df: df.replace("a", "A")
        )
    table.rewrite([FEBRUARY], lambda df: df.replace("b", "B"))
    assert_same_rows(table.read(), [(JANUARY, "A"), (JANUARY, "A"), (FEBRUARY, "B")])


def test_batch_replay_is_idempotent(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"))
    table.append(rows((JANUARY, "a")), 0)
    for _ in range(2):
        table.append(rows((JANUARY, "a"), (FEBRUARY, "b")), 1)
    assert_same_rows(table.read(), [(JANUARY, "a"), (JANUARY, "a"), (FEBRUARY, "b")])
    assert_same_rows(table.read([JANUARY, MARCH], before=1), [(JANUARY, "a")])
    assert (table.dates_of(0), table.read_batch(1).count()) == ([JANUARY], 2)


def test_old_batches_are_compacted_and_replay_stays_idempotent(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), max_batches=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5):
        table.append(rows((JANUARY, str(batch_id))), batch_id)
    assert_same_rows(table.read(), [(JANUARY, str(i)) for i in range(6)])
    assert (table.read(before=5).count(), table.read_batch(5).count()) == (5, 1)
    assert len({file.split("/")[1] for file in list_parquet_files(table.path)}) <= 3


@pytest.mark.parametrize(
    "wanted", [[7, 399_000], range(200_000, 201_000)], ids=["few", "many"]
)
def test_key_pushdown_on_sorted_table_skips_most_pages(spark, tmp_path, wanted):
    def format_loan_ids(ids_df):
        return ids_df.select(F.format_string("L%06d", "id").alias("loan_id"))

    table = AppendTable(spark, str(tmp_path / "table"), sorted_by="loan_id")
    unsorted = format_loan_ids(
        spark.range(0, 400_000, 1, 1).selectExpr("id * 7919 % 400000 AS id")
    )
    table.append(unsorted.withColumn("snapshot_date", F.lit(JANUARY)), 0)
    keys_df = format_loan_ids(create_literal_df(spark, zip(wanted), "id long"))
    matched_df = table.read([JANUARY]).filter(
        build_key_pushdown_filter(keys_df, "loan_id")
    )
    assert len(matched_df.collect()) == len(wanted)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000


def test_merge_table_bounds_storage_and_upserts_idempotently(spark, tmp_path):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeTable(spark, str(tmp_path / "table"), sum_by_key, slots=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        table.upsert(
            create_literal_df(spark, [(batch_id % 2, 1)], "key int, n long"), batch_id
        )
    assert rows_of(table.read()) == [(0, 4), (1, 3)]
    assert (
        len({file.split("/")[0] for file in list_parquet_files(table.folder.path)}) == 4
    )
    with pytest.raises(ValueError, match="checkpoint was lost"):
        table.upsert(table.read(), 0)


def test_retry_completes_append_interrupted_during_file_move(
    spark, table, rows, monkeypatch
):
    appender = SnapshotAppender(spark, f"{table.path}_staged", lambda _: table)
    new_df = rows((JANUARY, "new"), (MARCH, "new"))
    original_move = Folder.move_into

    def fail_after_first_move(*args):
        original_move(*args)
        raise OSError("died")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Folder, "move_into", fail_after_first_move)
        appender.append(0, lambda: {"table": new_df})
    for _ in range(2):
        row_count_changes = appender.append(0, lambda: {"table": new_df})
        assert row_count_changes == {"table": {JANUARY: (2, 3), MARCH: (0, 1)}}
    assert table.row_counts(table.dates()) == {JANUARY: 3, FEBRUARY: 1, MARCH: 1}


def test_corrupt_metadata_file_raises(table):
    table.pin({"dpd": 60}, table.dates())
    # Simulate a truncated metadata file.
    (Path(table.path) / "_parameters.json").write_text('{"dpd": 6')
    with pytest.raises(OSError, match="damaged"):
        table.parameters()


@pytest.fixture(params=["session", "LocalFileSystem", "RawLocalFileSystem", "viewfs"])
def any_folder(spark, tmp_path, request):
    """Yield a Folder on each file system type, as they differ in whether rename overwrites."""
    path, fs_conf = str(tmp_path / "notes"), {}
    if request.param == "viewfs":
        path = f"viewfs://{tmp_path.name.replace('_', '')}/mart/notes"
        fs_conf = {
            f"fs.viewfs.mounttable.{urlparse(path).netloc}.link./mart": tmp_path.as_uri()
        }
    elif request.param != "session":
        fs_class = f"org.apache.hadoop.fs.{request.param}"
        fs_conf = {"fs.file.impl": fs_class, "fs.file.impl.disable.cache": "true"}
    with settings(spark, fs_conf):
        yield Folder(spark, path)


def test_metadata_file_is_overwritten_on_every_file_system(any_folder):
    assert not any_folder.has_note("note")
    for content in ("old", {"longer": "content"}, None, "new"):
        any_folder.write_note("note", content)
        assert any_folder.has_note("note") and any_folder.read_note("note") == content
    assert any_folder.names() == ["note"]


def test_metadata_survives_crash_between_delete_and_rename(table, monkeypatch):
    original_rename = Folder._rename

    def fail_after_deleting_schema(folder, source, target):
        if target.getName() == "_schema.json":
            folder._files.delete(target, False)
            raise OSError("died")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Folder, "_rename", fail_after_deleting_schema)
        table.declare(table.read().withColumn("first", F.lit(1)).schema)
    assert table.exists() and table.read().columns == [
        "snapshot_date",
        "value",
        "first",
    ]
    for name in ("second", "third"):
        table.declare(table.read().withColumn(name, F.lit(1)).schema)
    assert table.read().columns[2:] == ["first", "second", "third"]


def test_metadata_stays_readable_during_concurrent_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note", 0)
    _, versions_read = run_concurrently(
        spark,
        [
            lambda: [folder.write_note("note", version) for version in range(1, 15)],
            lambda: [folder.read_note("note") for _ in range(60)],
        ],
    )
    assert None not in versions_read and versions_read == sorted(versions_read)


def test_materializes_to_shared_checkpoint_dir(spark, rows):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    shared_dir = urlparse(shared_dir).path
    assert all(
        shared_dir in file for file in materialize(rows((JANUARY, "a"))).inputFiles()
    )
    with temporary_materialization(rows((JANUARY, "a"))) as materialized_df:
        assert rows_of(materialized_df) == [(JANUARY, "a")]
        files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_workspace(SimpleNamespace(conf={}, sparkContext=context), "rows")
