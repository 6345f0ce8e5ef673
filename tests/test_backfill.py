"""Test backfills, monthly runs, restarts and restatements of a persisted datamart."""

import logging
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskmart.dates import HISTORY_END, HISTORY_START, month_starts
from riskmart.operators.labels import LabelDefinition
from riskmart.plans import stages, variants
from riskmart.plans.backfill import add_snapshot, backfill
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    CARRIED_FEATURE_STORE,
    FEATURE_STORE,
    LABEL_STORE,
    TABLES,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.queries import export_feeds_as_csv
from riskmart.plans.rebuild import rebuild_stage
from riskmart.reports.queries import default_rate_by_segment, roll_rates
from riskmart.sources.csv import export_csv
from riskmart.sources.feeds import ATTRIBUTES, FEEDS, FINANCIALS, LOANS
from tests.odd_feeds import MISSING_MONTH
from tests.support import (
    assert_same_rows,
    make_raw_df,
    list_parquet_files,
    find_rewritten_partitions,
    rows_of,
)


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return export_feeds_as_csv(spark, odd_dir)


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    """Backfill the standard history from the edge-case feeds. Tests that modify it use ``copy``."""
    mart = Datamart(spark, str(tmp_path_factory.mktemp("built")))
    backfill(mart, sources, HISTORY_START, HISTORY_END)
    return mart


@pytest.fixture
def copy(built, mart):
    shutil.copytree(built.root, mart.root)
    return mart


def test_pii_columns_exist_only_in_bronze(spark, built):
    columns = {
        name: spark.read.parquet(built.table(name).path).columns for name in TABLES
    }
    assert [name for name in TABLES if {"name", "ssn"} & set(columns[name])] == [
        ATTRIBUTES.bronze
    ]


def test_row_count_report_includes_empty_months(built, caplog):
    with caplog.at_level(logging.INFO, "riskmart"):
        built.report([LOANS.bronze], month_starts())
    assert len(caplog.messages) == 24
    assert f"bronze_loans {MISSING_MONTH}: 0 rows" in caplog.messages


@pytest.mark.parametrize("report", [roll_rates, default_rate_by_segment])
def test_reports_match_on_datamart_and_raw_feeds(spark, built, odd_dir, report):
    assert_same_rows(report(spark, built.root), report(spark, odd_dir))


def test_invalid_arguments_raise_before_any_write(mart, sources):
    with pytest.raises(ValueError, match="malformed date"):
        backfill(mart, sources, "2023-01-01", "2023-02-30")
    with pytest.raises(ValueError, match="unknown source 'bureau'"):
        backfill(mart, {**sources, "bureau": "nowhere"}, HISTORY_START, HISTORY_END)
    with pytest.raises(ValueError, match="no source given for attributes"):
        add_snapshot(mart, {LOANS.name: sources[LOANS.name]}, HISTORY_START)
    with pytest.raises(ValueError, match="unknown source"):
        stages.build_silver(mart, "Loan_Daily", [HISTORY_START])
    with pytest.raises(ValueError, match="malformed date"):
        stages.ingest_bronze(mart, LOANS.name, sources[LOANS.name], ["01/02/2023"])
    assert list_parquet_files(mart.root) == set()


def test_backfill_matches_incremental_monthly_loads(spark, mart, sources, tmp_path):
    options = {"dpd": 28, "mob": 1, "offset": 1}
    counts_df = backfill(mart, sources, "2023-02-01", "2023-03-01", **options)
    incremental_mart = Datamart(spark, str(tmp_path / "stepwise"))
    for month in ("2023-02-01", "2023-03-01"):
        add_snapshot(incremental_mart, sources, month, **options)
    assert_same_rows(incremental_mart.row_counts(), counts_df)
    assert_same_rows(incremental_mart.read(TRAINING_TABLE), mart.read(TRAINING_TABLE))
    assert mart.table(TRAINING_TABLE).dates() == [date(2023, 3, 1)]
    assert rows_of(mart.read(TRAINING_TABLE).select("label_def").distinct()) == [
        ("28dpd_1mob",)
    ]


def test_training_table_excludes_features_before_mid_month_start(mart, sources):
    backfill(mart, sources, "2023-01-15", "2023-03-01", mob=1, offset=1)
    assert mart.dates() == month_starts("2023-01-01", "2023-03-01")
    assert mart.table(TRAINING_TABLE).dates() == [date(2023, 3, 1)]


def test_monthly_rerun_is_idempotent_and_rewrites_only_that_month(built, copy, sources):
    files_before = list_parquet_files(copy.root)
    add_snapshot(copy, sources, "2024-03-01")
    assert find_rewritten_partitions(files_before, copy) == dict.fromkeys(
        TABLES, ["2024-03"]
    )
    assert_same_rows(copy.row_counts(), built.row_counts())
    assert_same_rows(copy.read(TRAINING_TABLE), built.read(TRAINING_TABLE))


def test_feature_store_rebuild_rewrites_only_selected_partitions(built, copy):
    months = month_starts("2023-07-01", "2023-12-01")
    files_before = list_parquet_files(copy.root)
    rebuild_stage(copy, FEATURE_STORE, months)
    assert find_rewritten_partitions(files_before, copy) == {
        FEATURE_STORE: [f"{month:%Y-%m}" for month in months]
    }
    assert_same_rows(copy.read(FEATURE_STORE), built.read(FEATURE_STORE))


def test_invalid_rebuild_raises_before_any_write(spark, copy, tmp_path):
    files_before = list_parquet_files(copy.root)
    with pytest.raises(ValueError, match="unknown stage"):
        rebuild_stage(copy, LOANS.bronze)
    with pytest.raises(ValueError, match="does not depend"):
        rebuild_stage(copy, FEATURE_STORE, dpd=60)
    with pytest.raises(FileNotFoundError, match="no snapshot of 2031-01-01"):
        rebuild_stage(copy, LABEL_STORE, ["2024-12-01", "2031-01-01"])
    with pytest.raises(FileNotFoundError, match="needs silver_loans"):
        rebuild_stage(Datamart(spark, str(tmp_path / "nothing")), LABEL_STORE)
    assert list_parquet_files(copy.root) == files_before


@pytest.mark.parametrize("name", [CARRIED_FEATURE_STORE, BORROWER_HISTORY])
def test_single_month_rebuild_uses_same_lookback_as_full_rebuild(copy, name):
    months = [date(2024, 3, 1)]
    rebuild_stage(copy, name, months)
    single_month_rows = rows_of(copy.read(name))
    rebuild_stage(copy, name)
    assert single_month_rows and copy.table(name).dates() == month_starts()
    assert_same_rows(copy.read(name, months), single_month_rows)


def test_changing_label_definition_requires_full_rebuild(copy):
    strict = LabelDefinition(1, 6)
    with pytest.raises(ValueError, match="rebuild all of its snapshots"):
        stages.build_labels(copy, [HISTORY_END], strict)
    stages.build_labels(copy, month_starts(), strict)
    assert copy.definition == strict
    assert rows_of(copy.read(LABEL_STORE).select("label_def").distinct()) == [
        (strict.name,)
    ]


def test_increasing_offset_removes_stale_training_rows(copy):
    with pytest.raises(ValueError, match="rebuild all of its snapshots"):
        stages.build_training_table(copy, [HISTORY_END], offset=7)
    assert not copy.read(TRAINING_TABLE, ["2023-07-01"]).isEmpty()
    assert (
        stages.build_training_table(copy, month_starts(), offset=7)
        == month_starts()[7:]
    )
    assert copy.offset == 7 and copy.read(TRAINING_TABLE, ["2023-07-01"]).isEmpty()


def test_restart_skips_completed_tables_and_matches_uninterrupted_run(
    built, mart, sources
):
    broken_sources = {**sources, FINANCIALS.name: f"{mart.root}/not yet delivered"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        backfill(mart, broken_sources, HISTORY_START, HISTORY_END, run_id="first")
    with pytest.raises(ValueError, match="other parameters"):
        backfill(mart, sources, HISTORY_START, HISTORY_END, dpd=60, run_id="first")

    files_before = list_parquet_files(mart.root)
    counts_df = backfill(mart, sources, HISTORY_START, HISTORY_END, run_id="first")
    pending_tables = {FINANCIALS.bronze, FINANCIALS.silver, FINANCIALS.features}
    assert set(find_rewritten_partitions(files_before, mart)) == {
        *pending_tables,
        FEATURE_STORE,
        TRAINING_TABLE,
    }
    assert_same_rows(counts_df, built.row_counts())
    assert_same_rows(mart.read(TRAINING_TABLE), built.read(TRAINING_TABLE))


def test_reusing_completed_run_id_starts_new_run(spark, mart):
    for num_rows in (1, 2):
        rows, landing_dir = [
            {"snapshot_date": HISTORY_START}
        ] * num_rows, f"{mart.root}/{num_rows}"
        sources = {
            feed.name: export_csv(
                make_raw_df(spark, feed, *rows), f"{landing_dir}/{feed.name}"
            )
            for feed in FEEDS
        }
        add_snapshot(mart, sources, HISTORY_START, run_id="history")
        assert mart.read(FEATURE_STORE).count() == num_rows


def test_rebuilding_one_label_variant_preserves_others(built, copy):
    standard = LabelDefinition(30, 6)
    strict = LabelDefinition(1, 6)
    variants.build_label_variants(copy, [standard, strict], month_starts())
    files_before = list_parquet_files(copy.root)
    variants.build_label_variants(copy, [strict], month_starts())
    assert all(
        strict.name in file for file in files_before ^ list_parquet_files(copy.root)
    )
    labels_df = variants.read_label_variants(copy)
    assert_same_rows(
        labels_df.filter(F.col("label_def") == standard.name), built.read(LABEL_STORE)
    )


def test_daily_partitions_can_be_overwritten_individually(spark, mart):
    days = ["2024-01-01", "2024-01-02", "2024-01-15"]
    loans_df = make_raw_df(
        spark, LOANS, {"snapshot_date": days[0]}, {"snapshot_date": days[2]}
    )
    table = variants.build_daily_silver(mart, LOANS.name, loans_df, days)
    first_day_rows = rows_of(table.read(days[:1]))
    assert table.dates() == [date(2024, 1, 1), date(2024, 1, 15)]
    assert rows_of(table.read(days[1:2])) == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read(["2024-01-03"])
    variants.build_daily_silver(mart, LOANS.name, loans_df.limit(0), days[1:])
    assert_same_rows(table.read(), first_day_rows)


def test_feed_row_counts_match_across_layers(built):
    counts = {
        (name, day): num_rows for name, day, num_rows in built.row_counts().collect()
    }
    for feed in FEEDS:
        for day in month_starts():
            assert counts[feed.bronze, day] == counts[feed.silver, day]
            assert counts[feed.silver, day] == counts[feed.features, day]
