"""Tests for rerunning a stored datamart with different columns, labels, offsets and source files."""

import pytest
from pyspark.sql import functions as F

from riskmart.cli import main
from riskmart.plans.backfill import list_unfinished_runs
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    FEATURE_STORE,
    LABEL_STORE,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.rebuild import rebuild_stage
from riskmart.sources.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LOANS
from tests.support import (
    SHORT_BACKFILL_MONTHS,
    assert_same_rows,
    list_parquet_files,
    read_raw_feeds,
    find_rewritten_partitions,
    rows_of,
    run_short_backfill,
)

JANUARY, FEBRUARY, MARCH, APRIL = SHORT_BACKFILL_MONTHS


@pytest.fixture
def sources(spark, odd_dir):
    return read_raw_feeds(spark, odd_dir)


def get_populated_months(mart, table: str, column: str) -> list:
    non_null_df = mart.read(table).filter(F.col(column).isNotNull())
    return sorted(
        day for (day,) in rows_of(non_null_df.select("snapshot_date").distinct())
    )


def test_cascading_rebuild_with_new_settings_matches_fresh_backfill(
    spark, short, sources, tmp_path
):
    settings = {"dpd": 1, "mob": 2, "offset": 2}
    files_before = list_parquet_files(short.root)
    counts = rebuild_stage(short, LABEL_STORE, cascade=True, **settings)
    fresh_mart = run_short_backfill(
        Datamart(spark, str(tmp_path / "afresh")), sources, **settings
    )
    assert set(find_rewritten_partitions(files_before, short)) == {
        LABEL_STORE,
        TRAINING_TABLE,
    }
    for name in (LABEL_STORE, TRAINING_TABLE):
        assert not short.read(name).isEmpty()
        assert_same_rows(short.read(name), fresh_mart.read(name))
    assert_same_rows(counts, short.row_counts([LABEL_STORE, TRAINING_TABLE]))


def test_cascading_rebuild_of_one_month_rewrites_downstream_partitions(short):
    rebuild_stage(short, BORROWER_HISTORY)
    files_before = list_parquet_files(short.root)
    date_args = ["--start", str(FEBRUARY), "--end", str(FEBRUARY)]
    main(["rebuild", short.root, CLICKSTREAM.silver, "--cascade", *date_args])
    assert find_rewritten_partitions(files_before, short) == {
        **dict.fromkeys(
            [CLICKSTREAM.silver, CLICKSTREAM.features, FEATURE_STORE], ["2023-02"]
        ),
        TRAINING_TABLE: ["2023-03"],
        BORROWER_HISTORY: ["2023-02", "2023-03", "2023-04"],
    }


def test_resumed_run_detects_overwritten_source_file(mart, tmp_path):
    def write_source_file(feed, num_rows: int) -> None:
        lines = [
            ",".join(feed.columns),
            *["," * len(feed.fields) + str(JANUARY)] * num_rows,
        ]
        (tmp_path / feed.name).write_text("\n".join(lines))

    sources = [f"{feed.name}={tmp_path / feed.name}" for feed in FEEDS]
    command = ["add", mart.root, *sources, "--date", str(JANUARY), "--run-id"]
    for feed in (LOANS, ATTRIBUTES, FINANCIALS):
        write_source_file(feed, 1)
    with pytest.raises(ValueError, match="malformed run id"):
        main([*command, "../elsewhere"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main([*command, "monthly"])
    pending_tables = [CLICKSTREAM.bronze, CLICKSTREAM.silver, CLICKSTREAM.features]
    assert list_unfinished_runs(mart) == {
        "monthly": [*pending_tables, FEATURE_STORE, TRAINING_TABLE]
    }

    files_before = list_parquet_files(mart.root)
    write_source_file(CLICKSTREAM, 1)
    write_source_file(ATTRIBUTES, 2)
    main([*command, "monthly"])
    assert not {LOANS.bronze, LABEL_STORE, FINANCIALS.features} & set(
        find_rewritten_partitions(files_before, mart)
    )
    assert (
        mart.read(ATTRIBUTES.features).count() == 2 and list_unfinished_runs(mart) == {}
    )
