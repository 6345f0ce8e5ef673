"""Compare a purge with a backfill that excludes the lapsed customers. All data is synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskmart.cli import main
from riskmart.operators.labels import LabelDefinition
from riskmart.plans import variants
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    LABEL_STORE,
    TABLES,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.rebuild import rebuild_stage
from riskmart.plans.retention import (
    list_customer_tables,
    find_lapsed_customers,
    purge_lapsed,
)
from riskmart.sources.feeds import CLICKSTREAM, FEEDS, LOANS
from riskmart.sources.tables import SnapshotTable
from tests.support import (
    SHORT_BACKFILL_MONTHS,
    assert_same_rows,
    make_raw_df,
    list_parquet_files,
    find_rewritten_partitions,
    rows_of,
    run_short_backfill,
)

JANUARY, FEBRUARY, MARCH, CUTOFF = SHORT_BACKFILL_MONTHS


def make_loan_rows(loan_id: str, first_month: int, *customers) -> list[dict]:
    """Build a loan's monthly rows, one per given customer, reusable as rows of the other feeds."""
    return [
        dict(
            loan_id=loan_id,
            customer_id=cust,
            name=cust,
            installment_num=n,
            snapshot_date=day,
        )
        for n, (cust, day) in enumerate(
            zip(customers, SHORT_BACKFILL_MONTHS[first_month:])
        )
    ]


ROWS = [
    *make_loan_rows("repaid", 0, "gone", " gone ") * 2,
    *make_loan_rows("sold", 0, "gone", "stays", "stays", " stays"),
    *make_loan_rows("bought", 0, "stays", "gone too"),
    *make_loan_rows("anonymous", 1, None, None),
    *make_loan_rows("only seen online since", 1, "GONE", "GONE"),
]
ONLINE = [{"customer_id": "GONE", "snapshot_date": CUTOFF}]


def build(spark, root_dir, rows) -> Datamart:
    mart = Datamart(spark, str(root_dir))
    sources = {
        f.name: make_raw_df(spark, f, *rows, *ONLINE * (f is CLICKSTREAM))
        for f in FEEDS
    }
    rebuild_stage(run_short_backfill(mart, sources), BORROWER_HISTORY)
    variants.build_label_variants(mart, [LabelDefinition(1, 0)], SHORT_BACKFILL_MONTHS)
    variants.build_training_variant(mart, mart, LabelDefinition(1, 2), offset=2)
    return mart


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("full"), ROWS)


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    retained_rows = [row for row in ROWS if "gone" not in (row["customer_id"] or "")]
    mart = build(spark, tmp_path_factory.mktemp("expected"), retained_rows)
    return {name: rows_of(mart.read(name)) for name in list_customer_tables(mart)}


@pytest.fixture
def copy(full, mart):
    shutil.copytree(full.root, mart.root)
    return mart


def test_purge_matches_backfill_without_lapsed_customers_and_is_idempotent(
    copy, expected
):
    files_before = list_parquet_files(copy.root)
    assert rows_of(find_lapsed_customers(copy, CUTOFF)) == [
        ("gone too", FEBRUARY),
        ("gone", FEBRUARY),
    ]
    counts = {
        (name, day): rest for name, day, *rest in rows_of(purge_lapsed(copy, CUTOFF))
    }
    assert len(expected) == len(TABLES) + 3
    for name, rows in expected.items():
        assert_same_rows(copy.read(name), rows)
    assert counts[LOANS.bronze, JANUARY] == [4, 1] and counts[
        LABEL_STORE, FEBRUARY
    ] == [4, 1]
    # The sold loan's label is retained, but its features belonged to a lapsed customer.
    assert counts[TRAINING_TABLE, FEBRUARY][1] == 0
    rewritten = find_rewritten_partitions(files_before, copy)
    assert rewritten[LOANS.bronze] == ["2023-01", "2023-02"]
    assert rewritten[LABEL_STORE] == rewritten[TRAINING_TABLE] == ["2023-02"]
    arrow_tables = (
        pq.ParquetFile(file).read() for file in Path(copy.root).rglob("*.parquet")
    )
    assert not any(
        "gone" in str(arrow_table.to_pylist()) for arrow_table in arrow_tables
    )

    files_before = list_parquet_files(copy.root)
    assert purge_lapsed(copy, CUTOFF).filter("rows_before != rows_after").isEmpty()
    assert list_parquet_files(copy.root) == files_before


def test_rerun_completes_interrupted_purge(copy, expected, monkeypatch, caplog):
    original_replace = SnapshotTable.replace

    def fail_unless_bronze(table, rows, dates, **options):
        if "bronze" not in table.path:
            raise OSError("died")
        original_replace(table, rows, dates, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(SnapshotTable, "replace", fail_unless_bronze)
        purge_lapsed(copy, CUTOFF)
    main(["purge", copy.root, "--cutoff", str(CUTOFF)])
    for name, rows in expected.items():
        assert_same_rows(copy.read(name), rows)
    assert "silver_loans/_staged-" in caplog.text


def test_dry_run_and_invalid_arguments_leave_files_unchanged(
    spark, copy, tmp_path, capsys
):
    files_before = list_parquet_files(copy.root)
    main(["purge", copy.root, "--cutoff", str(CUTOFF), "--dry-run"])
    assert "2 customers would be erased" in capsys.readouterr().out
    with pytest.raises(ValueError, match="malformed date"):
        purge_lapsed(copy, "last year")
    with pytest.raises(FileNotFoundError, match="lacks bronze_loans"):
        purge_lapsed(Datamart(spark, str(tmp_path / "nothing")), CUTOFF)
    assert list_parquet_files(copy.root) == files_before
