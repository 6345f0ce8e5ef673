"""End-to-end CLI tests, from CSV input to reports and scores. All data is synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from riskmart.cli import main, discover_queries
from riskmart.dates import get_history_months, month_starts
from riskmart.sources.csv import CsvSource
from riskmart.sources.feeds import FEEDS, FINANCIALS, LOANS
from tests.support import make_raw_df, list_parquet_files, rows_of, settings

MONTHS = month_starts("2023-01-01", "2023-04-01")
INTAKE_COLUMNS = ["correction_id", "received_at"]


def make_loan_rows(
    loan_number: int, start_month_index: int, is_default: bool
) -> list[dict]:
    """Build a loan's monthly rows from origination. The customer feeds reuse the same rows."""
    return [
        {
            "loan_id": f"L{loan_number}",
            "customer_id": f"C{loan_number}",
            "snapshot_date": month,
            "installment_num": mob,
            "due_amt": 100,
            "overdue_amt": 100 * mob * is_default,
            "age": 41,
            "interest_rate": 30 if is_default else 5,
        }
        for mob, month in enumerate(MONTHS[start_month_index:])
    ]


LOAN_HISTORY = [
    *make_loan_rows(1, 0, True),
    *make_loan_rows(2, 0, False),
    *make_loan_rows(3, 2, True),
    *make_loan_rows(4, 2, False),
]


def write_csv(path, columns, *rows) -> str:
    path.parent.mkdir(exist_ok=True)
    lines = [",".join(str(row.get(name, "")) for name in columns) for row in rows]
    path.write_text("\n".join([",".join(columns).title(), *lines]) + "\n")
    return str(path)


def write_feed(directory, feed, *rows) -> str:
    """Write a CSV with source-specific column order and casing, and return its `feed=path` argument."""
    return f"{feed.name}={write_csv(directory / f'{feed.name}.csv', sorted(feed.columns), *rows)}"


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("feeds")
    return [write_feed(feeds_dir, feed, *LOAN_HISTORY) for feed in FEEDS]


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    """Backfill three months, with labels at two months on book and features at origination."""
    mart_dir = str(tmp_path_factory.mktemp("built"))
    date_args = ["--start", "2023-01-01", "--end", "2023-03-01"]
    main(["backfill", mart_dir, *sources, *date_args, "--mob", "2", "--offset", "2"])
    return mart_dir


@pytest.fixture
def root(built, mart):
    shutil.copytree(built, mart.root)
    return mart.root


def training_rows(mart, *columns):
    return rows_of(mart.read("training_table").select("loan_id", *columns))


def test_backfill_and_inspect(mart, root, capsys):
    assert training_rows(mart, "label", "mob", "age_group") == [
        ("L1", 1, 0, "36-50"),
        ("L2", 0, 0, "36-50"),
    ]
    main(["inspect", root])
    assert (
        "|L1     |C1         |1    |30dpd_2mob|2023-03-01   |2"
        in capsys.readouterr().out
    )


def test_monthly_run_reuses_backfill_settings(mart, root, sources, capsys):
    main(["add", root, *sources, "--date", "2023-04-01"])
    assert "silver_loans\t2023-04-01\t4" in capsys.readouterr().out
    assert mart.table("training_table").dates() == MONTHS[2:]
    assert mart.read("label_store").count() == 2


def test_restatement_propagates_to_labels(mart, root, tmp_path, capsys):
    repaid_source = write_feed(tmp_path, LOANS, {**LOAN_HISTORY[2], "overdue_amt": 0})
    main(["restate", root, repaid_source, "--date", "2023-03-01"])
    assert training_rows(mart, "label", "label_def") == [("L1", 0, "30dpd_2mob")]
    assert "silver_loans\t2023-03-01\t1" in capsys.readouterr().out
    main(["log", root])
    assert "restate\tsilver_loans\t2023-03-01\t4\t1" in capsys.readouterr().out


def test_rebuilds_single_stage_from_stored_tables(mart, root, capsys):
    files_before = list_parquet_files(root)
    main(["rebuild", root, "label_store", "--dpd", "90"])
    assert {file.split("/")[0] for file in files_before ^ list_parquet_files(root)} == {
        "label_store"
    }
    assert "label_store\t2023-03-01\t2" in capsys.readouterr().out
    main(["rebuild", root, "training_table", "--start", "2023-03-01"])
    assert training_rows(mart, "label", "label_def") == [
        (f"L{n}", 0, "90dpd_2mob") for n in (1, 2)
    ]


def test_corrections_apply_in_numeric_id_order_and_update_training_table(
    mart, root, tmp_path
):
    correction = {**LOAN_HISTORY[0], "received_at": "2023-05-01 09:00:00"}
    rows = [{**correction, "correction_id": n, "interest_rate": n} for n in (9, 10)]
    main(
        [
            "correct",
            root,
            write_csv(
                tmp_path / "late.csv", INTAKE_COLUMNS + FINANCIALS.columns, *rows
            ),
        ]
    )
    assert training_rows(mart, "interest_rate") == [("L1", 10.0), ("L2", 5.0)]


def test_branch_files_may_differ_in_layout(mart, tmp_path):
    write_csv(tmp_path / "drop" / "north.csv", LOANS.columns, LOAN_HISTORY[0])
    write_csv(tmp_path / "drop" / "south.csv", LOANS.columns[::-1], LOAN_HISTORY[4])
    write_csv(tmp_path / "drop" / "west.csv", LOANS.columns[1:], LOAN_HISTORY[0])
    main(
        [
            "branches",
            mart.root,
            f"loan_daily={tmp_path / 'drop'}",
            "--end",
            "2023-01-01",
        ]
    )
    loaded_df = mart.read("silver_loans_from_branches").select(
        "loan_id", "line_no", "due_amt"
    )
    assert rows_of(loaded_df) == [("L1", 2, 100.0), ("L2", 2, 100.0)]


def test_branch_loads_are_incremental_and_reloads_replace_only_same_file_rows(
    mart, tmp_path
):
    later_row = {**LOAN_HISTORY[1], "snapshot_date": "2031-02-01"}
    for branch, row in [
        ("north", LOAN_HISTORY[0]),
        ("south", LOAN_HISTORY[4]),
        ("north", later_row),
    ] * 2:
        path = write_csv(tmp_path / f"{branch}.csv", LOANS.columns, row)
        main(["branches", mart.root, f"loan_daily={path}"])
    loaded_df = mart.read("silver_loans_from_branches").select(
        "loan_id", "snapshot_date"
    )
    assert rows_of(loaded_df) == [
        ("L1", MONTHS[0]),
        ("L1", date(2031, 2, 1)),
        ("L2", MONTHS[0]),
    ]


def test_stream_has_no_end_date_and_reports_dropped_rows(spark, mart, tmp_path, capsys):
    days = ["2022-12-01", "2024-12-01", "2025-01-01", "2025-01-15", "2040-06-01"]
    write_csv(
        tmp_path / "in" / "a.csv",
        LOANS.columns,
        *({"snapshot_date": day} for day in days),
    )
    main(["stream", mart.root, "silver_loans", str(tmp_path / "in")])
    silver_df = spark.read.parquet(f"{mart.root}/streams/silver_loans/silver_loans")
    assert [str(day) for (day,) in rows_of(silver_df.select("snapshot_date"))] == [
        "2024-12-01",
        "2025-01-01",
        "2040-06-01",
    ]
    assert "5 rows so far, 2 of them left out" in capsys.readouterr().out


def load_loans(
    spark, command: str, root: str, input_dir: Path, *options: str
) -> list[tuple]:
    """Run `restate` or `stream` on a directory of January files and return the loaded loan IDs."""
    if command == "restate":
        main(
            [
                "restate",
                root,
                f"loan_daily={input_dir}",
                "--date",
                "2023-01-01",
                *options,
            ]
        )
        silver_df = spark.read.parquet(f"{root}/silver_loans/snapshot_date=2023-01-01")
    else:
        main(["stream", root, "silver_loans", str(input_dir), *options])
        silver_df = spark.read.parquet(f"{root}/streams/silver_loans/silver_loans")
    return rows_of(silver_df.select("loan_id"))


@pytest.mark.parametrize("command", ["restate", "stream"])
def test_large_crlf_file_is_read_in_splits(spark, root, tmp_path, command):
    rows = [{**LOAN_HISTORY[0], "loan_id": f"{n:03}"} for n in range(200)]
    file = Path(write_csv(tmp_path / "in" / "a.csv", LOANS.columns, *rows))
    file.write_bytes(file.read_bytes().replace(b"\n", b"\r\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert CsvSource(str(file)).read(spark).rdd.getNumPartitions() > 3
        assert load_loans(spark, command, root, file.parent) == [
            (r["loan_id"],) for r in rows
        ]


@pytest.mark.parametrize("command", ["restate", "stream"])
def test_quoted_newline_requires_multiline_option(spark, root, tmp_path, command):
    write_csv(
        tmp_path / "in" / "a.csv",
        LOANS.columns,
        {**LOAN_HISTORY[0], "loan_id": '"L\n1"'},
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_loans(spark, command, root, tmp_path / "in")
    spark.streams.resetTerminated()
    loan_ids = load_loans(
        spark, command, root, tmp_path / "in", "--csv-option", "multiLine=true"
    )
    assert loan_ids == [("L\n1",)]


def test_streamed_corrections_propagate_to_training_table(mart, root, tmp_path):
    row = {**LOAN_HISTORY[0], "received_at": "2023-05-01 09:00:00", "correction_id": 1}
    write_csv(
        tmp_path / "in" / "a.csv",
        INTAKE_COLUMNS + FINANCIALS.columns,
        {**row, "interest_rate": 9},
    )
    main(["stream", root, "corrections", str(tmp_path / "in")])
    assert training_rows(mart, "interest_rate") == [("L1", 9.0), ("L2", 5.0)]


def test_streamed_loans_append_to_mart_without_rewriting_files(mart, root, tmp_path):
    files_before = list_parquet_files(root)
    may_row = {
        **LOAN_HISTORY[8],
        "snapshot_date": "2023-05-01",
        "installment_num": 2,
        "overdue_amt": 200,
    }
    write_csv(tmp_path / "in" / "a.csv", LOANS.columns, may_row)
    main(["stream", root, "datamart", str(tmp_path / "in")])
    assert training_rows(mart, "label", "age") == [
        ("L1", 1, 41),
        ("L2", 0, 41),
        ("L3", 1, 41),
    ]
    assert files_before < list_parquet_files(root) and mart.dates()[-1] == date(
        2023, 5, 1
    )


def test_reports_on_raw_feeds_accept_date_range(spark, tmp_path):
    raw_df = make_raw_df(
        spark, LOANS, {"snapshot_date": "2024-12-01"}, {"snapshot_date": "2025-02-01"}
    )
    raw_df.write.parquet(str(tmp_path / "loan_daily.parquet"))
    output = str(tmp_path / "report")
    main(
        [
            "run",
            "delinquency_by_month",
            str(tmp_path),
            "--end",
            "2025-06-01",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 2
    assert get_history_months(spark) == month_starts()


def test_stream_processes_each_file_once(spark, root, tmp_path):
    for i, rows in enumerate([LOAN_HISTORY[:4], LOAN_HISTORY[4:]]):
        write_csv(tmp_path / "inbox" / f"{i}.csv", LOANS.columns, *rows)
        main(["stream", root, "label_store", str(tmp_path / "inbox")])
    labels = spark.read.parquet(f"{root}/streams/label_store_30dpd_2mob/label_store")
    assert rows_of(labels.select("loan_id", "label")) == [("L1", 1), ("L2", 0)]


def test_training_and_scoring_are_separate_runs(mart, root, capsys):
    with pytest.raises(FileNotFoundError, match="no model"):
        main(["score", root])
    main(["train", root])
    main(["score", root])
    assert "scores/baseline\t2023-03-01\t2" in capsys.readouterr().out
    probabilities = dict(
        rows_of(mart.read("scores/baseline").select("loan_id", "probability"))
    )
    assert probabilities["L3"] > 0.9 > 0.1 > probabilities["L4"]


def test_report_is_written_to_output_directory(spark, root, tmp_path):
    main(["run", "default_rate_by_month", root, "--output", str(tmp_path / "rates")])
    rates = spark.read.parquet(str(tmp_path / "rates")).select(
        "snapshot_date", "default_rate"
    )
    assert rows_of(rates) == list(zip(MONTHS, [None, None, 0.5]))


def test_list_describes_every_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_malformed_date_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["add", "mart", "loan_daily=loans.csv", "--date", "2023-02-30"])
    assert "2023-02-30" in capsys.readouterr().err
