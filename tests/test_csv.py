"""Tests for CSV sources and branch files with per-file column layouts."""

import random
from datetime import date

import pytest

from riskmart.frames import create_literal_df
from riskmart.plans.datamart import read_raw
from riskmart.plans.variants import load_branch_files
from riskmart.sources.branch_files import BranchFiles, read_lines
from riskmart.sources.csv import CsvSource, export_csv
from riskmart.sources.feeds import LOANS
from tests.support import assert_same_rows, rows_of, settings

LINES_SCHEMA = "file_id long, line_no long, feed string, line_text string"


@pytest.mark.parametrize(
    "line_breaks", [[], ["\n", "\r", "\r\n"]], ids=["one line", "several"]
)
def test_csv_export_round_trips(spark, tmp_path, line_breaks):
    rng = random.Random(0)
    tokens = ["a", " ", "\t", *line_breaks, '"', "\\", '\\"', ",", "#", "\0"]
    tokens += ["é", "😀", "\ufeff"]
    rows = [
        [
            str(row_id),
            *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2)),
        ]
        for row_id in range(3000)
    ]
    df = create_literal_df(
        spark, [*rows, ["nulls", None, None]], "id string, a string, b string"
    )
    exported = export_csv(df, str(tmp_path / "export"))
    assert ("multiLine" in exported.options) == bool(line_breaks)
    assert_same_rows(exported.read(spark), df)


def test_reads_strings_unless_type_inference_is_enabled(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_bytes(b'Age,Income,Note\r\n30,1.5,"a, \\"b\\""\r\n31_,2,\r\n')
    source = CsvSource(str(path))
    assert_same_rows(source.read(spark), [("30", "1.5", 'a, "b"'), ("31_", "2", None)])
    inferred = source.read(spark, infer_types=True).dtypes
    assert inferred == [("Age", "string"), ("Income", "double"), ("Note", "string")]


def test_mismatched_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        CsvSource(str(tmp_path)).read(spark).collect()


def make_branch_files(spark, *files):
    lines = [
        (file_id, line_no, feed, text)
        for file_id, (feed, *file_lines) in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return BranchFiles(create_literal_df(spark, lines, LINES_SCHEMA))


def test_parses_quoted_missing_and_extra_fields(any_mode):
    long_value = 'x, \\"y\\" ' * 3000
    files = make_branch_files(
        any_mode, ("any", " ", "A,b", f'"{long_value}", 2 ', '""', "", "1,2,3")
    )
    assert sorted(rows_of(files.values().drop("file_id")), key=lambda row: row[:2]) == [
        (3, 1, "a", 'x, "y" ' * 3000),
        (3, 2, "b", " 2 "),
        (4, 1, "a", None),
        (4, 2, "b", None),
        (6, 1, "a", "1"),
        (6, 2, "b", "2"),
    ]


def test_malformed_quoting_does_not_fail_job(spark):
    # These lines are intentionally malformed.
    malformed_lines = ['"open,1', 'a"b,"', '"a"b,c', "\\,\\", '"\\\\",1', '"']
    files = make_branch_files(spark, ("any", "a,b", *malformed_lines))
    assert files.values().count() == 2 * len(malformed_lines)
    assert files.check().first().data_lines == len(malformed_lines)


def test_results_are_independent_of_block_size(spark, sample_dir):
    lines = read_raw(spark, sample_dir, "feed_lines")
    default_blocks = BranchFiles(lines)
    small_blocks = BranchFiles(lines, lines_per_block=2)
    for method in (BranchFiles.values, BranchFiles.check, BranchFiles.column_types):
        assert_same_rows(method(small_blocks), method(default_blocks))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "long": [f"line {n}" * (n % 4) for n in range(1, 400)],
        "short": ["a,b"],
        "none": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        lines_df = read_lines(spark, str(tmp_path), LOANS.name)
    actual = [
        (path.split("/")[-1], line_no, text)
        for path, line_no, _, text in rows_of(lines_df)
    ]
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(actual, expected)


def test_rejected_files_are_reported_without_blocking_valid_files(spark, mart, caplog):
    reversed_header = ",".join(reversed(LOANS.columns)).upper()
    files = make_branch_files(
        spark,
        (
            LOANS.name,
            reversed_header,
            "2023-07-01,5,0,0,0,9,6,12,2023-01-01, C1 ,L1",
            "2023-07-01,8",
        ),
        (LOANS.name, ",".join(LOANS.columns[1:]), "C2"),
        ("bureau", "score", "1"),
    )
    table = load_branch_files(mart, LOANS.name, files, ["2023-06-01", "2023-07-01"])
    loaded_df = table.read().select("line_no", "loan_id", "customer_id", "balance")
    assert_same_rows(loaded_df, [(2, "L1", "C1", 5.0), (3, None, None, 8.0)])
    assert table.dates() == [date(2023, 6, 1), date(2023, 7, 1)]
    rejected_df = spark.read.parquet(f"{table.path}_rejected")
    report = rejected_df.select("file_id", "status", "missing_columns")
    assert_same_rows(
        report, [(1, "missing_columns", "loan_id"), (2, "unknown_feed", "")]
    )
    assert "2 files were rejected" in caplog.text
