"""Tests for date parsing, the monthly date spine and run request planning."""

from datetime import date

import pytest

from riskmart.dates import (
    date_spine,
    date_range,
    month_starts,
    parse_date,
    shift_months,
)
from riskmart.frames import create_literal_df
from riskmart.plans.requests import requested_months, trainable_label_dates
from tests.support import rows_of

REQUEST_SCHEMA = (
    "request_id long, start_date string, end_date string, label_offset_months int"
)


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-30",
        "01/02/2023",
        "2023-01-01 ",
        "2023-01-01 00:00:00",
        "23-1-1",
        "",
        None,
    ],
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError, match="malformed date"):
        parse_date(text)


@pytest.mark.parametrize(
    "start, end, months",
    [
        ("2023-01-01", "2024-12-01", 24),
        ("2023-1-15", "2023-3-1", 3),
        ("2024-02-29", "2024-02-10", 1),
        ("2023-03-01", "2023-01-01", 0),
    ],
)
def test_date_arguments_and_request_rows_expand_to_same_months(
    spark, start, end, months
):
    dates = month_starts(start, end)
    assert len(dates) == months and all(day.day == 1 for day in dates)
    expanded = requested_months(
        create_literal_df(spark, [(1, start, end, 6)], REQUEST_SCHEMA)
    )
    assert sorted(rows_of(expanded)) == [
        (1, day, n) for n, day in enumerate(dates, start=1)
    ]
    assert sorted(rows_of(date_spine(spark, dates))) == [(day,) for day in dates]


def test_shift_months_preserves_day_or_clamps_to_month_end():
    assert shift_months(date(2023, 8, 31), -6) == date(2023, 2, 28)
    assert shift_months(date(2023, 2, 28), 6) == date(2023, 8, 28)
    assert shift_months(date(2024, 1, 1), -1) == date(2023, 12, 1)


def test_date_range_is_inclusive():
    assert len(date_range("2023-01-01", "2024-12-31")) == 731


def test_feature_dates_do_not_precede_requested_start(spark):
    request_rows = [
        (1, "2023-01-01", "2024-12-01", None),
        (2, "2023-01-15", "2024-12-01", 6),
    ]
    labels = create_literal_df(spark, [(date(2023, 7, 1),)] * 2, "snapshot_date date")
    requests = create_literal_df(spark, request_rows, REQUEST_SCHEMA)
    plan = rows_of(trainable_label_dates(requests, labels, month_starts()))
    assert [sum(row[0] == request_id for row in plan) for request_id in (1, 2)] == [
        18,
        17,
    ]
    assert [row for row in plan if row[3]] == [
        (1, date(2023, 7, 1), date(2023, 1, 1), 2)
    ]
