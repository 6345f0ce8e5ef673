"""Tests for parsing numbers and dates from strings, with ANSI mode on and off."""

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from riskmart.frames import create_literal_df
from riskmart.functions.text import (
    BARE_DATE_PATTERN,
    parse_date_column,
    parse_float,
    parse_int,
    parse_key,
)


def read_all(spark, parser, texts) -> dict:
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parses_integers(any_mode):
    expected = {
        "4": 4,
        "4.0": 4,
        "4.": 4,
        "-3.7": -3,
        "+007": 7,
        " 12\t\r\n": 12,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(
            ("2147483648", "34_", "1e2", ".5", "1 2", "３４", "5\xa0", "", None)
        ),
    }
    assert read_all(any_mode, parse_int, expected) == expected


def test_parses_floats(any_mode):
    expected = {
        "0.1": float(np.float32(0.1)),
        " -2.5e1\n": -25.0,
        ".5": 0.5,
        "7.": 7.0,
        "16777217": 16777216.0,
        "1e-60": 0.0,
        **dict.fromkeys(("1e39", "-1e39", "NaN", "Infinity", "12,50", "9_")),
        **dict.fromkeys(("1.5f", "1e", "", None)),
    }
    assert read_all(any_mode, parse_float, expected) == expected


def test_parses_dates(any_mode):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        " 2023-1-5\t": date(2023, 1, 5),
        "2023-01-05T23:59:59": date(2023, 1, 5),
        "2023-01-05 00:00:00": date(2023, 1, 5),
        **dict.fromkeys(
            ("2023-02-29", "0000-01-01", "2023-01", "05/01/2023", "23-01-05", None)
        ),
        **dict.fromkeys(("2023-01-05 24:00:00", "2023-01-05 10:00", "2023-01-05 noon")),
    }
    assert read_all(any_mode, parse_date_column, expected) == expected


def test_bare_date_pattern_rejects_time_and_whitespace(spark):
    expected = {
        "2023-8-1": date(2023, 8, 1),
        **dict.fromkeys(("2023-08-01 ", "2023-08-01\n", "2023-08-01 00:00:00")),
    }
    assert (
        read_all(
            spark, lambda text: parse_date_column(text, BARE_DATE_PATTERN), expected
        )
        == expected
    )


def test_parse_key_trims_only_leading_and_trailing_spaces(spark):
    expected = {
        " C 1  ": "C 1",
        "\tC1": "\tC1",
        "C1\xa0": "C1\xa0",
        "  ": "",
        None: None,
    }
    assert read_all(spark, parse_key, expected) == expected
