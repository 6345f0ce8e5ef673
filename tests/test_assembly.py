"""Test the joins that build the feature store and training table."""

from datetime import date

from riskmart.dates import month_starts
from riskmart.frames import create_literal_df
from riskmart.operators.assembly import (
    assemble_training_rows,
    join_labels_to_features,
    join_customer_features,
)
from tests.support import assert_same_rows

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
JULY = date(2023, 7, 1)
LOAN_SCHEMA = "loan_id string, customer_id string, snapshot_date date"
LABEL_SCHEMA = "loan_id string, customer_id string, label int, label_def string, snapshot_date date"


def make_customer_df(spark, column, rows):
    return create_literal_df(
        spark, rows, f"customer_id string, snapshot_date date, {column} int"
    )


def test_customer_features_join_on_exact_month(spark):
    loans = [
        ("twice", "A", FEBRUARY),
        ("outdated", "B", FEBRUARY),
        ("anonymous", None, FEBRUARY),
    ]
    ages = [
        ("A", FEBRUARY, 30),
        ("A", FEBRUARY, 31),
        ("B", JANUARY, 40),
        (None, FEBRUARY, 50),
    ]
    clicks = [("A", FEBRUARY, 7), ("A", FEBRUARY, 7), ("without loan", FEBRUARY, 9)]
    customer_dfs = [
        make_customer_df(spark, "age", ages),
        make_customer_df(spark, "clicks", clicks),
    ]
    joined_df = join_customer_features(
        create_literal_df(spark, loans, LOAN_SCHEMA), customer_dfs
    )
    assert joined_df.columns == [
        "customer_id",
        "snapshot_date",
        "loan_id",
        "age",
        "clicks",
    ]
    assert_same_rows(
        joined_df,
        [
            *[("A", FEBRUARY, "twice", age, 7) for age in (30, 30, 31, 31)],
            ("B", FEBRUARY, "outdated", None, None),
            (None, FEBRUARY, "anonymous", None, None),
        ],
    )


def test_labels_join_only_to_features_from_six_months_earlier(spark):
    history = [
        ("L", "earlier owner", day) for day in month_starts("2023-01-01", "2023-12-01")
    ]
    loans_df = create_literal_df(
        spark, [*history, ("late", "X", FEBRUARY), (None, "X", JANUARY)], LOAN_SCHEMA
    )
    label_rows = [(loan_id, "owner", 1, "d", JULY) for loan_id in ("L", "late", None)]
    labels_df = create_literal_df(spark, label_rows, LABEL_SCHEMA)
    customer_dfs = [
        make_customer_df(spark, "age", [(*row[1:], row[2].month) for row in history])
    ]
    expected = [("L", "owner", 1, "d", JULY, 1)]
    assert_same_rows(
        join_labels_to_features(
            labels_df, join_customer_features(loans_df, customer_dfs)
        ),
        expected,
    )
    assert_same_rows(
        assemble_training_rows(labels_df, loans_df, customer_dfs), expected
    )


def test_join_shifts_label_date_back_instead_of_feature_date_forward(spark):
    labels_df = create_literal_df(
        spark, [("L", "C", 0, "d", date(2023, 8, 31))], LABEL_SCHEMA
    )
    features_df = create_literal_df(spark, [("L", "C", date(2023, 2, 28))], LOAN_SCHEMA)
    assert join_labels_to_features(labels_df, features_df).count() == 1
