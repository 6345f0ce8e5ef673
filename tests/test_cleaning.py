"""Value-level tests for cleaning rules, derived features and labels."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from riskmart.operators.cleaning import apply_rules, enforce_schema, to_silver
from riskmart.operators.features import add_features
from riskmart.operators.ingest import to_bronze
from riskmart.operators.labels import LabelDefinition, label_loans
from riskmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
)
from tests.support import make_raw_df, rows_of

JULY = "2023-07-01"


def compute_feature_rows(spark, feed, rows):
    """Run raw rows through the bronze, silver and feature stages, preserving input order."""
    rows = [
        {"snapshot_date": JULY, **row, "customer_id": f"{n:04}"}
        for n, row in enumerate(rows)
    ]
    bronze = to_bronze(
        make_raw_df(spark, feed, *rows), [row["snapshot_date"] for row in rows]
    )
    return add_features(to_silver(bronze, feed), feed).orderBy("customer_id")


# Inputs: snapshot date and the due, paid and overdue amounts. Expected: instalments missed,
# first missed date, days past due, repayment ratio, overdue flag and label.
DELINQUENCY_CASES = {
    "paid in full": ((JULY, 1000, 1000, 0), (0, None, 0, 1.0, 0, 0)),
    "nothing due": ((JULY, 0, 0, 0), (0, None, 0, None, 0, 0)),
    "on the threshold": ((JULY, 1000, 0, 1000), (1, date(2023, 6, 1), 30, 0.0, 1, 1)),
    "short February": (
        ("2023-03-01", 1000, 0, 1000),
        (1, date(2023, 2, 1), 28, 0.0, 1, 0),
    ),
    "leap February": (
        ("2024-03-01", 1000, 0, 1000),
        (1, date(2024, 2, 1), 29, 0.0, 1, 0),
    ),
    "part of an instalment": (
        (JULY, 1000, 750, 1250),
        (2, date(2023, 5, 1), 61, 0.75, 1, 1),
    ),
    "arrears, nothing due": ((JULY, 0, 0, 500), (0, None, None, None, 1, 0)),
    "arrears, due unknown": ((JULY, None, 0, 500), (0, None, None, None, 1, 0)),
    "arrears, due negative": ((JULY, -100, 0, 500), (-5, None, None, None, 1, 0)),
    "both negative": ((JULY, -100, 0, -100), (1, date(2023, 6, 1), 0, None, 0, 0)),
    "amounts unknown": ((JULY, 1000, None, "n/a"), (0, None, 0, 0.0, 0, 0)),
    "paid ahead": ((JULY, 1000, 2500, -1500), (-1, None, 0, 2.5, 0, 0)),
    "32-bit amounts": ((JULY, 0.1, 0, 0.3), (4, date(2023, 3, 1), 122, 0.0, 1, 1)),
    "month end": (("2023-03-31", 1000, 0, 1000), (1, date(2023, 2, 28), 31, 0.0, 1, 1)),
    "back to year 1": ((JULY, 1, 0, 24270), (24270, date(1, 1, 1), 738701, 0.0, 1, 1)),
    "before year 1": ((JULY, 1, 0, 24271), (24271, None, None, 0.0, 1, 0)),
    "count beyond 32 bits": ((JULY, 1e-30, 0, 1e30), (0, None, None, 0.0, 1, 0)),
}


def test_delinquency_and_labels(any_mode):
    input_cols = ("snapshot_date", "due_amt", "paid_amt", "overdue_amt")
    rows = [
        {**dict(zip(input_cols, inputs)), "installment_num": 6}
        for inputs, _ in DELINQUENCY_CASES.values()
    ]
    loans = compute_feature_rows(any_mode, LOANS, rows)
    derived_cols = (
        "installments_missed",
        "first_missed_date",
        "dpd",
        "repayment_ratio",
        "is_overdue",
    )
    derived_rows = loans.select(*derived_cols).toArrow().to_pylist()
    labels = label_loans(loans).orderBy("customer_id").collect()
    actual = {
        case: (*row.values(), label_row.label)
        for case, row, label_row in zip(
            DELINQUENCY_CASES, derived_rows, labels, strict=True
        )
    }
    assert actual == {
        case: expected for case, (_, expected) in DELINQUENCY_CASES.items()
    }


def test_null_loan_numerics_default_to_zero_and_term_columns_are_dropped(spark):
    loans = compute_feature_rows(
        spark, LOANS, [{"loan_id": " L1 ", "loan_start_date": "soon"}]
    )
    row = loans.first()
    assert (row.loan_id, row.loan_start_date, row.mob, row.balance) == (
        " L1 ",
        None,
        0,
        0.0,
    )
    assert not {"tenure", "loan_amt"} & set(loans.columns)
    assert dict(loans.dtypes)["balance"] == "float"


def test_labels_only_rows_at_configured_mob(spark):
    overdue = {"due_amt": 10, "overdue_amt": 20}
    current = {"due_amt": 10, "overdue_amt": 0}
    loans = compute_feature_rows(
        spark,
        LOANS,
        [{**overdue, "installment_num": 5}, {**current, "installment_num": 6}],
    )
    assert rows_of(label_loans(loans).select("label", "label_def")) == [
        (0, "30dpd_6mob")
    ]
    custom_labels = label_loans(loans, LabelDefinition(dpd=60, mob=5))
    assert rows_of(custom_labels.select("label", "label_def")) == [(1, "60dpd_5mob")]


CLEANING_CASES = {
    ATTRIBUTES: {
        "age": {"17": None, "18": 18, "100": 100, "101": None, "34_": None, "34.9": 34},
        "occupation": {
            "_______": None,
            "______": "______",
            " clerk": " clerk",
            "": None,
        },
    },
    FINANCIALS: {
        "annual_income": {"52000.5_": 52000.5, "1_0": 10.0, "_": None, "-5": -5.0},
        "num_of_loan": {"3_": 3, "4.0": 4, "0": 0, "20": 20, "21": None, "-1": None},
        "num_bank_accounts": {"20": 20, "21": None, "-1": None},
        "num_credit_card": {"20": 20, "21": None, "-1": None},
        "num_of_delayed_payment": {"100": 100, "101": None, "-1": None},
        "num_credit_inquiries": {"50.0": 50, "51": None, "-1": None},
        "interest_rate": {"50": 50.0, "50.01": None, "-0.01": None},
        "delay_from_due_date": {"-5": -5, "9999": 9999},
        "monthly_balance": {"-100000": -100000.0, "-100001": None, "1e9": 1e9},
        "amount_invested_monthly": {
            "__10000__": None,
            "10000.0": None,
            "10001": 10001.0,
        },
        "credit_mix": {"_": None, "__": "__"},
        "payment_of_min_amount": {"NM": None, "nm": "nm"},
        "payment_behaviour": {
            "x!": None,
            "@": None,
            "#9": None,
            "5%": None,
            "a$b": "a$b",
        },
        "type_of_loan": {None: "No Loan", "": "No Loan", " ": " "},
    },
    CLICKSTREAM: {"fe_20": {"12.0": 12, "-4": -4, "7_": None, "2147483648": None}},
}


@pytest.mark.parametrize("feed", CLEANING_CASES, ids=lambda feed: feed.name)
def test_cleaning_rules(any_mode, feed):
    cases = [
        (column, raw)
        for column, raw_values in CLEANING_CASES[feed].items()
        for raw in raw_values
    ]
    rows = compute_feature_rows(
        any_mode, feed, [{column: raw} for column, raw in cases]
    ).collect()
    actual = {
        (column, raw): row[column]
        for (column, raw), row in zip(cases, rows, strict=True)
    }
    assert actual == {
        (column, raw): CLEANING_CASES[feed][column][raw] for column, raw in cases
    }


def test_pii_is_validated_then_dropped(spark):
    # These SSNs are synthetic.
    ssn_cases = {"000-12-3456": "000-12-3456", "000123456": None, "000-12-3456\n": None}
    raw_df = make_raw_df(
        spark, ATTRIBUTES, *({"name": ssn, "ssn": ssn} for ssn in ssn_cases)
    )
    validated_df = apply_rules(enforce_schema(raw_df, ATTRIBUTES), ATTRIBUTES)
    assert dict(validated_df.select("name", "ssn").collect()) == ssn_cases
    silver_cols = to_silver(raw_df, ATTRIBUTES).columns
    assert silver_cols == ["customer_id", "age", "occupation", "snapshot_date"]


def test_age_groups(spark):
    groups = {
        18: "18-25",
        25: "18-25",
        26: "26-35",
        35: "26-35",
        36: "36-50",
        50: "36-50",
    }
    groups |= {51: "51+", 100: "51+", 17: None, None: None}
    rows = compute_feature_rows(
        spark, ATTRIBUTES, [{"age": age} for age in groups]
    ).collect()
    assert [row.age_group for row in rows] == list(groups.values())


def test_financial_features(any_mode):
    rows = [
        {"outstanding_debt": 500, "annual_income": 2000, "credit_mix": "Good"},
        {"outstanding_debt": 500, "annual_income": 0, "credit_mix": "Standard"},
        {"total_emi_per_month": 1, "monthly_inhand_salary": 8, "credit_mix": "Bad"},
        {"total_emi_per_month": 1, "monthly_inhand_salary": -8, "credit_mix": "good"},
        {"type_of_loan": "Payday Loan, Mortgage Loan"},
        {"type_of_loan": "payday loan, Student Loans"},
    ]
    features = compute_feature_rows(any_mode, FINANCIALS, rows)
    assert [row[-6:] for row in features.collect()] == [
        (0.25, None, 2, 0, 0, 0),
        (None, None, 1, 0, 0, 0),
        (None, 0.125, 0, 0, 0, 0),
        (None, None, None, 0, 0, 0),
        (None, None, None, 1, 0, 1),
        (None, None, None, 0, 1, 0),
    ]


def test_clickstream_total_is_exact_or_null(any_mode):
    sequential = dict(zip(CLICK_MEASURES, range(1, 21)))
    int_max = 2**31 - 1
    zeros = dict.fromkeys(CLICK_MEASURES, 0)
    rows = [
        sequential,
        {**sequential, "fe_7": None},
        {**zeros, "fe_1": int_max, "fe_2": 1},
        {**zeros, "fe_1": int_max, "fe_2": int_max, "fe_20": -int_max},
    ]
    totals = [
        row.clickstream_total
        for row in compute_feature_rows(any_mode, CLICKSTREAM, rows).collect()
    ]
    assert totals == [210, None, None, int_max]


def test_bronze_keeps_only_rows_at_midnight_on_requested_dates(any_mode):
    included = [JULY, "2023-7-1", f" {JULY} ", f"{JULY} 00:00:00", f"{JULY}T00:00:00"]
    excluded = [
        "2023-07-15",
        "2023-08-01",
        f"{JULY} 00:00:01",
        "2023-07",
        "2023-02-30",
        "",
        None,
    ]
    raw_df = make_raw_df(
        any_mode,
        LOANS,
        *({"loan_id": t, "snapshot_date": t} for t in included + excluded),
    )
    bronze = to_bronze(raw_df, [JULY]).select("loan_id", "snapshot_date")
    assert sorted(rows_of(bronze)) == sorted(
        (text, date(2023, 7, 1)) for text in included
    )


def test_extra_columns_pass_through_and_missing_columns_raise(spark):
    raw_df = make_raw_df(spark, ATTRIBUTES, {"snapshot_date": JULY})
    raw_df = raw_df.withColumn("Branch.Ref", F.lit(" b "))
    assert (
        to_silver(to_bronze(raw_df, [JULY]), ATTRIBUTES).first()["branch.ref"] == " b "
    )
    with pytest.raises(ValueError, match="lacks the columns ssn"):
        to_silver(to_bronze(raw_df.drop("ssn"), [JULY]), ATTRIBUTES)
