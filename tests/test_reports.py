"""Test reports on small inputs whose results can be verified by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from riskmart.audits.feeds import check_volumes
from riskmart.dates import month_starts
from riskmart.frames import create_literal_df
from riskmart.reports import histories, portfolio, projections, queries, segments
from tests.support import assert_same_rows, rows_of

MONTHS = JANUARY, FEBRUARY, MARCH = month_starts("2023-01-01", "2023-03-01")


def loans(spark, *rows: tuple[str | None, date, int | None, float]):
    """Build silver loans from (loan ID, date, DPD, balance) tuples. The ID is also the customer ID."""
    schema = "loan_id string, snapshot_date date, dpd int, balance float"
    return create_literal_df(spark, rows, schema).selectExpr(
        "*", "loan_id AS customer_id", "0 AS overdue_amt"
    )


def test_balance_bridge_accounts_for_all_movements(spark):
    loans_df = loans(
        spark,
        *[
            ("repays", JANUARY, 0, 100),
            ("repays", FEBRUARY, 0, 70),
            ("repays", FEBRUARY, 0, 60),
        ],
        *[("pauses", JANUARY, 0, 8), ("pauses", MARCH, 0, 5)],
        *[("grows", FEBRUARY, 0, 1000), ("grows", MARCH, 0, 1200), (None, MARCH, 0, 9)],
    )
    bridge = histories.balance_movements(loans_df, MONTHS)
    amount_cols = "opening new returned raised repaid gone closing unidentified"
    assert bridge.columns[1:] == amount_cols.split()
    assert rows_of(bridge) == [
        (FEBRUARY, 108, 1000, 0, 0, 30, 8, 1070, 0),
        (MARCH, 1070, 0, 5, 200, 0, 70, 1205, 9),
    ]


def test_concentration_counts_only_customers_with_positive_balance(spark):
    balances = [
        ("a1", 30),
        ("a2", 30),
        ("a2", 30),
        ("b", 20),
        ("c", 20),
        ("in credit", -5),
        (None, 99),
    ]
    loans_df = loans(
        spark, *((loan_id, JANUARY, 0, balance) for loan_id, balance in balances)
    )
    concentration = portfolio.balance_concentration(
        loans_df.withColumn("customer_id", F.substring("loan_id", 1, 1))
    )
    assert_same_rows(
        concentration, [(JANUARY, 3, 100.0, 0.6, 0.44, 1 / 0.44, 95.0, 99.0)]
    )


def test_bridge_concentration_and_provision_balances_reconcile(spark, odd_dir):
    last_month_filter = "snapshot_date = DATE '2024-12-01'"
    bridge = (
        queries.balance_bridge(spark, odd_dir)
        .filter(last_month_filter)
        .select("closing", "unidentified")
    )
    concentration = queries.exposure_concentration(spark, odd_dir).filter(
        last_month_filter
    )
    provisions = queries.expected_credit_loss(spark, odd_dir)
    for report in (concentration, provisions):
        assert_same_rows(
            report.agg(F.sum("book_balance"), F.sum("unidentified")), bridge
        )
    assert bridge.first().closing > 0


def test_provisions_use_12_month_horizon_in_stage_1_and_longer_in_stage_2(spark):
    # From February to March, half of the current loans and half of the delinquent loans roll to 90 DPD.
    transitions = {"a": (0, 0), "b": (0, 90), "c": (40, 40), "d": (40, 90)}
    rows = [
        (loan_id, day, dpd, 100)
        for loan_id in transitions
        for day, dpd in zip(MONTHS[1:], transitions[loan_id])
    ]
    loans_df = loans(spark, *rows, ("undated", MARCH, None, -7))
    pd_12m = 1 - 0.5**12
    assert_same_rows(
        projections.compute_provisions(loans_df, MARCH, loss_given_default=0.5),
        [
            ("current", 1, pd_12m, 1, 100.0, 50 * pd_12m, 100.0, 0.0),
            ("30-59", 2, 1.0, 1, 100.0, 50.0, 100.0, 0.0),
            ("unknown", 2, 0.0, 1, 0.0, 0.0, -7.0, 0.0),
            ("90+", 3, 1.0, 2, 200.0, 100.0, 200.0, 0.0),
        ],
    )


def test_dealer_z_score_controls_for_monthly_default_rate(spark):
    rows = [("early", JANUARY, 0)] * 4 + [("late", MARCH, 1), ("late", MARCH, 0)] * 2
    rows += (
        [("careless", MARCH, 1)] * 4 + [(None, MARCH, 0)] * 3 + [("private", MARCH, 0)]
    )
    label_rows = [(f"L{i}", *row) for i, row in enumerate(rows)]
    schema = "loan_id string, customer_id string, snapshot_date date, label int"
    # The March peer default rate, excluding the dealer's own loans, is 4/8 for "late" and 2/8 for "careless".
    expected = {"early": None, "late": 0, "careless": pytest.approx(3 / 0.75**0.5)}
    duplicates = [label_rows[-1]] * 10 + label_rows[4:9] + [(None, "private", MARCH, 1)]
    for labels in (label_rows, label_rows + duplicates):
        scores = segments.dealer_outcomes(
            create_literal_df(spark, labels, schema), least_labels=4
        )
        assert dict(rows_of(scores.select("customer_id", "z_score"))) == expected


def test_volume_anomaly_flags_only_affected_month(spark):
    counts = [10, 10, 11, 20, 10, 4, 10, 0]
    months = month_starts("2023-01-01", "2023-08-01")
    rows = [(month,) for month, count in zip(months, counts) for _ in range(count)]
    volume_checks = check_volumes(
        {"feed": create_literal_df(spark, rows, "snapshot_date date")}, months
    )
    verdicts = [row.verdict for row in volume_checks.orderBy("snapshot_date").collect()]
    assert verdicts == ["no_history", "ok", "ok", "surge", "ok", "drop", "ok", "empty"]
