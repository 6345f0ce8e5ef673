"""Build feature tables from silver. Every feature is derived from a single row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.features import bucketize, binary_flag, ratio, recode, row_total
from riskmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Feed,
)

# Age buckets, the ordinal encoding of credit mix, and the loan types that get a flag column.
AGE_EDGES = (26, 36, 51)
AGE_GROUPS = ("18-25", "26-35", "36-50", "51+")
CREDIT_MIX_SCORES = {"Bad": 0, "Standard": 1, "Good": 2}
LOAN_TYPE_FLAGS = {
    "has_payday_loan": "Payday Loan",
    "has_student_loan": "Student Loan",
    "has_mortgage": "Mortgage Loan",
}

MAIN_FEATURES = (
    "age",
    "interest_rate",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "debt_to_income",
    "emi_to_income",
    "credit_mix_score",
    "has_payday_loan",
    "clickstream_total",
)
"""Features used for monitoring and by the baseline model."""


def add_loan_features(loans: DataFrame) -> DataFrame:
    """Add the monthly repayment ratio (paid over due) and an overdue flag."""
    return loans.withColumns(
        {
            "repayment_ratio": ratio(F.col("paid_amt"), F.col("due_amt")),
            "is_overdue": binary_flag(F.col("overdue_amt") > 0),
        }
    )


def add_attribute_features(
    attributes: DataFrame,
    edges: Sequence[int] = AGE_EDGES,
    groups: Sequence[str] = AGE_GROUPS,
) -> DataFrame:
    """Add the customer's age group."""
    return attributes.withColumn("age_group", bucketize(F.col("age"), edges, groups))


def add_financial_features(
    financials: DataFrame, loan_types: Mapping[str, str] = LOAN_TYPE_FLAGS
) -> DataFrame:
    """Add the two affordability ratios, a credit mix score and a flag per loan type."""
    type_of_loan = F.col("type_of_loan")
    return financials.withColumns(
        {
            "debt_to_income": ratio(F.col("outstanding_debt"), F.col("annual_income")),
            "emi_to_income": ratio(
                F.col("total_emi_per_month"), F.col("monthly_inhand_salary")
            ),
            "credit_mix_score": recode(F.col("credit_mix"), CREDIT_MIX_SCORES),
            **{
                name: binary_flag(type_of_loan.contains(loan_type))
                for name, loan_type in loan_types.items()
            },
        }
    )


def add_clickstream_features(clicks: DataFrame) -> DataFrame:
    """Add the row-wise sum of the clickstream measures."""
    return clicks.withColumn(
        "clickstream_total", row_total([F.col(m) for m in CLICK_MEASURES])
    )


_FEATURE_BUILDERS = {
    LOANS: add_loan_features,
    ATTRIBUTES: add_attribute_features,
    FINANCIALS: add_financial_features,
    CLICKSTREAM: add_clickstream_features,
}


def add_features(silver: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's feature columns, producing one output row per silver row."""
    return _FEATURE_BUILDERS[feed](silver)
