"""Schemas of the four lending feeds, with parsing and cleaning rules for each column."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.functions.rules import (
    Rule,
    at_least,
    not_matching,
    matching,
    not_equal_to,
    in_range,
)
from riskmart.functions.text import (
    parse_date_column,
    parse_float,
    parse_int,
    parse_key,
    read_text,
    strip_noise,
)


@dataclass(frozen=True)
class Field:
    """Definition of one feed column.

    ``reader`` parses the raw string, values that fail ``rule`` are set to null, and nulls are filled
    with ``default``. A field with ``stored=False`` is required but dropped after the bronze layer.
    """

    name: str
    reader: Callable[[Column], Column] = read_text
    rule: Rule | None = None
    default: int | str | None = None
    stored: bool = True

    @property
    def numeric(self) -> bool:
        return self.reader in (parse_int, parse_float)


@dataclass(frozen=True)
class Feed:
    """A source system and its table names at each layer.

    Every feed has a ``snapshot_date`` column after its ``fields``. The expected grain is one row
    per ``entity`` and date. ``noise`` is stripped from numeric fields before parsing.
    """

    name: str
    raw: str
    bronze: str
    silver: str
    features: str
    entity: str
    fields: tuple[Field, ...]
    noise: str = ""

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return [*(field.name for field in self.fields), SNAPSHOT_DATE]

    def typed(self, field: Field) -> Column:
        """Parse the field to its target type, without applying its rule or default."""
        raw_col = F.col(field.name).cast("string")
        return field.reader(
            strip_noise(raw_col, self.noise)
            if self.noise and field.numeric
            else raw_col
        )


SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))

# The bounds, placeholders and defaults below are the lender's data standards for each feed.

LOANS = Feed(
    name="loan_daily",
    raw="loan_daily",
    bronze="bronze_loans",
    silver="silver_loans",
    features="loan_features",
    entity="loan_id",
    fields=(
        Field("loan_id"),
        Field("customer_id", parse_key),
        Field("loan_start_date", parse_date_column),
        Field("tenure", parse_int, stored=False),
        Field("installment_num", parse_int, default=0),
        Field("loan_amt", parse_float, stored=False),
        Field("due_amt", parse_float, default=0),
        Field("paid_amt", parse_float, default=0),
        Field("overdue_amt", parse_float, default=0),
        Field("balance", parse_float, default=0),
    ),
)

ATTRIBUTES = Feed(
    name="attributes",
    raw="customer_attributes",
    bronze="bronze_attributes",
    silver="silver_attributes",
    features="attribute_features",
    entity="customer_id",
    fields=(
        Field("customer_id", parse_key),
        Field("name", stored=False),
        Field("age", parse_int, in_range(18, 100)),
        Field("ssn", rule=matching(SSN_PATTERN), stored=False),
        Field("occupation", rule=not_equal_to("_______")),
    ),
)

FINANCIALS = Feed(
    name="financials",
    raw="customer_financials",
    bronze="bronze_financials",
    silver="silver_financials",
    features="financial_features",
    entity="customer_id",
    noise="_",
    fields=(
        Field("customer_id", parse_key),
        Field("annual_income", parse_float),
        Field("monthly_inhand_salary", parse_float),
        Field("num_bank_accounts", parse_int, in_range(0, 20)),
        Field("num_credit_card", parse_int, in_range(0, 20)),
        Field("interest_rate", parse_float, in_range(0, 50)),
        Field("num_of_loan", parse_int, in_range(0, 20)),
        Field("type_of_loan", default="No Loan"),
        Field("delay_from_due_date", parse_int),
        Field("num_of_delayed_payment", parse_int, in_range(0, 100)),
        Field("changed_credit_limit", parse_float),
        Field("num_credit_inquiries", parse_int, in_range(0, 50)),
        Field("credit_mix", rule=not_equal_to("_")),
        Field("outstanding_debt", parse_float),
        Field("credit_utilization_ratio", parse_float),
        Field("credit_history_age"),
        Field("payment_of_min_amount", rule=not_equal_to("NM")),
        Field("total_emi_per_month", parse_float),
        Field("amount_invested_monthly", parse_float, not_equal_to(10000)),
        Field("payment_behaviour", rule=not_matching("[!@#%]")),
        Field("monthly_balance", parse_float, at_least(-100000)),
    ),
)

CLICKSTREAM = Feed(
    name="clickstream",
    raw="customer_clickstream",
    bronze="bronze_clickstream",
    silver="silver_clickstream",
    features="clickstream_features",
    entity="customer_id",
    fields=(
        *(Field(name, parse_int) for name in CLICK_MEASURES),
        Field("customer_id", parse_key),
    ),
)

CUSTOMER_FEEDS = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
FEEDS = (LOANS, *CUSTOMER_FEEDS)


def get_feed_by_name(name: str) -> Feed:
    """Return the feed with this exact source name. Raises ``ValueError`` if there is none."""
    for feed in FEEDS:
        if feed.name == name:
            return feed
    known_names = ", ".join(feed.name for feed in FEEDS)
    raise ValueError(f"unknown source {name!r}: expected one of {known_names}")
