"""The two gold-layer joins that build the feature store and the training table.

Neither join deduplicates. A join key that occurs twice on one side doubles the rows it matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import quote_identifier
from riskmart.functions.months import months_before
from riskmart.operators.dealing import plan_tasks
from riskmart.operators.labels import LABEL_COLUMNS
from riskmart.operators.sieve import bloom_prefilter
from riskmart.operators.skew import (
    ROWS_PER_TASK,
    find_hot_keys,
    left_join_all,
    filter_hot_key_candidates,
)
from riskmart.sources.workspace import materialize

LABEL_OFFSET_MONTHS = 6
"""The number of months by which a training row's features precede its label."""

CUSTOMER_MONTH = ("customer_id", SNAPSHOT_DATE)

HEADLINE_FEATURES = (
    "balance",
    "mob",
    "installments_missed",
    "first_missed_date",
    "dpd",
    "repayment_ratio",
    "is_overdue",
    "age",
    "occupation",
    "age_group",
    "annual_income",
    "interest_rate",
    "type_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
    "debt_to_income",
    "emi_to_income",
    "credit_mix_score",
    "has_payday_loan",
    "has_student_loan",
    "has_mortgage",
    "clickstream_total",
)
FEATURE_STORE_VIEW = (*CUSTOMER_MONTH, "loan_id", *HEADLINE_FEATURES)
TRAINING_VIEW = (*LABEL_COLUMNS, *HEADLINE_FEATURES)
"""The columns that analysts usually look at. The stored tables have many more."""

_LABEL_COLUMN_ALIASES = {
    "customer_id": "_label_customer_id",
    SNAPSHOT_DATE: "_label_date",
}


def join_customer_features(
    loans_df: DataFrame,
    customer_feature_dfs: Sequence[DataFrame],
    *,
    by_date: bool = False
) -> DataFrame:
    """Left join loans to customer features of the same date, leaving nulls where a feed has none.

    Features are not forward-filled from earlier months. Dealer accounts hold enough loans to skew
    the join, so their rows are spread over several tasks. Use ``by_date`` for output that will be
    stored: each task then has one date and few enough rows to sort in memory, at the cost of a
    row count.
    """
    input_dfs = [loans_df, *customer_feature_dfs]
    candidate_dfs = (
        filter_hot_key_candidates(input_dfs, CUSTOMER_MONTH, ROWS_PER_TASK)
        if by_date
        else input_dfs
    )
    hot_keys = find_hot_keys(candidate_dfs, CUSTOMER_MONTH, ROWS_PER_TASK)
    task_plan = plan_tasks(input_dfs, ROWS_PER_TASK) if by_date else None
    return left_join_all(
        loans_df, customer_feature_dfs, CUSTOMER_MONTH, hot_keys, ["loan_id"], task_plan
    )


def join_labels_to_earlier_rows(
    labels_df: DataFrame, loans_df: DataFrame, offset_months: int
) -> DataFrame:
    """Join each label to its loan's rows from ``offset_months`` earlier, keeping those rows' keys."""
    # Shift the label date back, never the feature date forward: 31 August minus six months is
    # 28 February, but 28 February plus six months is 28 August.
    feature_date = months_before(
        F.col(_LABEL_COLUMN_ALIASES[SNAPSHOT_DATE]), offset_months
    )
    shifted_labels_df = labels_df.withColumnsRenamed(_LABEL_COLUMN_ALIASES).withColumn(
        SNAPSHOT_DATE, feature_date
    )
    return shifted_labels_df.join(loans_df, ["loan_id", SNAPSHOT_DATE])


def prefilter_loans_by_labels(
    labels_df: DataFrame, loans_df: DataFrame, offset_months: int
) -> DataFrame:
    """Keep the loan rows that ``join_labels_to_earlier_rows`` would match, without a shuffle.

    The Bloom filter also passes a few false positives. A loan has a row for every month but is
    labelled only once, so only a small fraction of the rows remain.
    """
    feature_date = months_before(F.col(SNAPSHOT_DATE), offset_months).alias(
        SNAPSHOT_DATE
    )
    return bloom_prefilter(loans_df, labels_df.select("loan_id", feature_date))


def _to_training_rows(joined_df: DataFrame) -> DataFrame:
    renamed_df = joined_df.drop(*_LABEL_COLUMN_ALIASES).withColumnsRenamed(
        {v: k for k, v in _LABEL_COLUMN_ALIASES.items()}
    )
    feature_columns = [
        quote_identifier(name)
        for name in renamed_df.columns
        if name not in LABEL_COLUMNS
    ]
    return renamed_df.select(*LABEL_COLUMNS, *feature_columns)


def join_labels_to_features(
    labels_df: DataFrame,
    feature_store_df: DataFrame,
    offset_months: int = LABEL_OFFSET_MONTHS,
) -> DataFrame:
    """Join each label to its loan's feature rows from exactly ``offset_months`` earlier.

    ``customer_id`` and ``snapshot_date`` come from the label. Labels without features are dropped.
    This is a single inner shuffle join, whose skewed partitions adaptive query execution splits.
    Unlabelled feature rows are Bloom-filtered out first, which takes an extra read of the labels.
    """
    features_df = prefilter_loans_by_labels(labels_df, feature_store_df, offset_months)
    return _to_training_rows(
        join_labels_to_earlier_rows(labels_df, features_df, offset_months)
    )


def enrich_labelled_loans(
    labelled_loans_df: DataFrame, customer_feature_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Build training rows by adding customer features to ``join_labels_to_earlier_rows`` output.

    ``labelled_loans_df`` is read twice, so it should be materialized first.
    """
    return _to_training_rows(
        join_customer_features(labelled_loans_df, customer_feature_dfs)
    )


def assemble_training_rows(
    labels_df: DataFrame,
    loans_df: DataFrame,
    customer_feature_dfs: Sequence[DataFrame],
    offset_months: int = LABEL_OFFSET_MONTHS,
) -> DataFrame:
    """Build training rows when there is no stored feature store.

    Equivalent to ``join_labels_to_features`` on the output of ``join_customer_features``. A loan
    has many monthly rows but is matched to a label only once, so only matched rows are enriched.
    """
    return enrich_labelled_loans(
        materialize(join_labels_to_earlier_rows(labels_df, loans_df, offset_months)),
        customer_feature_dfs,
    )
