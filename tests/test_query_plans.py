"""Check physical plans for performance issues that timings on small inputs would miss."""

import re

import pytest

from riskmart.cli import discover_queries
from riskmart.dates import month_starts
from riskmart.operators.assembly import join_labels_to_features, join_customer_features
from riskmart.operators.labels import label_loans
from riskmart.plans.datamart import FEATURE_STORE, LABEL_STORE, DerivedTables, read_raw
from riskmart.plans.queries import create_datamart
from riskmart.reports.histories import survival_curve
from riskmart.reports.monitoring import correlation_matrix
from riskmart.reports.portfolio import build_worklist
from riskmart.sources.branch_files import BranchFiles
from riskmart.sources.feeds import CUSTOMER_FEEDS, FEEDS, LOANS
from tests.support import get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ in ("riskmart.audits.queries", "riskmart.reports.queries")
]


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    tables = [*(feed.features for feed in FEEDS), LABEL_STORE, FEATURE_STORE]
    return create_datamart(spark, sample_dir, tables)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_and_features_avoid_shuffles_and_python_udfs(spark, sample_dir, feed):
    plan = get_physical_plan(DerivedTables(spark, sample_dir).read(feed.features))
    assert "Exchange" not in plan and "Python" not in plan


def test_single_month_read_prunes_partitions(stored):
    files = stored.read(LOANS.features, ["2024-03-01"]).inputFiles()
    assert files and all("snapshot_date=2024-03-01" in file for file in files)


def test_labelling_uses_predicate_pushdown_and_column_pruning(stored):
    plan = get_physical_plan(label_loans(stored.read(LOANS.features)))
    assert "EqualTo(mob,6)" in plan
    assert (
        "ReadSchema: struct<loan_id:string,customer_id:string,mob:int,dpd:int>" in plan
    )


def test_feature_store_shuffles_each_table_once(spark, stored):
    with settings(spark, NO_BROADCAST_CONF):
        customer_dfs = [
            stored.read(feed.features, month_starts()) for feed in CUSTOMER_FEEDS
        ]
        plan = get_physical_plan(
            join_customer_features(stored.read(LOANS.features), customer_dfs)
        )
    assert plan.count("Exchange") == 4


def test_aqe_splits_skewed_training_join(spark, stored):
    hot_key_expr = "if(xxhash64(loan_id) > 0, loan_id, 'hot') AS loan_id"
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        features = stored.read(FEATURE_STORE).selectExpr(
            hot_key_expr, "customer_id", "snapshot_date"
        )
        joined_df = join_labels_to_features(stored.read(LABEL_STORE), features)
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


def test_worklist_applies_window_group_limit_before_shuffle(stored):
    plan = get_physical_plan(build_worklist(stored.read(LOANS.features)))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_small_header_table_is_broadcast_without_shuffling_lines(spark, sample_dir):
    plan = get_physical_plan(
        BranchFiles(read_raw(spark, sample_dir, "feed_lines")).values()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_audits_and_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_training_pair_audit_does_not_build_feature_store(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            discover_queries()["training_pair_audit"](spark, sample_dir)
        )
    assert "customer_financials" not in plan and plan.count("SortMergeJoin") <= 2


def test_correlation_matrix_explodes_only_after_aggregation(stored):
    plan = get_physical_plan(
        correlation_matrix(stored.read(FEATURE_STORE), ["age", "dpd", "interest_rate"])
    )
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "Aggregate"
    )


def test_survival_curve_avoids_single_partition_exchange(stored):
    assert "SinglePartition" not in get_physical_plan(
        survival_curve(stored.read(LOANS.features))
    )
