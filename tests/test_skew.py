"""Test that salting hot keys redistributes a join across tasks without changing its result."""

import pytest
from pyspark.sql import functions as F

from riskmart.operators.skew import find_hot_keys, left_join_all
from tests.support import assert_same_rows, rows_of, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def shuffled(spark):
    """Force shuffle joins so the small test tables are joined like large ones."""
    with settings(spark, SHUFFLE_JOIN_CONF):
        yield


def table(spark, value_col, num_rows, hot_key="id", num_keys=40, value="id"):
    """Build a DataFrame with the hot key in every third row and `id % num_keys` in the rest."""
    key_expr = f"CAST(IF(id % 3 = 0, {hot_key}, id % {num_keys}) AS STRING) AS key"
    return spark.range(num_rows, numPartitions=6).selectExpr(
        key_expr, f"{value} AS {value_col}"
    )


@pytest.mark.parametrize(
    "hot_keys, split",
    [
        (("-1", "id", "id"), (0,)),
        (("NULL", "NULL", "id"), (0,)),
        (("id", "1", "id"), (1,)),
        (("id", "-1", "-1"), (1, 2)),
        (("-1", "-1", "id"), (0, 1)),
        (("2", "2", "2"), (0, 1, 2)),
    ],
)
def test_salted_join_equals_plain_join(spark, hot_keys, split):
    left = table(spark, "a", 120, hot_keys[0])
    duplicates_df = table(spark, "b", 90, hot_keys[1], 50, value="0")
    others = [duplicates_df, table(spark, "c", 75, hot_keys[2], 20)]
    skew = find_hot_keys([left, *others], ["key"], rows_per_task=10)
    assert set(skew.tables) >= set(split)
    salted = left_join_all(left, others, ["key"], skew)
    plain = left_join_all(left, others, ["key"])
    assert salted.columns == plain.columns
    assert_same_rows(salted, plain)


def test_empty_salt_buckets_add_no_rows(spark):
    left = spark.range(3).selectExpr("'k' AS key", "id AS a")
    duplicates_df = spark.range(100, numPartitions=1).selectExpr("'k' AS key", "7 AS b")
    skew = find_hot_keys([left, duplicates_df], ["key"], rows_per_task=10)
    expected = [("k", a, 7) for a in range(3)] * 100
    assert_same_rows(left_join_all(left, [duplicates_df], ["key"], skew), expected)


def test_salting_distributes_hot_key_across_tasks(spark):
    left, right = table(spark, "a", 60_000, "-1", 5000), spark.range(-1, 5000).toDF(
        "key"
    )
    right = right.select(F.col("key").cast("string"))

    def get_max_partition_size(skew):
        joined = left_join_all(left, [right], ["key"], skew)
        return max(
            n for _, n in rows_of(joined.groupBy(F.spark_partition_id()).count())
        )

    assert get_max_partition_size(None) > 20_000
    assert (
        get_max_partition_size(
            find_hot_keys([left, right], ["key"], rows_per_task=2000)
        )
        < 9_000
    )


def test_salting_distributes_hot_key_from_single_input_partition(spark):
    left = spark.range(20_000, numPartitions=1).selectExpr("'dealer' AS key", "id")
    right = spark.range(1).selectExpr("'dealer' AS key", "7 AS b")
    skew = find_hot_keys([left], ["key"], rows_per_task=1000)
    joined = left_join_all(left, [right], ["key"], skew, spread_by=["id"])
    task_sizes = [
        n for _, n in rows_of(joined.groupBy(F.spark_partition_id()).agg(F.count("b")))
    ]
    assert sum(task_sizes) == 20_000 and max(task_sizes) < 5000


def test_evenly_distributed_keys_are_not_salted(spark):
    dfs = [table(spark, "a", 1000), table(spark, "b", 1000)]
    assert find_hot_keys(dfs, ["key"], rows_per_task=500) is None


def test_salting_distributes_key_skewed_only_by_join_fanout(spark):
    left, *others = (
        spark.range(num_rows, numPartitions=2).selectExpr(
            "'dealer' AS key", f"id AS {name}"
        )
        for name, num_rows in {"a": 20, "b": 60, "c": 60}.items()
    )
    skew = find_hot_keys([left, *others], ["key"], rows_per_task=100)
    joined = left_join_all(left, others, ["key"], skew, spread_by=["a"])
    task_sizes = [n for _, n in rows_of(joined.groupBy(F.spark_partition_id()).count())]
    assert sum(task_sizes) == 72_000 and max(task_sizes) < 7200
    assert joined.distinct().count() == 72_000


def test_hot_key_detection_ignores_broadcast_threshold(spark):
    dfs = [table(spark, "a", 10**6, "-1"), table(spark, "b", 10)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10mb"}):
        assert rows_of(find_hot_keys(dfs, ["key"]).shards.select("key")) == [("-1",)]


def test_hot_key_count_is_not_capped(spark):
    left = spark.range(45_000).selectExpr("id % 15000 AS key", "id AS a")
    right = spark.range(15_000).selectExpr("id AS key", "-id AS b")
    skew = find_hot_keys([left, right], ["key"], rows_per_task=2)
    assert skew.shards.count() == 15_000
    salted = left_join_all(left, [right], ["key"], skew, spread_by=["a"])
    assert_same_rows(salted, left.join(right, "key", "left"))
