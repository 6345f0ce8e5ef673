"""Skew-resistant left joins of several tables on the same join key.

A chain of joins on the same key shuffles each table only once. That also prevents adaptive query
execution from splitting skewed partitions, so hot keys are salted here instead.

Each table splits its rows for a hot key into shards and replicates them to every shard of the other
tables. Every combination of rows is then joined in exactly one task. All other keys have one shard.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.frames import quote_identifier, union_all
from riskmart.operators.dealing import TASK_ID, DateTaskPlan
from riskmart.sources.workspace import materialize

ROWS_PER_TASK = 250_000
"""Hot key threshold, in rows per key in any input or the join: about 100 MB of the widest rows."""

_MIN_ROWS_TO_SPLIT = 500
_NUM_HASH_BUCKETS = 4096
_SPREAD, _BUCKET = "_spread", "_bucket"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a join, with their shard counts for each table index in ``tables``."""

    shards: DataFrame
    tables: tuple[int, ...]


def balanced_rows_per_task(df: DataFrame) -> int:
    """Return the rows per task of an even shuffle, clamped, as a ``find_hot_keys`` threshold."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(df.count() // num_partitions, _MIN_ROWS_TO_SPLIT), ROWS_PER_TASK)


def _shard_count_column(table: int) -> str:
    return f"_shards_{table}"


def _shard_id_column(table: int) -> str:
    return f"_shard_{table}"


def _matched_column(table: int) -> str:
    return f"_matched_{table}"


def _shard_counts(sizes: Sequence[Column], rows_per_task: int) -> list[Column]:
    """Compute a key's shard count per table from its row counts, left table first.

    Each table first gets enough shards for its own rows. More are then added, from left to right,
    until the join output of each combination of shards also fits in one task.
    """
    min_shards = [F.greatest(F.ceil(size / rows_per_task), F.lit(1)) for size in sizes]
    shard_sizes = [
        F.greatest(size, F.lit(1)) / count for size, count in zip(sizes, min_shards)
    ]
    excess_ratio = F.when(
        sizes[0] > 0, reduce(operator.mul, shard_sizes) / rows_per_task
    ).otherwise(1)
    shard_counts = []
    for count, shard_size in zip(min_shards, shard_sizes):
        factor = F.greatest(
            F.least(F.floor(shard_size), F.ceil(excess_ratio)), F.lit(1)
        )
        shard_counts.append((count * factor).cast("int"))
        excess_ratio = excess_ratio / factor
    return shard_counts


def _count_rows_per_key(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return each table's row count per key, and an expression for the key's join cardinality."""
    tagged = union_all(
        table.select(*keys, F.lit(i).alias("_table")) for i, table in enumerate(tables)
    )
    count_cols = [_shard_count_column(i) for i in range(len(tables))]
    key_counts = tagged.groupBy(*keys).agg(
        *(
            F.count_if(F.col("_table") == i).alias(name)
            for i, name in enumerate(count_cols)
        )
    )
    counts = (F.greatest(F.col(name).cast("double"), F.lit(1)) for name in count_cols)
    return key_counts, reduce(operator.mul, counts)


def filter_hot_key_candidates(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Prefilter the tables for ``find_hot_keys``, keeping all hot key rows and few others.

    The left table, usually the largest, is counted in a fixed number of hash buckets, so its keys
    are neither held in memory nor shuffled. A bucket has no hot key if its row count times its
    keys' maximum join fan-out fits in one task. Key types must match across all tables.
    """
    left, *right_tables = tables
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    bounds = left.groupBy(bucket.alias(_BUCKET)).agg(
        F.count("*").cast("double").alias("rows")
    )
    if right_tables:
        key_counts, fanout = _count_rows_per_key(
            [table.dropna(subset=list(keys)) for table in right_tables], keys
        )
        max_fanout = key_counts.groupBy(bucket.alias(_BUCKET)).agg(
            F.max(fanout).alias("rows")
        )
        bounds = (
            bounds.union(max_fanout)
            .groupBy(_BUCKET)
            .agg(F.product("rows").alias("rows"))
        )
    hot_buckets = [
        row[_BUCKET] for row in bounds.filter(F.col("rows") > rows_per_task).collect()
    ]
    return [
        table.filter(bucket.isin(hot_buckets) if hot_buckets else F.lit(False))
        for table in tables
    ]


def find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> HotKeys | None:
    """Return the join keys with too many rows for one task, or ``None`` if there are none.

    Pass the left table first, or alone when joining it to its own aggregate. Only key columns are
    read, and they are counted before the shuffle. Nothing is written unless there are hot keys.
    These are materialized as a table, however many there are, which Spark broadcasts if small.
    """
    left, *right_tables = tables
    # Null keys never match, but a left join keeps them, so they can be hot in the left table.
    join_inputs = [left, *(table.dropna(subset=list(keys)) for table in right_tables)]
    key_counts, join_cardinality = _count_rows_per_key(join_inputs, keys)
    count_cols = [_shard_count_column(i) for i in range(len(tables))]
    counts = [F.col(name).cast("double") for name in count_cols]
    hot = key_counts.filter(join_cardinality > rows_per_task).withColumns(
        dict(zip(count_cols, _shard_counts(counts, rows_per_task)))
    )
    max_shards = hot.agg(*(F.max(name) for name in count_cols)).first()
    sharded_tables = tuple(
        i for i, num_shards in enumerate(max_shards) if (num_shards or 1) > 1
    )
    return HotKeys(materialize(hot), sharded_tables) if sharded_tables else None


def _salt(
    df: DataFrame,
    table: int,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Assign each row to one shard of its own table and replicate it to all shards of the others."""
    aliases = [f"_hot_{key}" for key in keys]
    count_cols = [_shard_count_column(i) for i in hot.tables]
    shard_lookup = hot.shards.select(
        *(F.col(k).alias(a) for k, a in zip(keys, aliases)), *count_cols
    )
    if table in hot.tables:
        # The input partition ID separates even exact duplicates and is stable across task retries.
        row_hash = F.hash(F.lit(0), *map(quote_identifier, spread_by)).cast("long")
        df = df.withColumn(_SPREAD, F.spark_partition_id() + row_hash)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    ]
    df = (
        df.join(shard_lookup, join_condition, "left")
        .drop(*aliases)
        .fillna(1, count_cols)
    )
    for i in hot.tables:
        num_shards = F.col(_shard_count_column(i))
        shard_id = F.pmod(F.col(_SPREAD), num_shards)
        all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1))
        df = df.withColumn(
            _shard_id_column(i), shard_id.cast("int") if i == table else all_shard_ids
        )
    df = df.drop(_SPREAD)
    return (
        df.drop(*count_cols).withColumn(_matched_column(table), F.lit(True))
        if table
        else df
    )


def left_join_all(
    left: DataFrame,
    right_tables: Sequence[DataFrame],
    keys: Sequence[str],
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
    tasks: DateTaskPlan | None = None,
) -> DataFrame:
    """Left-join ``right_tables`` in order, key columns first. ``hot`` does not affect the result.

    ``spread_by`` names columns of ``left`` that vary within a hot key, so its rows are distributed
    even if they all lie in one input partition. The right tables are salted on all their columns.
    If given, ``tasks`` partitions the join instead of the session's shuffle partition setting.
    """
    if hot is None and tasks:
        left, *right_tables = (tasks.deal(df, keys) for df in (left, *right_tables))
        return left_join_all(left, right_tables, [*keys, TASK_ID]).drop(TASK_ID)
    if hot is None:
        return reduce(
            lambda acc, right: acc.join(right, list(keys), "left"), right_tables, left
        )

    shard_keys = [_shard_id_column(i) for i in hot.tables]
    salted = [
        _salt(df, i, keys, hot, df.columns)
        for i, df in enumerate(right_tables, start=1)
    ]
    left = _salt(left, 0, keys, hot, spread_by)
    joined = left_join_all(left, salted, [*keys, *shard_keys], tasks=tasks)

    # A key that is sharded in a right table must exist there, so unmatched replicas are spurious.
    keep_conditions = [
        (F.col(_shard_count_column(i)) == 1) | F.col(_matched_column(i))
        for i in hot.tables
        if i > 0
    ]
    temp_cols = [
        *shard_keys,
        *map(_shard_count_column, hot.tables),
        *map(_matched_column, range(1, len(right_tables) + 1)),
    ]
    return joined.filter(reduce(operator.and_, keep_conditions, F.lit(True))).drop(
        *temp_cols
    )
