"""Exact running totals and quantiles over ordered values, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.sources.workspace import materialize

_BLOCK = "_block"


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], name_col: str, keep: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to long format: the name in ``name_col`` and a double ``value``."""
    numeric_df = df.select(*keep, *(F.col(column).cast("double") for column in columns))
    return numeric_df.unpivot(list(keep), list(columns), name_col, "value")


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``<amount>_upto`` and group total ``<amount>_total`` for each amount.

    ``df`` must be aggregated to one row per group and ``order_col`` value, so that frequent values
    cause no skew. Rows are range-partitioned. Each task sums one partition, offset by the totals
    of the preceding ones; a group has at most one such total per partition.
    """
    partitioned = df.repartitionByRange(*group_cols, order_col).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    block_keys = [*group_cols, _BLOCK]

    group_window = Window.partitionBy(*group_cols)
    preceding_blocks = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .select(
            *block_keys,
            *(
                F.sum(name).over(preceding_blocks).alias(f"{name}_upto")
                for name in amount_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amount_cols
            ),
        )
        .fillna(0)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{name}_upto": F.col(f"{name}_upto") + F.sum(name).over(running_window)
        for name in amount_cols
    }
    return partitioned.join(offsets, block_keys).withColumns(totals).drop(_BLOCK)


def quantile_steps(count_col: str, num_quantiles: int) -> Column:
    """Return the quantile indices, 1 to ``num_quantiles``, that fall on a ``running_totals`` row.

    Quantile ``s`` of ``n`` values is the k-th smallest, with ``k = ceil(s * n / num_quantiles)``.
    The result is an array, or null for the many values that are not a quantile boundary.
    """
    first = F.expr(
        f"({count_col}_upto - {count_col}) * {num_quantiles:d} div {count_col}_total + 1"
    ).cast("int")
    last = F.expr(f"{count_col}_upto * {num_quantiles:d} div {count_col}_total").cast(
        "int"
    )
    return F.when(first <= last, F.sequence(first, last))
