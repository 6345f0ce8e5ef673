"""Feature engineering helpers: ratios, flags, buckets, scores and row totals."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def binary_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bucket that contains the value, preserving nulls.

    ``edges[i]`` is the exclusive upper bound of ``labels[i]``. The last bucket is unbounded.
    """
    *bounded_labels, last_label = labels
    cases = [
        F.when(value < edge, label)
        for edge, label in zip(edges, bounded_labels, strict=True)
    ]
    return F.coalesce(*cases, F.when(value.isNotNull(), last_label))


def recode(value: Column, mapping: Mapping) -> Column:
    """Map a value to its code by exact match, returning null for unmapped values."""
    return F.coalesce(*(F.when(value == key, code) for key, code in mapping.items()))


def row_total(columns: Sequence[Column]) -> Column:
    """Sum integer columns exactly; null if any input is null or the sum overflows 32 bits.

    The sum is accumulated in 64 bits, so column order cannot cause an intermediate overflow.
    """
    first, *rest = columns
    return reduce(operator.add, rest, first.cast("long")).try_cast("int")
