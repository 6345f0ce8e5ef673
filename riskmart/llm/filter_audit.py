"""Audit how the filters of a cleaning pipeline overlap, and what each removes in every ordering.

A pipeline's own log attributes a dropped document to the first filter it fails. This module
evaluates every filter on every document once and counts only the failure patterns. Five filters
give at most 32 rows per corpus partition, enough to derive all 120 orderings without another pass.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.frames import quote_identifier
from riskmart.llm.corpus import (
    salted_left_join,
    doc_id,
    map_texts,
    materialize_result,
    checkpoint_scope,
    text_bytes,
)
from riskmart.llm.transducer import TextStatsTransducer

SYMBOLS = "#$%&*|"

FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
"""Failure conditions: too short, repetitive, too much uppercase, contains symbols, or duplicate."""

_MAX_FILTERS = 7
_FILTER_STATES_SCHEMA = "array<struct<own: int, earlier: int, places: array<struct<filter_order: string, step: int>>>>"


def profile_documents(
    docs: DataFrame, partition_col: str = "source", symbols: str = SYMBOLS
) -> DataFrame:
    """Compute the per-row statistics that the filters use, in one scan without shuffling any text.

    Returns ``doc_id``, ``part`` (``partition_col`` as a string, empty for null), the counts from
    ``TextStatsTransducer``, and ``is_copy``: whether any row with a smaller id has the same text,
    compared by SHA-256. Null texts are treated as empty. Rows with the same id are not copies of
    each other, and a row with a null id is neither a copy nor an original. Empty input gives empty
    output. Time is linear in text length, and each text is processed by a single task, using about
    30 times its size in memory.
    """
    passthrough_cols = [
        doc_id(),
        F.coalesce(
            F.col(quote_identifier(partition_col)).cast("string"), F.lit("")
        ).alias("part"),
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
    ]
    with checkpoint_scope() as checkpoint:
        stats_df = checkpoint(
            map_texts(
                docs,
                passthrough_cols,
                TextStatsTransducer(symbols),
                TextStatsTransducer.COUNTS,
            )
        )
        id_ranges = stats_df.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        originals_df = checkpoint(
            id_ranges.filter("first_id < last_id").drop("last_id")
        )
        profiles = salted_left_join(
            stats_df, originals_df, ["digest"], spread_by=["doc_id"]
        )
        is_copy = (F.col("first_id") < F.col("doc_id")).eqNullSafe(True)
        return materialize_result(
            profiles.withColumn("is_copy", is_copy).drop("digest", "first_id")
        )


def count_failure_patterns(
    profiles: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Count all ``documents``, and ``good`` and ``toxic`` ones, per ``part`` and ``failed`` bitmask.

    Bit n of ``failed`` represents the n-th filter; a null condition counts as a pass. A document is
    good if any label for its id has ``quality`` = 1, and toxic if any has ``toxic`` = 1.
    """
    label_flags = labels.groupBy(doc_id()).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    failure_bits = (
        F.when(F.expr(condition), 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    )
    failures_df = profiles.select(
        "doc_id", "part", sum(failure_bits, F.lit(0)).alias("failed")
    )
    return (
        salted_left_join(
            failures_df, label_flags, ["doc_id"], spread_by=["part", "failed"]
        )
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )


def _enumerate_filter_states(filter_codes: str) -> Column:
    """List each (filter, set of earlier filters) state with the orderings and steps where it occurs.

    A step's counts depend only on its state. With five filters, 600 steps share 80 states.
    """
    steps_by_state = defaultdict(list)
    for order in permutations(filter_codes):
        earlier_mask = 0
        for step, code in enumerate(order, start=1):
            filter_bit = 1 << filter_codes.index(code)
            steps_by_state[filter_bit, earlier_mask].append(
                {"filter_order": "".join(order), "step": step}
            )
            earlier_mask |= filter_bit
    states = [
        {"own": bit, "earlier": mask, "places": steps}
        for (bit, mask), steps in steps_by_state.items()
    ]
    return F.from_json(F.lit(json.dumps(states)), _FILTER_STATES_SCHEMA)


def audit_filter_orders(patterns: DataFrame, filter_codes: str) -> DataFrame:
    """Compute the ``audit_filters`` result from failure patterns and one-letter filter codes."""
    if not 0 < len(filter_codes) <= _MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {_MAX_FILTERS} filters")
    states = _enumerate_filter_states(filter_codes)
    failed_mask = F.col("failed")
    filter_bit = F.col("own")
    doc_count = F.col("documents")
    fails_step = failed_mask.bitwiseAND(filter_bit) != 0
    reaches_step = failed_mask.bitwiseAND(F.col("earlier")) == 0

    def sum_if(condition: Column, value: Column = doc_count) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    # If a document fails k filters, each of them comes first in 1/k of all orderings.
    shapley_contribution = F.expr(
        f"documents * ({factorial(len(filter_codes))} div greatest(bit_count(failed), 1))"
    )
    metrics = {
        "kept": sum_if(reaches_step & ~fails_step),
        "removed": sum_if(reaches_step & fails_step),
        "redundant": sum_if(~reaches_step & fails_step),
        "unique_fails": sum_if(failed_mask == filter_bit),
        "good_lost": sum_if(reaches_step & fails_step, F.col("good")),
        "toxic_lost": sum_if(reaches_step & fails_step, F.col("toxic")),
        "shapley": sum_if(fails_step, shapley_contribution),
    }
    exploded_df = patterns.select(
        "*", F.posexplode(states["own"]).alias("situation", "own")
    )
    exploded_df = exploded_df.withColumn(
        "earlier", states["earlier"][F.col("situation")]
    )
    totals_df = exploded_df.groupBy("part", "situation").agg(
        *(col.alias(name) for name, col in metrics.items())
    )
    return totals_df.select(
        "part", F.inline(states["places"][F.col("situation")]), *metrics
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    partition_col: str = "source",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps a letter to the SQL condition under which a row of ``profile_documents`` fails.
    Within each ``part``, the metrics count rows ``kept`` after the step, rows ``removed`` by it,
    rows that fail it but were already removed (``redundant``), rows that fail only this filter
    (``unique_fails``), and the good and toxic rows among those removed (``good_lost``,
    ``toxic_lost``). ``shapley`` is the total that the step's filter removes across all orderings;
    dividing it by the number of orderings gives the filter's Shapley value.

    See ``profile_documents`` for nulls, duplicates and long texts. Empty input gives empty output.
    """
    if any(len(code) != 1 for code in filters):
        raise ValueError("each filter is named by one letter")
    patterns = count_failure_patterns(
        profile_documents(docs, partition_col), labels, filters
    )
    return audit_filter_orders(patterns, "".join(filters))
