"""Purge customers with no activity since a cutoff date from a stored datamart.

The retained customers are determined by the snapshots on or after the cutoff, which a purge never
modifies. The purge is therefore idempotent and safe to retry after a partial failure.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.dates import (
    SNAPSHOT_DATE,
    DateLike,
    is_in_dates,
    parse_date,
    shift_months,
)
from riskmart.frames import run_concurrently, union_all
from riskmart.functions.text import parse_key
from riskmart.operators.assembly import join_labels_to_features
from riskmart.operators.labels import LabelDefinition
from riskmart.operators.sieve import (
    MIGHT_CONTAIN,
    build_bloom_filter,
    probe_bloom_filter,
)
from riskmart.plans import stages
from riskmart.plans.amendments import settle_corrections
from riskmart.plans.datamart import (
    FEATURE_STORE,
    LABEL_STORE,
    TABLES,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.quarantine import quarantines
from riskmart.plans.rebuild import STAGES
from riskmart.sources.feeds import FINANCIALS
from riskmart.sources.folder import Folder
from riskmart.sources.workspace import materialize, scratch_tables

log = logging.getLogger(__name__)

_NON_SNAPSHOT_DIRS = ("streams", "run_log", "models", "_runs")
_RETAINED = "_spared"


def _normalized_customer_id() -> Column:
    """Return ``customer_id`` normalized as in silver, since bronze ids are not trimmed."""
    return parse_key(F.col("customer_id").cast("string"))


def list_customer_tables(mart: Datamart) -> list[str]:
    """List the 15 standard tables and all others with a ``customer_id``, such as lookbacks."""
    if missing := [name for name in TABLES if not mart.table(name).exists()]:
        raise FileNotFoundError(f"{mart.root} lacks {', '.join(missing)}")
    root, candidates = Folder(mart.spark, mart.root), []
    for name in sorted(set(root.names()) - {*TABLES, *_NON_SNAPSHOT_DIRS}):
        subdirs = [] if mart.table(name).exists() else root.names(name)
        candidates += [name, *(f"{name}/{subdir}" for subdir in sorted(subdirs))]
    existing = [name for name in candidates if mart.table(name).exists()]
    return [
        *TABLES,
        *(
            name
            for name in existing
            if "customer_id" in mart.table(name).schema().names
        ),
    ]


def _ids(
    mart: Datamart, table_names: Sequence[str], cutoff: date, *, recent: bool
) -> DataFrame:
    """Return the table name, snapshot date and customer id of each row.

    Reads the snapshots on or after the cutoff if ``recent`` is true, otherwise those before it.
    """

    def read_ids(name: str) -> DataFrame:
        dates = [day for day in mart.table(name).dates() if (day >= cutoff) == recent]
        columns = (
            F.lit(name).alias("table_name"),
            SNAPSHOT_DATE,
            _normalized_customer_id().alias("lapsed"),
        )
        return mart.read(name, dates).select(*columns).dropna()

    return union_all(
        run_concurrently(mart.spark, [partial(read_ids, name) for name in table_names])
    )


def _find_active_customers(
    mart: Datamart, table_names: Sequence[str], cutoff: date
) -> DataFrame:
    """Return the distinct customers with a row on or after the cutoff, in column ``active``."""
    # Derived tables add no new customers, except silver financials, which takes corrections directly.
    source_tables = [
        name for name in table_names if name not in STAGES or name == FINANCIALS.silver
    ]
    return (
        _ids(mart, source_tables, cutoff, recent=True)
        .select("lapsed")
        .toDF("active")
        .distinct()
    )


def _find_lapsed_customer_snapshots(
    mart: Datamart, table_names: Sequence[str], cutoff: date, active_df: DataFrame
) -> DataFrame:
    """Return each ``table_name`` and ``snapshot_date`` in which a ``lapsed`` customer has a row.

    Only ids are read, and they are deduplicated before the shuffle, so hot keys cause no skew.
    """
    pre_cutoff_ids = _ids(mart, table_names, cutoff, recent=False).distinct()
    return pre_cutoff_ids.join(
        active_df, F.col("lapsed") == F.col("active"), "left_anti"
    )


def find_lapsed_customers(mart: Datamart, cutoff: DateLike) -> DataFrame:
    """Return the ``customer_id`` and ``last_seen`` date of each customer a purge would delete."""
    cutoff = parse_date(cutoff)
    table_names = list_customer_tables(mart)
    lapsed_snapshots = _find_lapsed_customer_snapshots(
        mart, table_names, cutoff, _find_active_customers(mart, table_names, cutoff)
    )
    return (
        lapsed_snapshots.groupBy("lapsed")
        .agg(F.max(SNAPSHOT_DATE))
        .toDF("customer_id", "last_seen")
    )


def _delete_lapsed_rows(
    mart: Datamart, lapsed: DataFrame, spared: DataFrame, name: str, dates: list[date]
) -> None:
    """Delete rows whose customer matches the ``lapsed`` Bloom filter and is not in ``spared``.

    ``spared`` holds the filter's false positives (active customers), which makes the result exact.
    It is far smaller than the lapsed set, so Spark can broadcast it and avoid shuffling the table.
    """

    def filter_retained_rows(df: DataFrame) -> DataFrame:
        probed_df = probe_bloom_filter(df, [_normalized_customer_id()], lapsed)
        probed_df = probed_df.join(
            spared, _normalized_customer_id() == F.col(_RETAINED), "left"
        )
        is_retained = (
            ~F.col(MIGHT_CONTAIN)
            | _normalized_customer_id().isNull()
            | F.col(_RETAINED).isNotNull()
        )
        return probed_df.filter(is_retained).drop(MIGHT_CONTAIN, _RETAINED)

    with mart.writing(name, dates) as table:
        table.rewrite(dates, filter_retained_rows, rebalance=False)


def _rebuild_training_snapshots(mart: Datamart, name: str, cutoff: date) -> None:
    """Rebuild the training snapshots whose label or feature rows were purged.

    A training row does not record which customer its features came from, so affected snapshots are
    detected by comparing the stored row counts with those of the recomputed join.
    """
    table = mart.table(name)
    params = table.parameters()
    offset = params.pop("offset", mart.offset)
    dates = [
        day for day in table.dates() if min(day, shift_months(day, -offset)) < cutoff
    ]
    if name == TRAINING_TABLE:
        feature_dates = mart.table(FEATURE_STORE).stored_among(
            shift_months(d, -offset) for d in dates
        )
        training_df = join_labels_to_features(
            mart.read(LABEL_STORE, dates),
            mart.read(FEATURE_STORE, feature_dates),
            offset,
        )
    else:
        training_df = mart.training_rows(LabelDefinition(**params), offset).filter(
            is_in_dates(dates)
        )
    expected_counts = dict(training_df.groupBy(SNAPSHOT_DATE).count().collect())
    stored_counts = table.row_counts(dates)
    if changed_dates := [
        day for day in dates if stored_counts[day] != expected_counts.get(day, 0)
    ]:
        mart.store(name, training_df, changed_dates)


def list_unpurged_paths(mart: Datamart) -> list[str]:
    """List the directories that a purge skips but that may contain customer data.

    These are stream directories, quarantined records and staging data left by a failed rewrite.
    """
    streams = Folder(mart.spark, mart.root).names("streams")
    return [
        *(f"{mart.root}/streams/{name}" for name in sorted(streams)),
        *(quarantine.table.path for quarantine in quarantines(mart)),
        *(
            path
            for name in list_customer_tables(mart)
            for path in mart.table(name).leftovers()
        ),
    ]


def purge_lapsed(mart: Datamart, cutoff: DateLike) -> DataFrame:
    """Delete every customer with no row dated on or after the cutoff, without reading any feed.

    The result is the same as if the feeds had never contained those customers. Rows with no
    customer id are kept, and only affected snapshots are rewritten. Returns ``rows_before`` and
    ``rows_after`` per table and snapshot, and logs a warning per path in ``list_unpurged_paths``.
    """
    cutoff, table_names = parse_date(cutoff), list_customer_tables(mart)
    stages.validate_settings(mart)
    settle_corrections(mart)
    mart = mart.running("purge")
    run_concurrently(mart.spark, [mart.table(name).recover for name in table_names])
    counts_before = materialize(
        mart.row_counts(table_names).withColumnRenamed("row_count", "rows_before")
    )

    training_tables = [
        n
        for n in table_names
        if n == TRAINING_TABLE or "offset" in mart.table(n).parameters()
    ]
    with scratch_tables() as write_temp:
        non_training_tables = [
            name for name in table_names if name not in training_tables
        ]
        active_df = write_temp(
            _find_active_customers(mart, non_training_tables, cutoff)
        )
        lapsed_snapshots = write_temp(
            _find_lapsed_customer_snapshots(
                mart, non_training_tables, cutoff, active_df
            )
        )
        bloom_filter = write_temp(build_bloom_filter(lapsed_snapshots.select("lapsed")))
        false_positives = probe_bloom_filter(
            active_df, ["active"], bloom_filter
        ).filter(MIGHT_CONTAIN)
        false_positives = write_temp(false_positives.select("active").toDF(_RETAINED))
        affected_tables = (
            lapsed_snapshots.groupBy("table_name")
            .agg(F.collect_set(SNAPSHOT_DATE))
            .collect()
        )
        run_concurrently(
            mart.spark,
            [
                partial(_delete_lapsed_rows, mart, bloom_filter, false_positives, *row)
                for row in affected_tables
            ],
        )
    run_concurrently(
        mart.spark,
        [
            partial(_rebuild_training_snapshots, mart, name, cutoff)
            for name in training_tables
        ],
    )

    for path in list_unpurged_paths(mart):
        log.warning("%s is not purged, and may still name erased customers", path)
    counts_after = mart.row_counts(table_names).withColumnRenamed(
        "row_count", "rows_after"
    )
    return materialize(counts_before.join(counts_after, ["table_name", SNAPSHOT_DATE]))
