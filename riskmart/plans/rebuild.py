"""Rebuild stages from a datamart's stored tables, without reading the source feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskmart.dates import parse_dates, shift_months
from riskmart.frames import union_all
from riskmart.plans import stages
from riskmart.plans.amendments import settle_corrections
from riskmart.plans.backfill import get_row_counts, resolve_label_settings
from riskmart.plans.datamart import (
    BORROWER_HISTORY,
    CARRIED_FEATURE_STORE,
    FEATURE_STORE,
    LABEL_STORE,
    TRAINING_TABLE,
    Datamart,
)
from riskmart.plans.stages import Dates
from riskmart.sources.feeds import CLICKSTREAM, FEEDS, FINANCIALS, LOANS


@dataclass(frozen=True)
class Stage:
    """A table's build function, its input tables and the label settings it depends on."""

    build: Callable
    inputs: tuple[str, ...]
    settings: tuple[str, ...] = ()


_FEATURE_TABLES = tuple(feed.features for feed in FEEDS)

STAGES = {
    **{
        f.silver: Stage(partial(stages.build_silver, feed_name=f.name), (f.bronze,))
        for f in FEEDS
    },
    **{
        feed.features: Stage(
            partial(stages.build_features, feed_name=feed.name), (feed.silver,)
        )
        for feed in FEEDS
    },
    LABEL_STORE: Stage(stages.build_labels, (LOANS.silver,), ("definition",)),
    FEATURE_STORE: Stage(stages.build_feature_store, _FEATURE_TABLES),
    TRAINING_TABLE: Stage(
        stages.build_training_table, (LABEL_STORE, FEATURE_STORE), ("offset",)
    ),
    CARRIED_FEATURE_STORE: Stage(stages.build_carried_feature_store, _FEATURE_TABLES),
    BORROWER_HISTORY: Stage(
        stages.build_borrower_history, (LOANS.silver, CLICKSTREAM.features)
    ),
}
"""Stages keyed by output table name, in topological order."""


def _downstream_tables(mart: Datamart, name: str) -> list[str]:
    """Return the table and all of its existing downstream tables, in topological order."""
    names = [name]
    for table, stage in STAGES.items():
        if set(stage.inputs) & set(names) and mart.table(table).exists():
            names.append(table)
    return names


def _affected_dates(
    mart: Datamart, name: str, rebuilt: Mapping[str, Dates], offset: int
) -> list[date]:
    """Return the table's snapshot dates that depend on rebuilt snapshots of its inputs."""
    inputs = STAGES[name].inputs
    stored_dates = mart.table(inputs[0]).dates()
    if name == TRAINING_TABLE:
        label_dates, feature_dates = (rebuilt.get(table, ()) for table in inputs)
        affected = [
            day
            for day in stored_dates
            if day in label_dates or shift_months(day, -offset) in feature_dates
        ]
        return affected if offset == mart.offset else stored_dates
    changed_dates = {day for table in inputs for day in rebuilt.get(table, ())}
    if name in (CARRIED_FEATURE_STORE, BORROWER_HISTORY):
        return [
            day for day in stored_dates if day >= min(changed_dates, default=date.max)
        ]
    return [day for day in stored_dates if day in changed_dates]


def rebuild_stage(
    mart: Datamart,
    name: str,
    dates: Dates | None = None,
    *,
    dpd: int | None = None,
    mob: int | None = None,
    offset: int | None = None,
    cascade: bool = False,
) -> DataFrame:
    """Rebuild the given snapshots of a table (all by default) and return the new row counts.

    With ``cascade``, only the downstream snapshots that depend on them are rebuilt as well.
    Otherwise no other table changes, so downstream stages must be rebuilt separately. An unknown
    stage, a setting that no rebuilt stage uses, or a missing input raises before any write.
    """
    if name not in STAGES:
        raise ValueError(f"unknown stage {name!r}: expected one of {', '.join(STAGES)}")
    inputs = STAGES[name].inputs
    names = _downstream_tables(mart, name) if cascade else [name]
    provided = {
        "definition": dpd is not None or mob is not None,
        "offset": offset is not None,
    }
    used = {setting for table in names for setting in STAGES[table].settings}
    if unused := [
        setting for setting in provided if provided[setting] and setting not in used
    ]:
        raise ValueError(f"{name} does not depend on the label's {unused[0]}")
    if missing_tables := [table for table in inputs if not mart.table(table).exists()]:
        raise FileNotFoundError(
            f"{name} needs {', '.join(missing_tables)}, which {mart.root} lacks"
        )
    stored_dates = mart.table(inputs[0]).dates()
    dates = stored_dates if dates is None else parse_dates(dates)
    if missing_dates := sorted(set(dates) - set(stored_dates)):
        raise FileNotFoundError(f"{inputs[0]} has no snapshot of {missing_dates[0]}")

    if name == FINANCIALS.silver:
        settle_corrections(mart)
    mart, rebuilt = mart.running("rebuild"), {name: dates}
    settings = dict(zip(provided, resolve_label_settings(mart, dpd, mob, offset)))
    for table in names:
        if table != name:
            rebuilt[table] = _affected_dates(mart, table, rebuilt, settings["offset"])
        stage_settings = {
            setting: settings[setting] for setting in STAGES[table].settings
        }
        STAGES[table].build(mart, dates=rebuilt[table], **stage_settings)
    return union_all(
        get_row_counts(mart, [table], days) for table, days in rebuilt.items()
    )
