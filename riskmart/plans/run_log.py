"""Audit log of snapshot row counts before and after each datamart run."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.sources.folder import Folder

log = logging.getLogger(__name__)

_LOG_ENTRY_SCHEMA = (
    "run_name string, table_name string, snapshot_date date, rows_before long, rows_after long, "
    "logged_at timestamp"
)


@dataclass
class Run:
    """A datamart job run, tracking the row ``counts`` of the snapshots written so far."""

    name: str
    counts: dict[tuple[str, date], int] = field(default_factory=dict)

    def record(
        self,
        folder: Folder,
        table_name: str,
        counts: Mapping[date, tuple[int, int]],
        step_id: str | None = None,
    ) -> None:
        """Log and persist a table's before and after row counts, warning on emptied snapshots.

        Writes are idempotent per ``step_id``, so a replayed batch is persisted only once.
        """
        logged_at = datetime.now(UTC).isoformat()
        entries = []
        for day, (rows_before, rows_after) in counts.items():
            self.counts[table_name, day] = rows_after
            log.info("%s %s: %d rows", table_name, day, rows_after)
            if rows_before and not rows_after:
                message = "%s %s: emptied by %s; it had %d rows"
                log.warning(message, table_name, day, self.name, rows_before)
            entries.append(
                {
                    "run_name": self.name,
                    "table_name": table_name,
                    "snapshot_date": str(day),
                    "rows_before": rows_before,
                    "rows_after": rows_after,
                    "logged_at": logged_at,
                }
            )
        filename = f"{step_id or uuid.uuid4().hex}.json"
        if entries and not (step_id and folder.has_note(filename)):
            folder.write_note(filename, entries)


def read_log(folder: Folder) -> DataFrame:
    """Return one row per run and written snapshot, flagging snapshots that were ``emptied``."""
    entries = folder.spark.read.schema(_LOG_ENTRY_SCHEMA).json(
        [folder.path] if folder.names() else []
    )
    return entries.withColumn(
        "emptied", (F.col("rows_before") > 0) & (F.col("rows_after") == 0)
    )
