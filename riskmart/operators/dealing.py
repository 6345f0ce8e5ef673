"""Repartition join inputs so that each task processes a bounded number of rows from one date.

Spark's default shuffle gives every task rows from every date, and partitions grow with the tables.
Such tasks spill while sorting and write a small file for each date.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE
from riskmart.frames import union_all

TASK_ID = "_task"

TASKS_PER_SHUFFLE = 200
"""Above this many tasks, Spark by default buffers shuffle rows in memory and spills."""


@dataclass(frozen=True)
class DateTaskPlan:
    """Number of tasks per date, keyed by days since the Unix epoch."""

    counts: Mapping[int, int]

    def _by_date(self, values: Iterable[int]) -> Column:
        entries = map(F.lit, chain.from_iterable(zip(self.counts, values)))
        return F.try_element_at(F.create_map(*entries), F.unix_date(SNAPSHOT_DATE))

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``TASK_ID`` column and repartition by it.

        The keys must include the date and have the same types in all tables. Joining the results
        on the keys and ``TASK_ID`` needs no further shuffle.
        """
        counts = list(self.counts.values())
        offset = self._by_date(accumulate(counts, initial=0))
        task_id = F.coalesce(
            offset + F.pmod(F.hash(*keys), self._by_date(counts)), F.lit(0)
        )
        # Use at least two partitions: Spark reshuffles a single one if it estimates a large join.
        return df.withColumn(TASK_ID, task_id).repartitionById(
            max(sum(counts), 2), TASK_ID
        )


def plan_tasks(tables: Sequence[DataFrame], rows_per_task: int) -> DateTaskPlan | None:
    """Plan tasks per date from the tables' combined row counts. Return ``None`` if no rows."""
    days = union_all(
        table.select(F.unix_date(SNAPSHOT_DATE).alias("day")) for table in tables
    )
    row_counts = sorted(days.dropna().groupBy("day").count().collect())
    task_counts = {
        day: math.ceil(num_rows / rows_per_task) for day, num_rows in row_counts
    }
    return DateTaskPlan(task_counts) if task_counts else None


def batch_dates(row_counts: Mapping[date, int], rows_per_task: int) -> list[list[date]]:
    """Group consecutive dates into batches of at most ``TASKS_PER_SHUFFLE`` tasks.

    A date that exceeds the limit gets its own batch. Empty input returns one empty batch.
    """
    batches, tasks_in_batch = [[]], 0
    for day, num_rows in sorted(row_counts.items()):
        num_tasks = math.ceil(num_rows / rows_per_task)
        if tasks_in_batch and tasks_in_batch + num_tasks > TASKS_PER_SHUFFLE:
            batches.append([])
            tasks_in_batch = 0
        batches[-1].append(day)
        tasks_in_batch += num_tasks
    return batches
