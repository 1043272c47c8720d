"""Deduplicate events that producers deliver more than once.

A duplicate has the same event time as the original, so events are partitioned by day and each batch
is checked only against the IDs in its own partitions. This needs no streaming state and catches
duplicates no matter how late they arrive.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from cartilha.domain import EVENT_ID, EVENT_TIME
from cartilha.functions.times import utc_date
from cartilha.sources.stores import TableStore
from cartilha.sources.upsert import partition_predicate, get_partition_values
from cartilha.streaming.runner import DAY

EVENT_KEY = [EVENT_ID, EVENT_TIME]


class DeduplicatedEventTable:
    """A table with one row per event, partitioned by UTC event date (``day``)."""

    def __init__(self, lake: TableStore, table: str):
        self._lake, self._table = lake, table

    def add(self, events: DataFrame) -> list[date]:
        """Append events not already in the table and return the dates of all input events.

        Duplicates within ``events`` must be identical rows; each task deduplicates locally before
        the shuffle. The operation is idempotent, even when retried after a partial append.
        """
        dated_df = events.withColumn(DAY, utc_date(EVENT_TIME))
        days = get_partition_values(dated_df, DAY)
        new_df = dated_df.distinct()
        if self._lake.is_built(self._table):
            new_df = new_df.join(self.read(days), EVENT_KEY, "left_anti")
        self._lake.append(self._table, new_df.select(*dated_df.columns), [DAY])
        return days

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the events in the given day partitions."""
        return self._lake.read(self._table).filter(partition_predicate(DAY, days))
