"""Run a named streaming job over the feed until all available data is processed."""

import os
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartilha.operators.cleaning import empty_like
from cartilha.session import default_settings, is_single_machine
from cartilha.sources.feed import FEED
from cartilha.sources.stores import Location, open_store
from cartilha.sources.upsert import upsert

ReadOptions = Mapping[str, str]

# Cap the micro-batch size so that an interruption while processing a backlog loses little progress.
DEFAULT_READ_OPTIONS = {"maxBytesPerTrigger": str(64 * 1024**3)}

# Metadata columns of incrementally loaded tables: the UTC date and the micro-batch ID.
DAY = "day"
BATCH = "batch_id"


def stream_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that sets the shuffle partition count for starting a stream.

    The number of state partitions is fixed on a stream's first run. Spark's default suits a
    cluster; on a single machine, use one partition per core.
    """
    local_settings = {"spark.sql.shuffle.partitions": str(os.cpu_count() or 1)}
    return default_settings(spark, local_settings if is_single_machine(spark) else {})


class FeedJob:
    """A streaming job that reads the source feed and writes to one target table.

    The query and its checkpoint are named after the table. Rerunning the job on the same target
    resumes from the checkpoint and is a no-op if the feed has no new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        target: Location | None,
        table: str,
        options: ReadOptions | None = None,
        feed: str = FEED,
    ):
        self.table = table
        self.lake = open_store(spark, target)
        self.events = open_store(spark, source).read_stream(
            feed, options or DEFAULT_READ_OPTIONS
        )

    def start_appending(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start a query that appends the stream to the table with exactly-once semantics."""
        writer = self._writer(df, "append").partitionBy(*partition_by)
        with stream_settings(self.lake.spark):
            return self.lake.start_appending(self.table, writer, df.schema)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append all available rows of the stream and return the table."""
        self.start_appending(df, partition_by).awaitTermination()
        return self.lake.read(self.table)

    def upsert(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        partition: str | None = None,
    ) -> DataFrame:
        """Upsert the aggregates updated by each micro-batch and return the table.

        Rows hold running totals rather than deltas, so replaying a batch is idempotent.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            # Cache the batch so that each action does not recompute the stateful operators.
            batch_df.persist()
            try:
                upsert(self.lake, self.table, batch_df, keys, partition)
            finally:
                batch_df.unpersist()

        self.for_each_batch(aggregated_df, upsert_batch, "update")
        return self.lake.read(self.table)

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each available micro-batch and its ID to ``write_batch``, which must be idempotent.

        If the job has never processed a batch, pass an empty one so that its tables are created.
        """
        with stream_settings(self.lake.spark):
            query = self._writer(df, mode).foreachBatch(write_batch).start()
        query.awaitTermination()
        if not self.lake.is_built(self.table):
            write_batch(empty_like(df), -1)

    def _writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        return (
            df.writeStream.queryName(self.table)
            .outputMode(mode)
            .option("checkpointLocation", self.lake.checkpoint_location(self.table))
            .trigger(availableNow=True)
        )
