"""Ingest the event feed into Bronze and record metrics for each ingestion run."""

import logging
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.domain import EVENT_ID, EVENT_TIME, INGESTED_AT, ORIGIN
from cartilha.functions.times import utc_date
from cartilha.operators.cleaning import union_by_name
from cartilha.session import default_settings
from cartilha.sources.feed import EVENT_SCHEMA, FEED
from cartilha.sources.stores import Location, open_store
from cartilha.streaming.runner import FeedJob, ReadOptions

log = logging.getLogger(__name__)

BRONZE_EVENTS = "bronze_streaming"
LANDING_RUNS = "execucoes_streaming"

# Value of the origin lineage column for ingested events.
FEED_ORIGIN = "simulacao_streaming"

RUN_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "run_start": pa.timestamp("us", "UTC"),
        "run_end": pa.timestamp("us", "UTC"),
        "status": pa.string(),
        "batch_id": pa.int64(),
        "batch_start": pa.timestamp("us", "UTC"),
        "batch_seconds": pa.float64(),
        "row_count": pa.int64(),
        "min_delay_seconds": pa.float64(),
        "mean_delay_seconds": pa.float64(),
        "max_delay_seconds": pa.float64(),
    }
)

# By default, Spark retains progress updates for only the last 100 micro-batches of a run.
PROGRESS_RETENTION_SETTINGS = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


def with_lineage(events: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and origin columns to the events."""
    return events.withColumns(
        {INGESTED_AT: F.current_timestamp(), ORIGIN: F.lit(FEED_ORIGIN)}
    )


def stream_land_events(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Incrementally append new feed events to ``bronze_streaming``, including duplicates."""
    job = FeedJob(spark, source, target, BRONZE_EVENTS, options)
    bronze_df = job.append(with_lineage(job.events))
    log.info("%s holds %d events", BRONZE_EVENTS, bronze_df.count())
    return bronze_df


def count_event_copies(bronze_df: DataFrame) -> DataFrame:
    """Count the stored rows per event. A count above one means the producer redelivered it."""
    return bronze_df.groupBy(EVENT_ID, EVENT_TIME).agg(F.count("*").alias("copies"))


def reconcile_landing(feed_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compare row counts and checksums between the feed and Bronze per UTC event date.

    The checksum is an order-independent sum of row hashes, so individual events are not shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in EVENT_SCHEMA.names for expr in (F.col(name), F.isnull(name))
    ]
    checksum = F.xxhash64(*hash_inputs).cast("decimal(28, 0)").alias("checksum")
    combined_df = union_by_name(
        events.select(
            utc_date(EVENT_TIME).alias("day"), checksum, F.lit(sign).alias("sign")
        )
        for sign, events in ((1, feed_df), (-1, bronze_df))
    )
    sign = F.col("sign")
    return combined_df.groupBy("day").agg(
        F.count_if(sign > 0).alias("feed_rows"),
        F.count_if(sign < 0).alias("landed_rows"),
        (F.sum(sign * F.col("checksum")) == 0).alias("same_content"),
    )


def stream_landing_balance(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Ingest the feed, then reconcile Bronze against it by day.

    The stream reads each feed file only once, so it misses changes to files already processed.
    """
    bronze_df = stream_land_events(spark, source, target, options)
    return reconcile_landing(open_store(spark, source).read(FEED), bronze_df)


def stream_progress_report(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Ingest the feed and append run timings, row counts and latency to ``execucoes_streaming``.

    Writes one row per micro-batch, or one row with a null batch ID if the run ingested nothing.
    Failed runs are also recorded. Latency is measured from event time to ingestion time using
    observed metrics, which avoids a second pass over the data.
    """
    job = FeedJob(spark, source, target, BRONZE_EVENTS, options)
    delay_seconds = (F.unix_micros(INGESTED_AT) - F.unix_micros(EVENT_TIME)) / 1e6
    observed_df = with_lineage(job.events).observe(
        "landing",
        F.count("*").alias("row_count"),
        F.min(delay_seconds).alias("min_delay_seconds"),
        F.avg(delay_seconds).alias("mean_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    run_start = datetime.now(timezone.utc)
    with default_settings(spark, PROGRESS_RETENTION_SETTINGS):
        query = job.start_appending(observed_df)
        try:
            query.awaitTermination()
        finally:
            metrics_df = spark.createDataFrame(_build_run_record(query, run_start))
            job.lake.append(LANDING_RUNS, metrics_df.coalesce(1))
    return job.lake.read(LANDING_RUNS)


def _build_run_record(query: StreamingQuery, run_start: datetime) -> pa.Table:
    run_metadata = {
        "run_id": query.runId,
        "run_start": run_start,
        "run_end": datetime.now(timezone.utc),
        "status": "failed" if query.isActive or query.exception() else "finished",
    }
    batch_metrics = [
        {
            "batch_id": progress.batchId,
            "batch_start": datetime.fromisoformat(progress.timestamp),
            "batch_seconds": progress.batchDuration / 1000,
            **progress.observedMetrics["landing"].asDict(),
        }
        for progress in query.recentProgress
        if "landing" in progress.observedMetrics
    ]
    rows = [run_metadata | metrics for metrics in batch_metrics or [{"row_count": 0}]]
    return pa.Table.from_pylist(rows, RUN_SCHEMA)
