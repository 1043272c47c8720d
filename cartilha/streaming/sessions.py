"""Sessionize each municipality's uploads into testing sessions using an inactivity gap.

Sessions are split at UTC midnight and partitioned by day, so a batch overwrites only the partitions
of its events. Sessions that span midnight are merged on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import EVENT_TIME, TOTAL_EVENTS, MUNICIPALITY_CODE
from cartilha.functions.rules import fill_missing_codes, is_assessed
from cartilha.functions.times import utc_date
from cartilha.sources.stores import Location
from cartilha.sources.upsert import partition_predicate, get_partition_values
from cartilha.streaming.runner import BATCH, DAY, FeedJob, ReadOptions

UPLOAD_SESSIONS = "gold_streaming_sessao"

START = "session_start"
END = "session_end"
SCORED = "scored"
MICROS_PER_MINUTE = 60_000_000


def stream_upload_sessions(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Update each municipality's testing sessions, splitting on gaps longer than ``gap_minutes``.

    A late event can merge two sessions. Each day partition records the last batch ID applied to it,
    so replayed batches are ignored.
    """
    job = FeedJob(spark, source, target, UPLOAD_SESSIONS, options)
    lake = job.lake
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = _aggregate_time_buckets(batch_df, gap_micros)
        if lake.is_built(UPLOAD_SESSIONS):
            existing_df = lake.read(UPLOAD_SESSIONS).filter(
                partition_predicate(DAY, get_partition_values(batch_df, DAY))
            )
            new_df = partials_df.join(
                existing_df.filter(F.col(BATCH) >= batch_id), DAY, "left_anti"
            )
            partials_df = existing_df.drop(BATCH).unionByName(new_df)
        sessions_df = _merge_partial_sessions(
            partials_df, [MUNICIPALITY_CODE, DAY], gap_micros
        ).withColumn(BATCH, F.lit(batch_id))
        lake.replace_partitions(UPLOAD_SESSIONS, sessions_df, [DAY])

    key_columns = fill_missing_codes(MUNICIPALITY_CODE) | {DAY: utc_date(EVENT_TIME)}
    job.for_each_batch(job.events.withColumns(key_columns), write_batch)
    return _merge_partial_sessions(
        lake.read(UPLOAD_SESSIONS), [MUNICIPALITY_CODE], gap_micros
    )


def _aggregate_time_buckets(events: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate events into buckets of ``gap_micros``, too short to span two sessions.

    This bounds the number of rows per municipality and day, regardless of event volume.
    """
    bucket_start = F.unix_micros(EVENT_TIME) - F.pmod(
        F.unix_micros(EVENT_TIME), F.lit(gap_micros)
    )
    buckets = events.groupBy(MUNICIPALITY_CODE, DAY, bucket_start.alias("slot"))
    counts = (F.count("*").alias(TOTAL_EVENTS), F.count_if(is_assessed()).alias(SCORED))
    return buckets.agg(*_session_bounds(EVENT_TIME, EVENT_TIME), *counts).drop("slot")


def _merge_partial_sessions(
    partials_df: DataFrame, keys: list[str], gap_micros: int
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_micros`` apart."""
    window = Window.partitionBy(*keys).orderBy(START)
    max_prev_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        partials_df.withColumn(
            "opens", F.unix_micros(START) - F.unix_micros(max_prev_end) > gap_micros
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(
            *_session_bounds(START, END),
            *[F.sum(name).alias(name) for name in (TOTAL_EVENTS, SCORED)],
        )
        .drop("session")
    )


def _session_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias(START), F.max(end_col).alias(END)
