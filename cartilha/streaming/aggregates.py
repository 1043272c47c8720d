"""Aggregate tables updated incrementally from the measurement feed.

These jobs use no watermark, so late events always update their group. Events are grouped by
location and period, and partial aggregation before the shuffle prevents hot keys from causing
skew. Tables that grow over time are partitioned, and each micro-batch rewrites only the affected
partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    EVENT_ID,
    EVENT_TIME,
    TOTAL_EVENTS,
    LITERACY_FLAG,
    MEAN_SCORE,
    MUNICIPALITY_CODE,
    NETWORK,
    PRESENCE,
    SCORE,
    STATE_CODE,
    YEAR,
)
from cartilha.functions.rules import fill_missing_codes, is_assessed
from cartilha.functions.times import utc_date
from cartilha.operators.indicators import finish
from cartilha.sources.stores import Location
from cartilha.sources.upsert import upsert
from cartilha.streaming.repeats import EVENT_KEY, DeduplicatedEventTable
from cartilha.streaming.runner import BATCH, FeedJob, ReadOptions
from cartilha.streaming.totals import GROUP_KEYS, add_to_totals

EVENT_INDICATORS = "gold_streaming_indicador_municipio"
COUNTED_EVENTS = "gold_streaming_indicador_evento"
EVENT_TOTALS = "gold_streaming_indicador_totais"
HOURLY_ACTIVITY = "gold_streaming_atividade_hora"
LATEST_MEASUREMENTS = "gold_streaming_ultima_medicao"


def stream_gold_indicators(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Incrementally update the literacy indicators per year, municipality and network."""
    job = FeedJob(spark, source, target, EVENT_INDICATORS, options)
    event_table = DeduplicatedEventTable(job.lake, COUNTED_EVENTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = event_table.add(batch_df.withColumn(BATCH, F.lit(batch_id)))
        new_events = event_table.read(affected_days).filter(F.col(BATCH) == batch_id)
        updated_totals = add_to_totals(job.lake, EVENT_TOTALS, new_events, batch_id)
        upsert(
            job.lake,
            EVENT_INDICATORS,
            finish(updated_totals),
            GROUP_KEYS,
            partition=YEAR,
        )

    events = job.events.filter(is_assessed()).select(
        *EVENT_KEY, *GROUP_KEYS, SCORE, LITERACY_FLAG
    )
    job.for_each_batch(events, process_batch)
    return job.lake.read(EVENT_INDICATORS)


def stream_hourly_activity(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Maintain event count, scored count and mean score per state and UTC event-time hour."""
    job = FeedJob(spark, source, target, HOURLY_ACTIVITY, options)
    window = F.window(EVENT_TIME, "1 hour").alias("hour")
    grouped = job.events.withColumns(fill_missing_codes(STATE_CODE)).groupBy(
        window, STATE_CODE
    )
    activity = grouped.agg(
        F.count("*").alias(TOTAL_EVENTS),
        F.count_if(is_assessed()).alias("scored"),
        F.avg(F.when(is_assessed(), F.col(SCORE))).alias(MEAN_SCORE),
    )
    month = F.trunc(utc_date("hour.start"), "month").alias("month")
    hourly_df = activity.select(
        F.col("hour.start").alias("hour_start"), "*", month
    ).drop("hour")
    return job.upsert(hourly_df, ["hour_start", STATE_CODE], partition="month").drop(
        "month"
    )


def stream_latest_per_territory(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Maintain the latest measurement by event time for each municipality and network.

    Ties are broken by the lowest event ID.
    """
    job = FeedJob(spark, source, target, LATEST_MEASUREMENTS, options)
    keys = (MUNICIPALITY_CODE, NETWORK)
    sort_key = (-F.unix_micros(EVENT_TIME)).alias("age")
    latest = F.min(
        F.struct(sort_key, EVENT_ID, EVENT_TIME, YEAR, PRESENCE, SCORE)
    ).alias("newest")
    latest_df = (
        job.events.withColumns(fill_missing_codes(*keys)).groupBy(*keys).agg(latest)
    )
    return job.upsert(latest_df.select(*keys, "newest.*").drop("age"), keys)
