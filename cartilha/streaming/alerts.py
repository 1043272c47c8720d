"""Alerts over a seven-day sliding window. Each micro-batch recomputes only the affected windows."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import TOTAL_EVENTS, MUNICIPALITY_CODE, SCORE
from cartilha.functions.measures import percent
from cartilha.functions.rules import is_assessed, is_known, reaches_cutoff
from cartilha.functions.times import SECONDS_PER_DAY
from cartilha.sources.stores import Location
from cartilha.sources.upsert import partition_predicate
from cartilha.streaming.repeats import EVENT_KEY, DeduplicatedEventTable
from cartilha.streaming.runner import DAY, FeedJob, ReadOptions

LITERACY_ALERTS = "gold_streaming_alerta"
MONITORED_EVENTS = "gold_streaming_alerta_evento"
DAILY_COUNTS = "gold_streaming_alerta_dia"

WEEK_DAYS = 7


def stream_low_literacy_alerts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
    least_events: int = 30,
    below_percent: float = 40,
) -> DataFrame:
    """Maintain low-literacy alerts per municipality over seven-day sliding windows.

    A window starts at each UTC midnight. An alert is removed if later events raise its window's
    literacy rate to the threshold.
    """
    job = FeedJob(spark, source, target, LITERACY_ALERTS, options)
    lake = job.lake
    event_table = DeduplicatedEventTable(job.lake, MONITORED_EVENTS)
    # Use the same floating-point arithmetic as the rates, so a rate at the threshold won't alert.
    is_below_threshold = F.col("literate_percent") < below_percent / 100 * 100
    is_alert = is_below_threshold & (F.col(TOTAL_EVENTS) >= least_events)
    count_exprs = (
        F.count("*").alias(TOTAL_EVENTS),
        F.count_if(reaches_cutoff()).alias("literate"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = event_table.add(batch_df)
        counts = (
            event_table.read(affected_days)
            .groupBy(DAY, MUNICIPALITY_CODE)
            .agg(*count_exprs)
        )
        lake.replace_partitions(DAILY_COUNTS, counts, [DAY])

        window_starts = _expand_days_by_week(affected_days, direction=-1)
        daily_df = lake.read(DAILY_COUNTS).filter(
            partition_predicate(DAY, _expand_days_by_week(window_starts, direction=1))
        )
        alerts = _aggregate_rolling_weeks(daily_df).filter(
            partition_predicate(DAY, window_starts) & is_alert
        )
        lake.replace_partitions(LITERACY_ALERTS, alerts, [DAY], covering=window_starts)

    events = job.events.filter(is_assessed() & is_known(MUNICIPALITY_CODE))
    job.for_each_batch(
        events.select(*EVENT_KEY, MUNICIPALITY_CODE, SCORE), process_batch
    )
    return lake.read(LITERACY_ALERTS).drop(DAY)


def _expand_days_by_week(days: Collection[date], direction: int) -> set[date]:
    return {
        day + timedelta(direction * offset)
        for day in days
        for offset in range(WEEK_DAYS)
    }


def _aggregate_rolling_weeks(daily_df: DataFrame) -> DataFrame:
    """Compute event count and literacy rate per municipality for the week starting each ``day``."""
    window_starts = F.explode(
        F.array(*[F.date_sub(DAY, offset) for offset in range(WEEK_DAYS)])
    )
    grouped = daily_df.withColumn(DAY, window_starts).groupBy(DAY, MUNICIPALITY_CODE)
    rates = grouped.agg(
        F.sum(TOTAL_EVENTS).alias(TOTAL_EVENTS),
        percent(F.sum("literate"), F.sum(TOTAL_EVENTS)).alias("literate_percent"),
    )
    utc_midnight = F.timestamp_seconds(F.unix_date(DAY).cast("long") * SECONDS_PER_DAY)
    return rates.select(utc_midnight.alias("window_start"), "*")
