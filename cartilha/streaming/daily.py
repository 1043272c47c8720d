"""Finalized daily indicators computed from an unbounded stream with bounded memory.

The event clock tracks the maximum event time, excluding outliers. A UTC daily window closes once
the watermark (the clock minus the allowed lateness) reaches its end. Its indicators are then
published as final, and its events are never reprocessed. Each micro-batch is split once into
on-time and quarantined events, using the clock saved before that batch.
"""

import time
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import EVENT_TIME, LITERACY_FLAG, SCORE, STATE_CODE, TOTAL_STUDENTS
from cartilha.functions.reshaping import unpivot_values
from cartilha.functions.rules import fill_missing_codes, is_assessed
from cartilha.functions.times import SECONDS_PER_DAY, utc_date
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.indicators import indicators
from cartilha.sources.stores import Location, TableStore
from cartilha.streaming.repeats import EVENT_KEY, DeduplicatedEventTable
from cartilha.streaming.runner import BATCH, DAY, FeedJob, ReadOptions

DAILY_INDICATORS = "gold_streaming_indicador_dia"
ON_TIME_EVENTS = "gold_streaming_indicador_dia_evento"
QUARANTINED_EVENTS = "quarentena_streaming_atrasado"
CLOSING_LOG = "gold_streaming_fechamento"

REASON = "reason"
EVENT_CLOCK = "clock"

# Limit how far outliers can advance the clock. A larger jump requires most of a large batch.
MAX_JUMP_SECONDS = 3 * SECONDS_PER_DAY
LARGE_BATCH_UPLOADS = 20


def stream_close_windows_on_time(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
    lateness_hours: int = 24,
) -> DataFrame:
    """Publish per-state indicators as each daily window closes, and quarantine late events.

    Returns the indicators for closed days. Open days carry over to the next run. Events that
    arrive for a closed day, including duplicates, go to ``quarentena_streaming_atrasado`` with
    reason ``late``. Events dated more than a day in the future go there with reason ``future``.
    """
    job = FeedJob(spark, source, target, DAILY_INDICATORS, options)
    job.for_each_batch(
        job.events.filter(is_assessed()),
        lambda batch_df, batch_id: _write_batch(
            job.lake, batch_df, batch_id, lateness_hours
        ),
    )
    return job.lake.read(DAILY_INDICATORS).drop(BATCH)


def reconcile_daily_events(lake: TableStore) -> DataFrame:
    """Return published indicators with pending and quarantined event counts per day and state.

    Every valid event is counted exactly once, as published, pending or quarantined.
    """
    on_time_df = lake.read(ON_TIME_EVENTS)
    keys = [DAY, STATE_CODE]
    quarantined_df = (
        lake.read(QUARANTINED_EVENTS).select(*EVENT_KEY, STATE_CODE).distinct()
    )
    quarantined_only_df = quarantined_df.join(
        on_time_df, EVENT_KEY, "left_anti"
    ).withColumns(
        fill_missing_codes(STATE_CODE)
        | {DAY: utc_date(EVENT_TIME), "is_aside": F.lit(True)}
    )
    grouped = union_by_name([on_time_df, quarantined_only_df]).groupBy(*keys)
    counts = grouped.agg(
        F.count("*").alias("arrived"), F.count("is_aside").alias("set_aside")
    )
    published_df = lake.read(DAILY_INDICATORS).drop(BATCH)
    pending = (F.col("arrived") - F.col("set_aside") - F.col(TOTAL_STUDENTS)).alias(
        "still_open"
    )
    joined_df = counts.join(published_df, keys, "left").fillna(0, [TOTAL_STUDENTS])
    return joined_df.select(*published_df.columns, pending, "set_aside")


def _write_batch(
    lake: TableStore, events: DataFrame, batch_id: int, lateness_hours: int
) -> None:
    """Write a micro-batch idempotently: a replay overwrites the same partitions."""

    def write_partition(table: str, df: DataFrame) -> None:
        lake.replace_partitions(
            table, df.withColumn(BATCH, F.lit(batch_id)), [BATCH], [batch_id]
        )

    previous_clock = _read_previous_event_clock(lake, batch_id)
    first_open = _first_open_day(previous_clock, lateness_hours)
    is_future = F.unix_seconds(EVENT_TIME) > time.time() + SECONDS_PER_DAY
    reason = F.when(utc_date(EVENT_TIME) < first_open, "late").when(is_future, "future")
    write_partition(
        QUARANTINED_EVENTS, events.withColumn(REASON, reason).filter(reason.isNotNull())
    )

    on_time_df = events.filter(reason.isNull()).withColumns(
        fill_missing_codes(STATE_CODE)
    )
    DeduplicatedEventTable(lake, ON_TIME_EVENTS).add(
        on_time_df.select(*EVENT_KEY, STATE_CODE, SCORE, LITERACY_FLAG)
    )
    clock = _advance_event_clock(on_time_df, previous_clock)
    is_closing = (F.col(DAY) >= first_open) & (
        F.col(DAY) < _first_open_day(clock, lateness_hours)
    )
    write_partition(
        DAILY_INDICATORS,
        indicators(lake.read(ON_TIME_EVENTS).filter(is_closing), [DAY, STATE_CODE]),
    )
    _write_event_clocks(lake, {batch_id - 1: previous_clock, batch_id: clock})


def _read_previous_event_clock(lake: TableStore, batch_id: int) -> int | None:
    if not lake.is_built(CLOSING_LOG):
        return None
    return (
        lake.read(CLOSING_LOG)
        .filter(F.col(BATCH) < batch_id)
        .agg(F.max(EVENT_CLOCK))
        .first()[0]
    )


def _write_event_clocks(lake: TableStore, clocks: dict[int, int | None]) -> None:
    """Persist just the previous and current clocks, since only the last batch can be replayed."""
    values = {batch_id: F.lit(clock).cast("long") for batch_id, clock in clocks.items()}
    lake.overwrite(
        CLOSING_LOG,
        lake.spark.range(0, 1, 1, 1).select(unpivot_values(values, BATCH, EVENT_CLOCK)),
    )


def _advance_event_clock(
    on_time_df: DataFrame, previous_clock: int | None
) -> int | None:
    """Return the updated event clock in epoch seconds.

    Outliers far ahead of the other events stay in their daily window but do not advance the clock.
    """
    timestamps = on_time_df.select(
        F.unix_seconds(EVENT_TIME).alias(EVENT_CLOCK)
    ).distinct()
    upload_count, median = timestamps.agg(
        F.count("*"), F.percentile_approx(EVENT_CLOCK, 0.5)
    ).first()
    if not upload_count:
        return previous_clock
    baseline = median if previous_clock is None else previous_clock
    if upload_count >= LARGE_BATCH_UPLOADS:
        baseline = max(baseline, median)
    in_range_df = timestamps.filter(F.col(EVENT_CLOCK) <= baseline + MAX_JUMP_SECONDS)
    return in_range_df.agg(F.greatest(F.max(EVENT_CLOCK), F.lit(baseline))).first()[0]


def _first_open_day(clock: int | None, lateness_hours: int) -> date:
    """Return the earliest open UTC day. The clock defaults to the epoch until an event arrives."""
    return date(1970, 1, 1) + timedelta(seconds=clock or 0, hours=-lateness_hours)
