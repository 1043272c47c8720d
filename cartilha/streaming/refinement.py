"""Apply the batch layers' row-level transformations to streaming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    EVENT_ID,
    EVENT_TIME,
    LITERACY_FLAG,
    LITERACY_CUTOFF,
    GEO_DIMENSIONS,
    PRESENCE,
    SCORE,
    TERRITORY_KEYS,
    YEAR,
)
from cartilha.functions.labels import build_label_columns
from cartilha.functions.rules import fill_missing_codes, flag_from_score, is_assessed
from cartilha.operators.cleaning import trim_string_columns
from cartilha.operators.places import join_names_to_facts
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location
from cartilha.streaming.repeats import DeduplicatedEventTable
from cartilha.streaming.runner import DAY, FeedJob, ReadOptions

CLASSIFIED_EVENTS = "silver_streaming_classificado"
SILVER_EVENTS = "silver_streaming"
GOLD_EVENTS = "gold_streaming"


def stream_classify_events(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
    cutoff: float = LITERACY_CUTOFF,
) -> DataFrame:
    """Recompute the literacy flag at ``cutoff`` and mark mismatches with the producer's flag."""
    job = FeedJob(spark, source, target, CLASSIFIED_EVENTS, options)
    derived_flag = flag_from_score(cutoff)
    classified_df = job.events.select(
        EVENT_ID,
        EVENT_TIME,
        SCORE,
        derived_flag.alias(LITERACY_FLAG),
        F.col(LITERACY_FLAG).alias("sent_flag"),
        (~F.equal_null(LITERACY_FLAG, derived_flag)).alias("flag_changed"),
    )
    return job.append(classified_df)


def stream_silver_events(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Write trimmed, deduplicated events for present, scored students, with no lateness limit."""
    job = FeedJob(spark, source, target, SILVER_EVENTS, options)
    silver_table = DeduplicatedEventTable(job.lake, SILVER_EVENTS)
    cleaned_df = trim_string_columns(
        job.events.filter(is_assessed()), untouched=[EVENT_ID]
    )
    job.for_each_batch(cleaned_df, lambda batch_df, _: silver_table.add(batch_df))
    return job.lake.read(SILVER_EVENTS).drop(DAY)


def stream_gold_events(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Enrich events with official place names, default codes and labels, and append to Gold."""
    job = FeedJob(spark, source, target, GOLD_EVENTS, options)
    events = job.events.select(
        EVENT_ID, EVENT_TIME, YEAR, *TERRITORY_KEYS, SCORE, LITERACY_FLAG, PRESENCE
    )
    labelled_df = events.withColumns(
        fill_missing_codes(*TERRITORY_KEYS) | build_label_columns()
    ).drop(LITERACY_FLAG, PRESENCE)
    return job.append(
        join_names_to_facts(labelled_df, Layers(spark, source).names(*GEO_DIMENSIONS)),
        [YEAR],
    )
