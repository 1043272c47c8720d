"""Reports on the current measurement feed and its reconciliation with the yearly deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    EVENT_ID,
    EVENT_TIME,
    TOTAL_EVENTS,
    LITERACY_FLAG,
    LITERATE_PERCENT,
    MEAN_SCORE,
    MUNICIPALITY_CODE,
    SCORE,
    STATE_CODE,
    TERRITORY_KEYS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.functions.rules import (
    fill_missing_codes,
    flag_from_score,
    is_assessed,
    reaches_cutoff,
)
from cartilha.operators.indicators import finish, compute_partial_aggregates
from cartilha.operators.leaders import rank_top_n
from cartilha.plans.layers import Layers
from cartilha.sources.feed import FEED
from cartilha.sources.stores import Location, open_store


def latest_events(
    spark: SparkSession, source: Location, size: int = 30, table: str = FEED
) -> DataFrame:
    """Return the latest events from the feed or a derived table, breaking ties by ascending ID."""
    return rank_top_n(
        open_store(spark, source).read(table), size, F.desc(EVENT_TIME), EVENT_ID
    )


def feed_unknown_territories(spark: SparkSession, source: Location) -> DataFrame:
    """Find year and territory combinations that have feed events but no assessed students.

    These events have no matching Gold row, which usually means the producer sent invalid codes.
    """
    layers = Layers(spark, source)
    join_keys = [YEAR, *TERRITORY_KEYS]
    events_df = layers.store.read(FEED).withColumns(fill_missing_codes(*TERRITORY_KEYS))
    event_stats_df = events_df.groupBy(*join_keys).agg(
        F.count("*").alias(TOTAL_EVENTS),
        F.min(EVENT_TIME).alias("first_event"),
        F.max(EVENT_TIME).alias("last_event"),
    )
    # Avoid an anti join: Spark would push it below the aggregation, where the keys are still skewed.
    territories_df = layers.territories().distinct().withColumn("is_known", F.lit(True))
    return (
        event_stats_df.join(territories_df, join_keys, "left")
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )


def batch_stream_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Compare batch and feed results per municipality and year.

    For comparability, both sides derive literacy from the score cutoff instead of their own flags.
    """
    is_event = F.col("is_event")

    def compute_mean_score(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col(SCORE)))

    def compute_literacy_rate(condition: Column) -> Column:
        return percent(F.count_if(condition & reaches_cutoff()), F.count_if(condition))

    grouped = _union_students_and_events(
        Layers(spark, source), MUNICIPALITY_CODE
    ).groupBy(YEAR, MUNICIPALITY_CODE)
    return grouped.agg(
        F.count_if(~is_event).alias(TOTAL_STUDENTS),
        F.count_if(is_event).alias(TOTAL_EVENTS),
        compute_mean_score(~is_event).alias("batch_mean"),
        compute_mean_score(is_event).alias("event_mean"),
        compute_literacy_rate(~is_event).alias("batch_percent"),
        compute_literacy_rate(is_event).alias("event_percent"),
    )


def batch_and_event_indicators(spark: SparkSession, source: Location) -> DataFrame:
    """Compute up-to-date state indicators from the combined deliveries and feed events."""
    event_count = F.count_if("is_event").alias(TOTAL_EVENTS)
    partial_aggs_df = compute_partial_aggregates(
        _union_students_and_events(Layers(spark, source), STATE_CODE),
        [YEAR, STATE_CODE],
        event_count,
    )
    return finish(partial_aggs_df, rounded=False).select(
        YEAR, STATE_CODE, TOTAL_STUDENTS, MEAN_SCORE, LITERATE_PERCENT, TOTAL_EVENTS
    )


def _union_students_and_events(layers: Layers, geo_key: str) -> DataFrame:
    """Union assessed students and valid events, keeping ``geo_key`` and adding ``is_event``."""
    students_df = layers.assessed().select(
        YEAR, geo_key, SCORE, LITERACY_FLAG, F.lit(False).alias("is_event")
    )
    # Rows with the same event ID are identical, so a subset of columns is enough to deduplicate.
    valid_df = (
        layers.store.read(FEED)
        .filter(is_assessed())
        .select(EVENT_ID, YEAR, geo_key, SCORE)
    )
    events_df = valid_df.distinct().withColumns(
        {
            **fill_missing_codes(geo_key),
            LITERACY_FLAG: flag_from_score(),
            "is_event": F.lit(True),
        }
    )
    return students_df.unionByName(events_df.drop(EVENT_ID))
