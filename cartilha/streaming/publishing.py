"""Publish a delivery's measurements to the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    EVENT_ID,
    EVENT_TYPE,
    EVENT_TIME,
    LITERACY_FLAG,
    GEO_DIMENSIONS,
    PRESENCE,
    SCORE,
    STUDENTS,
    TERRITORY_KEYS,
    WEIGHT,
    YEAR,
)
from cartilha.errors import MissingDataError
from cartilha.functions.rules import fill_missing_codes, flag_from_score, is_present
from cartilha.operators.places import PlaceNames, join_names_to_facts
from cartilha.plans.layers import Layers
from cartilha.sources.feed import EVENT_SCHEMA, FEED, append_events
from cartilha.sources.stores import Location, open_store

# Event type for a new measurement.
MEASUREMENT_KIND = "nova_medicao_desempenho"


def students_to_events(students: DataFrame, place_names: PlaceNames) -> DataFrame:
    """Create one event per student row, with official place names and a derived literacy flag."""
    scores_df = students.select(YEAR, *TERRITORY_KEYS, PRESENCE, SCORE)
    enriched_df = join_names_to_facts(
        scores_df.withColumns(fill_missing_codes(*TERRITORY_KEYS)), place_names
    )
    events = enriched_df.withColumns(
        {
            EVENT_ID: F.expr("uuid()"),
            EVENT_TIME: F.current_timestamp(),
            EVENT_TYPE: F.lit(MEASUREMENT_KIND),
            LITERACY_FLAG: flag_from_score(),
            WEIGHT: F.lit(1.0),
        }
    )
    return events.to(EVENT_SCHEMA)


def event_publish(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Append events for a delivery's present students to the target feed and return the feed.

    Defaults to the latest delivery.
    """
    layers = Layers(spark, source)
    lake = open_store(spark, target)
    present_df = layers.of_delivery(delivery).delivered(STUDENTS).filter(is_present())
    if present_df.isEmpty():
        raise MissingDataError(
            "nothing to publish: the delivery has no present student"
        )
    append_events(
        lake, students_to_events(present_df.distinct(), layers.names(*GEO_DIMENSIONS))
    )
    return lake.read(FEED)
