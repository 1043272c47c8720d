"""Gold indicators at additional grains, and the effect of sampling weights and absences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    LEVEL,
    LEVEL_CODE,
    MUNICIPALITY_CODE,
    NETWORK,
    PRESENCE,
    SCHOOL_ID,
    SCORE,
    STATE_CODE,
    TOTAL_STUDENTS,
    WEIGHT,
    YEAR,
)
from cartilha.functions.measures import percent, weighted_mean
from cartilha.functions.reshaping import LEVEL_CODE_COLUMNS, explode_levels
from cartilha.functions.rules import is_assessed, reaches_cutoff
from cartilha.operators.indicators import (
    finish,
    indicators,
    merge_partial_aggregates,
    compute_partial_aggregates,
    with_yoy_changes,
)
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location


def school_indicators_yoy(spark: SparkSession, source: Location) -> DataFrame:
    """Return each school's yearly indicators and their changes since its previous assessment."""
    students_df = Layers(spark, source).assessed().filter(F.isnotnull(SCHOOL_ID))
    return with_yoy_changes(indicators(students_df, [YEAR, SCHOOL_ID]), [SCHOOL_ID])


def dependency_indicators_yoy(spark: SparkSession, source: Location) -> DataFrame:
    """Return yearly indicators and year-over-year changes per state and school network."""
    series_keys = [STATE_CODE, NETWORK]
    return with_yoy_changes(
        finish(Layers(spark, source).tallies(YEAR, *series_keys)), series_keys
    )


def indicator_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Return a drill-down table of unrounded indicators, from national to school level.

    Student rows are aggregated once; only the partial aggregates are exploded to the five levels.
    """
    partials_df = compute_partial_aggregates(
        Layers(spark, source).assessed(),
        [YEAR, STATE_CODE, MUNICIPALITY_CODE, NETWORK, SCHOOL_ID],
    )
    exploded_df = partials_df.select("*", explode_levels(*LEVEL_CODE_COLUMNS))
    return finish(
        merge_partial_aggregates(exploded_df, [YEAR, LEVEL, LEVEL_CODE]), rounded=False
    )


def weighted_indicators(spark: SparkSession, source: Location) -> DataFrame:
    """Return municipal mean score and literacy rate using sampling weights, which Gold ignores."""
    weight = F.when(F.col(WEIGHT) > 0, F.col(WEIGHT))
    grouped = Layers(spark, source).assessed().groupBy(YEAR, MUNICIPALITY_CODE)
    return grouped.agg(
        F.count("*").alias(TOTAL_STUDENTS),
        F.zeroifnull(F.sum(weight)).alias("weight_sum"),
        weighted_mean(SCORE, weight).alias("weighted_mean"),
        (weighted_mean(LITERACY_FLAG, weight) * 100).alias("weighted_percent"),
    )


def attendance_by_municipality(spark: SparkSession, source: Location) -> DataFrame:
    """Return attendance counts and bounds on the literacy rate of all listed students.

    The lower bound assumes no unassessed student is literate; the upper bound assumes all are.
    """
    grouped = Layers(spark, source).listed().groupBy(YEAR, MUNICIPALITY_CODE)
    listed_count = F.count("*")
    assessed_count = F.count_if(is_assessed())
    literate_count = F.count_if(is_assessed() & reaches_cutoff())
    return grouped.agg(
        listed_count.alias("listed"),
        assessed_count.alias("assessed"),
        F.count_if(F.col(PRESENCE) == 0).alias("absent"),
        percent(assessed_count, listed_count).alias("assessed_percent"),
        percent(literate_count, listed_count).alias("literate_low"),
        percent(literate_count + listed_count - assessed_count, listed_count).alias(
            "literate_high"
        ),
    )
