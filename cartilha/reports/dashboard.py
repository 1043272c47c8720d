"""Metrics for the literacy dashboard.

Every rate is computed from partial aggregates of student rows, because averaging subgroup rates
would weight small and large groups equally. On a lakehouse the dashboard reflects ``gold_aluno``
through its precomputed aggregates, so query cost does not grow with the number of students.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERATE_PERCENT,
    MEAN_SCORE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_DIMENSION,
    NETWORK,
    GEO_DIMENSIONS,
    STATE_CODE,
    STATE_DIMENSION,
    TERRITORY_KEYS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.labels import NETWORK_LABEL, network_label
from cartilha.functions.rules import is_known
from cartilha.operators.indicators import (
    YOY_DIFF_COLUMNS,
    finish,
    merge_partial_aggregates,
    with_yoy_changes,
)
from cartilha.operators.leaders import rank_top_n
from cartilha.operators.places import join_names_to_aggregates
from cartilha.plans.layers import Layers, PublishedLayers
from cartilha.sources.stores import Location

RANKING_SIZE = 10


def dashboard_headline(spark: SparkSession, source: Location) -> DataFrame:
    """Return assessed student and municipality counts, mean score and literacy rate over all years."""
    partials_df = PublishedLayers(spark, source).tallies(MUNICIPALITY_CODE)
    municipality_count = F.count_if(is_known(MUNICIPALITY_CODE)).alias(
        "total_municipios"
    )
    overall_df = finish(merge_partial_aggregates(partials_df, [], municipality_count))
    student_count = F.zeroifnull(TOTAL_STUDENTS).alias(TOTAL_STUDENTS)
    return overall_df.select(
        student_count, MEAN_SCORE, LITERATE_PERCENT, "total_municipios"
    )


def dashboard_literacy_by_state(spark: SparkSession, source: Location) -> DataFrame:
    """Return the literacy rate for each state, over all years."""
    return _aggregate_by_state(PublishedLayers(spark, source), LITERATE_PERCENT)


def dashboard_proficiency_by_state(spark: SparkSession, source: Location) -> DataFrame:
    """Return the mean reading score for each state, over all years."""
    return _aggregate_by_state(PublishedLayers(spark, source), MEAN_SCORE)


def dashboard_top_municipalities(
    spark: SparkSession, source: Location, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the municipalities with the highest literacy rate, breaking ties by lowest code."""
    return _rank_municipalities(PublishedLayers(spark, source), size, F.desc_nulls_last)


def dashboard_bottom_municipalities(
    spark: SparkSession, source: Location, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the municipalities with the lowest literacy rate, with null rates last."""
    return _rank_municipalities(PublishedLayers(spark, source), size, F.asc_nulls_last)


def dashboard_literacy_by_dependency(
    spark: SparkSession, source: Location
) -> DataFrame:
    """Return the indicators for federal, state, municipal and private schools, over all years."""
    labelled_df = (
        PublishedLayers(spark, source)
        .tallies(NETWORK)
        .withColumn(NETWORK_LABEL, network_label())
    )
    return finish(merge_partial_aggregates(labelled_df, [NETWORK_LABEL]))


def dashboard_municipality_detail(spark: SparkSession, source: Location) -> DataFrame:
    """Return the latest year's Gold indicators for every known municipality and school network."""
    layers = PublishedLayers(spark, source)
    yearly_df = with_yoy_changes(
        finish(layers.tallies(YEAR, *TERRITORY_KEYS)), TERRITORY_KEYS
    )
    is_latest = F.col(YEAR) == layers.territories().agg(F.max(YEAR)).scalar()
    latest_df = yearly_df.filter(is_latest & is_known(MUNICIPALITY_CODE)).select(
        YEAR,
        *TERRITORY_KEYS,
        TOTAL_STUDENTS,
        MEAN_SCORE,
        LITERATE_PERCENT,
        YOY_DIFF_COLUMNS[LITERATE_PERCENT]
    )
    return join_names_to_aggregates(latest_df, layers.names(*GEO_DIMENSIONS))


def _aggregate_by_state(layers: Layers, measure: str) -> DataFrame:
    states_df = finish(layers.tallies(STATE_CODE)).select(
        STATE_CODE, TOTAL_STUDENTS, measure
    )
    return join_names_to_aggregates(states_df, layers.names(STATE_DIMENSION))


def _rank_municipalities(
    layers: Layers, size: int, sort_order: Callable[[str], Column]
) -> DataFrame:
    indicators_df = finish(layers.tallies(MUNICIPALITY_CODE)).filter(
        is_known(MUNICIPALITY_CODE)
    )
    rates_df = indicators_df.select(MUNICIPALITY_CODE, TOTAL_STUDENTS, LITERATE_PERCENT)
    enriched_df = join_names_to_aggregates(
        rates_df, layers.names(MUNICIPALITY_DIMENSION)
    )
    return rank_top_n(
        enriched_df, size, sort_order(LITERATE_PERCENT), MUNICIPALITY_CODE
    )
