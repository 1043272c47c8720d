"""Territory reference data and referential integrity checks for geographic codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    LEVEL,
    LEVEL_CODE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    MUNICIPALITY_DIMENSION,
    GEO_DIMENSIONS,
    STATE_CODE,
    TOTAL_STUDENTS,
    UNKNOWN_NAME,
)
from cartilha.errors import MissingDataError
from cartilha.functions.reshaping import explode_levels
from cartilha.functions.rules import is_known, clean_name
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.places import join_names_to_aggregates
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location


def distinct_territories(spark: SparkSession, source: Location) -> DataFrame:
    """Return the year, geography and school network combinations valid for new measurements."""
    layers = Layers(spark, source)
    territories_df = layers.territories()
    if territories_df.isEmpty():
        raise MissingDataError(
            f"no territory is known: {layers.store} has no assessed student"
        )
    return join_names_to_aggregates(
        territories_df.distinct(), layers.names(*GEO_DIMENSIONS)
    )


def municipality_current_names(spark: SparkSession, source: Location) -> DataFrame:
    """Return each municipality's most recently delivered name and its count of distinct names."""
    lookup_df = Layers(spark, source).lookup(MUNICIPALITY_DIMENSION)
    names_df = lookup_df.select(
        MUNICIPALITY_CODE, BATCH_ID, clean_name(MUNICIPALITY_NAME).alias("name")
    )
    has_name = F.isnotnull("name")
    recency_key = F.when(has_name, F.struct((-F.col(BATCH_ID)).alias("age"), "name"))
    return names_df.groupBy(MUNICIPALITY_CODE).agg(
        F.coalesce(F.min(recency_key)["name"], F.lit(UNKNOWN_NAME)).alias(
            MUNICIPALITY_NAME
        ),
        F.max(F.when(has_name, F.col(BATCH_ID))).alias(BATCH_ID),
        F.count_distinct("name").alias("name_variants"),
    )


def unmatched_territory_codes(spark: SparkSession, source: Location) -> DataFrame:
    """Report geographic codes that have no name in Gold, with the reason and student count."""
    layers = Layers(spark, source)
    counts_df = (
        layers.assessed()
        .groupBy(STATE_CODE, MUNICIPALITY_CODE)
        .agg(F.count("*").alias(TOTAL_STUDENTS))
    )
    observed_codes_df = (
        counts_df.select(
            explode_levels(*(dimension.entity for dimension in GEO_DIMENSIONS)),
            TOTAL_STUDENTS,
        )
        .groupBy(LEVEL, LEVEL_CODE)
        .agg(F.sum(TOTAL_STUDENTS).alias(TOTAL_STUDENTS))
    )
    lookup_codes_df = union_by_name(
        names_df.select(
            F.lit(dimension.entity).alias(LEVEL),
            F.col(dimension.code).alias(LEVEL_CODE),
            F.isnotnull(dimension.name).alias("is_named"),
        )
        for dimension, names_df in layers.names(*GEO_DIMENSIONS).items()
    )
    reason = (
        F.when(~is_known(LEVEL_CODE), "no_code")
        .when(F.isnull("is_named"), "not_listed")
        .when(~F.col("is_named"), "no_name")
    )
    return (
        observed_codes_df.join(lookup_codes_df, [LEVEL, LEVEL_CODE], "left")
        .select(LEVEL, LEVEL_CODE, reason.alias("problem"), TOTAL_STUDENTS)
        .filter(F.isnotnull("problem"))
    )


def state_code_mismatches(spark: SparkSession, source: Location) -> DataFrame:
    """Count students whose state code matches none of their municipality's states in the lookup.

    Gold groups by both codes, so each mismatched pair splits a municipality's indicators.
    """
    layers = Layers(spark, source)
    has_geo_codes = is_known(MUNICIPALITY_CODE) & is_known(STATE_CODE)
    lookup_df = layers.lookup(MUNICIPALITY_DIMENSION)
    valid_pairs_df = (
        lookup_df.filter(has_geo_codes).select(MUNICIPALITY_CODE, STATE_CODE).distinct()
    )
    expected_states_df = valid_pairs_df.groupBy(MUNICIPALITY_CODE).agg(
        F.min(STATE_CODE).alias("listed_co_uf")
    )
    observed_pairs_df = (
        layers.assessed()
        .filter(has_geo_codes)
        .groupBy(MUNICIPALITY_CODE, STATE_CODE)
        .count()
    )
    return (
        observed_pairs_df.join(
            valid_pairs_df.withColumn("is_listed", F.lit(True)),
            [MUNICIPALITY_CODE, STATE_CODE],
            "left",
        )
        .filter(F.isnull("is_listed"))
        .join(expected_states_df, MUNICIPALITY_CODE)
        .select(
            MUNICIPALITY_CODE,
            STATE_CODE,
            "listed_co_uf",
            F.col("count").alias(TOTAL_STUDENTS),
        )
    )
