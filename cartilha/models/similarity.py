"""Find schools and municipalities with similar results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPALITY_CODE, SCHOOL_ID, SCORE, YEAR
from cartilha.functions.measures import percent, percent_where
from cartilha.functions.rules import is_assessed, is_known, reaches_cutoff
from cartilha.operators.clustering import kmeans
from cartilha.operators.neighbours import nearest_neighbours
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

PROFILE_FEATURES = ("mean_score", "literate_percent", "assessed_percent")


def build_result_profiles(students: DataFrame, key: str) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each ``key`` with at least one assessed student."""
    assessed = is_assessed()
    literate_percent = percent(
        F.count_if(assessed & reaches_cutoff()), F.count_if(assessed)
    )
    profiles = students.groupBy(key).agg(
        F.avg(F.when(assessed, F.col(SCORE))).alias("mean_score"),
        literate_percent.alias("literate_percent"),
        percent_where(assessed).alias("assessed_percent"),
    )
    return profiles.filter(F.isnotnull("mean_score"))


def similar_school_peers(
    spark: SparkSession, source: Location, peers: int = 5
) -> DataFrame:
    """Find each school's nearest neighbours by latest-year results, regardless of location."""
    layers = Layers(spark, source)
    latest = layers.listed().filter(
        (F.col(YEAR) == layers.latest_year) & F.isnotnull(SCHOOL_ID)
    )
    return nearest_neighbours(
        build_result_profiles(latest, SCHOOL_ID), SCHOOL_ID, PROFILE_FEATURES, peers
    )


def municipality_clusters(
    spark: SparkSession, source: Location, clusters: int = 5
) -> DataFrame:
    """Cluster municipalities by results across all years; cluster 1 has the lowest mean score."""
    students = Layers(spark, source).listed().filter(is_known(MUNICIPALITY_CODE))
    return kmeans(
        build_result_profiles(students, MUNICIPALITY_CODE), PROFILE_FEATURES, clusters
    )
