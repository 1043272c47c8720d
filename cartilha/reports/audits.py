"""Audits of student-level data that the batch pipeline does not validate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    LITERACY_FLAG,
    MUNICIPALITY_CODE,
    SCORE,
    STATE_CODE,
    STUDENT_ID,
    STUDENTS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.rules import flag_from_score, has_literacy_flag, reaches_cutoff
from cartilha.operators.lookups import Lookup
from cartilha.operators.ranking import stratified_sample
from cartilha.operators.slices import GROUP_ROWS
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location


def literacy_flag_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count how often the source literacy flag agrees with the score cutoff, per year and state."""
    flag = F.col(LITERACY_FLAG)
    grouped = Layers(spark, source).assessed().groupBy(YEAR, STATE_CODE)
    return grouped.agg(
        F.count("*").alias(TOTAL_STUDENTS),
        F.count_if(flag == flag_from_score()).alias("agreeing"),
        F.count_if((flag == 1) & ~reaches_cutoff()).alias("wrongly_literate"),
        F.count_if((flag == 0) & reaches_cutoff()).alias("wrongly_not_literate"),
        (F.count("*") - F.count_if(has_literacy_flag())).alias("unflagged"),
    )


def conflicting_student_records(spark: SparkSession, source: Location) -> DataFrame:
    """Find students Gold counts more than once in a year, as only exact duplicates are dropped.

    Nearly every student has a single row, so a count by key finds the few duplicate keys first.
    Only their rows go through cleaning and the expensive distinct counts.
    """
    layers = Layers(spark, source)
    keys = [STUDENT_ID, YEAR]
    key_counts_df = layers.assessed_with_copies().groupBy(*keys).count()
    duplicate_keys = Lookup.stored(
        key_counts_df.filter(F.col("count") > 1).select(*keys)
    )
    candidates_df = layers.silver(
        STUDENTS, lambda df: duplicate_keys.join_to(df, keys, "left_semi")
    )
    summary_df = candidates_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(BATCH_ID).alias("deliveries"),
        F.count_distinct(SCORE).alias("distinct_scores"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
    )
    return summary_df.filter(F.col("row_count") > 1)


def stratified_audit_sample(
    spark: SparkSession, source: Location, seed: int = 1, one_in: int = 50
) -> DataFrame:
    """Reproducibly sample assessed students to regrade, by default 2% per year and municipality."""
    students_df = Layers(spark, source).assessed_with_copies()
    sample_df = stratified_sample(
        students_df, [YEAR, MUNICIPALITY_CODE], STUDENT_ID, one_in, seed
    )
    return sample_df.withColumnRenamed(GROUP_ROWS, "stratum_size")
