"""Quarantine for student rows dropped during cleaning, with rejection reasons for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    MUNICIPALITY_CODE,
    PRESENCE,
    SCHOOL_ID,
    SCORE,
    STUDENT_ID,
    STUDENTS,
    YEAR,
)
from cartilha.functions.rules import is_assessed, is_present
from cartilha.operators.cleaning import count_copies, repeat_rows
from cartilha.plans.layers import Layers
from cartilha.plans.silver import COPY_COUNT
from cartilha.sources.stores import Location, open_store

QUARANTINE = "quarentena_aluno"
REASON = "reason"


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every raw student row excluded from Silver, with all columns and a rejection reason.

    All but one copy of a row are marked ``duplicate``; that one is checked against the Silver rules.
    """
    failed_rule = F.when(is_present(), "no_score").otherwise("not_present")
    rejection_counts = F.stack(
        F.lit(2),
        *(F.lit("duplicate"), F.col(COPY_COUNT) - 1),
        *(failed_rule, F.when(is_assessed(), 0).otherwise(1).cast("long")),
    )
    rejections_df = count_copies(raw_df, COPY_COUNT).select(
        "*", rejection_counts.alias(REASON, "_rejected")
    )
    return repeat_rows(rejections_df.drop(COPY_COUNT), "_rejected")


def rejected_students(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write rejected student rows to ``quarentena_aluno`` and return the students and reasons."""
    lake = open_store(spark, target)
    lake.overwrite(
        QUARANTINE, get_rejected_rows(Layers(spark, source).delivered(STUDENTS))
    )
    return lake.read(QUARANTINE).select(
        STUDENT_ID,
        YEAR,
        SCHOOL_ID,
        MUNICIPALITY_CODE,
        PRESENCE,
        SCORE,
        BATCH_ID,
        REASON,
    )
