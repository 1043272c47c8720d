"""Estimate the effects of schools and their characteristics on assessment results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    LOCATION,
    NETWORK,
    SCHOOL_ID,
    SCORE,
    STATE_CODE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.rules import has_literacy_flag, normalise_shift
from cartilha.operators.adjustment import adjusted_means
from cartilha.operators.regression import fit_logistic_regression
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location


def adjusted_school_means(
    spark: SparkSession, source: Location, penalty: float = 10
) -> DataFrame:
    """Adjust school mean scores for state and year, shrinking small schools towards the mean."""
    students = Layers(spark, source).assessed().filter(F.isnotnull(SCHOOL_ID))
    school_means = adjusted_means(
        students, SCORE, SCHOOL_ID, [STATE_CODE, YEAR], penalty
    )
    return school_means.withColumnRenamed("row_count", TOTAL_STUDENTS)


def literacy_odds_model(
    spark: SparkSession, source: Location, penalty: float = 1
) -> DataFrame:
    """Fit a logistic regression of literacy on network, rural location and full-day schooling.

    Odds ratios are relative to an urban, part-day municipal school, whose odds are the intercept.
    """
    features = {
        "federal": F.col(NETWORK) == 1,
        "estadual": F.col(NETWORK) == 2,
        "privada": F.col(NETWORK) == 4,
        "rural": F.col(LOCATION) == 2,
        "integral": normalise_shift() == "integral",
    }
    labelled = Layers(spark, source).assessed().filter(has_literacy_flag())
    return fit_logistic_regression(labelled, LITERACY_FLAG, features, penalty)
