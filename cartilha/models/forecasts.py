"""Forecasts for the latest year, trained only on earlier years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    LOCATION,
    MUNICIPALITY_CODE,
    NETWORK,
    SCHOOL_ID,
    SCORE,
    SHIFT,
    STATE_CODE,
    STUDENT_ID,
    TERRITORY_KEYS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import weighted_mean
from cartilha.functions.rules import has_score, has_literacy_flag, normalise_shift
from cartilha.operators.shrinkage import fit_multilevel
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

# Shift categories used by the model. All other values share one additional category.
SHIFTS = ("matutino", "vespertino", "integral")

# Student features available before the assessment.
PREDICTORS = (SCHOOL_ID, *TERRITORY_KEYS, LOCATION, SHIFT)

# Smoothing per grouping level: the number of schools at which its effect is shrunk by half.
LEVEL_SMOOTHING = {
    (NETWORK, LOCATION, SHIFT): 2.0,
    (STATE_CODE,): 3.0,
    (MUNICIPALITY_CODE,): 2.0,
}

# Clip predicted probabilities away from 0 and 1, since neither outcome is ever certain.
MIN_PROBABILITY = 0.01


def literacy_prediction(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each latest-year student's probability of literacy from school and geography."""
    layers = Layers(spark, source)
    students = _with_forecast(
        _get_latest_year_students(layers), layers, LITERACY_FLAG, has_literacy_flag()
    )
    lower_bound = F.lit(MIN_PROBABILITY)
    upper_bound = F.lit(1 - MIN_PROBABILITY)
    # For students with multiple rows, use the most conservative forecast (closest to 0.5).
    forecast = F.min_by("forecast", F.abs(F.col("forecast") - 0.5))
    probability = F.greatest(lower_bound, F.least(upper_bound, forecast))
    return students.groupBy(STUDENT_ID, YEAR).agg(probability.alias("probability"))


def school_score_forecast(spark: SparkSession, source: Location) -> DataFrame:
    """Return the latest year's forecast and actual mean score per school, including new schools."""
    layers = Layers(spark, source)
    group_counts = (
        _get_latest_year_students(layers)
        .filter(F.isnotnull(SCHOOL_ID))
        .groupBy(*PREDICTORS)
        .count()
    )
    forecast = weighted_mean("forecast", F.col("count")).alias("forecast_mean")
    forecasts = (
        _with_forecast(group_counts, layers, SCORE, has_score())
        .groupBy(SCHOOL_ID)
        .agg(forecast)
    )

    by_school = (
        layers.assessed().filter(F.col(YEAR) == layers.latest_year).groupBy(SCHOOL_ID)
    )
    actuals = by_school.agg(
        F.count("*").alias(TOTAL_STUDENTS), F.avg(SCORE).alias("actual_mean")
    )
    return actuals.join(forecasts, SCHOOL_ID)


def _get_latest_year_students(layers: Layers) -> DataFrame:
    """Return the students assessed in the latest year, with predictors but no outcome columns.

    Duplicates are kept to avoid target leakage: deduplication depends on the outcomes to forecast.
    """
    students = layers.assessed_with_copies().filter(F.col(YEAR) == layers.latest_year)
    return students.withColumn(SHIFT, _encode_shift()).select(
        STUDENT_ID, YEAR, *PREDICTORS
    )


def _with_forecast(
    df: DataFrame, layers: Layers, outcome_col: str, is_labelled: Column
) -> DataFrame:
    """Add a ``forecast`` fitted on earlier years, or return no rows if training data is empty."""
    age = (layers.latest_year - F.col(YEAR)).cast("double")
    history = layers.assessed().filter(is_labelled & (F.col(YEAR) < layers.latest_year))
    training_df = history.withColumns({SHIFT: _encode_shift(), "age": age})
    model = fit_multilevel(training_df, outcome_col, "age", SCHOOL_ID, LEVEL_SMOOTHING)
    if model is None:
        return df.withColumn("forecast", F.lit(0.0)).limit(0)
    return model.predict(df, "forecast")


def _encode_shift() -> Column:
    return F.array_position(
        F.lit(list(SHIFTS)), F.coalesce(normalise_shift(), F.lit(""))
    )
