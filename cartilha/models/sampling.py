"""Non-response weighting and sampling error estimates for assessed students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERATE_PERCENT,
    LOCATION,
    MUNICIPALITY_CODE,
    NETWORK,
    SCHOOL_ID,
    STATE_CODE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.functions.rules import is_assessed
from cartilha.operators.bootstrap import bootstrap_percent
from cartilha.operators.indicators import count_literacy_flags
from cartilha.operators.raking import rake
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

RAKING_MARGINS = (MUNICIPALITY_CODE, NETWORK, LOCATION)


def absence_weight_raking(
    spark: SparkSession, source: Location, sweeps: int = 20
) -> DataFrame:
    """Compute yearly raking weights so that assessed students represent all listed students.

    Weighted counts are fitted to the municipality, school network and location margins. Cells
    with no assessed students cannot be weighted and are excluded.
    """
    grouped = Layers(spark, source).listed().groupBy(YEAR, *RAKING_MARGINS)
    cells = grouped.agg(
        F.count("*").alias("listed"), F.count_if(is_assessed()).alias("assessed")
    )
    assessed_cells = cells.filter(F.col("assessed") > 0)
    return rake(assessed_cells, YEAR, RAKING_MARGINS, "listed", "assessed", sweeps)


def literacy_rate_resampled_error(
    spark: SparkSession, source: Location, seed: int = 1, resamples: int = 300
) -> DataFrame:
    """Return the literacy rate and its bootstrap standard error per state and year.

    Whole schools are resampled, because students within a school are not independent.
    """
    students = Layers(spark, source).assessed().filter(F.isnotnull(SCHOOL_ID))
    schools = count_literacy_flags(students, [YEAR, STATE_CODE, SCHOOL_ID])
    states = bootstrap_percent(
        schools,
        [YEAR, STATE_CODE],
        SCHOOL_ID,
        "literate",
        TOTAL_STUDENTS,
        resamples,
        seed,
    )
    rate = percent("literate", TOTAL_STUDENTS).alias(LITERATE_PERCENT)
    result = states.select(
        YEAR, STATE_CODE, "units", TOTAL_STUDENTS, rate, "standard_error"
    )
    return result.withColumnRenamed("units", "schools")
