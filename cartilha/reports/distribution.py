"""Reports on the distribution of reading scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_CUTOFF,
    MUNICIPALITY_CODE,
    SCORE,
    STATE_CODE,
    STUDENT_ID,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.functions.reshaping import explode_with_keys
from cartilha.functions.rules import reaches_cutoff
from cartilha.operators.ranking import exact_quantiles, with_cumulative_counts
from cartilha.operators.slices import GROUP_ROWS
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

BAND_WIDTH = 25
NEARBY_CUTOFFS = tuple(range(LITERACY_CUTOFF - 30, LITERACY_CUTOFF + 31, 5))
QUARTILES = {"min_score": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_score": 1}
DASHBOARD_PERCENTILES = (5, 10, 25, 50, 75, 90, 95)
# The rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY of the group's rows.
SKETCH_ACCURACY = 2_000


def proficiency_bands(
    spark: SparkSession, source: Location, width: int = BAND_WIDTH
) -> DataFrame:
    """Compute a score histogram per state and year, with bands aligned to the literacy cutoff."""
    floored_score = F.floor(SCORE)
    band_start = floored_score - F.pmod(floored_score - LITERACY_CUTOFF, F.lit(width))
    grouped = (
        Layers(spark, source)
        .assessed()
        .groupBy(YEAR, STATE_CODE, band_start.alias("band_start"))
    )

    state_window = Window.partitionBy(YEAR, STATE_CODE)
    state_total = F.sum(TOTAL_STUDENTS).over(state_window)
    running_total = F.sum(TOTAL_STUDENTS).over(state_window.orderBy("band_start"))
    return grouped.agg(F.count("*").alias(TOTAL_STUDENTS)).select(
        "*",
        percent(TOTAL_STUDENTS, state_total).alias("band_percent"),
        percent(running_total, state_total).alias("cumulative_percent"),
    )


def cutoff_sensitivity(
    spark: SparkSession, source: Location, cutoffs: Sequence[int] = NEARBY_CUTOFFS
) -> DataFrame:
    """Compute the literacy rate per state and year at each cutoff, in a single pass."""
    literate_counts = F.array(
        *[F.count_if(reaches_cutoff(cutoff)) for cutoff in cutoffs]
    )
    grouped = Layers(spark, source).assessed().groupBy(YEAR, STATE_CODE)
    states_df = grouped.agg(
        F.count("*").alias(TOTAL_STUDENTS), literate_counts.alias("counts")
    )
    exploded_counts = explode_with_keys(cutoffs, "counts").alias("cutoff", "literate")
    literacy_rate = percent("literate", TOTAL_STUDENTS).alias("literate_percent")
    return states_df.select("*", exploded_counts).select(
        YEAR, STATE_CODE, "cutoff", TOTAL_STUDENTS, "literate", literacy_rate
    )


def score_quartiles_by_municipality(spark: SparkSession, source: Location) -> DataFrame:
    """Compute exact score quartiles, min and max per municipality and year, for any group size."""
    assessed_df = Layers(spark, source).assessed()
    quartiles_df = exact_quantiles(
        assessed_df, [YEAR, MUNICIPALITY_CODE], SCORE, QUARTILES
    )
    return quartiles_df.withColumnRenamed(GROUP_ROWS, TOTAL_STUDENTS)


def student_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each student's national rank and exact national and municipal percentiles by year."""
    groupings = {"national": [YEAR], "municipal": [YEAR, MUNICIPALITY_CODE]}
    scores_df = (
        Layers(spark, source)
        .assessed()
        .select(STUDENT_ID, YEAR, MUNICIPALITY_CODE, SCORE)
    )
    return with_cumulative_counts(scores_df, SCORE, groupings).select(
        *scores_df.columns,
        (F.col("national_rows") - F.col("national_up_to") + 1).alias("national_rank"),
        percent("national_up_to", "national_rows").alias("national_percentile"),
        percent("municipal_up_to", "municipal_rows").alias("municipal_percentile"),
    )


def approx_score_quantiles(
    spark: SparkSession,
    source: Location,
    percentiles: Sequence[int] = DASHBOARD_PERCENTILES,
) -> DataFrame:
    """Approximate score percentiles per state and year, using sketches to avoid a sort."""
    approx_quantiles = F.percentile_approx(
        SCORE, [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    grouped = Layers(spark, source).assessed().groupBy(YEAR, STATE_CODE)
    states_df = grouped.agg(
        F.count("*").alias(TOTAL_STUDENTS), approx_quantiles.alias("scores")
    )
    exploded_scores = explode_with_keys(percentiles, "scores").alias("pct", "score")
    return states_df.select("*", exploded_scores).select(
        YEAR, STATE_CODE, "pct", TOTAL_STUDENTS, "score"
    )
