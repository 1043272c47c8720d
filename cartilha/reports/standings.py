"""Municipality rankings and comparisons against state results and literacy goals.

Student rows are always aggregated first. Windows and joins process one row per municipality and
year, so they scale with the number of municipalities rather than the number of students.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERATE_PERCENT,
    MUNICIPALITY_CODE,
    MUNICIPALITY_DIMENSION,
    RANK,
    SCORE,
    STATE_CODE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.functions.rules import is_known
from cartilha.operators.indicators import count_literacy_flags
from cartilha.operators.places import join_names_to_aggregates
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location


def municipality_rank_in_state(spark: SparkSession, source: Location) -> DataFrame:
    """Rank municipalities by literacy rate for each year, within their state and nationally."""
    literacy_rate_desc = (F.col("literate") / F.col(TOTAL_STUDENTS)).desc()
    return _count_by_municipality(Layers(spark, source)).select(
        YEAR,
        STATE_CODE,
        MUNICIPALITY_CODE,
        TOTAL_STUDENTS,
        percent("literate", TOTAL_STUDENTS).alias(LITERATE_PERCENT),
        F.rank()
        .over(Window.partitionBy(YEAR, STATE_CODE).orderBy(literacy_rate_desc))
        .alias("state_rank"),
        F.rank()
        .over(Window.partitionBy(YEAR).orderBy(literacy_rate_desc))
        .alias("national_rank"),
    )


def municipality_biggest_movers(
    spark: SparkSession, source: Location, size: int = 10
) -> DataFrame:
    """Return the municipalities whose mean score rose or fell most since their prior assessment."""
    layers = Layers(spark, source)
    grouped = (
        layers.assessed()
        .filter(is_known(MUNICIPALITY_CODE))
        .groupBy(MUNICIPALITY_CODE, YEAR)
    )
    history_window = Window.partitionBy(MUNICIPALITY_CODE).orderBy(YEAR)
    yearly_df = grouped.agg(F.avg(SCORE).alias("current_mean")).select(
        "*",
        F.lag(YEAR).over(history_window).alias("previous_year"),
        F.lag("current_mean").over(history_window).alias("previous_mean"),
    )

    score_change = F.col("current_mean") - F.col("previous_mean")
    rank_window = Window.partitionBy("direction").orderBy(
        F.abs(score_change).desc(), MUNICIPALITY_CODE
    )
    output_cols = (
        "direction",
        RANK,
        MUNICIPALITY_CODE,
        "previous_year",
        "previous_mean",
        "current_mean",
    )
    top_movers_df = (
        yearly_df.filter((F.col(YEAR) == layers.latest_year) & (score_change != 0))
        .withColumn("direction", F.when(score_change > 0, "up").otherwise("down"))
        .withColumn(RANK, F.row_number().over(rank_window))
        .filter(F.col(RANK) <= size)
    )
    return join_names_to_aggregates(
        top_movers_df.select(*output_cols), layers.names(MUNICIPALITY_DIMENSION)
    )


def low_performing_municipalities(spark: SparkSession, source: Location) -> DataFrame:
    """Find municipalities with two or more assessed years, all below their state's literacy rate."""
    state_window = Window.partitionBy(YEAR, STATE_CODE)
    yearly_df = _count_by_municipality(Layers(spark, source)).withColumns(
        {
            "state_total": F.sum(TOTAL_STUDENTS).over(state_window),
            "state_literate": F.sum("literate").over(state_window),
        }
    )
    # Cross-multiply as decimals to compare the two rates exactly without overflow.
    municipal_literate, state_literate = (
        F.col(name).cast("decimal(19, 0)") for name in ("literate", "state_literate")
    )
    is_below_state = municipal_literate * F.col("state_total") < state_literate * F.col(
        TOTAL_STUDENTS
    )

    summary_df = yearly_df.groupBy(STATE_CODE, MUNICIPALITY_CODE).agg(
        F.bool_and(is_below_state).alias("always_below"),
        F.count("*").alias("year_count"),
        F.max(YEAR).alias("latest_year"),
        F.max_by(percent("literate", TOTAL_STUDENTS), YEAR).alias("latest_percent"),
        F.max_by(percent("state_literate", "state_total"), YEAR).alias("state_percent"),
        F.max_by(F.col(TOTAL_STUDENTS) - F.col("literate"), YEAR).alias("not_literate"),
    )
    return summary_df.filter(F.col("always_below") & (F.col("year_count") >= 2)).drop(
        "always_below"
    )


def municipality_goal_tracking(
    spark: SparkSession,
    source: Location,
    goal_percent: float = 80,
    goal_year: int = 2030,
) -> DataFrame:
    """Compare each municipality's literacy rate with its yearly target toward a common goal.

    Targets are linearly interpolated from the first assessed year's rate to the goal. A baseline
    above the goal becomes a constant target. A negative ``gap`` is a shortfall in percentage points.
    """
    students_df = Layers(spark, source).assessed().filter(is_known(MUNICIPALITY_CODE))
    history_window = Window.partitionBy(MUNICIPALITY_CODE).orderBy(YEAR)
    literacy_rate = percent("literate", TOTAL_STUDENTS)
    yearly_df = count_literacy_flags(students_df, [YEAR, MUNICIPALITY_CODE]).select(
        YEAR,
        MUNICIPALITY_CODE,
        F.first(YEAR).over(history_window).alias("first_year"),
        F.first(literacy_rate).over(history_window).alias("first_percent"),
        TOTAL_STUDENTS,
        literacy_rate.alias(LITERATE_PERCENT),
    )
    baseline_year = F.col("first_year")
    baseline_rate = F.col("first_percent")
    elapsed_fraction = (F.col(YEAR) - baseline_year) / (
        F.greatest(YEAR, F.lit(goal_year)) - baseline_year
    )
    target_rate = (
        baseline_rate
        + F.greatest(goal_percent - baseline_rate, F.lit(0)) * elapsed_fraction
    )
    return yearly_df.filter(F.col(YEAR) > baseline_year).withColumns(
        {"target_percent": target_rate, "gap": F.col(LITERATE_PERCENT) - target_rate}
    )


def _count_by_municipality(layers: Layers) -> DataFrame:
    students_df = layers.assessed().filter(
        is_known(STATE_CODE) & is_known(MUNICIPALITY_CODE)
    )
    return count_literacy_flags(students_df, [YEAR, STATE_CODE, MUNICIPALITY_CODE])
