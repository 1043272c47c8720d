"""Prioritization of schools for support by their number of non-literate students."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    RANK,
    SCHOOL_ID,
    STATE_CODE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.operators.lookups import Lookup
from cartilha.operators.slices import RANGE, slice_by_value
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

NOT_LITERATE_COUNT = "not_literate"


def priority_schools(
    spark: SparkSession, source: Location, coverage: float = 50
) -> DataFrame:
    """Find the fewest schools covering ``coverage`` percent of each state's non-literate students.

    Schools in the latest year are ranked by descending non-literate count, then by ascending ID.
    The ranking is range-partitioned so that no single task sorts all the schools in a state.
    """
    layers = Layers(spark, source)
    latest_year_df = layers.assessed().filter(
        (F.col(YEAR) == layers.latest_year) & F.isnotnull(SCHOOL_ID)
    )
    count_exprs = (
        F.count("*").alias(TOTAL_STUDENTS),
        F.count_if(F.col(LITERACY_FLAG) == 0).alias(NOT_LITERATE_COUNT),
    )
    schools_df = (
        latest_year_df.groupBy(STATE_CODE, YEAR, SCHOOL_ID)
        .agg(*count_exprs)
        .filter(F.col(NOT_LITERATE_COUNT) > 0)
    )

    # Encode the ranking as one non-decreasing sort key. The ID term shifts it by less than 0.5.
    school_id = F.col(SCHOOL_ID).cast("double")
    sort_key = F.signum(school_id) * F.log1p(F.abs(school_id)) / 100 - F.col(
        NOT_LITERATE_COUNT
    )
    partitioned_df = slice_by_value(schools_df.withColumn("order", sort_key), "order")
    with_offsets_df = Lookup.stored(_compute_range_offsets(partitioned_df)).join_to(
        partitioned_df, [STATE_CODE, RANGE], "inner"
    )

    range_window = Window.partitionBy(STATE_CODE, RANGE).orderBy(
        F.desc(NOT_LITERATE_COUNT), SCHOOL_ID
    )
    state_rank = (F.col("schools_before") + F.row_number().over(range_window)).cast(
        "int"
    )
    running_total = F.col("need_before") + F.sum(NOT_LITERATE_COUNT).over(range_window)
    cumulative_percent = percent("reached", "state_need").alias("cumulative_percent")
    return (
        with_offsets_df.withColumns({RANK: state_rank, "reached": running_total})
        .filter(
            (F.col("reached") - F.col(NOT_LITERATE_COUNT)) * 100
            < coverage * F.col("state_need")
        )
        .select(
            STATE_CODE,
            RANK,
            YEAR,
            SCHOOL_ID,
            TOTAL_STUDENTS,
            NOT_LITERATE_COUNT,
            cumulative_percent,
        )
    )


def _compute_range_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Compute school and non-literate offsets per state and range, plus state non-literate totals."""
    range_totals_df = partitioned_df.groupBy(STATE_CODE, RANGE).agg(
        F.count("*").alias("schools"),
        F.sum(NOT_LITERATE_COUNT).alias(NOT_LITERATE_COUNT),
    )
    state_window = Window.partitionBy(STATE_CODE)
    return range_totals_df.select(
        STATE_CODE,
        RANGE,
        (F.sum("schools").over(state_window.orderBy(RANGE)) - F.col("schools")).alias(
            "schools_before"
        ),
        (
            F.sum(NOT_LITERATE_COUNT).over(state_window.orderBy(RANGE))
            - F.col(NOT_LITERATE_COUNT)
        ).alias("need_before"),
        F.sum(NOT_LITERATE_COUNT).over(state_window).alias("state_need"),
    )
