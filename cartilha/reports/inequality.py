"""Reports on inequality in results across states, municipalities, schools and students."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_CUTOFF,
    MEAN_SCORE,
    MUNICIPALITY_CODE,
    SCHOOL_ID,
    SCORE,
    STATE_CODE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent
from cartilha.functions.reshaping import unpivot_values
from cartilha.functions.rules import fill_missing_codes
from cartilha.operators.indicators import count_literacy_flags
from cartilha.operators.ranking import gini_coefficients
from cartilha.operators.slices import GROUP_ROWS
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

# Grouping keys for each variance component, ordered from the finest to the coarsest level.
VARIANCE_LEVELS = {
    "between_schools": (YEAR, STATE_CODE, MUNICIPALITY_CODE),
    "between_municipalities": (YEAR, STATE_CODE),
    "between_states": (YEAR,),
}


def inequality_variance_split(spark: SparkSession, source: Location) -> DataFrame:
    """Decompose yearly score variance into state, municipality, school and within-school terms.

    Sums of squares are rolled up one level at a time to avoid joining group means back to rows.
    Scores are centered on the cutoff to keep the squares small and the sums numerically accurate.
    """
    students_df = (
        Layers(spark, source).assessed().withColumns(fill_missing_codes(SCHOOL_ID))
    )
    aggregated_df = students_df.groupBy(
        YEAR, STATE_CODE, MUNICIPALITY_CODE, SCHOOL_ID
    ).agg(
        F.count("*").alias(TOTAL_STUDENTS),
        F.sum(F.col(SCORE) - LITERACY_CUTOFF).alias("points"),
        (F.var_pop(SCORE) * F.count("*")).alias("within_schools"),
    )
    score_sum = F.col("points")
    student_count = F.col(TOTAL_STUDENTS)
    ss_between = F.sum(score_sum * score_sum / student_count) - F.sum(
        score_sum
    ) * F.sum(score_sum) / F.sum(student_count)

    components = ["within_schools"]
    for component, group_keys in VARIANCE_LEVELS.items():
        sum_exprs = [
            F.sum(name).alias(name) for name in (TOTAL_STUDENTS, "points", *components)
        ]
        component_expr = F.greatest(ss_between, F.lit(0.0)).alias(component)
        aggregated_df = aggregated_df.groupBy(*group_keys).agg(
            *sum_exprs, component_expr
        )
        components.insert(0, component)

    total_variance = (sum(map(F.col, components)) / student_count).alias(
        "total_variance"
    )
    variance_cols = [
        (F.col(component) / student_count).alias(component) for component in components
    ]
    return aggregated_df.select(YEAR, TOTAL_STUDENTS, total_variance, *variance_cols)


def inequality_gini_by_state(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the exact Gini coefficient of student scores per state and year."""
    gini_df = gini_coefficients(
        Layers(spark, source).assessed(), [YEAR, STATE_CODE], SCORE
    )
    return gini_df.withColumnsRenamed({GROUP_ROWS: TOTAL_STUDENTS, "mean": MEAN_SCORE})


def national_change_by_state(spark: SparkSession, source: Location) -> DataFrame:
    """Decompose each change in the national literacy rate into rate and mix effects per state.

    The rate effect is a state's rate change times its average share of students. The mix effect is
    its share change times its average rate. For each year, the effects sum to the national change.
    """
    counts_df = count_literacy_flags(
        Layers(spark, source).assessed(), [YEAR, STATE_CODE]
    )
    # These unpartitioned windows process only one row per state and year.
    year_window = Window.orderBy(YEAR)
    states_df = counts_df.select(
        YEAR,
        STATE_CODE,
        F.max(YEAR)
        .over(year_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.min(YEAR)
        .over(year_window.rangeBetween(1, Window.unboundedFollowing))
        .alias("after"),
        (
            F.col(TOTAL_STUDENTS)
            / F.sum(TOTAL_STUDENTS).over(year_window.rangeBetween(0, 0))
        ).alias("share"),
        percent("literate", TOTAL_STUDENTS).alias("rate"),
    )

    # Each state-year row ends one comparison period and starts the next.
    periods = {"end": F.array("before", YEAR), "start": F.array(YEAR, "after")}
    endpoints_df = states_df.select("*", unpivot_values(periods, "side", "step"))
    period = F.col("step")
    pivoted_df = (
        endpoints_df.groupBy(
            period[1].alias(YEAR), STATE_CODE, period[0].alias("previous_year")
        )
        .pivot("side", list(periods))
        .agg(F.max("share").alias("share"), F.max("rate").alias("rate"))
        .dropna(subset=[YEAR, "previous_year"])
    )

    # If a state is missing in either year, treat that year's share as zero and its rate as unchanged.
    start_share = F.zeroifnull("start_share")
    end_share = F.zeroifnull("end_share")
    start_rate = F.coalesce("start_rate", "end_rate")
    end_rate = F.coalesce("end_rate", "start_rate")
    return pivoted_df.select(
        YEAR,
        STATE_CODE,
        "previous_year",
        ((end_rate - start_rate) * (start_share + end_share) / 2).alias("rate_effect"),
        ((end_share - start_share) * (start_rate + end_rate) / 2).alias("mix_effect"),
    )
