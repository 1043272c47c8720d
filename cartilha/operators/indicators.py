"""Literacy indicators computed from additive partial aggregates.

Means and percentages are not additive, but their underlying counts and sums are. Student rows are
therefore aggregated once; rollups and incremental loads only merge the partial aggregates, and
ratios are computed last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    LITERATE_PERCENT,
    MEAN_SCORE,
    NOT_LITERATE_PERCENT,
    SCORE,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.measures import percent, round_published
from cartilha.functions.rules import has_literacy_flag

PARTIAL_AGGREGATE_COLUMNS = (
    TOTAL_STUDENTS,
    "score_sum",
    "flag_sum",
    "flagged",
    "flagged_zero",
)
MEASURES = (TOTAL_STUDENTS, MEAN_SCORE, LITERATE_PERCENT, NOT_LITERATE_PERCENT)

# Published column names for differences from the previous assessment and student count growth.
YOY_DIFF_COLUMNS = {
    MEAN_SCORE: "dif_media_proficiencia_lp_yoy",
    LITERATE_PERCENT: "dif_percentual_alfabetizados_pp_yoy",
    NOT_LITERATE_PERCENT: "dif_percentual_nao_alfabetizados_pp_yoy",
}
TOTAL_GROWTH = "var_percentual_total_alunos_yoy"


def previous_column_name(measure: str) -> str:
    """Return the column name for a measure's value at the previous assessment."""
    return f"{measure}_ano_anterior"


def compute_partial_aggregates(
    assessed: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates per group from a batch or stream. Every row must have a score.

    ``extra_aggs`` are computed in the same pass.
    """
    return assessed.groupBy(*keys).agg(
        F.count("*").alias(TOTAL_STUDENTS),
        F.sum(SCORE).alias("score_sum"),
        F.sum(LITERACY_FLAG).alias("flag_sum"),
        F.count(LITERACY_FLAG).alias("flagged"),
        F.count_if(F.col(LITERACY_FLAG) == 0).alias("flagged_zero"),
        *extra_aggs,
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up partial aggregates to ``keys``, computing ``extra_aggs`` in the same pass."""
    return partials.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS], *extra_aggs
    )


def finish(partials: DataFrame, rounded: bool = True) -> DataFrame:
    """Convert partial aggregates into the four measures, keeping all other columns.

    The literate percentage is computed over rows with a non-null flag and the not-literate
    percentage over all rows, so the two may not sum to 100.
    """
    rates = {
        MEAN_SCORE: F.try_divide("score_sum", TOTAL_STUDENTS),
        LITERATE_PERCENT: percent("flag_sum", "flagged"),
        NOT_LITERATE_PERCENT: percent("flagged_zero", TOTAL_STUDENTS),
    }
    other_cols = [
        name for name in partials.columns if name not in PARTIAL_AGGREGATE_COLUMNS
    ]
    measure_cols = [
        (round_published(rate) if rounded else rate).alias(name)
        for name, rate in rates.items()
    ]
    return partials.select(*other_cols, TOTAL_STUDENTS, *measure_cols)


def indicators(assessed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the four published measures per group."""
    return finish(compute_partial_aggregates(assessed, keys))


def with_yoy_changes(yearly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add each measure's previous value and year-over-year change, partitioned by ``series_keys``.

    "Previous" is the nearest earlier year that has a row, even across a gap. Changes are computed
    from published figures so that readers can reproduce them. Each window partition holds one row
    per year, regardless of the number of students.
    """
    window = Window.partitionBy(*series_keys).orderBy(YEAR)
    lagged = {
        previous_column_name(measure): F.lag(measure).over(window)
        for measure in MEASURES
    }
    diffs = {
        measure: F.col(measure) - F.col(previous_column_name(measure))
        for measure in MEASURES
    }
    changes = {
        name: round_published(diffs[measure])
        for measure, name in YOY_DIFF_COLUMNS.items()
    }
    changes[TOTAL_GROWTH] = round_published(
        percent(diffs[TOTAL_STUDENTS], previous_column_name(TOTAL_STUDENTS))
    )
    return yearly.withColumns(lagged).withColumns(changes)


def count_literacy_flags(assessed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count students flagged 0 or 1 (``TOTAL_STUDENTS``) and flagged 1 (``literate``) per group."""
    grouped = assessed.filter(has_literacy_flag()).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias(TOTAL_STUDENTS), F.sum(LITERACY_FLAG).alias("literate")
    )
