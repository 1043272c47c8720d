"""Exact ranks, quantiles, Gini coefficients and samples for groups of any size.

These operators sort slices rather than whole groups; see :mod:`cartilha.operators.slices`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.slices import (
    GROUP_ROWS,
    ROWS_BEFORE,
    ROWS_THROUGH_RANGE,
    SLICE,
    SLICE_ROWS,
    filter_slices,
    slice_by_hash,
    slice_by_value,
    compute_slice_offsets,
    with_slice_offsets,
    slice_window,
)
from cartilha.sources.scratch import materialize


def with_cumulative_counts(
    df: DataFrame, value_col: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``<name>_up_to`` and ``<name>_rows`` columns for each named grouping.

    The first counts the group's rows at or below the current value; the second is the group size.
    Each grouping requires one shuffle by slice, which its join and window share.
    """
    result_df = sliced_df = slice_by_value(df, value_col)
    for name, group_cols in groupings.items():
        higher_in_slice = F.rank().over(slice_window(group_cols, F.desc(value_col))) - 1
        offsets_df = compute_slice_offsets(sliced_df, group_cols).hint("shuffle_hash")
        result_df = result_df.join(offsets_df, [*group_cols, *SLICE]).select(
            *result_df.columns,
            (F.col(ROWS_THROUGH_RANGE) - higher_in_slice).alias(f"{name}_up_to"),
            F.col(GROUP_ROWS).alias(f"{name}_rows"),
        )
    return result_df.drop(*SLICE)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``GROUP_ROWS`` and one quantile column per named probability in [0, 1].

    A quantile is the linearly interpolated value at position ``(n - 1) * probability``. Only the
    slices that contain those positions are sorted.
    """
    sliced_df = slice_by_value(df.select(*group_cols, value_col), value_col)
    positions = {
        name: (F.col(GROUP_ROWS) - 1) * float(p) for name, p in probabilities.items()
    }
    start = F.col(ROWS_BEFORE)
    end = F.col(ROWS_BEFORE) + F.col(SLICE_ROWS)
    is_needed = F.exists(
        F.array(*positions.values()), lambda pos: (pos > start - 1) & (pos < end)
    )
    index = start + F.row_number().over(slice_window(group_cols, value_col)) - 1
    indexed_df = filter_slices(sliced_df, group_cols, is_needed).withColumn(
        "_index", index
    )

    def interpolate_quantile(pos: Column) -> Column:
        lower = F.max(F.when(F.col("_index") == F.floor(pos), F.col(value_col)))
        upper = F.max(F.when(F.col("_index") == F.ceil(pos), F.col(value_col)))
        return lower + (upper - lower) * (pos - F.floor(pos))

    quantiles = [
        interpolate_quantile(pos).alias(name) for name, pos in positions.items()
    ]
    return indexed_df.groupBy(*group_cols, GROUP_ROWS).agg(*quantiles)


def gini_coefficients(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``GROUP_ROWS``, ``mean`` and ``gini`` (null unless the mean is positive).

    The sum of absolute differences over all ordered pairs equals ``2 * sum((2i - n - 1) * x_i)``
    over the sorted values, which avoids a self-join.
    """
    sliced_df = slice_by_value(df.select(*group_cols, value_col), value_col)
    indexed_df = sliced_df.withColumn(
        "_index", F.row_number().over(slice_window(group_cols, value_col))
    )
    slices_df = indexed_df.groupBy(*group_cols, *SLICE).agg(
        F.count("*").alias(SLICE_ROWS),
        F.sum(value_col).alias("_sum"),
        F.sum(F.col("_index") * F.col(value_col)).alias("_indexed_sum"),
        F.min(value_col).alias("_lowest"),
        F.max(value_col).alias("_highest"),
    )
    group_size = F.col(GROUP_ROWS)
    total = F.sum("_sum")
    abs_diff_sum = F.sum(
        2 * F.col("_indexed_sum")
        + (2 * F.col(ROWS_BEFORE) - group_size - 1) * F.col("_sum")
    )
    gini = F.when(F.min("_lowest") == F.max("_highest"), 0.0).otherwise(
        abs_diff_sum / (group_size * total)
    )
    return (
        with_slice_offsets(slices_df, group_cols)
        .groupBy(*group_cols, GROUP_ROWS)
        .agg((total / group_size).alias("mean"), F.when(total > 0, gini).alias("gini"))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Uniformly sample ``1 / one_in_n`` of each stratum's distinct IDs, rounding the count up.

    IDs are selected in seeded hash order, so the sample is unaffected by row order or task retries.
    Returns the strata, the 1-based ``draw``, the stratum's ``GROUP_ROWS`` and ``id_col``.
    """
    sample_hash = F.xxhash64(F.lit(seed), *strata, id_col)
    distinct_df = materialize(df.select(*strata, id_col).distinct())
    sliced_df = slice_by_hash(distinct_df.withColumn("_ticket", sample_hash), "_ticket")

    def is_within_quota(prior_draws: Column) -> Column:
        return prior_draws * one_in_n < F.col(GROUP_ROWS)

    draw = F.col(ROWS_BEFORE) + F.row_number().over(
        slice_window(strata, "_ticket", id_col)
    )
    return (
        filter_slices(sliced_df, strata, is_within_quota(F.col(ROWS_BEFORE)))
        .withColumn("draw", draw)
        .filter(is_within_quota(F.col("draw") - 1))
        .select(*strata, "draw", GROUP_ROWS, id_col)
    )
