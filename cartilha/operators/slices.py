"""Distributed sorting for groups that are too large for one task.

A window over a group sorts the whole group in a single task. This module first range-partitions
the values into slices of roughly equal size. Each task sorts one slice of one group, and a running
total of slice sizes converts a position in the slice to a position in the group. A skewed value
with more rows than one slice is salted across several.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartilha.functions.literals import array_literal
from cartilha.operators.lookups import Lookup
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize

# A slice is a value range, or one salted part of a range that holds a single frequent value.
RANGE, PART = SLICE = ("_range", "_part")

# Slice size and offset columns for :func:`with_slice_offsets`, as row counts within the group.
SLICE_ROWS = "_slice_rows"
ROWS_BEFORE = "_rows_before"
ROWS_THROUGH_RANGE = "_rows_through_range"
GROUP_ROWS = "_group_rows"

CUTS_PER_TASK = 4
MIN_CUTS, MAX_CUTS = 255, 20_000
SAMPLES_PER_CUT = 50


def slice_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Materialize the rows and assign each to a slice by a finite, non-null double column.

    Each distinct cut point gets its own range, as does each interval between cut points. Rows equal
    to a cut point are salted into one part per occurrence of that cut point. Rows are materialized
    with their salt because order statistics read them more than once, so pass few columns.
    """
    salt = (F.monotonically_increasing_id() % MAX_CUTS).cast("int")
    salted_df = materialize(df.withColumn("_turn", salt))
    cut_counts = Counter(_estimate_cut_points(salted_df, value_col))
    bucketizer = Bucketizer(
        inputCols=["_value", "_value"],
        outputCols=["_cuts_up_to", "_cuts_below"],
        splitsArray=[
            [-math.inf, *cut_counts, math.inf],
            [
                -math.inf,
                *(math.nextafter(cut, math.inf) for cut in cut_counts),
                math.inf,
            ],
        ],
    )
    bucketed_df = bucketizer.transform(
        salted_df.withColumn("_value", _normalize_negative_zero(value_col))
    )
    range_index = (F.col("_cuts_up_to") + F.col("_cuts_below")).cast("int")

    parts_per_range = [
        1,
        *(parts for count in cut_counts.values() for parts in (count, 1)),
    ]
    part = F.col("_turn") % array_literal(parts_per_range, "int")[range_index]
    return bucketed_df.select(*df.columns, range_index.alias(RANGE), part.alias(PART))


def slice_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Assign each row to a slice by the leading bits of a 64-bit hash, without cut points."""
    dropped_bits = 64 - _get_cut_count(df).bit_length()
    return df.withColumns(
        {RANGE: F.shiftright(hash_col, dropped_bits).cast("int"), PART: F.lit(0)}
    )


def slice_window(group_cols: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by group and slice.

    Spark sorts fastest when the first key decides the order, so a hash of all keys comes first.
    """
    return Window.partitionBy(
        F.xxhash64(*group_cols, *SLICE), *group_cols, *SLICE
    ).orderBy(*order_by)


def with_slice_offsets(slices_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add within-group offsets and the group size, given one row per slice with ``SLICE_ROWS``.

    Each window partition holds one row per slice, at most ``2 * MAX_CUTS + 1``.
    """
    window = Window.partitionBy(*group_cols)
    row_count = F.sum(SLICE_ROWS)
    return slices_df.withColumns(
        {
            ROWS_BEFORE: row_count.over(window.orderBy(*SLICE)) - F.col(SLICE_ROWS),
            ROWS_THROUGH_RANGE: row_count.over(window.orderBy(RANGE)),
            GROUP_ROWS: row_count.over(window),
        }
    )


def compute_slice_offsets(sliced_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and slice, with its row count and offsets within the group."""
    return with_slice_offsets(
        sliced_df.groupBy(*group_cols, *SLICE).agg(F.count("*").alias(SLICE_ROWS)),
        group_cols,
    )


def filter_slices(
    sliced_df: DataFrame, group_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Keep rows in slices whose offsets satisfy ``condition``, and add the offset columns."""
    offsets = Lookup.stored(
        compute_slice_offsets(sliced_df, group_cols).filter(condition)
    )
    return offsets.join_to(sliced_df, [*group_cols, *SLICE], "inner")


def _get_cut_count(df: DataFrame) -> int:
    return min(
        max(CUTS_PER_TASK * get_shuffle_partitions(df.sparkSession), MIN_CUTS), MAX_CUTS
    )


def _estimate_cut_points(df: DataFrame, value_col: str) -> list[float]:
    """Return quantiles of a bounded sample. They affect load balancing but not results."""
    num_cuts = _get_cut_count(df)
    fraction = min(1.0, num_cuts * SAMPLES_PER_CUT / max(df.count(), 1))
    sample = (
        df.select(_normalize_negative_zero(value_col))
        .sample(fraction, seed=0)
        .toArrow()[0]
    )
    probabilities = np.arange(1, num_cuts + 1) / (num_cuts + 1)
    return (
        np.quantile(sample, probabilities, method="lower").tolist()
        if len(sample)
        else [0.0]
    )


def _normalize_negative_zero(value_col: str) -> Column:
    """Convert -0.0 to 0.0. Spark sorts them as equal, but a binary search distinguishes them."""
    return F.col(value_col) + 0.0
