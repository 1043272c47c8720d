"""Raking (iterative proportional fitting) of weights to known totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.lookups import Lookup
from cartilha.sources.scratch import IntermediateTables

FACTOR = "factor"


def rake(
    cells_df: DataFrame,
    group_col: str,
    margins: Sequence[str],
    target_col: str,
    observed_col: str,
    num_sweeps: int,
) -> DataFrame:
    """Add a ``factor`` that adjusts observed counts towards their targets per group and margin.

    Factors start at 1. Each sweep visits the margins in order and, for each margin value, scales
    the factors so that the weighted observed count equals the target. ``observed_col`` must be
    positive, and the group and margin columns must be non-null.

    Each combination of the margins after the first is a *class*. A factor is its class weight times
    a scale for its first-margin value, and the scales are derived from the weights. The cells are
    therefore shuffled once, and each sweep only replaces the weights table.
    """
    tables, (first_margin, *other_margins) = (
        IntermediateTables(cells_df.sparkSession),
        margins,
    )
    flat_df = tables.store(cells_df)
    if not num_sweeps or flat_df.isEmpty():
        return flat_df.withColumn(FACTOR, F.lit(1.0))
    class_index = (
        F.row_number().over(
            Window.partitionBy(group_col).orderBy(group_col, *other_margins)
        )
        - 1
    )
    classes_df = tables.store(
        flat_df.select(group_col, *other_margins)
        .distinct()
        .withColumn("_class", class_index)
    )
    # Each first-margin value has at most one cell per class.
    by_first_margin = (
        Lookup.measured(classes_df)
        .join_to(flat_df, [group_col, *other_margins])
        .groupBy(group_col, first_margin)
    )
    cell_list = F.collect_list(F.struct("*")).alias("_cells")
    nested_df = tables.store(
        by_first_margin.agg(F.sum(target_col).alias("_target"), cell_list)
    )

    ones = F.collect_list(F.lit(1.0))
    weights_df = tables.store(
        classes_df.groupBy(group_col).agg(ones.alias("_before"), ones.alias("_weights"))
    )
    # The number of weights is fixed. Double the estimate: as text, 1.0 is half a double's size.
    weights_size = 2 * Lookup.measured(weights_df).size
    tables.free(flat_df, classes_df)

    def scale_cells(weights_col: str) -> DataFrame:
        """Return the cells with the ``_scale`` that fits the first margin given ``weights_col``."""
        counts = F.transform(
            "_cells",
            lambda cell: cell[observed_col] * F.get(weights_col, cell["_class"]),
        )
        observed_total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
        weighted_df = Lookup(weights_df, weights_size).join_to(nested_df, [group_col])
        scaled_df = weighted_df.withColumn("_scale", F.col("_target") / observed_total)
        return scaled_df.select("_scale", "_weights", F.inline("_cells"))

    weight = F.get("_weights", "_class")
    for _ in range(num_sweeps):
        by_class = scale_cells("_weights").groupBy(
            group_col, *other_margins, "_class", weight.alias("_was")
        )
        observed_total = F.sum(F.col(observed_col) * F.col("_scale")).alias("_seen")
        totals_df = by_class.agg(observed_total, F.sum(target_col).alias("_target"))
        previous_df, weights_df = weights_df, tables.store(
            _compute_sweep_weights(totals_df, group_col, other_margins)
        )
        tables.free(previous_df)
    return scale_cells("_before").select(
        *cells_df.columns, (F.col("_scale") * weight).alias(FACTOR)
    )


def _compute_sweep_weights(
    classes_df: DataFrame, group_col: str, margins: Sequence[str]
) -> DataFrame:
    """Return each group's class weights before and after fitting the margins in order."""
    classes_df = classes_df.repartition(group_col).withColumn("_weight", F.col("_was"))
    for margin in margins:
        window = Window.partitionBy(group_col, margin)
        scale = F.sum("_target").over(window) / F.sum(
            F.col("_seen") * F.col("_weight")
        ).over(window)
        classes_df = classes_df.withColumn("_weight", F.col("_weight") * scale)
    sorted_classes = F.sort_array(F.collect_list(F.struct("_class", "_was", "_weight")))
    weight_arrays = [
        sorted_classes["_was"].alias("_before"),
        sorted_classes["_weight"].alias("_weights"),
    ]
    return classes_df.groupBy(group_col).agg(*weight_arrays)
