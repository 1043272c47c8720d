"""Multilevel forecasting with a trend and effects that are shrunk towards zero.

A small school's history is noisy, and a new school has none. Each forecast therefore starts from
the prediction for the school's higher-level groups, and the school's own history is weighted by
its number of students.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.lookups import Lookup
from cartilha.sources.scratch import materialize

Level = tuple[str, ...]

# Row count at which a unit's effect is shrunk by half.
UNIT_PRIOR_STRENGTH = 10.0
# The trend is shrunk by half when this many rows are one period from their unit's mean time.
TREND_PRIOR_STRENGTH = 300.0


@dataclass(frozen=True)
class MultilevelModel:
    """A baseline prediction and a lookup table of additive group effects for each level."""

    baseline: float
    effects: Mapping[Level, Lookup]

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted outcome to each row. Unseen groups have an effect of zero."""
        df = df.withColumn(prediction_col, F.lit(self.baseline))
        for level, effects in self.effects.items():
            adjusted = F.col(prediction_col) + F.zeroifnull("_effect")
            df = (
                effects.join_to(df, level)
                .withColumn(prediction_col, adjusted)
                .drop("_effect")
            )
        return df


def fit_multilevel(
    history_df: DataFrame,
    outcome_col: str,
    lag_col: str,
    unit_col: str,
    levels: Mapping[Level, float],
) -> MultilevelModel | None:
    """Fit the model on rows from ``lag_col`` periods before the forecast, or return None if empty.

    ``levels`` maps each grouping above the unit to its prior strength: the number of units at which
    its effect is shrunk by half. Effects are fitted to the residuals in that order, the unit last.
    The input is scanned once; later steps use its aggregates by unit and level.
    """
    context_cols = list(dict.fromkeys(column for level in levels for column in level))
    cells_df = materialize(
        history_df.groupBy(unit_col, lag_col, *context_cols).agg(
            F.count("*").alias("n"), F.sum(outcome_col).cast("double").alias("total")
        )
    )
    baseline, trend = _estimate_baseline_and_trend(cells_df, lag_col, unit_col)
    if baseline is None:
        return None

    residual = F.col("total") - F.col("n") * (baseline - trend * F.col(lag_col))
    cells_df = cells_df.withColumn("residual", residual)
    contexts = Lookup.stored(
        _estimate_context_effects(cells_df, unit_col, context_cols, levels)
    )
    effects = {}
    for i, level in enumerate(levels):
        effects_df = contexts.rows.groupBy(*level).agg(
            F.max(f"effect_{i}").alias("_effect")
        )
        # A level has no more groups than there are contexts, so that size is an upper bound.
        effects[level] = Lookup(effects_df, contexts.size)

    joined_df = contexts.join_to(cells_df, context_cols)
    unexplained = F.sum(F.col("residual") - F.col("n") * F.col("explained"))
    unit_effect = (unexplained / (F.sum("n") + UNIT_PRIOR_STRENGTH)).alias("_effect")
    effects[(unit_col,)] = Lookup.stored(
        joined_df.filter(F.isnotnull(unit_col)).groupBy(unit_col).agg(unit_effect)
    )
    return MultilevelModel(baseline, effects)


def _estimate_baseline_and_trend(
    cells_df: DataFrame, lag_col: str, unit_col: str
) -> tuple[float | None, float | None]:
    """Return the mean extrapolated to lag 0 and the within-unit trend per period."""
    count = F.col("n")
    lag = F.col(lag_col)
    total = F.col("total")
    mean_lag = F.sum(count * lag) / F.sum(count)
    units_df = cells_df.groupBy(unit_col).agg(
        F.sum(count).alias("n"),
        F.sum(total).alias("total"),
        mean_lag.alias(lag_col),
        (F.sum(count * lag * lag) - mean_lag * F.sum(count * lag)).alias("age_spread"),
        (mean_lag * F.sum(total) - F.sum(total * lag)).alias("gain"),
    )
    trend = F.sum("gain") / (F.sum("age_spread") + TREND_PRIOR_STRENGTH)
    return tuple(
        units_df.agg(F.sum(total) / F.sum(count) + trend * mean_lag, trend).first()
    )


def _estimate_context_effects(
    cells_df: DataFrame,
    unit_col: str,
    context_cols: Sequence[str],
    levels: Mapping[Level, float],
) -> DataFrame:
    """Return each level's effect, and their sum as ``explained``, per combination of levels.

    Each unit's weight is at most 1, so a large unit cannot dominate its group. The windows run over
    code combinations, so their size is independent of the row and unit counts.
    """
    row_weight = 1 / (
        F.sum("n").over(Window.partitionBy(unit_col)) + UNIT_PRIOR_STRENGTH
    )
    contexts_df = (
        cells_df.withColumns(
            {"n": F.col("n") * row_weight, "residual": F.col("residual") * row_weight}
        )
        .groupBy(*context_cols)
        .agg(F.sum("n").alias("n"), F.sum("residual").alias("residual"))
        .withColumn("explained", F.lit(0.0))
    )
    unexplained = F.sum(F.col("residual") - F.col("n") * F.col("explained"))
    for i, (level, prior_strength) in enumerate(levels.items()):
        window = Window.partitionBy(*level)
        effect_col = f"effect_{i}"
        shrunk_effect = unexplained.over(window) / (
            F.sum("n").over(window) + prior_strength
        )
        contexts_df = contexts_df.withColumn(effect_col, shrunk_effect)
        contexts_df = contexts_df.withColumn(
            "explained", F.col("explained") + F.col(effect_col)
        )
    return contexts_df.drop("n", "residual")
