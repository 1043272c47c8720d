"""Single-pass logistic regression on binary features."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.errors import ConvergenceError
from cartilha.operators.bounded import collect_bounded

INTERCEPT = "intercept"
MAX_PATTERNS = 65_536
MAX_NEWTON_STEPS = 200
NEWTON_TOLERANCE = 1e-10


def fit_logistic_regression(
    df: DataFrame, label_col: str, features: Mapping[str, Column], l2_penalty: float
) -> DataFrame:
    """Fit a logistic regression of a 0/1 label on boolean features, treating null as false.

    Minimises the summed log loss plus ``l2_penalty / 2`` times the squared coefficients, excluding
    the intercept. Returns each ``term``, the ``row_count`` where it is true and its ``odds_ratio``.
    The result is empty unless both labels occur. Rows with identical features are aggregated, so
    there are at most ``2 ** len(features)`` patterns to fit, regardless of the row count.
    """
    feature_cols = [
        F.coalesce(expr, F.lit(False)).alias(name) for name, expr in features.items()
    ]
    counts_df = df.groupBy(*feature_cols).agg(F.count("*"), F.sum(label_col))
    patterns = np.array(
        collect_bounded(counts_df, MAX_PATTERNS, "patterns"), dtype=np.int64
    )
    *feature_values, counts, positives = patterns.reshape(-1, len(features) + 2).T

    schema = pa.schema(
        {"term": pa.string(), "row_count": pa.int64(), "odds_ratio": pa.float64()}
    )
    result = schema.empty_table()
    if 0 < positives.sum() < counts.sum():
        design = np.column_stack([np.ones_like(counts), *feature_values])
        odds_ratios = np.exp(
            _solve_newton_raphson(design, counts, positives, l2_penalty)
        )
        result = pa.table(
            [[INTERCEPT, *features], counts @ design, odds_ratios], schema=schema
        )
    return df.sparkSession.createDataFrame(result)


def _solve_newton_raphson(
    design: np.ndarray, counts: np.ndarray, positives: np.ndarray, l2_penalty: float
) -> np.ndarray:
    ridge = np.diag([0.0] + [l2_penalty] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (counts * probs - positives) + ridge @ coefficients
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so no pattern's log odds change by more than 1, which guarantees descent.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        # Test convergence on the predicted loss decrease: unlike step size, it is robust to rounding.
        if gradient @ step < NEWTON_TOLERANCE:
            return coefficients
    raise ConvergenceError(
        f"the coefficients did not settle in {MAX_NEWTON_STEPS} steps"
    )
