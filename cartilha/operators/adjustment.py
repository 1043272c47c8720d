"""Means per unit, such as a school, adjusted for the contexts in which it was observed.

Unit and context effects are fitted by ridge regression, minimising the squared residuals plus an
L2 penalty. The number of units is unbounded, but each unit effect has a closed form given the
context effects, and substituting it leaves one linear equation per context.

The input is aggregated once into *cells*: the count ``n`` and the ``total`` per unit and context.
The equations are built from the cells once, so the solver never rereads them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import ConvergenceError
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.lookups import Lookup
from cartilha.sources.scratch import IntermediateTables

RESIDUAL_TOLERANCE = 1e-11
# In exact arithmetic, the solver would need at most one iteration per equation.
STEPS_PER_EQUATION = 20


def adjusted_means(
    df: DataFrame,
    outcome_col: str,
    unit_col: str,
    context_cols: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Return ``row_count``, ``raw_mean`` and ``adjusted_mean`` (overall mean + effect) per unit.

    A context is a combination of ``context_cols`` values, none of which may be null. The linear
    system is never collected to the driver, regardless of its size.
    """
    intermediates = IntermediateTables(df.sparkSession)
    row_count = F.sum("n")
    total = F.sum("total")
    grouped = df.groupBy(
        F.col(unit_col).alias("unit"), F.struct(*context_cols).alias("context")
    )
    cells, metrics = intermediates.store_observing(
        grouped.agg(F.count("*").alias("n"), F.sum(outcome_col).alias("total")),
        mean=total / row_count,
    )
    mean = metrics["mean"] or 0.0
    effects = _solve_conjugate_gradient(
        _build_equations(cells, mean, penalty), intermediates
    )
    cells_with_effects = Lookup.measured(effects).join_to(cells, ["context"])

    explained = F.sum(F.col("n") * (mean + F.col("effect")))
    return cells_with_effects.groupBy(F.col("unit").alias(unit_col)).agg(
        row_count.alias("row_count"),
        (total / row_count).alias("raw_mean"),
        (mean + (total - explained) / (row_count + penalty)).alias("adjusted_mean"),
    )


def _build_equations(cells: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Build one equation per context: ``terms``, ``diagonal`` and right-hand side ``residual``.

    Two contexts share an off-diagonal term if at least one unit was observed in both.
    """
    n = F.col("n")
    residual = F.col("total") - mean * F.col("n")
    units = cells.groupBy("unit").agg(
        F.collect_list(F.struct(F.col("context").alias("other"), n.alias("m"))).alias(
            "measured"
        ),
        (F.sum(n) + penalty).alias("unit_size"),
        F.sum(residual).alias("unit_residual"),
    )
    share = n / F.col("unit_size")
    is_diagonal = F.col("context") == F.col("other")
    rhs_term = F.when(is_diagonal, residual - share * F.col("unit_residual"))
    coefficient = F.when(is_diagonal, F.sum(n) + penalty).otherwise(0) - F.sum(
        share * F.col("m")
    )
    return (
        cells.join(units, "unit")
        .select("*", F.inline("measured"))
        .groupBy("context", "other")
        .agg(coefficient.alias("weight"), F.sum(rhs_term).alias("residual"))
        .groupBy("context")
        .agg(
            F.collect_list(F.struct("other", "weight")).alias("terms"),
            F.sum(F.when(is_diagonal, F.col("weight"))).alias("diagonal"),
            F.sum("residual").alias("residual"),
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Solve for each context's ``effect`` using Jacobi-preconditioned conjugate gradients.

    Vectors are stored as columns. With the Chronopoulos and Gear (1989) variant, each iteration
    takes one shuffle and one write, which also collects both dot products as observed metrics.
    """
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    state = equations.withColumns(
        dict.fromkeys(["effect", "direction", "image"], F.lit(0.0))
    )
    previous_states, errors, alpha = [], [], 1.0
    while True:
        state, metrics = intermediates.store_observing(
            _with_matrix_vector_product(state),
            error=F.sum(residual * preconditioned),
            curvature=F.sum(F.col("response") * preconditioned),
            equations=F.count("*"),
        )
        intermediates.free(*previous_states)
        previous_states = [state]
        error = metrics["error"] or 0.0
        beta = error / errors[-1] if errors else 0.0
        errors.append(error)
        if error <= errors[0] * RESIDUAL_TOLERANCE**2:
            return state.select("context", "effect")
        if len(errors) > STEPS_PER_EQUATION * metrics["equations"]:
            raise ConvergenceError(f"the effects did not settle in {len(errors)} steps")

        alpha = error / (metrics["curvature"] - beta * error / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
            "direction": direction,
            "image": direction_matvec,
        }
        state = state.withColumns(updates).drop("response")


def _with_matrix_vector_product(state: DataFrame) -> DataFrame:
    """Add ``response``, the matrix times the preconditioned residual. Symmetry avoids a join."""
    products = state.select("residual", "diagonal", F.inline("terms")).select(
        F.col("other").alias("context"),
        (F.col("weight") * F.col("residual") / F.col("diagonal")).alias("response"),
    )
    passthrough = [
        F.first(name, ignorenulls=True).alias(name)
        for name in state.drop("context").columns
    ]
    return (
        union_by_name([state, products])
        .groupBy("context")
        .agg(*passthrough, F.sum("response").alias("response"))
    )
