"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.lookups import salted_join
from cartilha.sources.scratch import IntermediateTables


def edge_columns(src: Column | str, dst: Column | str) -> list[Column]:
    """Return an undirected edge's endpoints in canonical order, as ``high`` and ``low``."""
    return [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node (``high``) to its component's minimum node (``low``), omitting the minimum.

    ``links`` is an edge list with ``high > low`` and may contain duplicates. The iteration count
    is logarithmic in component size, and no step collects a node's neighbours in a single task.
    """
    intermediates = IntermediateTables(links.sparkSession)
    previous_dfs = []
    unchanged_steps = 0
    step = _small_star
    next_step = _large_star
    while unchanged_steps < 2:
        links, metrics = intermediates.store_observing(
            step(links), moved=F.count_if("moved")
        )
        intermediates.free(*previous_dfs)
        previous_dfs = [links]
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return links.select("high", "low")


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the given endpoint's minimum neighbour to each edge, or null if none is smaller."""
    min_neighbours_df = links.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("smallest")
    )
    return salted_join(links, min_neighbours_df, [endpoint_col], "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(links, "low")
    grouped_edges = joined_df.groupBy(
        "high", F.coalesce("smallest", "low").alias("low")
    )
    return grouped_edges.agg(F.bool_or(F.col("smallest").isNotNull()).alias("moved"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum smaller neighbour."""
    joined_df = _with_min_neighbour(links, "high")
    is_moved = F.col("low") != F.col("smallest")
    high = F.when(is_moved, F.col("low")).otherwise(F.col("high"))
    rewired_df = joined_df.select(
        high.alias("high"), F.col("smallest").alias("low"), is_moved.alias("moved")
    )
    return rewired_df.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
