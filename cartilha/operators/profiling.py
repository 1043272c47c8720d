"""Single-pass column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literals import array_literal
from cartilha.operators.cleaning import column_named


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``data_type``, ``null_count`` and ``row_count`` for each column."""
    names, types = zip(*df.dtypes)
    counts_df = df.agg(
        F.array(*[F.count(column_named(name)) for name in names]).alias("filled"),
        F.count("*").alias("row_count"),
    )
    index = F.col("index")
    return counts_df.select(
        F.posexplode("filled").alias("index", "filled"), "row_count"
    ).select(
        array_literal(names, "string")[index].alias("column_name"),
        array_literal(types, "string")[index].alias("data_type"),
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "row_count",
    )
