"""Top-N rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import RANK


def rank_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based rank as the first column.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(RANK), "*")
