"""Pass bounded amounts of data to Python: small results to the driver, or groups to tasks."""

from pyspark.sql import DataFrame, GroupedData, Row

from cartilha.errors import SizeLimitError
from cartilha.session import get_shuffle_partitions


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitError(f"expected at most {max_rows} {description}")
    return rows


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small, CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
