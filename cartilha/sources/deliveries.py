"""Readers for source tables, one per entity and delivery, named ``df_<entity>_<delivery>``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import BATCH_ID
from cartilha.errors import MissingDataError
from cartilha.operators.cleaning import column_named, lowercase_columns, union_by_name
from cartilha.session import run_in_parallel
from cartilha.sources.stores import TableStore


def list_delivery_tables(source: TableStore, entity: str) -> dict[int, str]:
    """Return an entity's delivery table names keyed by batch ID, oldest first."""
    prefix = f"df_{entity}_"
    suffixes = [name.removeprefix(prefix) for name in source.names(f"{prefix}*")]
    numeric_suffixes = sorted(filter(str.isdecimal, suffixes), key=int)
    return {int(suffix): prefix + suffix for suffix in numeric_suffixes}


def require_delivery_tables(source: TableStore, entity: str) -> dict[int, str]:
    """Like :func:`list_delivery_tables`, but raise ``MissingDataError`` if no tables exist."""
    if not (tables := list_delivery_tables(source, entity)):
        raise MissingDataError(f"no table named df_{entity}_<delivery> in {source}")
    return tables


def read_deliveries(
    source: TableStore, entity: str, deliveries: Sequence[int] | None = None
) -> dict[int, DataFrame]:
    """Read the given deliveries of an entity (all by default), each with its own schema."""
    tables = require_delivery_tables(source, entity)
    batch_ids = sorted(deliveries or tables)
    if missing_ids := [batch_id for batch_id in batch_ids if batch_id not in tables]:
        raise MissingDataError(
            f"{source} lacks the deliveries {missing_ids} of {entity}"
        )
    return run_in_parallel(
        source.spark, lambda batch_id: source.read(tables[batch_id]), batch_ids
    )


def union_deliveries(delivery_dfs: Mapping[int, DataFrame]) -> DataFrame:
    """Union deliveries by case-insensitive column name, adding the batch ID as the last column.

    The batch ID is required because cleaning deduplicates only within a delivery.
    """
    union_df = union_by_name(
        lowercase_columns(df).withColumn(BATCH_ID, F.lit(batch_id))
        for batch_id, df in delivery_dfs.items()
    )
    ordered_cols = sorted(union_df.columns, key=lambda name: name == BATCH_ID)
    return union_df.select(*map(column_named, ordered_cols))
