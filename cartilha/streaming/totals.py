"""Maintain running literacy totals, applying each micro-batch exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import TERRITORY_KEYS, YEAR
from cartilha.functions.rules import fill_missing_codes
from cartilha.operators.indicators import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cartilha.sources.stores import TableStore
from cartilha.sources.upsert import partition_predicate, get_partition_values
from cartilha.streaming.runner import BATCH

GROUP_KEYS = [YEAR, *TERRITORY_KEYS]


def add_to_totals(
    lake: TableStore, table: str, events: DataFrame, number: int
) -> DataFrame:
    """Merge a batch of assessed events into the stored aggregates and return the updated groups.

    Each group records the last batch ID (``number``) applied to it, so replays are ignored.
    """
    filled_df = events.withColumns(fill_missing_codes(*TERRITORY_KEYS))
    totals_df = compute_partial_aggregates(filled_df, GROUP_KEYS).withColumn(
        BATCH, F.lit(number)
    )
    partition_filter = partition_predicate(YEAR, get_partition_values(events, YEAR))
    if lake.is_built(table):
        existing_df = lake.read(table).filter(partition_filter)
        new_df = totals_df.join(
            existing_df.filter(F.col(BATCH) >= number), GROUP_KEYS, "left_anti"
        )
        totals_df = merge_partial_aggregates(
            existing_df.unionByName(new_df), GROUP_KEYS, F.max(BATCH).alias(BATCH)
        )
    lake.replace_partitions(table, totals_df, [YEAR])
    return (
        lake.read(table).filter(partition_filter & (F.col(BATCH) == number)).drop(BATCH)
    )
