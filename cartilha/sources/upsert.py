"""Upserts for table formats without native MERGE support.

Affected partitions are written once to a staging location and then swapped in. Assumes a single
writer per table.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.bounded import collect_bounded
from cartilha.sources.stores import TableStore

MAX_TOUCHED_PARTITIONS = 100_000


def upsert(
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition: str | None = None,
    keep: Column | None = None,
    version: str | None = None,
) -> None:
    """Merge ``changes`` into the table, inserting new keys and updating existing ones.

    ``changes`` must have unique, non-null keys. If given, ``partition`` must name a column
    determined by the key; only affected partitions are then read and rewritten. A change that
    fails the ``keep`` predicate deletes its key. An existing row is retained if its ``version``
    column is greater than the incoming row's. The operation is idempotent.
    """
    keep = F.lit(True) if keep is None else keep
    if not store.is_built(table):
        store.overwrite(table, changes.filter(keep), [partition] if partition else [])
    elif partition:
        affected_partitions = get_partition_values(changes, partition)
        existing_df = store.read(table).filter(
            partition_predicate(partition, affected_partitions)
        )
        merged_df = _merge_changes(existing_df, changes, keys, version).filter(keep)
        store.replace_partitions(table, merged_df, [partition], affected_partitions)
    else:
        store.overwrite(
            table,
            _merge_changes(store.read(table), changes, keys, version).filter(keep),
        )


def get_partition_values(df: DataFrame, partition: str) -> list:
    """Return the distinct values of the partition column in ``df``."""
    values = df.select(partition).distinct()
    return [
        row[0] for row in collect_bounded(values, MAX_TOUCHED_PARTITIONS, "partitions")
    ]


def partition_predicate(partition: str, values: Collection) -> Column:
    """Build a predicate that selects the given partitions and allows partition pruning."""
    return F.col(partition).isin(list(values)) if values else F.lit(False)


def _merge_changes(
    existing_df: DataFrame, changes: DataFrame, keys: Sequence[str], version: str | None
) -> DataFrame:
    row = F.struct(*existing_df.columns)
    old = F.col("_old")
    new = F.col("_new")
    old_df = existing_df.select(*keys, row.alias("_old"))
    joined_df = old_df.join(
        changes.select(*keys, row.alias("_new")), list(keys), "full"
    )
    keep_existing = new.isNull() | (
        old[version] > new[version] if version else F.lit(False)
    )
    return joined_df.select(
        F.when(keep_existing, old).otherwise(new).alias("row")
    ).select("row.*")
