"""Broadcast and salted joins between a large, skewed table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cartilha.operators.cleaning import column_named
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize

BROADCAST_LIMIT_KEY = "spark.cartilha.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_SALTS = 4096
STREAM_SALTS = 32

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and an upper bound on its size in bytes as a hash table."""

    rows: DataFrame
    size: int

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from a cheap-to-recompute DataFrame. Estimating its size runs a job."""
        return cls(df, df.agg(_estimate_total_bytes(df)).first()[0])

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Materialize an expensive lookup in scratch space, estimating its size on write."""
        observation = Observation()
        materialized = materialize(
            df.observe(observation, _estimate_total_bytes(df).alias("size"))
        )
        return cls(materialized, observation.get["size"])

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a batch or streaming DataFrame to the lookup, avoiding skew from hot keys.

        A lookup that fits under ``spark.cartilha.broadcastLimitBytes`` is broadcast, so ``df`` is
        not shuffled; otherwise the join is salted. ``how`` must be a join type that drops
        unmatched lookup rows.
        """
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
        if self.size <= int(limit):
            return df.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(df, self.rows, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    A stream's hot keys are not known in advance, so all of its keys are salted, with fewer salts.
    The salt derives from the input partition id, which distributes even identical rows and stays
    deterministic across task retries.
    """
    max_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    if df.isStreaming:
        num_salts = F.lit(min(max_salts, STREAM_SALTS))
    else:
        num_salts = F.when(_is_hot_key(df, keys, 1 / max_salts), max_salts).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper estimate of the rows' size in a hash table."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(column_named(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _is_hot_key(df: DataFrame, keys: Sequence[str], support: float) -> Column:
    """Flag up to ``1 / support`` keys, including all whose share of rows exceeds ``support``."""
    # Hash keys as strings so both sides of the join agree, even if their integer widths differ.
    key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
    hot_hashes = df.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    return key_hash.isin(hot_hashes)
