"""Cluster bootstrap standard errors, computed by resampling whole units such as schools."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import percent
from cartilha.operators.bounded import repartition_and_group
from cartilha.operators.lookups import Lookup
from cartilha.sources.scratch import materialize

BLOCK_SIZE = 4_096


def bootstrap_percent(
    units: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    numerator: str,
    denominator: str,
    num_resamples: int,
    seed: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each group's ``units`` count, numerator and denominator sums, and ``standard_error``.

    The statistic is ``numerator`` as a percentage of ``denominator``, both bigint columns. Units
    (one row each) are sampled with replacement. The standard error is null for single-unit groups.

    Each group is hashed into blocks of about ``block_size`` units. Each resample allocates its
    draws across the blocks with one multinomial, then samples within each block. This is equivalent
    to the standard bootstrap at any size, without loading a whole group into one task or shuffling
    draws. Seeds derive from the group and block, so row order and retries do not affect results.
    """
    units = materialize(units)
    aggs = (
        F.count("*").alias("units"),
        F.sum(numerator).alias(numerator),
        F.sum(denominator).alias(denominator),
    )
    totals = Lookup.stored(units.groupBy(*group_cols).agg(*aggs))
    group_sizes = Lookup(totals.rows.select(*group_cols, "units"), totals.size)
    block_id = F.pmod(
        F.xxhash64(F.lit(seed), unit_col), F.ceil(F.col("units") / block_size)
    )
    assigned = group_sizes.join_to(units, group_cols).withColumn("block", block_id)

    block_sizes = (
        assigned.groupBy(*group_cols, "block")
        .agg(F.count("*").alias("size"))
        .groupBy(*group_cols)
    )
    layouts = block_sizes.agg(
        F.sort_array(F.collect_list(F.struct("block", "size"))).alias("layout")
    )
    members = F.sort_array(F.collect_list(F.struct(numerator, denominator))).alias(
        "members"
    )
    blocks = (
        Lookup.stored(layouts)
        .join_to(
            repartition_and_group(assigned, *group_cols, "block").agg(members),
            group_cols,
        )
        .withColumn("seed", F.xxhash64(F.lit(seed), *group_cols))
    )
    errors = (
        _resampled_sums(blocks, group_cols, [numerator, denominator], num_resamples)
        .groupBy(*group_cols, "resample")
        .agg(percent(F.sum(numerator), F.sum(denominator)).alias("percent"))
        .groupBy(*group_cols)
        .agg(_deterministic_stddev(F.collect_list("percent")).alias("standard_error"))
    )
    standard_error = F.when(F.col("units") > 1, F.col("standard_error"))
    return totals.rows.join(errors, list(group_cols)).withColumn(
        "standard_error", standard_error
    )


def _resampled_sums(
    blocks: DataFrame,
    group_cols: Sequence[str],
    count_cols: Sequence[str],
    num_resamples: int,
) -> DataFrame:
    """Return the group keys and the sums over sampled units for each block and ``resample``."""

    def resample_block(block: pa.StructScalar) -> pa.RecordBatch:
        block_ids, sizes = (
            field.to_numpy() for field in block["layout"].values.flatten()
        )
        block_idx = block_ids.searchsorted(block["block"].as_py())
        seed = block["seed"].as_py() % 2**64
        draw_counts = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )
        offsets = np.cumulative_sum(draw_counts[:, block_idx], include_initial=True)
        sample_idx = np.random.default_rng([seed, block_idx + 1]).integers(
            sizes[block_idx], size=offsets[-1]
        )

        def sum_by_resample(name: str) -> np.ndarray:
            values = block["members"].values.field(name).to_numpy()[sample_idx]
            return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])

        keys = {name: pa.repeat(block[name], num_resamples) for name in group_cols}
        resample_ids = {"resample": np.arange(num_resamples)}
        return pa.record_batch(
            keys | {name: sum_by_resample(name) for name in count_cols} | resample_ids
        )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            resample_block(block)
            for batch in batches
            for block in batch.to_struct_array()
        )

    columns_ddl = ", ".join(f"{name} long" for name in (*count_cols, "resample"))
    return blocks.mapInArrow(
        resample_batches, f"{blocks.select(*group_cols).schema.toDDL()}, {columns_ddl}"
    )


def _deterministic_stddev(values: Column) -> Column:
    """Return an array's standard deviation, summing in sorted order for bitwise reproducibility."""
    offsets = F.transform(
        F.sort_array(values), lambda value: value - F.array_min(values)
    )
    total = F.aggregate(offsets, F.lit(0.0), lambda acc, value: acc + value)
    sum_squares = F.aggregate(
        offsets, F.lit(0.0), lambda acc, value: acc + value * value
    )
    return F.sqrt((sum_squares - total * total / F.size(values)) / (F.size(values) - 1))
