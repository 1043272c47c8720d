"""Approximate distinct counts of all assessed students and schools, using mergeable sketches.

Exact distinct counts are not additive across deliveries or territories. HyperLogLog sketches can be
merged, so each delivery is sketched once and every level is rolled up from the stored sketches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    LEVEL,
    LEVEL_CODE,
    MUNICIPALITY_CODE,
    SCHOOL_ID,
    STATE_CODE,
    STUDENT_ID,
    STUDENTS,
)
from cartilha.functions.reshaping import explode_levels
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location, open_store

COVERAGE_SKETCHES = "gold_cobertura_por_lote"

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
COUNTED_IDS = {"students": STUDENT_ID, "schools": SCHOOL_ID}


def build_coverage_sketches(assessed_df: DataFrame) -> DataFrame:
    """Compute a row count and HyperLogLog sketches per delivery, state and municipality."""
    sketches = [
        F.hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
        for name, id_col in COUNTED_IDS.items()
    ]
    grouped = assessed_df.groupBy(BATCH_ID, STATE_CODE, MUNICIPALITY_CODE)
    return grouped.agg(F.count("*").alias("row_count"), *sketches)


def estimate_coverage_by_level(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches into distinct count estimates at national, state and municipality level."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED_IDS
    ]
    return (
        sketches_df.select("*", explode_levels("brasil", "estado", "municipio"))
        .groupBy(LEVEL, LEVEL_CODE)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_distinct_coverage(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    deliveries: Sequence[int] | None = None,
) -> DataFrame:
    """Sketch the given deliveries (all by default) and estimate coverage from all stored sketches."""
    layers = Layers(spark, source, deliveries)
    lake = open_store(spark, target)
    batch_ids = deliveries or layers.lineage(STUDENTS).deliveries()
    sketches_df = build_coverage_sketches(layers.assessed())
    lake.replace_partitions(
        COVERAGE_SKETCHES, sketches_df, [BATCH_ID], covering=batch_ids
    )
    return estimate_coverage_by_level(lake.read(COVERAGE_SKETCHES))
