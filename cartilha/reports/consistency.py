"""Consistency checks across Gold tables, and restatements caused by later deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    ENTITIES,
    LITERATE_PERCENT,
    MEAN_SCORE,
    STATE_CODE,
    STUDENTS,
    TERRITORY_KEYS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.errors import MissingDataError
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.indicators import (
    MEASURES,
    PARTIAL_AGGREGATE_COLUMNS,
    finish,
    indicators,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cartilha.plans.gold import GOLD_TABLES, GRAINS
from cartilha.plans.layers import Layers, with_filled_codes
from cartilha.plans.lineage import (
    GOLD_STUDENTS,
    GOLD_TOTALS,
    silver_table,
    read_load_versions,
)
from cartilha.sources.scratch import materialize
from cartilha.sources.stores import Location, TableStore, open_store

SILVER_STUDENTS = silver_table(STUDENTS)
CHECKED_TABLES = (*GOLD_TABLES, GOLD_TOTALS)
# Floating-point summation order can change a rounded value by one unit in the last decimal place.
TOLERANCE = 0.015


def gold_consistency_check(spark: SparkSession, source: Location) -> DataFrame:
    """Return yearly student counts for stored Silver and each Gold table, with consistency flags.

    ``same_figures`` means every Gold row matches the measures recomputed from Silver, and
    ``same_refresh`` that all Gold tables have Silver's load versions. ``consistent`` requires both.

    Tables are overwritten one at a time, so an interrupted refresh or a single-table rebuild can
    leave them reflecting different deliveries. Run this on a lakehouse before publishing from it.
    """
    lake = open_store(spark, source)
    if missing_tables := [
        name for name in (SILVER_STUDENTS, *CHECKED_TABLES) if not lake.is_built(name)
    ]:
        raise MissingDataError(f"{lake} has no finished {', '.join(missing_tables)}")

    def sum_students(table: str, side: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("table") == table, F.col(side))))

    grouped = _reconcile_gold_with_silver(lake).groupBy(YEAR)
    checks_df = grouped.agg(
        sum_students(GOLD_STUDENTS, "expected").alias(SILVER_STUDENTS),
        *[sum_students(table, "stored").alias(table) for table in CHECKED_TABLES],
        F.bool_and("agrees").alias("same_figures"),
        F.lit(_has_consistent_load_versions(lake)).alias("same_refresh"),
    )
    return checks_df.withColumn(
        "consistent", F.col("same_figures") & F.col("same_refresh")
    )


def count_by_year(df: DataFrame) -> DataFrame:
    """Return row and student counts per year for a table of students or indicators."""
    student_count = (
        F.sum(TOTAL_STUDENTS) if TOTAL_STUDENTS in df.columns else F.count("*")
    )
    return df.groupBy(YEAR).agg(
        F.count("*").alias("row_count"), student_count.alias(TOTAL_STUDENTS)
    )


def gold_restatements(spark: SparkSession, source: Location) -> DataFrame:
    """Return the state indicators revised by a later delivery, with before and after values.

    A refresh silently overwrites past years, so this shows consumers which published values changed.
    """
    cumulative_window = Window.partitionBy(YEAR, STATE_CODE).orderBy(BATCH_ID)
    partials_df = compute_partial_aggregates(
        Layers(spark, source).assessed(), [YEAR, STATE_CODE, BATCH_ID]
    )
    snapshots_df = finish(
        partials_df.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in PARTIAL_AGGREGATE_COLUMNS
            }
        )
    )
    measures = (TOTAL_STUDENTS, MEAN_SCORE, LITERATE_PERCENT)
    previous_measures = [
        F.lag(measure).over(cumulative_window).alias(f"{measure}_before")
        for measure in measures
    ]
    comparison_df = snapshots_df.select(
        YEAR, STATE_CODE, BATCH_ID, *previous_measures, *measures
    )
    return comparison_df.filter(F.isnotnull(f"{TOTAL_STUDENTS}_before"))


def _has_consistent_load_versions(lake: TableStore) -> bool:
    silver_versions = {
        entity: read_load_versions(lake, silver_table(entity)).get(entity)
        for entity in ENTITIES
    }
    gold_versions = [read_load_versions(lake, table) for table in CHECKED_TABLES]
    return all(
        versions
        and versions == {entity: silver_versions[entity] for entity in versions}
        for versions in gold_versions
    )


def _reconcile_gold_with_silver(lake: TableStore) -> DataFrame:
    """Return Gold and Silver student counts per table and group, and whether all measures match."""
    base_keys = [YEAR, *TERRITORY_KEYS]
    partials_df = materialize(
        compute_partial_aggregates(
            with_filled_codes(lake.read(SILVER_STUDENTS)), base_keys
        )
    )
    gold_indicators = {
        GOLD_STUDENTS: (indicators(lake.read(GOLD_STUDENTS), base_keys), base_keys),
        GOLD_TOTALS: (finish(lake.read(GOLD_TOTALS)), base_keys),
        **{
            grain.table: (lake.read(grain.table), [YEAR, *grain.codes])
            for grain in GRAINS
        },
    }
    comparison_df = union_by_name(
        df.select(F.lit(table).alias("table"), *keys, F.struct(*MEASURES).alias(side))
        for table, (stored_df, keys) in gold_indicators.items()
        for side, df in (
            ("stored", stored_df),
            ("expected", finish(merge_partial_aggregates(partials_df, keys))),
        )
    )
    is_match = (F.count("stored") == 1) & (F.count("expected") == 1)
    for measure in MEASURES:
        stored = F.max(f"stored.{measure}")
        expected = F.max(f"expected.{measure}")
        is_match &= F.coalesce(
            F.abs(stored - expected) < TOLERANCE, stored.eqNullSafe(expected)
        )
    student_counts = [
        F.sum(f"{side}.{TOTAL_STUDENTS}").alias(side) for side in ("stored", "expected")
    ]
    return comparison_df.groupBy("table", *base_keys).agg(
        is_match.alias("agrees"), *student_counts
    )
