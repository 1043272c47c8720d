"""Bronze layer: one table per entity with all raw delivered rows and lineage metadata."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    ENTITIES,
    ENTITY,
    ITEMS,
    INGESTED_AT,
    MUNICIPALITIES,
    ORIGIN,
    STATES,
    STUDENTS,
)
from cartilha.operators.cleaning import union_by_name
from cartilha.plans.lineage import (
    DEFAULT_ORIGIN,
    Lineage,
    LoadVersion,
    bronze_table,
    write_load_versions,
)
from cartilha.session import run_in_parallel
from cartilha.sources.deliveries import union_deliveries, read_deliveries
from cartilha.sources.stores import Location, TableStore, open_store

log = logging.getLogger(__name__)


def with_lineage(df: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Add source system and ingestion timestamp columns."""
    return df.withColumns({ORIGIN: F.lit(origin), INGESTED_AT: F.current_timestamp()})


def build_bronze(
    source: TableStore,
    lake: TableStore,
    entities: Sequence[str] = ENTITIES,
    deliveries: Sequence[int] | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> None:
    """Rebuild each entity's Bronze table from the given deliveries (all by default).

    Each table is overwritten in a single write without a shuffle. This replaces any complete or
    partial output from an earlier run, so reruns cannot duplicate or lose rows.
    """

    def rebuild_table(entity: str) -> None:
        table = bronze_table(entity)
        load_version = LoadVersion(
            Lineage(source, entity, deliveries).delivered, origin
        )
        delivery_dfs = read_deliveries(source, entity, deliveries)
        action = "replacing" if lake.names(table) else "creating"
        log.info("%s %s from deliveries %s", action, table, list(delivery_dfs))
        lake.overwrite(table, with_lineage(union_deliveries(delivery_dfs), origin))
        write_load_versions(lake, table, {entity: load_version})

    run_in_parallel(lake.spark, rebuild_table, entities)


def bronze_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    entities: Sequence[str] = ENTITIES,
    deliveries: Sequence[int] | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild Bronze and return counts of rows and distinct load times per entity and delivery."""
    lake = open_store(spark, target)
    build_bronze(open_store(spark, source), lake, entities, deliveries, origin)
    lineage_df = union_by_name(
        lake.read(bronze_table(entity)).select(
            F.lit(entity).alias(ENTITY), BATCH_ID, INGESTED_AT
        )
        for entity in entities
    )
    return lineage_df.groupBy(ENTITY, BATCH_ID).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(INGESTED_AT).alias("load_times"),
    )


def bronze_student(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild ``bronze_aluno`` from all student deliveries and return it."""
    return _rebuild_bronze_table(spark, source, target, STUDENTS, origin)


def bronze_municipality(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild ``bronze_municipio`` from all deliveries of the municipality lookup and return it."""
    return _rebuild_bronze_table(spark, source, target, MUNICIPALITIES, origin)


def bronze_state(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild ``bronze_estado`` from all deliveries of the state lookup and return it."""
    return _rebuild_bronze_table(spark, source, target, STATES, origin)


def bronze_item(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild ``bronze_item`` from all deliveries of test items and return it."""
    return _rebuild_bronze_table(spark, source, target, ITEMS, origin)


def _rebuild_bronze_table(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    entity: str,
    origin: str,
) -> DataFrame:
    lake = open_store(spark, target)
    build_bronze(open_store(spark, source), lake, [entity], origin=origin)
    return lake.read(bronze_table(entity))
