"""Full refresh of the batch pipeline, from raw deliveries to Gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import ENTITIES
from cartilha.plans.bronze import build_bronze
from cartilha.plans.gold import GOLD_TABLES, GoldBuilder
from cartilha.plans.lineage import DEFAULT_ORIGIN, bronze_table, silver_table
from cartilha.plans.silver import write_silver
from cartilha.session import run_in_parallel
from cartilha.sources.stores import Location, open_store, count_table_rows

BATCH_TABLES = (
    *map(bronze_table, ENTITIES),
    *map(silver_table, ENTITIES),
    *GOLD_TABLES,
)


def batch_full_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    deliveries: Sequence[int] | None = None,
    origin: str = DEFAULT_ORIGIN,
) -> DataFrame:
    """Rebuild the twelve Bronze, Silver and Gold tables and return their row counts.

    Each layer reads the stored upstream layer and every table is fully overwritten, so a run that
    fails at any point can safely be rerun. Data quality counts are logged.
    """
    lake = open_store(spark, target)
    build_bronze(open_store(spark, source), lake, ENTITIES, deliveries, origin)
    run_in_parallel(spark, lambda entity: write_silver(lake, lake, entity), ENTITIES)
    GoldBuilder.within(lake).everything()
    return count_table_rows(lake, BATCH_TABLES)
