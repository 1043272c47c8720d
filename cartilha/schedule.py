"""Scheduler entry point that refreshes the entire lakehouse in a single namespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import TOTAL_EVENTS, STUDENTS
from cartilha.plans.lineage import GOLD_STUDENTS, bronze_table, silver_table
from cartilha.plans.refresh import batch_full_refresh
from cartilha.reports import dashboard
from cartilha.session import run_in_parallel
from cartilha.sources.stores import Location, open_store
from cartilha.streaming.landing import BRONZE_EVENTS, stream_land_events

__all__ = ["lakehouse_scheduled_run"]

PANELS = (
    dashboard.dashboard_headline,
    dashboard.dashboard_literacy_by_state,
    dashboard.dashboard_proficiency_by_state,
    dashboard.dashboard_top_municipalities,
    dashboard.dashboard_bottom_municipalities,
    dashboard.dashboard_literacy_by_dependency,
    dashboard.dashboard_municipality_detail,
)
COUNTED_TABLES = {
    "bronze_rows": bronze_table(STUDENTS),
    "silver_rows": silver_table(STUDENTS),
    "gold_rows": GOLD_STUDENTS,
    TOTAL_EVENTS: BRONZE_EVENTS,
}


def lakehouse_scheduled_run(
    spark: SparkSession, source: Location, deliveries: Sequence[int] | None = None
) -> DataFrame:
    """Refresh all layers, ingest the feed and write the dashboard tables in the source namespace.

    Each run processes all available deliveries, or fails if a specified one is missing. Each
    dashboard report is written to a table of the same name. Returns the row counts of the student
    tables and the Bronze events table, along with the headline metrics.
    """
    store = open_store(spark, source)
    batch_full_refresh(spark, store, store, deliveries)
    stream_land_events(spark, store, store)
    run_in_parallel(
        spark,
        lambda panel: store.overwrite(panel.__name__, panel(spark, store)),
        PANELS,
    )

    row_counts = run_in_parallel(
        spark, lambda name: store.read(COUNTED_TABLES[name]).count(), COUNTED_TABLES
    )
    count_cols = [
        F.lit(count).cast("long").alias(name) for name, count in row_counts.items()
    ]
    return store.read(dashboard.dashboard_headline.__name__).select(*count_cols, "*")
