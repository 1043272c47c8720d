"""Silver layer: deduplicate Bronze, filter out unassessed students and trim strings.

Silver is always built from stored Bronze tables: the source's if they are up to date, and
otherwise the target's, which are loaded first if they are missing a delivery.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import ENTITIES, ENTITY, ITEMS, MUNICIPALITIES, STATES, STUDENTS
from cartilha.functions.rules import has_score, is_present
from cartilha.operators.cleaning import (
    column_named,
    count_copies,
    lowercase_columns,
    trim_string_columns,
)
from cartilha.plans.bronze import build_bronze
from cartilha.plans.lineage import (
    DEFAULT_ORIGIN,
    Lineage,
    bronze_table,
    silver_table,
    write_load_versions,
    read_load_versions,
)
from cartilha.session import run_in_parallel
from cartilha.sources.stores import Location, TableStore, open_store

log = logging.getLogger(__name__)

# Row validation rules for each entity, applied in order and keyed by cleaning stage.
ROW_RULES = {STUDENTS: {"present": is_present, "scored": has_score}}

COPY_COUNT = "_copies"


@dataclass(frozen=True)
class CleaningReport:
    """A table's row counts after each cleaning stage and its null counts per column."""

    stage_counts: dict[str, int]
    null_counts: dict[str, int]


def stage_conditions(entity: str) -> dict[str, Column]:
    """Return the cumulative filter condition for each stage, starting with deduplication."""
    condition = F.lit(True)
    conditions = {"deduplicated": condition}
    for stage, rule in ROW_RULES.get(entity, {}).items():
        condition = conditions[stage] = condition & rule()
    return conditions


def passes_row_rules(entity: str) -> Column:
    """Return a predicate that is true for rows passing all of the entity's rules."""
    return list(stage_conditions(entity).values())[-1]


def stage_counters(entity: str) -> dict[str, Column]:
    """Return per-stage row count expressions over distinct rows and their ``COPY_COUNT``."""
    count_exprs = {
        stage: F.count_if(condition)
        for stage, condition in stage_conditions(entity).items()
    }
    return {"bronze": F.coalesce(F.sum(COPY_COUNT), F.lit(0)), **count_exprs}


def clean_bronze(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Lowercase column names, then filter, deduplicate and trim Bronze rows to produce Silver.

    Strings are trimmed after deduplication, so rows that differ only in padding are all kept.
    """
    return trim_string_columns(
        lowercase_columns(bronze_df).filter(passes_row_rules(entity)).distinct()
    )


def write_silver(source: TableStore, lake: TableStore, entity: str) -> CleaningReport:
    """Write Silver from the source's Bronze table and return the report saved in its metadata.

    The counts are observed during the write, so they need no extra pass over the data.
    """
    bronze_df = source.read(bronze_table(entity))
    versions = read_load_versions(source, bronze_table(entity))
    stage_observation = Observation()
    non_null_observation = Observation()
    stage_count_exprs = [
        expr.alias(stage) for stage, expr in stage_counters(entity).items()
    ]
    deduplicated_df = count_copies(lowercase_columns(bronze_df), COPY_COUNT).observe(
        stage_observation, *stage_count_exprs
    )
    silver_df = trim_string_columns(
        deduplicated_df.filter(passes_row_rules(entity)).drop(COPY_COUNT)
    )
    non_null_count_exprs = [
        F.count(column_named(name)).alias(name) for name in silver_df.columns
    ]

    table = silver_table(entity)
    lake.overwrite(
        table, silver_df.observe(non_null_observation, *non_null_count_exprs)
    )
    stage_counts = stage_observation.get
    *_, row_count = stage_counts.values()
    report = CleaningReport(
        stage_counts,
        {
            name: row_count - non_null_count
            for name, non_null_count in non_null_observation.get.items()
        },
    )
    write_load_versions(lake, table, versions, report=asdict(report))
    log.info("%s rows by stage: %s", table, report.stage_counts)
    log.info("%s nulls by column: %s", table, report.null_counts)
    return report


def build_silver(
    source: TableStore, lake: TableStore, entities: Sequence[str] = ENTITIES
) -> dict[str, CleaningReport]:
    """Rebuild the entities' Silver tables and return a cleaning report for each."""

    def rebuild(entity: str) -> CleaningReport:
        table = bronze_table(entity)
        lineage = Lineage(source, entity)
        if lineage.is_current(table):
            return write_silver(source, lake, entity)
        version = read_load_versions(lake, table).get(entity)
        if not lineage.admits(version):
            lineage.require_sources()
            build_bronze(
                source,
                lake,
                [entity],
                origin=version.origin if version else DEFAULT_ORIGIN,
            )
        return write_silver(lake, lake, entity)

    return run_in_parallel(lake.spark, rebuild, entities)


def silver_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Rebuild the Silver layer and return row counts per stage and null counts per column."""
    reports = build_silver(
        open_store(spark, source), open_store(spark, target), entities
    )
    metrics = [
        {ENTITY: entity, "measure": measure, "subject": subject, "row_count": count}
        for entity, report in reports.items()
        for measure, counts in (
            ("stage", report.stage_counts),
            ("nulls", report.null_counts),
        )
        for subject, count in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(metrics))


def silver_student(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load and clean the students into ``silver_aluno``: present, scored and deduplicated."""
    return _rebuild_silver_table(spark, source, target, STUDENTS)


def silver_municipality(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load and clean the municipality lookup into ``silver_municipio``."""
    return _rebuild_silver_table(spark, source, target, MUNICIPALITIES)


def silver_state(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load and clean the state lookup into ``silver_estado``."""
    return _rebuild_silver_table(spark, source, target, STATES)


def silver_item(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load and clean the test items into ``silver_item``."""
    return _rebuild_silver_table(spark, source, target, ITEMS)


def _rebuild_silver_table(
    spark: SparkSession, source: Location, target: Location | None, entity: str
) -> DataFrame:
    lake = open_store(spark, target)
    build_silver(open_store(spark, source), lake, [entity])
    return lake.read(silver_table(entity))
