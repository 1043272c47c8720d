"""Gold layer: enriched student rows and yearly indicators at three geographic levels.

Gold is always built from stored Silver tables: the source's if they are current, otherwise the
target's. A Silver table missing from the target is written first, but is never overwritten.
"""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    NOT_LITERATE_PERCENT,
    GEO_DIMENSIONS,
    PRESENCE,
    SCHOOL_ID,
    SCORE,
    STATE_CODE,
    STUDENT_ID,
    STUDENTS,
    TERRITORY_KEYS,
    YEAR,
    GeoDimension,
)
from cartilha.errors import RowReconciliationError, StaleLayerError
from cartilha.functions.labels import build_label_columns
from cartilha.functions.rules import fill_missing_codes
from cartilha.operators.indicators import (
    finish,
    indicators,
    merge_partial_aggregates,
    compute_partial_aggregates,
    with_yoy_changes,
)
from cartilha.operators.places import (
    PlaceNames,
    join_names_to_aggregates,
    join_names_to_facts,
    deduplicate_place_names,
)
from cartilha.plans.layers import Layers, with_filled_codes
from cartilha.plans.lineage import (
    GOLD_STUDENTS,
    GOLD_TOTALS,
    LoadVersion,
    silver_table,
    write_load_versions,
    read_load_versions,
)
from cartilha.session import run_in_parallel
from cartilha.sources.stores import Location, TableStore, open_store, count_table_rows

log = logging.getLogger(__name__)

STUDENT_COLUMNS = (
    STUDENT_ID,
    SCHOOL_ID,
    YEAR,
    *TERRITORY_KEYS,
    SCORE,
    LITERACY_FLAG,
    PRESENCE,
)


@dataclass(frozen=True)
class Grain:
    """An indicator table and the code columns that, with the year, form its primary key."""

    table: str
    codes: tuple[str, ...]

    @property
    def places(self) -> list[GeoDimension]:
        """The geographic dimensions whose names are included in the table."""
        return [dim for dim in GEO_DIMENSIONS if dim.code in self.codes]


MUNICIPALITY_GRAIN = Grain("gold_indicador_municipio", TERRITORY_KEYS)
STATE_GRAIN = Grain("gold_indicador_estado", (STATE_CODE,))
NATION_GRAIN = Grain("gold_indicador_brasil", ())
GRAINS = (MUNICIPALITY_GRAIN, STATE_GRAIN, NATION_GRAIN)
GOLD_TABLES = (GOLD_STUDENTS, *(grain.table for grain in GRAINS))


def enrich_students(assessed_df: DataFrame, names: PlaceNames) -> DataFrame:
    """Select the published columns and add place names and labels to each assessed row."""
    return join_names_to_facts(assessed_df.select(*STUDENT_COLUMNS), names).withColumns(
        build_label_columns()
    )


def validate_row_count(rows_before: int, rows_after: int) -> None:
    """Log the student row counts before and after enrichment, and raise if they differ."""
    log.info("students before enrichment: %d, after: %d", rows_before, rows_after)
    if rows_before != rows_after:
        raise RowReconciliationError(
            f"enrichment turned {rows_before} student rows into {rows_after}"
        )


def write_gold_students(
    lake: TableStore, assessed_df: DataFrame, names: PlaceNames
) -> None:
    """Write the enriched students partitioned by year, and reconcile the row count.

    Each task writes directly to the year partitions, because repartitioning by year would send a
    whole year to one task. Neither count reads any column data.
    """
    lake.overwrite(GOLD_STUDENTS, enrich_students(assessed_df, names), [YEAR])
    before_and_after = [assessed_df, lake.read(GOLD_STUDENTS)]
    validate_row_count(
        *run_in_parallel(lake.spark, lambda df: df.count(), before_and_after).values()
    )


def write_indicators(
    lake: TableStore, grain: Grain, partials_df: DataFrame, names: PlaceNames
) -> None:
    """Write a grain's table, partitioned by year, from partial aggregates at that grain or finer.

    Names are joined after aggregation to avoid shuffling them with the student rows.
    """
    yearly_df = with_yoy_changes(
        finish(merge_partial_aggregates(partials_df, [YEAR, *grain.codes])), grain.codes
    )
    enriched_df = join_names_to_aggregates(
        yearly_df, {dim: names[dim] for dim in grain.places}
    )
    lake.overwrite(grain.table, enriched_df, [YEAR])


class GoldBuilder:
    """Writes Gold tables from stored Silver tables and records their upstream load versions.

    ``silver_stores`` maps the student entity and each required lookup entity to its store.
    """

    def __init__(self, silver_stores: Mapping[str, TableStore], lake: TableStore):
        self._lake, self._stamps = lake, {}
        silver_dfs = {
            entity: store.read(silver_table(entity))
            for entity, store in silver_stores.items()
        }
        for entity, store in silver_stores.items():
            self._stamps |= read_load_versions(store, silver_table(entity))
        self._assessed = with_filled_codes(silver_dfs[STUDENTS])
        dims = [dim for dim in GEO_DIMENSIONS if dim.entity in silver_dfs]
        self._names = {
            dim: deduplicate_place_names(silver_dfs[dim.entity], dim) for dim in dims
        }

    @classmethod
    def within(cls, lake: TableStore) -> "GoldBuilder":
        """Create a builder from the lakehouse's own Silver tables, without a freshness check."""
        return cls(
            dict.fromkeys([STUDENTS, *(dim.entity for dim in GEO_DIMENSIONS)], lake),
            lake,
        )

    @classmethod
    def of(
        cls,
        source: Location,
        lake: TableStore,
        dims: Sequence[GeoDimension] = GEO_DIMENSIONS,
    ) -> "GoldBuilder":
        """Create a builder from Silver tables in sync with the source, or raise ``StaleLayerError``."""
        layers = Layers(lake.spark, source)
        entities = [STUDENTS, *(dim.entity for dim in dims)]
        return cls(
            run_in_parallel(
                lake.spark, partial(_ensure_current_silver, layers, lake), entities
            ),
            lake,
        )

    def students(self) -> None:
        """Write ``gold_aluno``."""
        write_gold_students(self._lake, self._assessed, self._names)
        write_load_versions(self._lake, GOLD_STUDENTS, self._stamps)

    def tallies(self) -> None:
        """Write the partial aggregates shared by all grains and the dashboard."""
        self._lake.overwrite(
            GOLD_TOTALS,
            compute_partial_aggregates(self._assessed, [YEAR, *TERRITORY_KEYS]),
        )
        write_load_versions(self._lake, GOLD_TOTALS, self._stamps)

    def indicators(self, grain: Grain) -> None:
        """Write a grain's table, skipping the student scan if the stored aggregates are current."""
        totals_version = read_load_versions(self._lake, GOLD_TOTALS).get(STUDENTS)
        if totals_version and totals_version == self._stamps.get(STUDENTS):
            partials_df = self._lake.read(GOLD_TOTALS)
        else:
            partials_df = compute_partial_aggregates(
                self._assessed, [YEAR, *grain.codes]
            )
        write_indicators(self._lake, grain, partials_df, self._names)
        write_load_versions(self._lake, grain.table, self._stamps)

    def everything(self) -> None:
        """Write all Gold tables, aggregating the students once for all three grains."""

        def write_indicator_tables() -> None:
            self.tallies()
            run_in_parallel(self._lake.spark, self.indicators, GRAINS)

        run_in_parallel(
            self._lake.spark, operator.call, [self.students, write_indicator_tables]
        )


def latest_year_by_school(lake: TableStore) -> DataFrame:
    """Return per-school indicators, reading only the latest year partition of ``gold_aluno``."""
    is_latest = F.col(YEAR) == F.lit(lake.last_partition(GOLD_STUDENTS, YEAR))
    students_df = (
        lake.read(GOLD_STUDENTS)
        .filter(is_latest)
        .withColumns(fill_missing_codes(SCHOOL_ID))
    )
    return indicators(students_df, [SCHOOL_ID, YEAR]).drop(NOT_LITERATE_PERCENT)


def gold_refresh(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rebuild the Gold layer and return the row counts of its four tables."""
    lake = open_store(spark, target)
    GoldBuilder.of(source, lake).everything()
    return count_table_rows(lake, GOLD_TABLES)


def gold_student(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build ``gold_aluno``: every assessed student with place names and readable labels."""
    lake = open_store(spark, target)
    builder = GoldBuilder.of(source, lake)
    builder.students()
    if lake.is_built(GOLD_TOTALS):
        builder.tallies()
    return lake.read(GOLD_STUDENTS)


def gold_indicator_municipality(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build yearly indicators and year-over-year changes per municipality and school network."""
    return _rebuild_indicators(source, open_store(spark, target), MUNICIPALITY_GRAIN)


def gold_indicator_state(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build yearly indicators and year-over-year changes per state."""
    return _rebuild_indicators(source, open_store(spark, target), STATE_GRAIN)


def gold_indicator_nation(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build national yearly indicators and year-over-year changes."""
    return _rebuild_indicators(source, open_store(spark, target), NATION_GRAIN)


def gold_latest_year_read(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build ``gold_aluno``, then summarise its latest year per school."""
    lake = open_store(spark, target)
    gold_student(spark, source, lake)
    return latest_year_by_school(lake)


def _rebuild_indicators(source: Location, lake: TableStore, grain: Grain) -> DataFrame:
    GoldBuilder.of(source, lake, grain.places).indicators(grain)
    return lake.read(grain.table)


def _ensure_current_silver(layers: Layers, lake: TableStore, entity: str) -> TableStore:
    """Return the store with the entity's current Silver table, writing the table if missing."""
    table = silver_table(entity)
    lineage = layers.lineage(entity)
    if lineage.is_current(table):
        return layers.store
    if not lake.is_built(table):
        lake.overwrite(table, layers.silver(entity))
        write_load_versions(
            lake, table, {entity: lineage.stamp or LoadVersion(lineage.delivered)}
        )
    elif not lineage.admits(read_load_versions(lake, table).get(entity)):
        raise StaleLayerError(
            f"{table} in {lake} is behind {layers.store}; refresh Silver first"
        )
    return lake
