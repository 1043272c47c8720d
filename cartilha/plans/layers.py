"""Read access to the layers for reports, models and the Gold build."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    INGESTED_AT,
    LOCATION,
    ORIGIN,
    STUDENTS,
    TERRITORY_KEYS,
    YEAR,
    GeoDimension,
)
from cartilha.functions.rules import fill_missing_codes, is_assessed
from cartilha.operators.indicators import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cartilha.operators.places import PlaceNames, deduplicate_place_names
from cartilha.plans.bronze import with_lineage
from cartilha.plans.lineage import (
    GOLD_STUDENTS,
    GOLD_TOTALS,
    Lineage,
    bronze_table,
    silver_table,
    read_load_versions,
)
from cartilha.plans.silver import CleaningReport, clean_bronze, passes_row_rules
from cartilha.session import run_in_parallel
from cartilha.sources.deliveries import union_deliveries, read_deliveries
from cartilha.sources.stores import Location, open_store

log = logging.getLogger(__name__)


class Layers:
    """Reader for the assessment tables at one location, whether or not they are materialized.

    A layer is read from its table if that is up to date with all upstream data, and is otherwise
    recomputed, so a stale table never hides a newer delivery.

    The same report can therefore run on a folder of raw deliveries or on a refreshed lakehouse,
    where it reads only the columns it needs and skips the expensive deduplication shuffle.
    ``deliveries`` filters every table to the rows of those deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        deliveries: Sequence[int] | None = None,
    ):
        self.store = open_store(spark, location)
        self.deliveries = deliveries
        self._consolidated: dict[str, DataFrame] = {}
        self._lineages: dict[str, Lineage] = {}

    def lineage(self, entity: str) -> Lineage:
        """Return an entity's lineage at this location, cached on first access."""
        if entity not in self._lineages:
            self._lineages[entity] = Lineage(self.store, entity, self.deliveries)
        return self._lineages[entity]

    def of_delivery(self, batch_id: int | None = None) -> "Layers":
        """Return these layers filtered to one delivery, by default the latest student delivery."""
        if batch_id is None:
            batch_id = self.lineage(STUDENTS).deliveries()[-1]
        return Layers(self.store.spark, self.store, [batch_id])

    def has_silver(self, entity: str) -> bool:
        """Return whether an entity's Silver table exists and is up to date."""
        return self.lineage(entity).is_current(silver_table(entity))

    def cleaning_report(self, entity: str) -> CleaningReport | None:
        """Return the counts observed when the current Silver table was written, if available."""
        if self.deliveries or not self.has_silver(entity):
            return None
        report_metadata = self.store.notes(silver_table(entity)).get("report")
        return report_metadata and CleaningReport(**report_metadata)

    def delivered(self, entity: str) -> DataFrame:
        """Return an entity's raw rows with batch IDs: Bronze without its constant load metadata."""
        if self.lineage(entity).is_current(bronze_table(entity)):
            return self._stored(bronze_table(entity)).drop(ORIGIN, INGESTED_AT)
        if entity not in self._consolidated:
            self.lineage(entity).require_sources()
            delivery_dfs = read_deliveries(self.store, entity, self.deliveries)
            self._consolidated[entity] = union_deliveries(delivery_dfs)
        return self._consolidated[entity]

    def silver(
        self, entity: str, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return an entity's cleaned rows, applying ``row_filter`` before any shuffle."""
        if self.has_silver(entity):
            return row_filter(self._stored(silver_table(entity)))

        def filter_and_clean(df: DataFrame) -> DataFrame:
            return clean_bronze(row_filter(df.filter(passes_row_rules(entity))), entity)

        if self.lineage(entity).is_current(bronze_table(entity)):
            return filter_and_clean(self._stored(bronze_table(entity)))
        # Add the lineage columns last to keep them out of the shuffle.
        return with_lineage(filter_and_clean(self.delivered(entity)))

    def listed(self) -> DataFrame:
        """Return deduplicated students, including absent and unscored ones; missing codes are 0."""
        return with_filled_codes(self.delivered(STUDENTS).distinct())

    def assessed(self) -> DataFrame:
        """Return the Silver students, who are all present and scored; missing codes are 0."""
        return with_filled_codes(self.silver(STUDENTS))

    def assessed_with_copies(self) -> DataFrame:
        """Like :meth:`assessed`, but without a shuffle, for queries unaffected by duplicates."""
        if self.has_silver(STUDENTS):
            return self.assessed()
        return with_filled_codes(self.delivered(STUDENTS).filter(is_assessed()))

    def tallies(self, *keys: str) -> DataFrame:
        """Return partial aggregates of assessed students by year, territory codes, or both.

        If Gold is up to date, its stored aggregates are used and no student rows are read.
        """
        partials_df = self._gold_tallies
        return (
            compute_partial_aggregates(self.assessed(), keys)
            if partials_df is None
            else merge_partial_aggregates(partials_df, keys)
        )

    def territories(self) -> DataFrame:
        """Return the year and territory keys of assessed students, possibly with duplicates."""
        partials_df = self._gold_tallies
        return (
            self.assessed_with_copies() if partials_df is None else partials_df
        ).select(YEAR, *TERRITORY_KEYS)

    @cached_property
    def latest_year(self) -> int | None:
        """The latest year with assessed students. Triggers a Spark job on first access."""
        return self.assessed_with_copies().agg(F.max(YEAR)).first()[0]

    def names(self, *dimensions: GeoDimension) -> PlaceNames:
        """Return the official names for the given geographic dimensions, one row per code."""
        lookups = run_in_parallel(self.store.spark, self.lookup, dimensions)
        return {
            dimension: deduplicate_place_names(lookup_df, dimension)
            for dimension, lookup_df in lookups.items()
        }

    def lookup(self, dimension: GeoDimension) -> DataFrame:
        """Return a dimension's lookup table, for queries unaffected by duplicates or padding."""
        if self.has_silver(dimension.entity):
            return self.silver(dimension.entity)
        return self.delivered(dimension.entity)

    @cached_property
    def _gold_tallies(self) -> DataFrame | None:
        use_gold_totals = not self.deliveries and self.lineage(STUDENTS).is_current(
            GOLD_TOTALS
        )
        return self.store.read(GOLD_TOTALS) if use_gold_totals else None

    def _stored(self, table: str) -> DataFrame:
        df = self.store.read(table)
        return (
            df.filter(F.col(BATCH_ID).isin(*self.deliveries)) if self.deliveries else df
        )


class PublishedLayers(Layers):
    """Layer reader for the dashboard, with ``gold_aluno`` as the source of truth if it exists.

    Metrics then change only when Gold is refreshed. A warning is logged if Gold is stale.
    """

    @cached_property
    def _gold_tallies(self) -> DataFrame | None:
        if not self.store.is_built(GOLD_STUDENTS):
            return None
        version = read_load_versions(self.store, GOLD_STUDENTS).get(STUDENTS)
        if not self.lineage(STUDENTS).admits(version):
            log.warning(
                "%s in %s is behind its input; refresh Gold", GOLD_STUDENTS, self.store
            )
        if version and version == read_load_versions(self.store, GOLD_TOTALS).get(
            STUDENTS
        ):
            return self.store.read(GOLD_TOTALS)
        return compute_partial_aggregates(
            self.store.read(GOLD_STUDENTS), [YEAR, *TERRITORY_KEYS]
        )


def with_filled_codes(students_df: DataFrame) -> DataFrame:
    """Fill missing geographic, network and location codes with the sentinel value."""
    return students_df.withColumns(fill_missing_codes(*TERRITORY_KEYS, LOCATION))
