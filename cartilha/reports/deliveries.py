"""Reports that compare a new delivery with the previous one before it is merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    ENTITIES,
    ENTITY,
    LITERACY_FLAG,
    PRESENCE,
    SCORE,
    STUDENT_ID,
    STUDENTS,
    YEAR,
)
from cartilha.errors import MissingDataError
from cartilha.operators.bounded import collect_bounded
from cartilha.operators.cleaning import lowercase_columns, union_by_name
from cartilha.operators.profiling import profile_nulls
from cartilha.sources.deliveries import (
    union_deliveries,
    require_delivery_tables,
    read_deliveries,
)
from cartilha.sources.stores import Location, TableStore, open_store

MAX_YEARS = 10_000


def delivery_changes(
    spark: SparkSession, source: Location, deliveries: Sequence[int] | None = None
) -> DataFrame:
    """Classify the newer delivery's records for already loaded years as late, resent or changed.

    A record is resent if both deliveries contain the same set of results (presence, score and flag)
    for the student and year. ``deliveries`` defaults to the two most recent deliveries.
    """
    store = open_store(spark, source)
    old_batch_id, new_batch_id = _resolve_delivery_pair(store, deliveries)
    delivery_dfs = read_deliveries(store, STUDENTS, [old_batch_id, new_batch_id])

    # Filter on the common years as literals to keep most of both deliveries out of the shuffle.
    year_dfs = [df.select(YEAR).distinct() for df in delivery_dfs.values()]
    common_years = collect_bounded(
        year_dfs[0].intersect(year_dfs[1]), MAX_YEARS, "assessment years"
    )
    overlap_df = union_deliveries(delivery_dfs).filter(
        F.col(YEAR).isin([row[0] for row in common_years])
    )

    old_count_col = f"rows_{old_batch_id}"
    new_count_col = f"rows_{new_batch_id}"
    result_counts_df = overlap_df.groupBy(
        STUDENT_ID, YEAR, PRESENCE, SCORE, LITERACY_FLAG
    ).agg(
        F.count_if(F.col(BATCH_ID) == old_batch_id).alias(old_count_col),
        F.count_if(F.col(BATCH_ID) == new_batch_id).alias(new_count_col),
    )
    status = (
        F.when(F.sum(old_count_col) == 0, "late")
        .when(F.bool_and(F.least(old_count_col, new_count_col) > 0), "resent")
        .otherwise("changed")
    )
    classified_df = result_counts_df.groupBy(STUDENT_ID, YEAR).agg(
        status.alias("status"),
        F.sum(old_count_col).alias(old_count_col),
        F.sum(new_count_col).alias(new_count_col),
    )
    return classified_df.filter(F.col(new_count_col) > 0)


def delivery_column_drift(
    spark: SparkSession, source: Location, deliveries: Sequence[int] | None = None
) -> DataFrame:
    """Report schema drift between two deliveries, with each column's null rate in both.

    ``deliveries`` defaults to the two most recent deliveries.
    """
    store = open_store(spark, source)
    batch_ids = _resolve_delivery_pair(store, deliveries)
    profiles_df = union_by_name(
        profile_nulls(lowercase_columns(df)).withColumns(
            {ENTITY: F.lit(entity), BATCH_ID: F.lit(batch_id)}
        )
        for entity in ENTITIES
        for batch_id, df in read_deliveries(store, entity, batch_ids).items()
    )

    def get_delivery_value(batch_id: int, value: Column) -> Column:
        return F.max(F.when(F.col(BATCH_ID) == batch_id, value))

    old_type, new_type = (
        get_delivery_value(batch_id, F.col("data_type")) for batch_id in batch_ids
    )
    drift = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(old_type != new_type, "retyped")
        .otherwise("same")
    )
    null_rate = F.try_divide("null_count", "row_count")
    null_rate_cols = [
        get_delivery_value(batch_id, null_rate).alias(f"null_share_{batch_id}")
        for batch_id in batch_ids
    ]
    return profiles_df.groupBy(ENTITY, "column_name").agg(
        drift.alias("drift"), *null_rate_cols
    )


def _resolve_delivery_pair(
    store: TableStore, deliveries: Sequence[int] | None
) -> list[int]:
    batch_ids = sorted(
        deliveries or list(require_delivery_tables(store, STUDENTS))[-2:]
    )
    if len(set(batch_ids)) != 2:
        raise MissingDataError(
            f"a comparison needs exactly two deliveries, not {batch_ids}"
        )
    return batch_ids
