"""Tables that are updated incrementally, one delivery at a time, instead of fully rebuilt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    LITERACY_FLAG,
    LITERATE_PERCENT,
    MEAN_SCORE,
    MUNICIPALITY_CODE,
    NETWORK,
    PRESENCE,
    SCHOOL_ID,
    SCORE,
    STATE_CODE,
    STUDENT_ID,
    STUDENTS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.functions.rules import fill_missing_codes
from cartilha.operators.indicators import (
    YOY_DIFF_COLUMNS,
    finish,
    merge_partial_aggregates,
    previous_column_name,
    compute_partial_aggregates,
    with_yoy_changes,
)
from cartilha.plans.silver import clean_bronze
from cartilha.sources.deliveries import union_deliveries, read_deliveries
from cartilha.sources.stores import Location, TableStore, open_store
from cartilha.sources.upsert import upsert

STATE_TOTALS = "gold_estado_por_lote"
STATE_INDICATORS = "gold_indicador_estado_incremental"
CURRENT_STUDENTS = "silver_aluno_atual"

RECORD_KEY = (STUDENT_ID, YEAR)
RECORD_COLUMNS = (
    *RECORD_KEY,
    SCHOOL_ID,
    STATE_CODE,
    MUNICIPALITY_CODE,
    NETWORK,
    PRESENCE,
    SCORE,
    LITERACY_FLAG,
)
# Within a delivery, keep the row that sorts highest by these columns for each student and year.
DEDUP_ORDER_COLUMNS = (
    SCORE,
    PRESENCE,
    LITERACY_FLAG,
    SCHOOL_ID,
    STATE_CODE,
    MUNICIPALITY_CODE,
    NETWORK,
)


def refresh_state_indicators(
    lake: TableStore, batch_id: int, students_df: DataFrame
) -> None:
    """Update the stored state indicators with one delivery, without reading earlier student rows.

    Each delivery's partial aggregates are stored in their own partition, which a rerun overwrites.
    The indicators are then recomputed from those aggregates (a few rows per state), so
    late-arriving rows update both their own year and the year-over-year changes of later years.
    """
    assessed_df = clean_bronze(
        union_deliveries({batch_id: students_df}), STUDENTS
    ).withColumns(fill_missing_codes(STATE_CODE))
    partials_df = compute_partial_aggregates(assessed_df, [BATCH_ID, YEAR, STATE_CODE])
    lake.replace_partitions(STATE_TOTALS, partials_df, [BATCH_ID], covering=[batch_id])

    yearly_df = finish(
        merge_partial_aggregates(lake.read(STATE_TOTALS), [YEAR, STATE_CODE])
    )
    literacy_columns = (
        LITERATE_PERCENT,
        previous_column_name(LITERATE_PERCENT),
        YOY_DIFF_COLUMNS[LITERATE_PERCENT],
    )
    indicators_df = with_yoy_changes(yearly_df, [STATE_CODE]).select(
        YEAR, STATE_CODE, TOTAL_STUDENTS, MEAN_SCORE, *literacy_columns
    )
    lake.overwrite(STATE_INDICATORS, indicators_df, [YEAR])


def deduplicate_delivery(batch_id: int, students_df: DataFrame) -> DataFrame:
    """Keep the highest row by ``DEDUP_ORDER_COLUMNS`` per student and year; nulls sort lowest.

    Map-side aggregation leaves one row per key in each task before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    grouped = union_deliveries({batch_id: students_df}).groupBy(*RECORD_KEY, BATCH_ID)
    deduplicated_df = grouped.agg(F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("best"))
    return deduplicated_df.select("*", "best.*").select(*RECORD_COLUMNS, BATCH_ID)


def merge_delivery(lake: TableStore, batch_id: int, students_df: DataFrame) -> None:
    """Upsert a delivery into the current records, rewriting only the affected year partitions.

    Records from later deliveries take precedence, so deliveries can be replayed in any order.
    """
    updates_df = deduplicate_delivery(batch_id, students_df)
    upsert(
        lake, CURRENT_STUDENTS, updates_df, RECORD_KEY, partition=YEAR, version=BATCH_ID
    )


def gold_incremental_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    deliveries: Sequence[int] | None = None,
) -> DataFrame:
    """Update the stored state indicators with the given deliveries (all by default)."""
    lake = open_store(spark, target)
    for batch_id, students_df in read_deliveries(
        open_store(spark, source), STUDENTS, deliveries
    ).items():
        refresh_state_indicators(lake, batch_id, students_df)
    return lake.read(STATE_INDICATORS)


def student_upsert_deliveries(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    deliveries: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert deliveries, keeping the record from the latest delivery for each student and year."""
    lake = open_store(spark, target)
    for batch_id, students_df in read_deliveries(
        open_store(spark, source), STUDENTS, deliveries
    ).items():
        merge_delivery(lake, batch_id, students_df)
    return lake.read(CURRENT_STUDENTS)
