"""Data quality reports for monitoring the cleaning and enrichment stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_ID,
    ENTITIES,
    ENTITY,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    GEO_DIMENSIONS,
    PRESENCE,
    SCHOOL_ID,
    SCORE,
    SHIFT,
    STATE_CODE,
    STATE_NAME,
    STUDENT_ID,
    STUDENTS,
    UNKNOWN_NAME,
    YEAR,
)
from cartilha.functions.labels import (
    LITERACY_LABEL,
    NETWORK_LABEL,
    PRESENCE_LABEL,
    build_label_columns,
)
from cartilha.functions.reshaping import unpivot_values
from cartilha.operators.cleaning import count_copies, union_by_name
from cartilha.operators.places import join_names_to_facts
from cartilha.operators.profiling import profile_nulls
from cartilha.plans.gold import validate_row_count
from cartilha.plans.layers import Layers
from cartilha.plans.silver import COPY_COUNT, clean_bronze, stage_counters
from cartilha.sources.scratch import materialize
from cartilha.sources.stores import Location

PREVIEW_SIZE = 20
# Oversampling factor: the number of raw rows to clean per requested preview row.
PREVIEW_MARGIN = 10


def silver_stage_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the row count of each entity after each cleaning stage.

    Uses the stored counts if the Silver table is up to date; otherwise scans the entity once.
    """
    layers = Layers(spark, source)

    def get_stage_counts(entity: str) -> DataFrame:
        if report := layers.cleaning_report(entity):
            return _counts_to_dataframe(
                spark, entity, report.stage_counts, "stage", "row_count"
            )
        count_exprs = stage_counters(entity)
        deduplicated_df = count_copies(layers.delivered(entity), COPY_COUNT)
        totals_df = deduplicated_df.agg(
            *[expr.alias(stage) for stage, expr in count_exprs.items()]
        )
        unpivoted_counts = unpivot_values(
            {stage: F.col(stage) for stage in count_exprs}, "stage", "row_count"
        )
        return totals_df.select(F.lit(entity).alias(ENTITY), unpivoted_counts)

    return union_by_name(map(get_stage_counts, ENTITIES))


def silver_null_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Count nulls in every column of every Silver table. Blank strings do not count as null."""
    layers = Layers(spark, source)

    def get_null_profile(entity: str) -> DataFrame:
        if report := layers.cleaning_report(entity):
            *_, row_count = report.stage_counts.values()
            null_counts_df = _counts_to_dataframe(
                spark, entity, report.null_counts, "column_name", "null_count"
            )
            return null_counts_df.withColumn("row_count", F.lit(row_count).cast("long"))
        return profile_nulls(layers.silver(entity)).withColumn(ENTITY, F.lit(entity))

    return union_by_name(map(get_null_profile, ENTITIES)).select(
        ENTITY, "column_name", "null_count", "row_count"
    )


def count_non_null_after_cleaning(raw_df: DataFrame, entity: str) -> DataFrame:
    """Count the non-null values in each source column after cleaning."""
    cleaned_df = clean_bronze(raw_df, entity).drop(BATCH_ID)
    non_null_count = F.col("row_count") - F.col("null_count")
    return profile_nulls(cleaned_df).select(
        "column_name", non_null_count.alias("filled_rows")
    )


def silver_preview(
    spark: SparkSession, source: Location, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Return up to ``size`` arbitrary cleaned student rows as a preview.

    Cleaning a limited sample almost always yields enough rows. Falls back to cleaning the full
    table if too few remain, such as when the sample is mostly duplicates.
    """
    layers = Layers(spark, source)
    students_df = materialize(
        layers.silver(STUDENTS, lambda df: df.limit(size * PREVIEW_MARGIN))
    )
    if students_df.count() < size:
        students_df = layers.silver(STUDENTS)
    return students_df.select(
        STUDENT_ID, SCHOOL_ID, YEAR, MUNICIPALITY_CODE, SHIFT, PRESENCE, SCORE
    ).limit(size)


def gold_enrichment_balance(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile row counts across enrichment and count students with missing geographic names.

    The lookups depend only on the state and municipality codes, so the Gold enrichment runs on
    student counts per code pair. Raises ``RowReconciliationError`` if the student total changes.
    """
    layers = Layers(spark, source)
    grouped = layers.assessed().groupBy(STATE_CODE, MUNICIPALITY_CODE)
    before_df = materialize(grouped.agg(F.count("*").alias("students")))
    # Prefix the names so that a real name cannot collide with the missing-name placeholder.
    prefixed_names = {
        dimension: names_df.withColumn(
            dimension.name, F.concat(F.lit("named "), dimension.name)
        )
        for dimension, names_df in layers.names(*GEO_DIMENSIONS).items()
    }
    after_df = join_names_to_facts(before_df, prefixed_names)

    is_after = F.col("is_after")
    count_conditions = {
        "rows_before": is_after.isNull(),
        "rows_after": is_after,
        "unnamed_municipality": is_after & (F.col(MUNICIPALITY_NAME) == UNKNOWN_NAME),
        "unnamed_state": is_after & (F.col(STATE_NAME) == UNKNOWN_NAME),
    }
    count_exprs = [
        F.zeroifnull(F.sum(F.when(condition, F.col("students")))).alias(name)
        for name, condition in count_conditions.items()
    ]
    reconciliation_df = materialize(
        union_by_name([before_df, after_df.withColumn("is_after", F.lit(True))]).agg(
            *count_exprs
        )
    )
    validate_row_count(*reconciliation_df.select("rows_before", "rows_after").first())
    return reconciliation_df


def label_counts_unfiltered(spark: SparkSession, source: Location) -> DataFrame:
    """Count all students, including absentees, by year and presence, literacy and network label."""
    labeled_df = Layers(spark, source).listed().withColumns(build_label_columns())
    grouped = labeled_df.groupBy(YEAR, PRESENCE_LABEL, LITERACY_LABEL, NETWORK_LABEL)
    return grouped.agg(F.count("*").alias("row_count"))


def _counts_to_dataframe(
    spark: SparkSession, entity: str, counts: dict, key_col: str, value_col: str
) -> DataFrame:
    """Convert an entity's stored counts to a DataFrame with one row per count."""
    count_literals = {name: F.lit(count).cast("long") for name, count in counts.items()}
    return spark.range(0, 1, 1, 1).select(
        F.lit(entity).alias(ENTITY), unpivot_values(count_literals, key_col, value_col)
    )
