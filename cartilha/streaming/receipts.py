"""Stream the event receipt log through Bronze, Silver and Gold, or into an archive table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    EVENT_ID,
    LEVEL,
    LITERATE_PERCENT,
    MEAN_SCORE,
    GEO_DIMENSIONS,
    SCORE,
    STATE_CODE,
    TERRITORY_KEYS,
    TOTAL_STUDENTS,
    YEAR,
)
from cartilha.errors import MissingDataError
from cartilha.functions.rules import fill_missing_codes, is_assessed
from cartilha.operators.cleaning import union_by_name, trim_string_columns
from cartilha.operators.indicators import YOY_DIFF_COLUMNS
from cartilha.plans.gold import Grain, write_indicators
from cartilha.plans.layers import Layers
from cartilha.session import run_in_parallel
from cartilha.sources.compaction import TARGET_FILE_BYTES, CompactableTable
from cartilha.sources.feed import INSTALMENT, RECEIPT_ID, RECEIPTS
from cartilha.sources.stores import Location, TableStore, open_store
from cartilha.streaming.landing import with_lineage
from cartilha.streaming.repeats import EVENT_KEY, DeduplicatedEventTable
from cartilha.streaming.runner import FeedJob, ReadOptions
from cartilha.streaming.totals import add_to_totals

BRONZE_RECEIPTS = "bronze_recebidos"
SILVER_RECEIPTS = "silver_recebidos"
RECEIPT_TOTALS = "gold_recebidos_totais"
RECEIPT_ARCHIVE = "bronze_recebidos_arquivo"

GRAINS = {
    "municipio": Grain("gold_recebidos_municipio", TERRITORY_KEYS),
    "estado": Grain("gold_recebidos_estado", (STATE_CODE,)),
    "brasil": Grain("gold_recebidos_brasil", ()),
}


def stream_through_all_layers(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Update the Bronze, Silver and three Gold indicator tables from the receipt log.

    Each layer is a separate stream that incrementally reads the previous layer's table, so an
    interruption between layers loses no data. Gold is rebuilt from running aggregates, so a late
    event also updates the next year's year-over-year differences. Returns the main Gold metrics.
    """
    bronze_job = FeedJob(spark, source, target, BRONZE_RECEIPTS, options, RECEIPTS)
    bronze_job.start_appending(with_lineage(bronze_job.events)).awaitTermination()
    lake = bronze_job.lake
    place_names = Layers(spark, source).names(*GEO_DIMENSIONS)
    _update_silver(lake)
    totals_df = _updated_tallies(lake)
    run_in_parallel(
        spark,
        lambda grain: write_indicators(lake, grain, totals_df, place_names),
        GRAINS.values(),
    )

    indicators_df = union_by_name(
        lake.read(grain.table).withColumn(LEVEL, F.lit(level))
        for level, grain in GRAINS.items()
    )
    measures = (
        TOTAL_STUDENTS,
        MEAN_SCORE,
        LITERATE_PERCENT,
        YOY_DIFF_COLUMNS[LITERATE_PERCENT],
    )
    return indicators_df.withColumns(fill_missing_codes(*TERRITORY_KEYS)).select(
        LEVEL, YEAR, *TERRITORY_KEYS, *measures
    )


def stream_archive_receipts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Append new receipts with lineage to a compactable Bronze table and return its summary."""
    job = FeedJob(spark, source, target, RECEIPT_ARCHIVE, options, RECEIPTS)
    archive = CompactableTable(job.lake, RECEIPT_ARCHIVE)
    job.for_each_batch(with_lineage(job.events), archive.append_batch)
    return _summarize_archive(archive)


def compact_receipt_archive(
    spark: SparkSession, source: Location, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in the source's receipt archive and return its summary.

    The data is unchanged, and ingestion resumes from its existing checkpoint.
    """
    lake = open_store(spark, source)
    if not lake.is_built(RECEIPT_ARCHIVE):
        raise MissingDataError(f"{lake} has no table {RECEIPT_ARCHIVE}")
    archive = CompactableTable(lake, RECEIPT_ARCHIVE)
    archive.compact(file_bytes)
    return _summarize_archive(archive)


def _update_silver(lake: TableStore) -> None:
    """Deduplicate assessed events into Silver, keeping the first receipt even if others differ."""
    job = FeedJob(lake.spark, lake, lake, SILVER_RECEIPTS, feed=BRONZE_RECEIPTS)
    silver_table = DeduplicatedEventTable(lake, SILVER_RECEIPTS)
    first_receipt = F.min_by(
        F.struct(*job.events.columns), F.struct(INSTALMENT, RECEIPT_ID)
    ).alias("first")
    job.for_each_batch(
        trim_string_columns(job.events.filter(is_assessed()), untouched=[EVENT_ID]),
        lambda batch_df, _: silver_table.add(
            batch_df.groupBy(EVENT_KEY).agg(first_receipt).select("first.*")
        ),
    )


def _updated_tallies(lake: TableStore) -> DataFrame:
    job = FeedJob(lake.spark, lake, lake, RECEIPT_TOTALS, feed=SILVER_RECEIPTS)
    job.for_each_batch(job.events, partial(add_to_totals, lake, RECEIPT_TOTALS))
    return lake.read(RECEIPT_TOTALS)


def _summarize_archive(archive: CompactableTable) -> DataFrame:
    file_sizes = archive.file_sizes().values()
    return archive.read().agg(
        F.count("*").alias("row_count"),
        F.count_distinct(EVENT_ID).alias("distinct_events"),
        F.avg(SCORE).alias(MEAN_SCORE),
        F.lit(len(file_sizes)).cast("long").alias("file_count"),
        F.lit(sum(file_sizes)).cast("long").alias("byte_count"),
    )
