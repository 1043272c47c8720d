"""Response scoring and results per test question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    BOOKLET,
    ITEM_CODE,
    ITEM_ANSWER,
    ITEM_POSITION,
    ITEMS,
    RESPONSES,
    STATE_CODE,
    YEAR,
)
from cartilha.functions.measures import percent_where
from cartilha.operators.lookups import Lookup
from cartilha.plans.layers import Layers
from cartilha.sources.stores import Location

OPTIONS = "ABCD"


def build_answer_key(items_df: DataFrame) -> DataFrame:
    """Return the question and ``answer`` per booklet position, excluding ambiguous positions."""
    normalized_df = items_df.withColumn(
        "answer", F.translate(ITEM_ANSWER, OPTIONS.lower(), OPTIONS)
    )
    valid_df = normalized_df.filter(
        F.col("answer").isin(*OPTIONS) & (F.col(ITEM_POSITION) >= 1)
    )
    position_keys = (YEAR, BOOKLET, ITEM_POSITION)
    item_struct = F.struct(ITEM_CODE, "answer")
    positions_df = valid_df.groupBy(*position_keys).agg(
        F.min(item_struct).alias("least"), F.max(item_struct).alias("most")
    )
    return positions_df.filter(F.col("least") == F.col("most")).select(
        *position_keys, "least.*"
    )


def score_responses(students_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute ``is_hit`` per student and question, omitting positions past the response string."""
    # Store both cases in the answer key to avoid normalizing the case of every response.
    answer_key_df = build_answer_key(items_df).withColumn(
        "lower", F.translate("answer", OPTIONS, OPTIONS.lower())
    )
    responses_df = students_df.withColumn("reached", F.length(RESPONSES))
    joined_df = Lookup.measured(answer_key_df).join_to(
        responses_df, [YEAR, BOOKLET], "inner"
    )
    response = F.col(RESPONSES).substr(F.col(ITEM_POSITION), F.lit(1))
    reached_items_df = joined_df.filter(F.col(ITEM_POSITION) <= F.col("reached"))
    return reached_items_df.withColumn(
        "is_hit", response.isin(F.col("answer"), F.col("lower"))
    )


def item_hit_rates(
    spark: SparkSession, source: Location, delivery: int | None = None
) -> DataFrame:
    """Compute correct-answer rates by year, question and state for a delivery (default: latest)."""
    layers = Layers(spark, source).of_delivery(delivery)
    grouped = score_responses(layers.assessed(), layers.silver(ITEMS)).groupBy(
        YEAR, ITEM_CODE, STATE_CODE
    )
    return grouped.agg(
        F.count("*").alias("responses"),
        F.count_if("is_hit").alias("hits"),
        percent_where(F.col("is_hit")).alias("hit_percent"),
    )
