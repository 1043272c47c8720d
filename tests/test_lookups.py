"""Test that lookups use a broadcast join if their measured size is small, else a salted join."""

import pytest
from pyspark.sql import functions as F

from cartilha.cli import JOBS
from cartilha.operators.lookups import BROADCAST_LIMIT_KEY, Lookup
from tests.comparing import (
    assert_matches_sql_definition,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where two thirds have code 7 and a few have a null code."""
    code = F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 100 > 0, F.col("id") % 50)
    return spark.range(0, 3_000, 1, 8).select("id", code.cast("int").alias("code"))


@pytest.fixture
def names(spark):
    return spark.range(40).select(F.col("id").alias("code"), F.hex("id").alias("name"))


@pytest.mark.parametrize("prepare", [Lookup.measured, Lookup.stored])
def test_lookup_size_includes_all_string_bytes(spark, prepare):
    long_names_df = spark.createDataFrame(
        [(1, "é" * 50_000), (2, None)], "code int, name string"
    )
    assert 100_000 < prepare(long_names_df).size < 101_000
    assert prepare(long_names_df.filter("code < 0")).size == 0


def test_lookup_is_broadcast_only_within_size_limit(skewed, names, configure):
    lookup = Lookup.measured(names)
    configure(BROADCAST_LIMIT_KEY, lookup.size)
    assert "BroadcastHashJoin" in get_physical_plan(lookup.join_to(skewed, ["code"]))
    configure(BROADCAST_LIMIT_KEY, lookup.size - 1)
    assert "Broadcast" not in get_physical_plan(lookup.join_to(skewed, ["code"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, names, configure, how):
    configure(BROADCAST_LIMIT_KEY, 0)
    salted_df = Lookup.measured(names).join_to(skewed, ["code"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(names, "code", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, names, configure):
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = Lookup.measured(names).join_to(skewed, ["code"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("name").alias("named")
    )
    assert partition_counts_df.agg(F.max("named")).first()[0] < 1_000


@pytest.mark.parametrize(
    "name",
    [
        "gold_student",
        "item_hit_rates",
        "conflicting_student_records",
        "score_quartiles_by_municipality",
        "stream_gold_events",
    ],
)
def test_job_matches_sql_definition_with_broadcast_disabled(
    spark, awkward, configure, name
):
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql_definition(JOBS[name](spark, awkward), JOBS[name], awkward)
