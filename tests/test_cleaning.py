"""Tests for unioning and cleaning deliveries."""

import pytest
from pyspark.sql import functions as F

from cartilha.errors import MissingDataError, SchemaError
from cartilha.operators import sieve
from cartilha.operators.cleaning import (
    count_copies,
    lowercase_columns,
    repeat_rows,
    trim_string_columns,
)
from cartilha.operators.profiling import profile_nulls
from cartilha.plans.silver import clean_bronze
from cartilha.sources.deliveries import (
    union_deliveries,
    require_delivery_tables,
    read_deliveries,
)
from tests.comparing import collect_sorted_rows, measure_shuffle_bytes


def test_union_matches_columns_by_case_insensitive_name_and_widens_types(spark):
    older_df = spark.createDataFrame([(1, "a")], "ID int, dropped string")
    newer_df = spark.createDataFrame([(0.5, 2**40)], "Added double, Id long")
    unioned_df = union_deliveries({24: older_df, 25: newer_df})
    assert (
        unioned_df.schema.simpleString()
        == "struct<id:bigint,dropped:string,added:double,lote:int>"
    )
    assert collect_sorted_rows(unioned_df) == [
        (1, "a", None, 24),
        (2**40, None, 0.5, 25),
    ]


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(SchemaError, match="co_uf"):
        lowercase_columns(spark.createDataFrame([(1, 2)], ["CO_UF", "co_uf"]))


def test_deduplicates_within_each_delivery_before_trimming(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("a ",), (None,), (None,)], "name string"
    )
    cleaned_df = clean_bronze(union_deliveries({24: df, 25: df}), "item")
    assert collect_sorted_rows(cleaned_df) == [
        (None, 24),
        (None, 25),
        *[("a", 24)] * 2,
        *[("a", 25)] * 2,
    ]


def test_keeps_only_present_students_with_a_score(spark):
    rows = [(1, 1, 700.0), (2, 0, 700.0), (3, None, 700.0), (4, 9, 700.0), (5, 1, None)]
    df = spark.createDataFrame(
        rows, "id long, in_presenca_lp int, vl_proficiencia_lp double"
    )
    assert collect_sorted_rows(clean_bronze(df, "aluno"), "id") == [(1,)]
    assert clean_bronze(df, "item").count() == len(rows)


def test_trimming_removes_spaces_and_no_other_whitespace(spark):
    # Synthetic padding: spaces, a tab and non-breaking spaces.
    rows = [("  a b ",), ("   ",), ("\tc ",), (" d ",), (None,)]
    trimmed_df = trim_string_columns(spark.createDataFrame(rows, "text string"))
    assert collect_sorted_rows(trimmed_df) == [
        (None,),
        ("",),
        ("\tc",),
        ("a b",),
        (" d ",),
    ]


def test_supports_dots_and_backticks_in_column_names(spark):
    df = spark.createDataFrame([(" a", 1), (" a", 1), (None, 2)], ["Nota.Final", "x`y"])
    cleaned_df = clean_bronze(union_deliveries({24: df}), "item")
    profile = collect_sorted_rows(
        profile_nulls(cleaned_df), "column_name", "null_count", "row_count"
    )
    assert profile == [("lote", 0, 2), ("nota.final", 1, 2), ("x`y", 0, 2)]


def test_repeat_rows_restores_duplicates_and_limits_partition_skew(spark):
    df = spark.createDataFrame(
        [("often",)] * 100 + [("once",), (None,), (None,)], "text string"
    )
    restored_df = repeat_rows(count_copies(df, "copies"), "copies", run_length=7)
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(df)
    max_partition_rows = (
        restored_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 70


def test_unique_rows_are_not_shuffled_in_full(spark, tmp_path):
    key_col = F.col("id") % 2000
    spark.range(2010).select(key_col, F.lpad(key_col, 2000, "x")).write.parquet(
        f"{tmp_path}/rows"
    )
    counts_df = count_copies(spark.read.parquet(f"{tmp_path}/rows"), "copies")
    assert sorted(row.copies for row in counts_df.collect()) == [1] * 1990 + [2] * 10
    assert 0 < measure_shuffle_bytes(counts_df) < 2010 * 2000 / 10


@pytest.mark.parametrize("words", [sieve.WORDS, 1])
def test_duplicate_counts_are_exact_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    colliding_rows = [(1, None, 1.0), (None, 1, 1.0)]
    signed_zero_rows = [(2, 2, 0.0), (2, 2, -0.0), (3, 3, -0.0)]
    null_nan_rows = [(None, None, None), (4, 4, float("nan"))] * 2
    bulk_rows = [(i % 300, 0, 0.5) for i in range(500)]
    df = spark.createDataFrame(
        colliding_rows + signed_zero_rows + null_nan_rows + bulk_rows,
        "hash int, word int, x double",
    )
    expected_df = df.groupBy(df.columns).count()
    counts_df = count_copies(df, "count")
    assert counts_df.schema == expected_df.schema
    assert sorted(map(repr, counts_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_duplicate_counts_support_maps_and_collated_strings(spark):
    df = spark.createDataFrame(
        [("a", {1: 2}), ("A", {1: 2}), ("a", {1: 3})], ["text", "marks"]
    )
    df = df.withColumn("text", F.collate("text", "UTF8_LCASE"))
    assert collect_sorted_rows(count_copies(df, "copies"), "copies") == [(1,), (2,)]


def test_delivery_discovery_sorts_numerically_and_ignores_other_tables(spark, store):
    for name in ("df_item_100", "df_item_99", "df_item_99_backup", "df_items_1"):
        store.overwrite(name, spark.range(1))
    assert list(require_delivery_tables(store, "item").values()) == [
        "df_item_99",
        "df_item_100",
    ]
    with pytest.raises(MissingDataError, match=r"\[98\]"):
        read_deliveries(store, "item", [98, 99])
    with pytest.raises(MissingDataError, match="df_aluno_"):
        require_delivery_tables(store, "aluno")
