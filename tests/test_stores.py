"""Test folder and catalog stores, upserts, and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.errors import CartilhaError, SchemaError, SizeLimitError
from cartilha.operators.bounded import collect_bounded
from cartilha.sources.scratch import materialize, get_checkpoint_folder
from cartilha.sources.stores import CatalogStore, FolderStore, open_store
from cartilha.sources.upsert import upsert
from tests.comparing import collect_sorted_rows
from tests.stopping import stopping_between_renames

RECORD_SCHEMA = "id int, value string, year int"


def test_overwrite_replaces_schema_and_removes_other_partitions(spark, store):
    store.overwrite(
        "t",
        spark.createDataFrame([(1, "a", 2024), (2, "b", 2026)], RECORD_SCHEMA),
        ["year"],
    )
    store.overwrite(
        "t", spark.createDataFrame([(0.5, 2025)], "share double, year int"), ["year"]
    )
    assert store.read("t").dtypes == [("share", "double"), ("year", "int")]
    assert collect_sorted_rows(store.read("t")) == [(0.5, 2025)]
    assert store.last_partition("t", "year") == 2025


def test_overwrite_replaces_entire_table_in_dynamic_partition_overwrite_mode(
    spark, store, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2025, 2024):
        store.overwrite(
            "t", spark.createDataFrame([(1, "a", year)], RECORD_SCHEMA), ["year"]
        )
    assert collect_sorted_rows(store.read("t")) == [(1, "a", 2024)]


def test_replace_partitions_preserves_other_partitions(spark, store):
    for rows in ([(1, "a", 2024), (2, "b", 2025)], [(3, "c", 2025)]):
        store.replace_partitions(
            "t", spark.createDataFrame(rows, RECORD_SCHEMA), ["year"]
        )
    assert collect_sorted_rows(store.read("t")) == [(1, "a", 2024), (3, "c", 2025)]


def test_empty_partitioned_table_is_readable(spark, store):
    store.overwrite("t", spark.createDataFrame([], RECORD_SCHEMA), ["year"])
    assert (
        store.read("t").columns == ["id", "value", "year"] and store.read("t").isEmpty()
    )
    assert store.last_partition("t", "year") is None


def test_append_accepts_reordered_columns_and_rejects_schema_mismatch(spark, store):
    df = spark.createDataFrame([(1, "a", 2025)], RECORD_SCHEMA)
    store.append("t", df)
    store.append("t", df.select("year", "value", "id"))
    wrong_type_df = df.withColumn("id", F.lit("1"))
    for invalid_df in (
        df.drop("value"),
        df.withColumn("more", F.lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(SchemaError):
            store.append("t", invalid_df)
    assert collect_sorted_rows(store.read("t")) == [(1, "a", 2025)] * 2


def test_failed_overwrite_preserves_existing_table_and_can_be_retried(spark, store):
    store.overwrite("t", spark.range(3))
    store.annotate("t", {"it's": "a \\ note"})
    with pytest.raises(PySparkException):
        store.overwrite("t", spark.range(3).select((1 / F.col("id")).alias("share")))
    assert collect_sorted_rows(store.read("t"), "id") == [(0,), (1,), (2,)]
    assert store.notes("t") == {"it's": "a \\ note"}

    for _ in range(3):
        store.overwrite("t", store.read("t").select((2 * F.col("id")).alias("id")))
    assert collect_sorted_rows(store.read("t")) == [(0,), (8,), (16,)]
    assert store.names() == ["t"] and store.notes("t") == {}


def test_replace_partitions_clears_target_partitions_without_new_rows(spark, store):
    for rows in ([(1, "a", 2023), (2, "b", 2024), (3, "c", 2025)], [(4, "d", 2025)]):
        store.replace_partitions(
            "t", spark.createDataFrame(rows, RECORD_SCHEMA), ["year"], [2024, 2025]
        )
    assert collect_sorted_rows(store.read("t"), "id") == [(1,), (4,)]


def test_catalog_last_partition_does_not_read_table(spark, catalog):
    catalog.overwrite(
        "t",
        spark.createDataFrame([(1, "a", 99), (2, "b", 2024)], RECORD_SCHEMA),
        ["year"],
    )
    with mock.patch.object(catalog, "read", side_effect=AssertionError):
        assert catalog.last_partition("t", "year") == 2024


def test_open_store_accepts_path_namespace_or_store(spark, lake):
    assert isinstance(open_store(spark, Path("/data/lake")), FolderStore)
    assert isinstance(open_store(spark, "catalog:default"), CatalogStore)
    assert open_store(spark, lake) is lake


def test_upsert_inserts_and_updates_idempotently(spark, store):
    first_batch = [(1, "old", 2023), (1, "old", 2024), (2, "old", 2024)]
    second_batch = [(2, None, 2024), (3, "new", 2024), (1, "new", 2025)]
    for batch in (first_batch, second_batch, second_batch, []):
        upsert(
            store,
            "t",
            spark.createDataFrame(batch, RECORD_SCHEMA),
            ["id", "year"],
            "year",
        )
    assert set(collect_sorted_rows(store.read("t"))) == {
        *first_batch[:2],
        *second_batch,
    }
    assert store.read("t").count() == 5


def test_upsert_does_not_rewrite_unaffected_partitions(spark, lake):
    def list_2023_files() -> set[str]:
        return {path for path in lake.read("t").inputFiles() if "year=2023" in path}

    initial_df = spark.createDataFrame(
        [(1, "old", 2023), (1, "old", 2024)], RECORD_SCHEMA
    )
    upsert(lake, "t", initial_df, ["id", "year"], "year")
    files_before = list_2023_files()
    upsert(
        lake,
        "t",
        spark.createDataFrame([(1, "new", 2024)], RECORD_SCHEMA),
        ["id", "year"],
        "year",
    )
    assert files_before and list_2023_files() == files_before


def test_upsert_can_delete_keys_until_table_is_empty(spark, store):
    def upsert_and_collect_ids(*changes: tuple) -> list[tuple]:
        changes_df = spark.createDataFrame(changes, RECORD_SCHEMA)
        upsert(store, "t", changes_df, ["id"], keep=F.col("value") == "on")
        return collect_sorted_rows(store.read("t"), "id")

    assert upsert_and_collect_ids(
        (1, "on", 2025), (2, "on", 2025), (3, "off", 2025)
    ) == [(1,), (2,)]
    assert upsert_and_collect_ids((1, "off", 2025)) == [(2,)]
    assert upsert_and_collect_ids((2, "off", 2025)) == []


@pytest.mark.parametrize("partition", [None, "year"])
def test_upsert_interrupted_during_commit_recovers_on_retry(spark, lake, partition):
    initial_df = spark.createDataFrame(
        [(1, "old", 2025), (2, "old", 2025)], RECORD_SCHEMA
    )
    changes_df = spark.createDataFrame([(2, "new", 2025)], RECORD_SCHEMA)
    upsert(lake, "t", initial_df, ["id", "year"], partition)
    with stopping_between_renames():
        upsert(lake, "t", changes_df, ["id", "year"], partition)
    upsert(lake, "t", changes_df, ["id", "year"], partition)
    assert collect_sorted_rows(lake.read("t")) == [(1, "old", 2025), (2, "new", 2025)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 5 and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(CartilhaError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
    with pytest.raises(CartilhaError, match="spark.checkpoint.dir"):
        CatalogStore(mock_spark, "lake", "parquet").checkpoint_location("job")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "rows")
