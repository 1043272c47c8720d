"""Tests for building, refreshing and querying the lakehouse layers."""

import logging

import pytest
from pyspark.sql import functions as F

from cartilha import plans, reports
from cartilha.definitions import get_job_sql
from cartilha.domain import STATE_DIMENSION
from cartilha.errors import RowReconciliationError
from cartilha.operators.lookups import Lookup
from cartilha.plans.gold import latest_year_by_school, write_gold_students
from cartilha.plans.layers import Layers
from cartilha.sources.stores import FolderStore
from tests.building import make_student, write_sources
from tests.comparing import (
    query_layers,
    assert_matches_sql_definition,
    get_physical_plan,
    collect_sorted_rows,
)

JOB_BY_TABLE = {
    "bronze_aluno": plans.bronze_student,
    "bronze_municipio": plans.bronze_municipality,
    "bronze_estado": plans.bronze_state,
    "bronze_item": plans.bronze_item,
    "silver_aluno": plans.silver_student,
    "silver_municipio": plans.silver_municipality,
    "silver_estado": plans.silver_state,
    "silver_item": plans.silver_item,
    "gold_aluno": plans.gold_student,
    "gold_indicador_municipio": plans.gold_indicator_municipality,
    "gold_indicador_estado": plans.gold_indicator_state,
    "gold_indicador_brasil": plans.gold_indicator_nation,
}

# Reports on the event feed or on delivery schemas need data that is not in the layers.
NON_LAYER_REPORT_MODULES = (
    "cartilha.reports.measurements",
    "cartilha.reports.deliveries",
)
LAYER_REPORTS = [
    report
    for report in (getattr(reports, name) for name in reports.__all__)
    if get_job_sql(report) and report.__module__ not in NON_LAYER_REPORT_MODULES
]


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    """Return a lakehouse with no delivery tables, fully refreshed after an interrupted run."""
    lake = FolderStore(spark, str(tmp_path_factory.mktemp("refreshed")))
    plans.bronze_refresh(spark, awkward, lake, deliveries=[24])
    stale_df = spark.createDataFrame(
        [("stale", 1999)], "other string, nu_ano_avaliacao int"
    )
    lake.overwrite("gold_aluno", stale_df, ["nu_ano_avaliacao"])
    plans.batch_full_refresh(spark, awkward, lake)
    return lake


@pytest.mark.parametrize("table", JOB_BY_TABLE)
def test_fully_refreshed_table_matches_sql_definition(refreshed, awkward, table):
    assert_matches_sql_definition(refreshed.read(table), JOB_BY_TABLE[table], awkward)


@pytest.mark.parametrize("report", LAYER_REPORTS)
def test_report_on_stored_layers_matches_sql_definition(
    spark, refreshed, awkward, report
):
    assert_matches_sql_definition(report(spark, refreshed), report, awkward)


def test_dashboard_does_not_scan_student_tables_after_refresh(spark, refreshed):
    for report in (reports.dashboard_headline, reports.dashboard_municipality_detail):
        assert not [
            path for path in report(spark, refreshed).inputFiles() if "aluno" in path
        ]


def test_report_on_stored_silver_prunes_columns_and_shuffles_once(spark, refreshed):
    plan = get_physical_plan(reports.cutoff_sensitivity(spark, refreshed))
    assert (
        "ReadSchema: struct<nu_ano_avaliacao:int,co_uf:bigint,vl_proficiencia_lp:double>"
        in plan
    )
    assert plan.count(") Exchange") == 1


def test_report_on_deliveries_pushes_down_student_filters(spark, awkward):
    plan = get_physical_plan(reports.dashboard_headline(spark, awkward))
    assert plan.count("EqualTo(in_presenca_lp,1), IsNotNull(vl_proficiencia_lp)") == 2


def test_gold_tables_are_partitioned_by_year(refreshed):
    for table in (name for name in JOB_BY_TABLE if name.startswith("gold")):
        partition_dirs = {
            path.split("/")[-2] for path in refreshed.read(table).inputFiles()
        }
        assert partition_dirs == {
            f"nu_ano_avaliacao={year}" for year in (2020, 2023, 2025)
        }


def test_latest_year_read_uses_partition_pruning(refreshed, awkward):
    schools_df = latest_year_by_school(refreshed)
    (partition_filters,) = [
        line
        for line in get_physical_plan(schools_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2025" in partition_filters
    assert_matches_sql_definition(schools_df, plans.gold_latest_year_read, awkward)


def test_layers_can_be_built_individually_in_catalog(spark, awkward, catalog, caplog):
    caplog.set_level(logging.INFO, "cartilha")
    plans.bronze_refresh(spark, awkward, catalog, origin="archive")
    assert Layers(spark, catalog).silver("estado").first().origem == "archive"
    assert_matches_sql_definition(
        plans.silver_refresh(spark, catalog, catalog), plans.silver_refresh, awkward
    )
    assert_matches_sql_definition(
        plans.gold_refresh(spark, catalog, catalog), plans.gold_refresh, awkward
    )

    silver_df = catalog.read("silver_aluno")
    assert collect_sorted_rows(silver_df.select("origem").distinct()) == [("archive",)]
    assert (
        f"before enrichment: {silver_df.count()}, after: {silver_df.count()}"
        in caplog.text
    )
    assert_matches_sql_definition(
        latest_year_by_school(catalog), plans.gold_latest_year_read, awkward
    )


def test_consistency_check_detects_gold_tables_from_different_refreshes(
    spark, tmp_path, lake
):
    students_24 = [make_student(1, year=2023), make_student(2, year=2024)]
    source = write_sources(
        tmp_path, df_aluno_24=students_24, df_aluno_25=[make_student(3, year=2024)]
    )
    plans.batch_full_refresh(spark, source, lake, deliveries=[24])
    assert (
        collect_sorted_rows(reports.gold_consistency_check(spark, lake), "consistent")
        == [(True,)] * 2
    )

    plans.silver_student(spark, source, lake)
    plans.gold_indicator_nation(spark, lake, lake)
    assert collect_sorted_rows(reports.gold_consistency_check(spark, lake)) == [
        (2023, 1, 1, 1, 1, 1, 1, True, False, False),
        (2024, 2, 1, 1, 1, 2, 1, False, False, False),
    ]
    assert reports.dashboard_headline(spark, lake).first().total_alunos == 2
    plans.gold_student(spark, lake, lake)
    assert reports.dashboard_headline(spark, lake).first().total_alunos == 3


def test_monitoring_reports_do_not_scan_stored_silver(spark, refreshed):
    for report in (reports.silver_stage_counts, reports.silver_null_profile):
        assert not report(spark, refreshed).inputFiles()


def test_duplicate_lookup_keys_fail_row_reconciliation(spark, awkward, lake):
    duplicate_keys_df = spark.createDataFrame(
        [(1, "AA"), (1, "AB")], "co_uf long, sg_uf string"
    )
    with pytest.raises(RowReconciliationError):
        write_gold_students(
            lake,
            Layers(spark, awkward).assessed(),
            {STATE_DIMENSION: duplicate_keys_df},
        )


def test_enrichment_balance_raises_on_join_fanout(spark, awkward, monkeypatch):
    def join_with_duplicates(lookup, df, join_keys):
        return df.join(lookup.rows.union(lookup.rows), join_keys, "left")

    monkeypatch.setattr(Lookup, "join_to", join_with_duplicates)
    with pytest.raises(RowReconciliationError):
        reports.gold_enrichment_balance(spark, awkward)


@pytest.mark.parametrize(
    "job", [plans.gold_incremental_refresh, plans.student_upsert_deliveries]
)
def test_incremental_load_needs_only_new_delivery_and_is_idempotent(
    spark, awkward, store, tmp_path, job
):
    new_delivery_dir = tmp_path / "newer"
    new_delivery_dir.mkdir()
    (new_delivery_dir / "df_aluno_25.parquet").write_bytes(
        (awkward / "df_aluno_25.parquet").read_bytes()
    )
    job(spark, awkward, store, deliveries=[24])
    job(spark, new_delivery_dir, store)
    updated_df = job(spark, new_delivery_dir, store)
    assert_matches_sql_definition(
        updated_df, job, awkward, in_column_order=isinstance(store, FolderStore)
    )


def test_quarantine_and_silver_account_for_every_delivered_row(spark, awkward, lake):
    plans.rejected_students(spark, awkward, lake)
    delivered_df = Layers(spark, awkward).delivered("aluno")
    valid_df = delivered_df.filter(
        (F.col("in_presenca_lp") == 1) & F.isnotnull("vl_proficiencia_lp")
    )
    combined_df = (
        lake.read("quarentena_aluno").drop("reason").unionByName(valid_df.distinct())
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(delivered_df)


def test_preview_returns_twenty_cleaned_rows(spark, awkward):
    preview = reports.silver_preview(spark, awkward).toPandas()
    columns = ", ".join(preview.columns)
    silver_counts = query_layers(
        awkward, f"SELECT {columns}, count(*) AS n FROM silver_aluno GROUP BY ALL"
    )
    merged_counts = (
        preview.value_counts(dropna=False)
        .reset_index()
        .merge(silver_counts, how="left")
    )
    assert len(preview) == 20 and (merged_counts["count"] <= merged_counts["n"]).all()


def test_preview_finds_distinct_rows_after_many_duplicates(spark, tmp_path):
    students = [make_student(0)] * 1_000 + [
        make_student(student_id) for student_id in range(1, 5)
    ]
    preview_df = reports.silver_preview(
        spark, write_sources(tmp_path, df_aluno_24=students)
    )
    assert collect_sorted_rows(preview_df, "id_aluno") == [
        (student_id,) for student_id in range(5)
    ]
