"""Tests for lineage when deliveries share a store with the layers or are resent."""

import pytest
from pyspark.sql import functions as F

from cartilha import plans, reports, streaming
from cartilha.errors import MissingDataError, StaleLayerError
from cartilha.schedule import lakehouse_scheduled_run
from cartilha.sources.stores import open_store
from tests.building import make_student, write_sources
from tests.comparing import collect_sorted_rows

FIRST_STUDENT_ROWS = [make_student(1, 700.0), make_student(2, 700.0)]
SECOND_STUDENT_ROWS = [make_student(student_id, 800.0) for student_id in (1, 3, 4)]


@pytest.fixture
def shared(spark, tmp_path):
    """Return a folder store with deliveries 24 and 25, and layers built from delivery 24 only."""
    store = open_store(
        spark,
        write_sources(
            tmp_path, df_aluno_24=FIRST_STUDENT_ROWS, df_aluno_25=SECOND_STUDENT_ROWS
        ),
    )
    plans.batch_full_refresh(spark, store, store, deliveries=[24], origin="archive")
    return store


def test_stored_layers_do_not_mask_newer_deliveries(spark, shared, lake):
    assert (
        collect_sorted_rows(
            streaming.event_publish(spark, shared, lake), "in_alfabetizado"
        )
        == [(1,)] * 3
    )
    coverage_df = plans.approx_distinct_coverage(spark, shared, lake, deliveries=[25])
    assert collect_sorted_rows(coverage_df, "row_count") == [(3,)] * 3
    assert ("aluno", "scored", 5) in collect_sorted_rows(
        reports.silver_stage_counts(spark, shared)
    )
    with pytest.raises(MissingDataError, match="26"):
        plans.approx_distinct_coverage(spark, shared, lake, deliveries=[26])
    with pytest.raises(MissingDataError, match="26"):
        lakehouse_scheduled_run(spark, shared, deliveries=[26])


def test_gold_jobs_do_not_modify_silver_and_dashboard_matches_gold(
    spark, shared, caplog
):
    def assert_dashboard_count(expected_count: int) -> None:
        dashboard_count = reports.dashboard_headline(spark, shared).first().total_alunos
        assert dashboard_count == shared.read("gold_aluno").count() == expected_count

    silver_fingerprint = shared.fingerprint("silver_aluno")
    for job in (plans.gold_student, plans.gold_indicator_nation, plans.gold_refresh):
        with pytest.raises(StaleLayerError):
            job(spark, shared, shared)
    assert shared.fingerprint("silver_aluno") == silver_fingerprint

    plans.silver_refresh(spark, shared, shared)
    assert_dashboard_count(2)
    assert "gold_aluno" in caplog.text and "is behind" in caplog.text
    silver_fingerprint = shared.fingerprint("silver_aluno")
    plans.gold_student(spark, shared, shared)
    assert_dashboard_count(5)
    assert shared.fingerprint("silver_aluno") == silver_fingerprint
    assert (
        collect_sorted_rows(shared.read("silver_aluno"), "origem") == [("archive",)] * 5
    )


def test_consistency_check_detects_score_only_corrections_and_stale_aggregates(
    spark, tmp_path, lake
):
    def run_consistency_check() -> list[tuple]:
        return collect_sorted_rows(
            reports.gold_consistency_check(spark, lake), "same_figures", "consistent"
        )

    plans.gold_refresh(
        spark, write_sources(tmp_path, df_aluno_24=FIRST_STUDENT_ROWS), lake
    )
    corrected_source = write_sources(
        tmp_path, df_aluno_24=[make_student(1, 710.0), make_student(2, 700.0)]
    )
    with pytest.raises(StaleLayerError):
        plans.gold_indicator_nation(spark, corrected_source, lake)
    plans.silver_refresh(spark, corrected_source, lake)
    plans.gold_indicator_nation(spark, corrected_source, lake)
    assert run_consistency_check() == [(False, False)]

    plans.gold_refresh(spark, corrected_source, lake)
    assert run_consistency_check() == [(True, True)]
    lake.overwrite(
        "gold_totais", lake.read("gold_totais").withColumn("score_sum", F.lit(1400.0))
    )
    assert run_consistency_check() == [(False, False)]


def test_rebuild_raises_instead_of_dropping_delivery_with_missing_source(
    spark, tmp_path, lake
):
    source = open_store(
        spark,
        write_sources(
            tmp_path, df_aluno_24=FIRST_STUDENT_ROWS, df_aluno_25=SECOND_STUDENT_ROWS
        ),
    )
    plans.bronze_refresh(spark, source, lake, ["aluno"], deliveries=[24])
    lake.overwrite("df_aluno_25", source.read("df_aluno_25"))
    with pytest.raises(StaleLayerError, match="24"):
        plans.silver_student(spark, lake, lake)


def test_upserting_old_delivery_again_preserves_later_corrections(
    spark, tmp_path, lake
):
    source = write_sources(
        tmp_path, df_aluno_24=FIRST_STUDENT_ROWS, df_aluno_25=SECOND_STUDENT_ROWS
    )
    expected = collect_sorted_rows(plans.student_upsert_deliveries(spark, source, lake))
    replayed_df = plans.student_upsert_deliveries(spark, source, lake, deliveries=[24])
    assert collect_sorted_rows(replayed_df) == expected
    assert collect_sorted_rows(replayed_df, "id_aluno", "lote") == [
        (1, 25),
        (2, 24),
        (3, 25),
        (4, 25),
    ]


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (plans.gold_incremental_refresh, "total_alunos"),
        (plans.approx_distinct_coverage, "students"),
    ],
)
def test_delivery_resent_without_assessed_rows_is_removed_from_aggregates(
    spark, tmp_path, lake, job, count
):
    job(
        spark,
        write_sources(
            tmp_path, df_aluno_24=FIRST_STUDENT_ROWS, df_aluno_25=SECOND_STUDENT_ROWS
        ),
        lake,
    )
    resent_source = write_sources(
        tmp_path, df_aluno_24=FIRST_STUDENT_ROWS, df_aluno_25=[make_student(3, None)]
    )
    assert set(
        collect_sorted_rows(job(spark, resent_source, lake, deliveries=[25]), count)
    ) == {(2,)}
