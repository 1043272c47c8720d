"""Tests for comparing two or more deliveries."""

import pyarrow.parquet as pq
import pytest

from cartilha import plans, reports
from cartilha.domain import ENTITIES
from tests.building import make_student, write_sources
from tests.comparing import collect_sorted_rows


@pytest.fixture
def three_deliveries(tmp_path):
    """Write deliveries 24-26; the last resends student 1, corrects 2, and adds 3 late and 4 on time."""
    students_26 = [
        make_student(1, 700.0),
        make_student(2, 800.0),
        make_student(3, 800.0),
        make_student(4, year=2026),
    ]
    staged_path = (
        write_sources(tmp_path / "newest", df_aluno_25=students_26)
        / "df_aluno_25.parquet"
    )
    students_25 = [make_student(1, 700.0), make_student(2, 700.0)]
    write_sources(
        tmp_path, df_aluno_24=[make_student(1, year=2024)], df_aluno_25=students_25
    )
    (tmp_path / "df_aluno_26.parquet").write_bytes(staged_path.read_bytes())
    return tmp_path


def test_column_drift_matches_source_files(spark, source):
    expected = {}
    for entity in ENTITIES:
        old_table, new_table = (
            pq.read_table(source / f"df_{entity}_{n}.parquet") for n in (24, 25)
        )
        for name in {*old_table.column_names, *new_table.column_names}:
            expected[entity, name] = [
                (
                    table[name].null_count / len(table)
                    if name in table.column_names
                    else None
                )
                for table in (old_table, new_table)
            ]
    actual = reports.delivery_column_drift(spark, source).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: list(row[3:]) for row in actual} == expected
    )
    assert {row[:3] for row in actual if row.drift != "same"} == {
        ("aluno", "co_caderno_lp", "added"),
        ("aluno", "tx_resposta_lp", "added"),
        ("municipio", "in_capital", "added"),
        ("item", "ds_habilidade", "added"),
        ("item", "tp_formato", "dropped"),
        ("item", "nu_posicao", "retyped"),
    }


def test_delivery_changes_compares_latest_two_deliveries(spark, three_deliveries):
    changes_df = reports.delivery_changes(spark, three_deliveries)
    assert collect_sorted_rows(
        changes_df, "id_aluno", "status", "rows_25", "rows_26"
    ) == [
        (1, "resent", 1, 1),
        (2, "changed", 1, 1),
        (3, "late", 0, 1),
    ]


def test_restatement_is_attributed_to_originating_delivery(spark, three_deliveries):
    restatements = collect_sorted_rows(
        reports.gold_restatements(spark, three_deliveries)
    )
    assert restatements == [(2025, 1, 26, 2, 700.0, 0.0, 5, 740.0, 40.0)]


def test_upsert_keeps_latest_delivery_per_student_and_year(spark, three_deliveries):
    upserted_df = plans.student_upsert_deliveries(spark, three_deliveries)
    assert collect_sorted_rows(
        upserted_df, "nu_ano_avaliacao", "id_aluno", "vl_proficiencia_lp", "lote"
    ) == [
        (2024, 1, 750.0, 24),
        (2025, 1, 700.0, 26),
        (2025, 2, 800.0, 26),
        (2025, 3, 800.0, 26),
        (2026, 4, 750.0, 26),
    ]
