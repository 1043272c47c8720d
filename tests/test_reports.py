"""Test reports against hand-calculated expected values."""

import pytest

from cartilha import reports
from cartilha.plans.layers import Layers
from cartilha.reports.monitoring import count_non_null_after_cleaning
from tests.building import make_event, make_student, write_sources
from tests.comparing import collect_sorted_rows

# Keyed by (year, state, municipality). Each municipality has one school, which shares its ID.
SCORES = {
    (2024, 1, 11): [700, 700, 700, 800],
    (2024, 1, 12): [800, 800],
    (2024, 2, 21): [700, 800],
    (2025, 1, 11): [700, 700, 800, 800],
    (2025, 1, 12): [700, 800, 800, 800],
    (2025, 2, 21): [700, 800],
}


@pytest.fixture(scope="module")
def towns(tmp_path_factory):
    students = [
        make_student(
            student_id,
            float(score),
            year,
            co_uf=state,
            co_municipio=municipality,
            id_escola=municipality,
        )
        for (year, state, municipality), scores in SCORES.items()
        for student_id, score in enumerate(scores)
    ]
    events = [
        make_event("known"),
        *2 * [make_event("lost", co_municipio=None)],
        make_event("astray", co_uf=2),
    ]
    folder = tmp_path_factory.mktemp("towns")
    return write_sources(folder, df_aluno_24=students, eventos_streaming_origem=events)


def test_biggest_movers_exclude_unchanged_means(spark, towns):
    movers_df = reports.municipality_biggest_movers(spark, towns)
    assert collect_sorted_rows(
        movers_df, "direction", "co_municipio", "previous_mean", "current_mean"
    ) == [
        ("down", 12, 800, 775),
        ("up", 11, 725, 750),
    ]


def test_municipality_matching_state_rate_is_not_low_performing(spark, towns):
    low_performing_df = reports.low_performing_municipalities(spark, towns)
    assert collect_sorted_rows(low_performing_df) == [(1, 11, 2, 2025, 50, 62.5, 2)]


def test_goal_targets_increase_linearly_or_stay_constant(spark, towns):
    tracking_df = reports.municipality_goal_tracking(
        spark, towns, goal_percent=75, goal_year=2026
    )
    assert collect_sorted_rows(
        tracking_df, "co_municipio", "target_percent", "gap"
    ) == [
        (11, 50, 0),
        (12, 100, -25),
        (21, 62.5, -12.5),
    ]


def test_state_effects_sum_to_national_change(spark, towns):
    effects_df = reports.national_change_by_state(spark, towns)
    first_state, second_state = collect_sorted_rows(
        effects_df, "co_uf", "rate_effect", "mix_effect"
    )
    assert first_state == pytest.approx((1, 12.5 * 0.775, 0.05 * 56.25))
    assert second_state == pytest.approx((2, 0, -0.05 * 50))
    assert sum(first_state[1:] + second_state[1:]) == pytest.approx(60 - 50)


def test_reports_events_from_territories_without_students(spark, towns):
    unmatched_df = reports.feed_unknown_territories(spark, towns)
    assert collect_sorted_rows(
        unmatched_df, "co_uf", "co_municipio", "total_eventos"
    ) == [(1, 0, 2), (2, 11, 1)]


def test_hit_rates_exclude_unreached_items_and_ambiguous_answer_keys(spark, tmp_path):
    booklet_key = {"nu_ano_avaliacao": 2025, "co_caderno_lp": 1}
    items = [
        booklet_key
        | {"co_item": 100 + position, "nu_posicao": position, "tx_gabarito": answer}
        for position, answer in [(1, "A"), (2, "b"), (3, "C"), (3, "D")]
    ]
    responses = enumerate(["ABC", "a.C", "C", None])
    students = [
        make_student(student_id, tx_resposta_lp=answers, **booklet_key)
        for student_id, answers in responses
    ]
    source = write_sources(tmp_path, df_aluno_25=students, df_item_25=items)
    hit_rates_df = reports.item_hit_rates(spark, source)
    assert collect_sorted_rows(hit_rates_df, "co_item", "responses", "hits") == [
        (101, 3, 2),
        (102, 2, 1),
    ]


def test_priority_schools_cut_off_at_50_percent_and_break_ties_by_lowest_id(
    spark, tmp_path
):
    enrollments = enumerate([7, 7, 2**62 + 1, 2**62 + 2, 2**62, -5, None, 0, 2**62 + 3])
    students = [
        make_student(student_id, 700.0, id_escola=school_id)
        for student_id, school_id in enrollments
    ]
    students += [
        make_student(20, co_uf=2),
        make_student(21, 700.0, 2024),
        make_student(22, in_alfabetizado=None),
    ]
    priority_df = reports.priority_schools(
        spark, write_sources(tmp_path, df_aluno_25=students)
    )
    actual = collect_sorted_rows(
        priority_df, "posicao", "id_escola", "cumulative_percent"
    )
    assert actual == [(1, 7, 25), (2, -5, 37.5), (3, 0, 50)]


def test_non_null_counts_are_computed_after_cleaning(spark, tmp_path):
    students = [
        make_student(1, ds_turno=" "),
        make_student(1, ds_turno=" "),
        make_student(2),
        make_student(3, None),
    ]
    raw_students = Layers(
        spark, write_sources(tmp_path, df_aluno_24=students)
    ).delivered("aluno")
    non_null_counts = dict(
        collect_sorted_rows(count_non_null_after_cleaning(raw_students, "aluno"))
    )
    assert (
        non_null_counts["id_aluno"],
        non_null_counts["ds_turno"],
        non_null_counts["co_caderno_lp"],
    ) == (2, 1, 0)
