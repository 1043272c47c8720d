"""Tests for published indicators, year-over-year changes, labels and place names."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.domain import MUNICIPALITY_DIMENSION
from cartilha.functions.labels import build_label_columns
from cartilha.functions.rules import flag_from_score
from cartilha.operators.indicators import (
    finish,
    indicators,
    merge_partial_aggregates,
    compute_partial_aggregates,
    with_yoy_changes,
)
from cartilha.operators.places import join_names_to_facts, deduplicate_place_names
from tests.comparing import collect_sorted_rows

RESULT_SCHEMA = (
    "nu_ano_avaliacao int, co_uf long, vl_proficiencia_lp double, in_alfabetizado int"
)
YEAR = "nu_ano_avaliacao"


def round_to_two_decimals(value: float) -> float:
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_literate_and_non_literate_percentages_use_different_denominators(spark):
    df = spark.createDataFrame(
        [(2025, 1, 700.0, flag) for flag in (1, 0, None, 1)], RESULT_SCHEMA
    )
    assert collect_sorted_rows(indicators(df, [])) == [(4, 700.0, 66.67, 25.0)]


def test_literacy_rate_is_null_when_all_flags_are_null(spark):
    df = spark.createDataFrame([(2025, 1, 700.0, None)], RESULT_SCHEMA)
    assert collect_sorted_rows(indicators(df, [])) == [(1, 700.0, None, 0.0)]


def test_rounds_half_away_from_zero_using_decimal_representation(spark):
    df = spark.createDataFrame(
        [(2025, 1, 1.005, 1), (2025, 2, -2.675, 1)], RESULT_SCHEMA
    )
    assert collect_sorted_rows(indicators(df, ["co_uf"]), "media_proficiencia_lp") == [
        (-2.68,),
        (1.01,),
    ]


def test_yoy_changes_compare_rounded_values_per_group_across_year_gaps(spark):
    rows = [(2020, 1, 700.004, 0), *[(2023, 1, 700.006, 1)] * 3, (2022, 2, 800.0, 1)]
    yearly_df = indicators(spark.createDataFrame(rows, RESULT_SCHEMA), [YEAR, "co_uf"])
    columns = (YEAR, "dif_media_proficiencia_lp_yoy", "var_percentual_total_alunos_yoy")
    changes = collect_sorted_rows(with_yoy_changes(yearly_df, ["co_uf"]), *columns)
    assert changes == [(2020, None, None), (2022, None, None), (2023, 0.01, 200.0)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(4_000, 8_000), st.sampled_from([None, 0, 1])
        ),
        min_size=1,
    )
)
def test_merged_partial_aggregates_match_direct_aggregation(spark, assessments):
    rows = [
        (2025, state, score_eighths / 8, flag)
        for state, score_eighths, flag in assessments
    ]
    partials_df = compute_partial_aggregates(
        spark.createDataFrame(rows, RESULT_SCHEMA), ["co_uf"]
    )
    flags = [flag for *_, flag in rows if flag is not None]
    assert collect_sorted_rows(finish(merge_partial_aggregates(partials_df, []))) == [
        (
            len(rows),
            round_to_two_decimals(sum(row[2] for row in rows) / len(rows)),
            round_to_two_decimals(sum(flags) / len(flags) * 100) if flags else None,
            round_to_two_decimals(flags.count(0) / len(rows) * 100),
        )
    ]


def test_cutoff_is_inclusive_and_null_score_is_not_literate(spark):
    scores_df = spark.createDataFrame(
        [(None,), (742.999,), (743.0,)], "vl_proficiencia_lp double"
    )
    flagged_df = scores_df.withColumn("flag", flag_from_score())
    assert collect_sorted_rows(flagged_df) == [(None, 0), (742.999, 0), (743.0, 1)]


def test_unknown_and_null_codes_use_fallback_label(spark):
    codes = [(1, 1, 1), (0, 0, 4), (9, 9, 5), (None, None, None)]
    df = spark.createDataFrame(
        codes, ["in_alfabetizado", "in_presenca_lp", "tp_dependencia"]
    )
    assert collect_sorted_rows(
        df.withColumns(build_label_columns()), *build_label_columns()
    ) == [
        ("Alfabetizado", "Presente", "1 - Federal"),
        ("Não Alfabetizado", "Ausente", "4 - Privada"),
        *[("Não Alfabetizado", "Não Informado", "Não Informado")] * 2,
    ]


def test_name_join_preserves_rows_with_duplicate_or_missing_lookup_keys(spark):
    lookup_rows = [
        (1, "Zé"),
        (1, " Açu "),
        (1, " Açu "),
        (1, ""),
        (2, "  "),
        (2, None),
        (0, "Zero"),
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows, "co_municipio long, no_municipio string"
    )
    facts_df = spark.createDataFrame(
        [(0,), (1,), (1,), (2,), (3,)], "co_municipio long"
    )
    joined_df = join_names_to_facts(
        facts_df,
        {
            MUNICIPALITY_DIMENSION: deduplicate_place_names(
                lookup_df, MUNICIPALITY_DIMENSION
            )
        },
    )
    unknown = "Não Informado"
    assert collect_sorted_rows(joined_df) == [
        (0, unknown),
        (1, "Açu"),
        (1, "Açu"),
        (2, unknown),
        (3, unknown),
    ]
