"""Test fitted effects, weights and standard errors against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cartilha.models import (
    absence_weight_raking,
    adjusted_school_means,
    literacy_odds_model,
    literacy_rate_resampled_error,
)
from cartilha.operators.adjustment import adjusted_means
from cartilha.operators.bootstrap import bootstrap_percent
from cartilha.operators.raking import rake
from tests.building import make_student, write_sources
from tests.comparing import query_layers, collect_sorted_rows

YEAR = "nu_ano_avaliacao"


def reference_ridge_means(
    scores: pd.DataFrame, unit_col: str, context_cols: list[str], penalty: float
) -> pd.Series:
    """Compute adjusted means by solving the ridge normal equations for all effects jointly."""
    unit_dummies = pd.get_dummies(scores[unit_col])
    design = np.hstack(
        [unit_dummies, pd.get_dummies(scores.groupby(context_cols).ngroup())]
    ).astype(float)
    grand_mean = scores["score"].mean()
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (scores["score"] - grand_mean))
    return pd.Series(
        grand_mean + effects[: unit_dummies.shape[1]], unit_dummies.columns
    )


def reference_raking_factors(
    cells: pd.DataFrame, group_col: str, margins: list[str], iterations: int
) -> pd.Series:
    factor = pd.Series(1.0, cells.index)
    for margin in margins * iterations:
        grouped = cells.assign(weighted=cells["assessed"] * factor).groupby(
            [group_col, margin]
        )
        factor *= grouped["listed"].transform("sum") / grouped["weighted"].transform(
            "sum"
        )
    return factor


def linearised_standard_error(schools: pd.DataFrame) -> float:
    rate = schools["literate"].sum() / schools["size"].sum()
    return (
        100
        * np.linalg.norm(schools["literate"] - rate * schools["size"])
        / sum(schools["size"])
    )


def test_adjusted_means_match_ridge_solution(spark, source):
    scores = query_layers(source, "SELECT * FROM assessed WHERE id_escola IS NOT NULL")
    actual = (
        adjusted_school_means(spark, source)
        .toPandas()
        .set_index("id_escola")
        .sort_index()
    )
    expected = scores.groupby("id_escola")["score"].agg(
        total_alunos="size", raw_mean="mean"
    )
    expected["adjusted_mean"] = reference_ridge_means(
        scores, "id_escola", ["co_uf", YEAR], 10
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-10)


def test_adjusted_means_handle_units_spanning_all_contexts(spark):
    rng = np.random.default_rng(1)
    scores = pd.DataFrame(
        {"unit": rng.integers(12, size=90), "at": rng.integers(3, size=90)}
    )
    scores["score"] = rng.normal(700 + 5 * scores["unit"] + 20 * scores["at"], 30)
    result_df = adjusted_means(
        spark.createDataFrame(scores), "score", "unit", ["at"], 2
    )
    means = result_df.orderBy("unit").toPandas()["adjusted_mean"]
    np.testing.assert_allclose(
        means, reference_ridge_means(scores, "unit", ["at"], 2), rtol=1e-10
    )


def test_odds_model_converges_to_zero_gradient(spark, source):
    training_data = query_layers(
        source,
        """
        SELECT flag, true AS intercept, tp_dependencia = 1 AS federal,
            tp_dependencia = 2 AS estadual, tp_dependencia = 4 AS privada,
            tp_localizacao = 2 AS rural,
            coalesce(lower(trim(ds_turno, ' ')) = 'integral', false) AS integral
        FROM assessed WHERE flag IN (0, 1)
        """,
    )
    labels = training_data.pop("flag")
    design = training_data.astype(float)
    fitted = literacy_odds_model(spark, source).toPandas().set_index("term")
    coefficients = np.log(fitted["odds_ratio"])
    probabilities = 1 / (1 + np.exp(-design @ coefficients))
    gradient = design.T @ (probabilities - labels) + coefficients.where(
        fitted.index != "intercept", 0
    )
    assert fitted["row_count"].to_dict() == design.sum().to_dict()
    assert gradient.abs().max() < 1e-6


def test_odds_ratios_stay_finite_under_perfect_separation(spark, tmp_path):
    rural = [
        make_student(student_id, 600.0, tp_localizacao=2) for student_id in range(500)
    ]
    urban = [make_student(student_id, 800.0) for student_id in range(500, 1_000)]
    fitted_df = literacy_odds_model(
        spark, write_sources(tmp_path, df_aluno_25=rural + urban)
    )
    odds_ratios = dict(collect_sorted_rows(fitted_df, "term", "odds_ratio"))
    assert 0 < odds_ratios["rural"] < 0.01 and odds_ratios["federal"] == 1


def test_odds_model_returns_no_rows_for_single_class_input(spark, tmp_path):
    students = [
        make_student(1),
        make_student(2, in_alfabetizado=None),
        make_student(3, in_alfabetizado=9),
    ]
    assert literacy_odds_model(
        spark, write_sources(tmp_path, df_aluno_25=students)
    ).isEmpty()


def test_raking_matches_reference_after_twenty_iterations(spark, source):
    margins = ["co_municipio", "tp_dependencia", "tp_localizacao"]
    cells = query_layers(
        source,
        f"""
        SELECT {YEAR}, {", ".join(margins)},
            count(*) AS listed, count(*) FILTER (is_assessed) AS assessed
        FROM listed GROUP BY ALL HAVING bool_or(is_assessed)
        """,
    ).sort_values([YEAR, *margins], ignore_index=True)
    cells["factor"] = reference_raking_factors(cells, YEAR, margins, 20)
    actual = absence_weight_raking(spark, source).orderBy(YEAR, *margins).toPandas()
    pd.testing.assert_frame_equal(actual, cells, rtol=1e-10)


def test_rakes_two_margins_independently_per_group(spark):
    counts = [
        (1, 1, 1, 9, 3),
        (1, 1, 2, 4, 4),
        (1, 2, 1, 7, 6),
        (1, 3, 2, 5, 1),
        (2, 1, 1, 3, 2),
    ]
    cells = pd.DataFrame(counts, columns=["year", "town", "kind", "listed", "assessed"])
    margins = ["town", "kind"]
    result_df = rake(
        spark.createDataFrame(cells), "year", margins, "listed", "assessed", 2
    )
    factors = result_df.orderBy("year", *margins).toPandas()["factor"]
    np.testing.assert_allclose(
        factors, reference_raking_factors(cells, "year", margins, 2), rtol=1e-12
    )


def test_bootstrap_standard_errors_approximate_linearised_estimates(spark, source):
    schools_by_year_state = query_layers(
        source,
        f"""
        SELECT {YEAR}, co_uf, id_escola, count(*) AS size, count(*) FILTER (flag = 1) AS literate
        FROM assessed WHERE flag IN (0, 1) AND id_escola IS NOT NULL GROUP BY ALL
        """,
    ).groupby([YEAR, "co_uf"])
    actual = literacy_rate_resampled_error(spark, source).collect()
    assert sorted(row[:2] for row in actual) == sorted(schools_by_year_state.groups)
    for row in actual:
        schools = schools_by_year_state.get_group(row[:2])
        student_count = schools["size"].sum()
        assert (row.schools, row.total_alunos) == (len(schools), student_count)
        assert row.percentual_alfabetizados == pytest.approx(
            schools["literate"].sum() / student_count * 100
        )
        assert (row.standard_error is None) == (len(schools) == 1)
        if schools["size"].max() <= student_count / 5:
            assert row.standard_error == pytest.approx(
                linearised_standard_error(schools), rel=0.35
            )


def test_blockwise_bootstrap_error_is_independent_of_row_order(spark):
    rng = np.random.default_rng(2)
    schools = pd.DataFrame(
        {"state": 1, "school": range(600), "size": rng.integers(5, 60, 600)}
    )
    schools["literate"] = rng.binomial(schools["size"], rng.uniform(0.2, 0.9, 600))

    def estimate_error(
        school_counts: pd.DataFrame, seed: int, block_size: int = 100
    ) -> float:
        schools_df = spark.createDataFrame(school_counts)
        result_df = bootstrap_percent(
            schools_df, ["state"], "school", "literate", "size", 300, seed, block_size
        )
        return result_df.first().standard_error

    baseline_error = estimate_error(schools, seed=1)
    assert baseline_error == pytest.approx(linearised_standard_error(schools), rel=0.15)
    # If each block's sample size were fixed at its own size, single-school blocks would barely vary.
    assert estimate_error(schools, seed=1, block_size=1) == pytest.approx(
        linearised_standard_error(schools), rel=0.15
    )
    assert (
        baseline_error
        == estimate_error(schools[::-1], seed=1)
        != estimate_error(schools, seed=2)
    )
