"""Test order statistics, sampling and sketches against exact reference computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartilha.operators.ranking import (
    exact_quantiles,
    gini_coefficients,
    with_cumulative_counts,
)
from cartilha.operators.slices import SLICE, slice_by_value
from cartilha.plans import approx_distinct_coverage
from cartilha.reports import approx_score_quantiles, stratified_audit_sample
from tests.building import make_student, write_sources
from tests.comparing import query_layers, collect_sorted_rows

STRATUM_COLUMNS = ["nu_ano_avaliacao", "co_municipio"]


@pytest.fixture(scope="module")
def values():
    """Skewed data: one dominant group, a hot value in a third of the rows, and edge-case groups."""
    rng = np.random.default_rng(3)
    groups = {
        "large": [*rng.normal(740, 50, 2_000), *[743.0] * 1_000],
        "zeros": [0.0, -0.0, 0.0, 5e-324, 1.0],
        "single": [743.0],
        "equal": [600.1] * 7,
        "negative": [-3.0, 1.0],
    }
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    return pd.DataFrame(rows, columns=["group", "value"]).sample(frac=1, random_state=1)


def test_slices_stay_small_with_skewed_values(spark, values):
    sliced_df = slice_by_value(spark.createDataFrame(values), "value")
    assert (
        sliced_df.groupBy(*SLICE).count().agg(F.max("count")).first()[0]
        < len(values) / 50
    )


def test_cumulative_counts_match_full_sort(spark, values):
    groupings = {"own": ["group"], "all": []}
    actual = with_cumulative_counts(
        spark.createDataFrame(values), "value", groupings
    ).toPandas()
    values_by_group = actual.groupby("group")["value"]
    assert sorted(actual["value"]) == sorted(values["value"])
    assert (actual["own_up_to"] == values_by_group.rank(method="max")).all()
    assert (actual["own_rows"] == values_by_group.transform("size")).all()
    assert (actual["all_up_to"] == actual["value"].rank(method="max")).all()


def test_exact_quantiles_match_full_sort(spark, values):
    probabilities = {"lowest": 0, "tenth": 0.1, "median": 0.5, "highest": 1}
    quantiles_df = exact_quantiles(
        spark.createDataFrame(values), ["group"], "value", probabilities
    )
    expected = (
        values.groupby("group")["value"]
        .quantile(list(probabilities.values()))
        .unstack()
    )
    actual = (
        quantiles_df.toPandas().set_index("group").sort_index()[list(probabilities)]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=1e-300)


def test_gini_matches_pairwise_formula(spark, values):
    def compute_pairwise_gini(group: pd.Series) -> float:
        abs_diff_sum = np.abs(
            np.subtract.outer(group.to_numpy(), group.to_numpy())
        ).sum()
        return (
            abs_diff_sum / (2 * len(group) * group.sum()) if group.sum() > 0 else np.nan
        )

    actual = gini_coefficients(
        spark.createDataFrame(values), ["group"], "value"
    ).toPandas()
    expected = values.groupby("group")["value"].apply(compute_pairwise_gini)
    np.testing.assert_allclose(
        actual.sort_values("group")["gini"], expected, rtol=1e-10
    )


def test_approx_quantiles_are_observed_scores_within_half_percent_rank_error(
    spark, source
):
    keys = ["nu_ano_avaliacao", "co_uf"]
    scores = query_layers(source, "SELECT * FROM assessed").groupby(keys)["score"]
    estimates = (
        approx_score_quantiles(spark, source)
        .toPandas()
        .sort_values("pct")
        .groupby(keys)
    )
    assert estimates.groups.keys() == scores.groups.keys()
    for key, rows in estimates:
        group_scores = scores.get_group(key).to_numpy()
        assert list(rows["pct"]) == [5, 10, 25, 50, 75, 90, 95]
        assert rows["score"].is_monotonic_increasing and set(rows["total_alunos"]) == {
            len(group_scores)
        }
        for pct, score in zip(rows["pct"], rows["score"]):
            assert score in group_scores
            assert (
                (group_scores < score).mean() * 100 - 0.5
                <= pct
                <= (group_scores <= score).mean() * 100 + 0.5
            )


def test_coverage_merged_across_runs_approximates_exact_counts(spark, source, lake):
    for delivery in (24, 25, 25):
        coverage_df = approx_distinct_coverage(spark, source, lake, [delivery])
    expected = query_layers(
        source,
        """
        SELECT nivel, codigo, count(*) AS row_count,
            count(DISTINCT id_aluno) AS students, count(DISTINCT id_escola) AS schools
        FROM (
            SELECT *, unnest(['brasil', 'estado', 'municipio']) AS nivel,
                unnest([0, co_uf, co_municipio]) AS codigo
            FROM assessed
        )
        GROUP BY ALL
        """,
    ).sort_values(["nivel", "codigo"], ignore_index=True)
    actual = coverage_df.orderBy("nivel", "codigo").toPandas()
    pd.testing.assert_frame_equal(actual.iloc[:, :3], expected.iloc[:, :3])
    for column in ("students", "schools"):
        assert (
            (actual[column] - expected[column]).abs()
            <= np.maximum(2, 0.05 * expected[column])
        ).all()


def test_stratified_sample_is_unbiased_with_exact_size_per_stratum(spark, source):
    population = query_layers(
        source, f"SELECT DISTINCT {', '.join(STRATUM_COLUMNS)}, id_aluno FROM assessed"
    )
    ids_by_stratum = population.groupby(STRATUM_COLUMNS)["id_aluno"]
    population = population.assign(
        size=ids_by_stratum.transform("size"), rank=ids_by_stratum.rank()
    )
    sample = stratified_audit_sample(spark, source).toPandas()
    joined = sample.merge(population, validate="one_to_one")

    assert (
        len(joined) == len(sample) and (joined["stratum_size"] == joined["size"]).all()
    )
    assert (
        joined.groupby(STRATUM_COLUMNS).size().to_dict()
        == np.ceil(ids_by_stratum.size() / 50).to_dict()
    )
    assert (joined.groupby(STRATUM_COLUMNS)["draw"].rank() == joined["draw"]).all()
    mean_rank = ((joined["rank"] - 0.5) / joined["size"]).mean()
    assert abs(mean_rank - 0.5) <= 1.5 / np.sqrt(len(joined))


def test_stratified_sample_depends_on_seed_not_row_order(spark, tmp_path):
    students = [make_student(student_id) for student_id in range(400)]
    ordered_source = write_sources(tmp_path / "forwards", df_aluno_25=students)
    reversed_source = write_sources(
        tmp_path / "backwards", df_aluno_24=students[::-1] * 2
    )
    sample = collect_sorted_rows(stratified_audit_sample(spark, ordered_source, seed=5))
    assert sample == collect_sorted_rows(
        stratified_audit_sample(spark, reversed_source, seed=5)
    )
    assert sample != collect_sorted_rows(
        stratified_audit_sample(spark, ordered_source, seed=6)
    )
