"""Test forecasts against simple baselines, using the latest year as the holdout set."""

import numpy as np
import pandas as pd
import pytest

from cartilha.models import literacy_prediction, school_score_forecast
from tests.building import make_student, write_sources
from tests.comparing import query_layers, collect_sorted_rows


def split_by_latest_year(source) -> tuple[pd.DataFrame, pd.DataFrame]:
    assessed = query_layers(source, "SELECT * FROM assessed")
    is_latest = assessed["nu_ano_avaliacao"] == assessed["nu_ano_avaliacao"].max()
    return assessed[~is_latest], assessed[is_latest]


def test_predicts_one_probability_per_student_in_latest_year(spark, awkward):
    _, holdout = split_by_latest_year(awkward)
    predictions = literacy_prediction(spark, awkward).toPandas()
    assert sorted(predictions["id_aluno"]) == sorted(set(holdout["id_aluno"]))
    assert (
        set(predictions["nu_ano_avaliacao"]) == {2025}
        and predictions["probability"].between(0, 1).all()
    )


def test_predictions_outperform_historical_municipality_rate(spark, generated):
    train, holdout = (
        split[split["flag"].isin([0, 1])] for split in split_by_latest_year(generated)
    )
    predictions = holdout.merge(literacy_prediction(spark, generated).toPandas())
    rates = train.groupby("co_municipio")["flag"].mean()
    baseline = predictions["co_municipio"].map(rates).fillna(train["flag"].mean())
    errors = predictions["probability"] - predictions["flag"]
    baseline_errors = baseline - predictions["flag"]
    assert len(predictions) == len(holdout)
    assert (errors**2).mean() < (baseline_errors**2).mean()


def test_returns_forecast_and_actual_for_every_school_in_latest_year(spark, awkward):
    _, holdout = split_by_latest_year(awkward)
    forecasts = school_score_forecast(spark, awkward).orderBy("id_escola").toPandas()
    expected = holdout.groupby("id_escola", as_index=False)["score"].agg(
        ["size", "mean"]
    )
    np.testing.assert_allclose(forecasts.iloc[:, :3], expected.astype(float))
    assert np.isfinite(forecasts["forecast_mean"]).all()


def test_forecasts_outperform_historical_school_mean(spark, generated):
    train, _ = split_by_latest_year(generated)
    forecasts = school_score_forecast(spark, generated).toPandas()
    means = train.groupby("id_escola")["score"].mean()
    baseline = forecasts["id_escola"].map(means).fillna(train["score"].mean())
    error = np.linalg.norm(forecasts["forecast_mean"] - forecasts["actual_mean"])
    assert error < 0.95 * np.linalg.norm(baseline - forecasts["actual_mean"])


@pytest.mark.parametrize(
    ("job", "key", "forecast"),
    [
        (literacy_prediction, "id_aluno", "probability"),
        (school_score_forecast, "id_escola", "forecast_mean"),
    ],
)
def test_holdout_results_do_not_leak_into_forecasts(
    spark, tmp_path, job, key, forecast
):
    train = [
        make_student(n, 650.0 + 3 * n, 2023 + n % 2, id_escola=n // 20)
        for n in range(60)
    ]
    # School 9 and its municipality are unseen. Student 1's rows are duplicates only if scores match.
    student_attributes = [(1, 0, 11, "Matutino")] * 2 + [
        (2, 0, 12, "Integral"),
        (3, 9, 99, None),
    ]

    def run_forecast(dir_name: str, scores: list[float]) -> dict:
        holdout = [
            make_student(
                student_id,
                score,
                id_escola=school,
                co_municipio=municipality,
                ds_turno=shift,
            )
            for (student_id, school, municipality, shift), score in zip(
                student_attributes, scores
            )
        ]
        source = write_sources(
            tmp_path / dir_name, df_aluno_24=train, df_aluno_25=holdout
        )
        return dict(collect_sorted_rows(job(spark, source), key, forecast))

    actual = run_forecast("changed", [500.0, 900.0, 880.0, 610.0])
    assert actual and actual == pytest.approx(
        run_forecast("equal", [700.0] * 4), rel=1e-12
    )


@pytest.mark.parametrize("job", [literacy_prediction, school_score_forecast])
def test_forecast_is_empty_without_prior_year_results(spark, tmp_path, job):
    students = [make_student(1), make_student(2, year=2024, in_presenca_lp=0)]
    assert job(spark, write_sources(tmp_path, df_aluno_25=students)).isEmpty()
