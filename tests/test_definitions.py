"""Test jobs against their SQL definitions on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cartilha
from cartilha.cli import JOBS
from cartilha.definitions import LAYERS_SQL_PATH, get_job_sql
from cartilha.errors import MissingDataError
from tests.building import write_sources
from tests.comparing import assert_matches_sql_definition, get_physical_plan

JOBS_WITH_SQL_DEFINITION = [name for name, job in JOBS.items() if get_job_sql(job)]
JOBS_REQUIRING_ROWS = [
    "distinct_territories",
    "event_publish",
    "gold_consistency_check",
    "compact_receipt_archive",
]
EMPTY_INPUT_ROW_COUNTS = {
    "delivery_column_drift": 32,
    "stream_progress_report": 1,
    "stream_archive_receipts": 1,
    "lakehouse_scheduled_run": 1,
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

COMPARISON_CASES = [
    (tables, name)
    for tables in ("generated", "awkward", "empty")
    for name in JOBS_WITH_SQL_DEFINITION
    if tables != "empty" or name not in JOBS_REQUIRING_ROWS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a future per selected comparison. Small jobs are mostly idle, so run them concurrently."""

    def run_and_compare(source: Path, name: str):
        result_df = JOBS[name](spark.newSession(), source)
        assert_matches_sql_definition(result_df, JOBS[name], source)
        return result_df

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in selected_tests
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (tables, name): pool.submit(
                run_and_compare, request.getfixturevalue(tables), name
            )
            for tables, name in cases
        }


@pytest.mark.parametrize(("tables", "name"), COMPARISON_CASES)
def test_job_matches_sql_definition(comparisons, tables, name):
    plan = get_physical_plan(comparisons[tables, name].result())
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in JOBS_WITH_SQL_DEFINITION + JOBS_REQUIRING_ROWS
    ],
)
def test_job_without_sql_definition_handles_empty_input(spark, tmp_path, name):
    rows = JOBS[name](spark, write_sources(tmp_path)).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS_REQUIRING_ROWS)
def test_job_requiring_rows_raises_on_empty_input(spark, empty, name):
    with pytest.raises(MissingDataError):
        JOBS[name](spark, empty)


def test_every_sql_file_belongs_to_a_job():
    sql_files = set(Path(cartilha.__file__).parent.rglob("*.sql")) - {LAYERS_SQL_PATH}
    assert sorted(path.stem for path in sql_files) == sorted(JOBS_WITH_SQL_DEFINITION)
