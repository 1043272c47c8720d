"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.definitions import get_job_sql, prepend_layer_ctes

# Nondeterministic columns by job. The ingestion timestamp is nondeterministic for every job.
NONDETERMINISTIC_COLUMNS = {"event_publish": ["id_evento", "dt_evento"]}


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_layers(folder: Path | str, query: str) -> pd.DataFrame:
    """Run a query that can reference the layer CTEs, such as ``assessed``."""
    return run_sql(folder, prepend_layer_ctes(query)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for field, actual_col, expected_col in zip(
        actual.schema, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        pd.testing.assert_series_equal(
            actual_col.to_pandas(),
            expected_col.to_pandas(),
            check_exact=not pa.types.is_floating(field.type),
            rtol=1e-10,
            atol=1e-9,
            obj=field.name,
        )


def assert_matches_sql_definition(
    df: DataFrame, job: Callable, folder: Path | str, in_column_order: bool = True
) -> None:
    """Assert that ``df`` matches the result of the job's SQL definition on the folder's tables.

    Pass ``in_column_order=False`` for catalog tables, which move partition columns to the end.
    """
    actual, expected = df.toArrow(), run_sql(folder, get_job_sql(job))
    if not in_column_order:
        actual, expected = (
            table.select(sorted(table.column_names)) for table in (actual, expected)
        )
    assert actual.column_names == expected.column_names
    excluded_columns = {
        "dt_ingestao",
        *NONDETERMINISTIC_COLUMNS.get(job.__name__, []),
    } & set(actual.column_names)
    assert not any(actual[name].null_count for name in excluded_columns)
    assert_same_rows(
        actual.drop_columns(list(excluded_columns)),
        expected.drop_columns(list(excluded_columns)),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the query and return the total uncompressed shuffle bytes reported in its plan."""
    df.collect()
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    return sum(
        float(size) * bytes_per_unit[unit]
        for size, unit in re.findall(stage_pattern, get_physical_plan(df))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
