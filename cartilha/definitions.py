"""Reference SQL definitions of job outputs.

Each job with an exactly specified result has a file of the same name in its package's ``sql``
directory. The queries run in DuckDB against the source tables and favour clarity over speed. Tests
compare each job with its reference query, which can also be used to verify a published figure.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

LAYERS_SQL_PATH = Path(__file__).parent / "plans" / "sql" / "layers.sql"


def get_job_sql(job: Callable) -> str | None:
    """Return a self-contained query for the job's default output, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        prepend_layer_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_layer_ctes(query: str) -> str:
    """Prepend the layer CTEs, such as ``assessed``, to a query."""
    return f"{LAYERS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
