"""Reference SQL queries for validating job results with DuckDB.

Each query is stored next to the job's code as ``<job name>.sql``. It reads the raw tables as views and
may use the definitions in ``shared_views.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def duckdb_sql(job: Callable) -> str | None:
    """Return the full reference query for a job, or None if the job has no SQL equivalent."""
    query_path = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    if not query_path.is_file():
        return None
    shared_sql = (files(__package__) / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_path.read_text(encoding='utf-8')})"
