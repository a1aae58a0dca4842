"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clarity over scalability. They document the jobs and let the tests verify results
against an independent engine. Each query is named after its job and stored next to the job's code.
Queries may reference the shared views in `beatwatch/operators`, which are inlined here as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Load a self-contained SQL query for each job that has one, keyed by job name."""
    job_queries = _read_sql_files("plans") | _read_sql_files("streaming")
    return {name: prepend_views(query) for name, query in job_queries.items()}


def prepend_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    views = _read_sql_files("operators")
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(query, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    paths = sorted((_PACKAGE_DIR / folder).rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_view_dependencies(query: str, views: dict[str, str]) -> list[str]:
    """Return a query's direct and transitive view dependencies in topological order."""
    names = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in views
    ]
    dependencies = (
        dep
        for name in names
        for dep in (*_resolve_view_dependencies(views[name], views), name)
    )
    return list(dict.fromkeys(dependencies))
