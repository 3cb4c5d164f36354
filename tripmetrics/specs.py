"""Reference queries that define each job's expected output in plain DuckDB SQL over the input datasets.

The queries are in a ``sql`` folder next to each job's code and favour clear correctness over
performance. Tests compare job output against them. Shared views are in ``operators/sql``.
"""

import re
from functools import cache
from importlib.resources import files

_JOB_PACKAGES = ("plans", "streaming", "models")


@cache
def _load_sql_statements(package: str) -> dict[str, str]:
    folder = files("tripmetrics") / package / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in folder.iterdir()
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return the shared views that a statement transitively depends on, in topological order."""
    direct_deps = [
        name for name in sorted(views) if re.search(rf"(FROM|JOIN) {name}\b", statement)
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_view_dependencies(views[name], views), name]
        )
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that a statement uses as CTEs."""
    views = _load_sql_statements("operators")
    ctes = ",\n".join(
        f"{view} AS (\n{views[view]}\n)"
        for view in _resolve_view_dependencies(statement, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def load_all_specs() -> dict[str, str]:
    """Return a self-contained reference query for every job with an exact expected result, keyed by job name."""
    return {
        name: with_shared_views(statement)
        for package in _JOB_PACKAGES
        for name, statement in sorted(_load_sql_statements(package).items())
    }
