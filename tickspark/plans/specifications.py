"""Reference queries in single-node SQL (DuckDB) that define each plan's expected output for the tests.

Each file in ``sql/`` contains one query over the recorded tables. An optional first line, ``-- uses: a, b``,
lists other files in that directory that the query reads as relations.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    header = _read_sql(name).partition("\n")[0]
    direct_deps = (
        [dep.strip() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")]
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            relation
            for dep in direct_deps
            for relation in (*_resolve_dependencies(dep), dep)
        )
    )


def load_specification(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{_read_sql(relation)})"
        for relation in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def specification_names() -> set[str]:
    """Return the names of all queries, including shared relations."""
    return {
        file.name.removesuffix(".sql")
        for file in (resources.files(__package__) / "sql").iterdir()
    }
