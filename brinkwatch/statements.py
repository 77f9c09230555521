"""DuckDB reference queries that define expected job output, written independently of the Spark implementation.

Each ``sql/<name>.sql`` file in the job packages selects from the landed tables and from other statements by name.
Tests compare each job's output against its reference query, if it has one.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("brinkwatch.plans", "brinkwatch.streaming")
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        file
        for package in _PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> set[str]:
    """Return the names of all statements, including shared intermediate ones."""
    return set(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    deps = (
        relation
        for relation in _RELATION.findall(_load_statements()[name])
        if relation in _load_statements()
    )
    return [
        *(upstream for dep in deps for upstream in _resolve_dependencies(dep)),
        name,
    ]


def sql(name: str) -> str:
    """Build a single query over the landed tables, with the named statement and its dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
