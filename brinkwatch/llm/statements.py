"""Reference DuckDB SQL for the corpus queries that SQL can express. The tests compare the results of both."""

from importlib import resources


def get_statements() -> dict[str, str]:
    """Return the reference SQL statements, keyed by query name."""
    files = resources.files("brinkwatch.llm").joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
