"""Helpers to convert Python values to SQL expression strings, and expression strings to columns."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-ticker window ordered by date. Tables that use it have one row per ticker and day,
# so partition size is bounded by the number of days, even for high-volume tickers.
TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def literal(value: str | float | date) -> str:
    """Format a value as a SQL literal. Numbers become full-precision doubles; a ``datetime`` must be timezone-aware."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"double('{float(value)!r}')"


def is_in(value: str, candidates: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over the candidate expressions, or ``false`` if there are none."""
    in_list = ", ".join(map(str, candidates))
    return f"{value} IN ({in_list})" if in_list else "false"


def array(*elements: str) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str | int) -> str:
    """Build a struct from the given expressions, using the keywords as field names."""
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )
