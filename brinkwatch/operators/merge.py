"""A merge with the conventions that analysts know from data frames."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators.joins import ROWS_PER_TASK, lookup_join, salted_join
from brinkwatch.operators.ranking import number_rows
from brinkwatch.runtime import checkpointed

JOIN_TYPES = ("left", "inner", "right", "outer")


def _prepare_join_side(
    rows: DataFrame, on: str, clashes: Collection[str], suffix: str
) -> DataFrame:
    """Wrap the key in a struct, because structs with null fields compare equal."""
    values = (
        f"`{name}` AS `{name}{suffix if name in clashes else ''}`"
        for name in rows.columns
        if name != on
    )
    return rows.selectExpr(f"struct(`{on}` AS value) AS _key", *values)


def keyed_merge(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    rank: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join on one column, letting null match null, and sort by it with null last.

    Other columns that both sides have get the suffixes ``_x`` and ``_y``. If ``rank`` is given, a column of that
    name numbers the result's distinct keys from 1. An outer merge is a left merge plus the unmatched right rows,
    since a full outer join can be neither broadcast nor split.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(JOIN_TYPES)}, not {how!r}")
    clashes = set(left.columns) & set(right.columns)
    left, right = _prepare_join_side(left, on, clashes, "_x"), _prepare_join_side(
        right, on, clashes, "_y"
    )
    values = [f"`{name}`" for name in left.columns[1:] + right.columns[1:]]

    kept, matched = (right, left) if how == "right" else (left, right)
    merged = salted_join(
        kept, matched, ["_key"], "inner" if how == "inner" else "left", rows_per_task
    )
    if how == "outer":
        unmatched = salted_join(
            right, left.select("_key").distinct(), ["_key"], "anti", rows_per_task
        )
        merged = merged.unionByName(unmatched, allowMissingColumns=True)

    key_order = F.expr("_key.value").asc_nulls_last()
    if rank:
        merged = checkpointed(merged)
        ranks = number_rows(merged.select("_key").distinct(), [key_order], "_rank").rows
        merged = lookup_join(merged, ranks, ["_key"])
        values.append(f"int(_rank) AS `{rank}`")
    # The hash lets the sort spread the rows of one key over several ranges.
    return merged.orderBy(
        key_order, F.xxhash64(*(f"`{name}`" for name in merged.columns))
    ).selectExpr(f"_key.value AS `{on}`", *values)
