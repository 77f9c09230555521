"""Exact row numbers and top-k for groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned and sorted instead, each
task numbers its own partition, and only the partition sizes are combined.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from brinkwatch.functions.sql import array, exprs
from brinkwatch.operators.joins import broadcast_if_small
from brinkwatch.runtime import cached, checkpointed

Order = Sequence[str | Column]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers and its total row count."""

    rows: DataFrame
    n_rows: int


def partition_by_sorted_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding ``_range`` (partition ID) and ``_serial`` (consecutive per partition).

    Range boundaries are sampled and differ between evaluations, so the result is checkpointed.
    """
    with cached(df):
        partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        return checkpointed(
            partitioned.selectExpr(
                "*",
                "spark_partition_id() AS _range",
                "monotonically_increasing_id() AS _serial",
            )
        )


def _range_sizes(partitioned: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return partitioned.groupBy(*group_cols, "_range").agg(
        *exprs("min(_serial) AS _first", "count(*) AS _size")
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> NumberedRows:
    """Add a global one-based row number as ``output_col``. ``order_by`` must not produce ties."""
    partitioned = partition_by_sorted_range(df, order_by)
    sizes = sorted(_range_sizes(partitioned).collect())
    starts = list(accumulate((size for _, _, size in sizes), initial=1))
    offsets = {
        range_id: start - first_serial
        for (range_id, first_serial, _), start in zip(sizes, starts)
    }
    offset_array = array(
        *(
            f"{offsets.get(range_id, 0)}L"
            for range_id in range(max(offsets, default=0) + 1)
        )
    )
    numbered = partitioned.selectExpr(
        "* EXCEPT (_range, _serial)",
        f"_serial + {offset_array}[_range] AS {output_col}",
    )
    return NumberedRows(numbered, starts[-1] - 1)


def number_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a one-based ``rank`` per group and ``group_size``. Requires non-null keys and no ties in ``order_by``."""
    partitioned = partition_by_sorted_range(df, [*group_cols, *order_by])
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    offsets = _range_sizes(partitioned, group_cols).selectExpr(
        *group_cols,
        "_range",
        f"sum(_size) OVER ({group_window} ORDER BY _range) - _size - _first + 1 AS _shift",
        f"sum(_size) OVER ({group_window}) AS group_size",
    )
    with_offsets = partitioned.join(
        broadcast_if_small(offsets), [*group_cols, "_range"]
    )
    return with_offsets.selectExpr(
        *df.columns, "_serial + _shift AS rank", "group_size"
    )


def get_top_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    When ``k`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its local top ``k``
    before the shuffle, so large groups are never shuffled in full.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {k}")


def get_latest_rows(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each group's latest ``date`` and that row's ``value_cols``.

    Expects one row per group and date. Uses a partial aggregation to avoid a sort.
    """
    latest_exprs = (f"max_by({column}, date) AS {column}" for column in value_cols)
    return df.groupBy(*group_cols).agg(*exprs("max(date) AS date", *latest_exprs))
