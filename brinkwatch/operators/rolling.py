"""Rolling window statistics per ticker.

Spark rescans a sliding frame for every row. These functions aggregate over a short block instead and merge a few lagged
blocks, which reads about 2 * sqrt(n) rows for a frame of n rows and needs no additional shuffle or sort.
"""

from math import isqrt

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import TICKER_WINDOW

_MOMENTS = {"_n": "count", "_mean": "avg", "_variance": "var_pop"}


def with_rolling_max(df: DataFrame, column: str, window_size: int) -> DataFrame:
    """Add ``peak``, the maximum of ``column`` over the last ``window_size`` rows."""
    block_size = isqrt(window_size)
    lags = [
        *range(block_size, window_size - block_size, block_size),
        window_size - block_size,
    ]
    lagged_peaks = ", ".join(
        f"lag(_peak, {lag}) OVER ({TICKER_WINDOW})" for lag in lags
    )
    block_peaks = df.selectExpr(
        "*",
        f"max({column}) OVER ({TICKER_WINDOW} ROWS {block_size - 1} PRECEDING) AS _peak",
    )
    return block_peaks.selectExpr(
        "* EXCEPT (_peak)", f"greatest(_peak, {lagged_peaks}) AS peak"
    )


def with_rolling_stddev(df: DataFrame, column: str, window_size: int) -> DataFrame:
    """Add the rolling count (``n_values``) and sample standard deviation (``deviation``) of ``column``.

    Both cover the non-null values in the last ``window_size`` rows. Blocks are merged by count, mean and variance,
    which, unlike a running sum of squares, remains numerically stable after an outlier.
    """
    block_size = next(
        size
        for size in range(isqrt(window_size - 1) + 1, window_size + 1)
        if window_size % size == 0
    )
    blocks = range(window_size // block_size)
    frame = f"OVER ({TICKER_WINDOW} ROWS {block_size - 1} PRECEDING)"
    lag_exprs = (
        f"lag({stat}0, {k * block_size}, 0) OVER ({TICKER_WINDOW}) AS {stat}{k}"
        for k in blocks[1:]
        for stat in _MOMENTS
    )
    count_expr = " + ".join(f"_n{k}" for k in blocks)
    sum_expr = " + ".join(f"_n{k} * _mean{k}" for k in blocks)
    sum_squared_deviations = " + ".join(
        f"_n{k} * (_variance{k} + pow(_mean{k} - _mean, 2))" for k in blocks
    )
    return (
        df.selectExpr(
            "*",
            *(
                f"coalesce({agg}({column}) {frame}, 0) AS {stat}0"
                for stat, agg in _MOMENTS.items()
            ),
        )
        .selectExpr("*", *lag_exprs)
        .selectExpr(
            "*",
            f"{count_expr} AS n_values",
            f"try_divide({sum_expr}, {count_expr}) AS _mean",
        )
        .selectExpr(
            *df.columns,
            "n_values",
            f"sqrt(try_divide({sum_squared_deviations}, n_values - 1)) AS deviation",
        )
    )
