"""Distress labels, defined as a large price drop over a forward horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brinkwatch.functions.numbers import pct_change
from brinkwatch.functions.sql import TICKER_WINDOW, array, exprs, literal, struct
from brinkwatch.settings import DEFAULTS


def _forward_return(horizon: int) -> str:
    return pct_change(f"lead(price, {horizon}) OVER ({TICKER_WINDOW})", "price")


def with_labels(
    features: DataFrame,
    horizon: int = DEFAULTS.horizon,
    threshold: float = DEFAULTS.threshold,
    drop_unknown: bool = False,
) -> DataFrame:
    """Add ``fwd_ret_30d`` (same name for any horizon), ``label_date`` (the end of the horizon) and ``distress``.

    Rows whose outcome is not yet known are labeled 0, or dropped if ``drop_unknown`` is set.
    """
    with_returns = features.selectExpr(
        "*",
        f"{_forward_return(horizon)} AS fwd_ret_30d",
        f"lead(date, {horizon}) OVER ({TICKER_WINDOW}) AS label_date",
    )
    labeled = with_returns.selectExpr(
        "*", f"IF(fwd_ret_30d <= {literal(threshold)}, 1, 0) AS distress"
    )
    return labeled.where("fwd_ret_30d IS NOT NULL") if drop_unknown else labeled


def label_sensitivity(
    features: DataFrame,
    horizons: Sequence[int] = (7, 30, 90),
    drop_thresholds_pct: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute the yearly distress rate for each horizon and price drop threshold in a single pass."""
    count_exprs = ["count(*) AS n_rows"]
    variants = []
    for horizon in horizons:
        count_exprs.append(f"count_if(ahead_{horizon} IS NULL) AS unknown_{horizon}")
        for drop_pct in drop_thresholds_pct:
            count_exprs.append(
                f"count_if(ahead_{horizon} <= {literal(-drop_pct / 100)}) AS fell_{horizon}_{drop_pct}"
            )
            variants.append(
                struct(
                    horizon=horizon,
                    fall_pct=drop_pct,
                    year="year",
                    n_rows="n_rows",
                    n_unknown=f"unknown_{horizon}",
                    n_distress=f"fell_{horizon}_{drop_pct}",
                )
            )
    return (
        features.selectExpr(
            "year(date) AS year",
            *(f"{_forward_return(h)} AS ahead_{h}" for h in horizons),
        )
        .groupBy("year")
        .agg(*exprs(*count_exprs))
        .selectExpr(f"inline({array(*variants)})")
        .selectExpr("*", "try_divide(n_distress, n_rows - n_unknown) AS distress_rate")
    )
