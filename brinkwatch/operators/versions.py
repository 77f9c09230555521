"""Versioned price history (SCD Type 2) that records every correction with its validity interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.operators.joins import broadcast_if_small
from brinkwatch.operators.ranking import partition_by_sorted_range
from brinkwatch.runtime import checkpointed

PRICE_KEY = ["ticker", "date"]
VERSION_KEY = [*PRICE_KEY, "version"]

_VERSION_AGGREGATES = (
    "max(price) AS price",
    "min(pulled_at) AS valid_from",
    "count(*) AS n_pulls",
)


def _price_change_flag(price_col: str, window: str) -> str:
    """Return SQL that yields 1 if ``price_col`` differs from the previous row's ``price`` (null-safe), else 0."""
    return f"int(row_number() OVER ({window}) > 1 AND NOT {price_col} <=> lag(price) OVER ({window}))"


def _build_unskewed_versions(pulls: DataFrame, n_partitions: int) -> DataFrame:
    """Build versions with a single shuffle and sort, leaving the output range-partitioned by date."""
    key_window = "PARTITION BY ticker, date ORDER BY pulled_at"
    return (
        pulls.repartitionByRange(n_partitions, "date", "ticker")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER ({key_window}) AS pull_no",
            f"lag(price) OVER ({key_window}) AS previous",
            f"count(*) OVER ({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS day_pulls",
        )
        .where("pull_no = 1 OR NOT price <=> previous")
        .selectExpr(
            *PRICE_KEY,
            f"row_number() OVER ({key_window}) AS version",
            "price",
            "pulled_at AS valid_from",
            f"coalesce(lead(pull_no) OVER ({key_window}), day_pulls + 1) - pull_no AS n_pulls",
            f"lead(pulled_at) OVER ({key_window}) AS valid_to",
        )
    )


def _build_skewed_versions(pulls: DataFrame) -> DataFrame:
    """Build versions by counting price changes within sorted ranges, then adding a cumulative offset per range."""
    range_window = "PARTITION BY ticker, date, _range ORDER BY pulled_at"
    key_window = "PARTITION BY ticker, date ORDER BY _range"
    change_counts = (
        partition_by_sorted_range(pulls, [*PRICE_KEY, "pulled_at"])
        .selectExpr("*", f"{_price_change_flag('price', range_window)} AS moved")
        .selectExpr("*", f"sum(moved) OVER ({range_window}) AS step")
    )
    range_offsets = (
        change_counts.groupBy(*PRICE_KEY, "_range")
        .agg(
            *exprs(
                "min_by(price, pulled_at) AS opening",
                "max_by(price, pulled_at) AS price",
                "max(step) AS steps",
            )
        )
        .selectExpr("*", f"{_price_change_flag('opening', key_window)} AS opens")
        .selectExpr(
            *PRICE_KEY,
            "_range",
            f"1 + sum(opens + steps) OVER ({key_window}) - steps AS base",
        )
    )
    versions = checkpointed(
        change_counts.join(broadcast_if_small(range_offsets), [*PRICE_KEY, "_range"])
        .groupBy(*PRICE_KEY, F.expr("int(base + step) AS version"))
        .agg(*exprs(*_VERSION_AGGREGATES))
    )
    end_times = versions.selectExpr(
        *PRICE_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times.hint("merge"), VERSION_KEY, "left")


def price_versions(
    pulls: DataFrame, n_partitions: int, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate pulls and build price versions, starting a new version at each price change.

    ``pulls`` must contain every pull for the days it covers. Each (ticker, date) key in ``skewed_keys`` is spread
    across multiple tasks.
    """
    if skewed_keys is None:
        return _build_unskewed_versions(pulls, n_partitions)
    unskewed_versions = _build_unskewed_versions(
        pulls.join(skewed_keys, PRICE_KEY, "anti"), n_partitions
    )
    return unskewed_versions.unionByName(
        _build_skewed_versions(pulls.join(skewed_keys, PRICE_KEY, "semi").distinct())
    )
