"""Test that skew-handling operators return the same rows as their standard equivalents."""

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinkwatch.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from brinkwatch.operators.merge import JOIN_TYPES, keyed_merge
from brinkwatch.operators.prices import normalize_quotes
from brinkwatch.operators.quality import judge_quotes
from brinkwatch.operators.ranking import number_rows, number_within
from brinkwatch.operators.reactions import join_next_quotes
from brinkwatch.operators.watchlists import watchlist_risk, pivot_member_prices
from brinkwatch.plans.market import Market
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.sources.landed import LandingZone
from tests.support import (
    assert_same_rows,
    at,
    day,
    append_landing_file,
    records,
    run_sql_statement,
)


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(5000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 37) AS key", "hash(id) % 50 AS value"
    )


def test_row_numbers_match_unpartitioned_window(skewed):
    numbered, n_rows = number_rows(skewed, [F.desc("value"), "id"], "place")
    assert n_rows == 5000
    assert_same_rows(
        numbered,
        skewed.selectExpr(
            "*", "bigint(row_number() OVER (ORDER BY value DESC, id)) AS place"
        ),
    )


def test_ranks_within_groups_match_partitioned_window(skewed):
    expected = skewed.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY value, id)) AS rank",
        "count(*) OVER (PARTITION BY key) AS group_size",
    )
    assert_same_rows(number_within(skewed, ["key"], ["value", "id"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right = spark.range(40).selectExpr("id % 20 AS key", "id AS partner")
    assert_same_rows(
        salted_join(skewed, right, ["key"], how, rows_per_task=100),
        skewed.join(right, "key", how),
    )


def test_salted_join_spreads_hot_key_across_all_partitions(spark, skewed):
    joined = salted_join(
        skewed, spark.range(37).toDF("key"), ["key"], rows_per_task=100
    )
    hot_key_partitions = (
        joined.selectExpr("key", "spark_partition_id() AS task")
        .where("key = 0")
        .distinct()
    )
    assert hot_key_partitions.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize(
    "limit, join", [(37, "BroadcastHashJoin"), (36, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_row_limit(spark, skewed, capsys, limit, join):
    skewed.join(broadcast_if_small(spark.range(37).toDF("key"), limit), "key").explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_keyed_merge_matches_pandas_merge(spark, how):
    left = pd.DataFrame(
        {"the key": ["b", None, "a", "b", "b", "B"], "n": range(6), "A.XA": "left"}
    )
    right = pd.DataFrame({"n": range(5), "the key": [None, "b", "c", None, "b"]})
    merged = keyed_merge(
        create_local_dataframe(
            spark, left.to_numpy(), {"the key": "string", "n": "int", "A.XA": "string"}
        ),
        create_local_dataframe(
            spark, right.to_numpy(), {"n": "int", "the key": "string"}
        ),
        "the key",
        how,
        rows_per_task=1,
    )
    actual, expected = pd.DataFrame(records(merged)), left.merge(
        right, on="the key", how=how
    ).sort_values("the key")
    assert list(actual["the key"].fillna("~")) == list(expected["the key"].fillna("~"))
    actual, expected = (
        df.astype(object).where(df.notna(), None) for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert set(actual.itertuples(index=False, name=None)) == set(
        expected.itertuples(index=False, name=None)
    )


def test_keyed_merge_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="how must be"):
        keyed_merge(skewed, skewed, "key", "cross")


def test_salting_preserves_watchlist_results(spark, odd_dir):
    market = Market(spark, odd_dir)
    sheet_lines = pivot_member_prices(
        market.watchlists, market.prices, memberships_per_task=1
    )
    assert_same_rows(sheet_lines, run_sql_statement(odd_dir, "export_watchlist_sheets"))
    risk = watchlist_risk(market.watchlists, market.scores, memberships_per_task=1)
    assert_same_rows(risk, run_sql_statement(odd_dir, "watchlist_risk"))


def test_chunked_expansion_preserves_all_duplicate_quotes(spark, odd_dir):
    market = Market(spark, odd_dir)
    quotes = market.landed.read("daily_quotes")
    validated = judge_quotes(quotes, market.issuers, copies_per_task=1).select(
        quotes.columns
    )
    assert validated.count() == quotes.count() and validated.exceptAll(quotes).isEmpty()


def test_next_quote_join_is_exact_when_day_spans_multiple_range_partitions(
    spark, tmp_path
):
    noon = at("2020-01-01 12:00:00")
    headlines = [
        {
            "headline_id": n,
            "ticker": "A",
            "sentiment": -1.0,
            "published_utc": noon + timedelta(seconds=n // 300),
        }
        for n in range(1500)
    ]
    quote_offsets = [(0, 0), (0, 1), (1, -1), (2, 0), (72 * 3600 + 4, 0)]
    quotes = [
        {
            "ticker": "A",
            "trade_date": day(trade_day),
            "adj_close": n,
            "pulled_at": noon + timedelta(seconds=seconds),
        }
        for n, (seconds, trade_day) in enumerate(quote_offsets)
    ]
    append_landing_file(tmp_path, "headlines", headlines)
    append_landing_file(tmp_path, "daily_quotes", quotes * 2)
    landing_zone = LandingZone(spark, tmp_path)
    matches = join_next_quotes(
        landing_zone.read("headlines"),
        normalize_quotes(landing_zone.read("daily_quotes")),
    )
    assert_same_rows(matches, run_sql_statement(tmp_path, "stream_headline_next_quote"))
    assert {row["headline_id"] // 300: row["price"] for row in records(matches)} == {
        0: 1,
        1: 3,
        2: 3,
        3: None,
        4: 4,
    }


def test_find_hot_keys_does_not_limit_key_count(spark):
    assert (
        find_hot_keys(
            spark.range(30_000).selectExpr("id AS key", "3L AS count"), ["key"], 2
        ).count()
        == 30_000
    )
