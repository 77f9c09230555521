"""Check physical plans for scalability regressions."""

import re

import pytest

from brinkwatch.operators import joins, merge, quality
from brinkwatch.plans import features, ingest, monitoring, news
from brinkwatch.plans.market import Market
from tests.support import assert_same_rows, run_sql_statement


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate landing tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_keys(plan):
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_fill_factors_labels_and_alerts_share_one_ticker_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(monitoring.score_alerts(spark, small_dir))
    assert shuffle_keys(plan).count("ticker") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(Market(spark, small_dir).scores)
    assert "GreaterThanOrEqual(trade_date,2018-01-01)" in plan
    assert not re.search("ReadSchema:.*(volume|title|link|sector)", plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_quotes_are_deduplicated_per_day_before_ticker_shuffle(
    spark, small_dir, plan_of
):
    nodes = plan_of(features.price_factors(spark, small_dir)).split("\n\n")
    ticker_shuffles = [node for node in nodes if shuffle_keys(node) == ["ticker"]]
    assert ticker_shuffles and not any("pulled_at" in node for node in ticker_shuffles)


def test_recent_headlines_applies_partial_window_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 50, Partial", plan_of(news.recent_headlines(spark, small_dir))
    )


def test_sentiment_stays_in_the_jvm(spark, small_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plan_of(news.headline_sentiment(spark, small_dir)),
    )


def test_feeds_are_parsed_once(spark, small_dir, plan_of):
    assert plan_of(ingest.feed_entries(spark, small_dir)).count("from_xml(") == 1


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_tickers_and_countries_are_salted_when_broadcast_is_disabled(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    market = Market(spark, small_dir)
    quotes_df = market.landed.read("daily_quotes")
    max_ticker_rows = max(
        n_rows for _, n_rows in quotes_df.distinct().groupBy("ticker").count().collect()
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", max_ticker_rows - 1)
    validated_df = quality.judge_quotes(quotes_df, market.issuers)
    assert "ticker, _salt" in shuffle_keys(
        plan_of(validated_df)
    ) and "ticker" not in shuffle_keys(plan_of(validated_df))
    assert_same_rows(
        quality.summarize_verdicts(validated_df),
        run_sql_statement(small_dir, "validate_quotes"),
    )

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    skewed_df = spark.range(1000).selectExpr("IF(id < 900, 0, id) AS country", "id")
    plan = plan_of(
        merge.keyed_merge(
            skewed_df, spark.range(3).toDF("country"), "country", rank="place"
        )
    )
    assert "_key, _salt" in shuffle_keys(plan) and "_key" not in shuffle_keys(plan)
