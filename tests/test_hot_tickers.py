"""Test skew handling: when issuers cannot be broadcast, no shuffle sends all of a hot ticker's raw rows to one task."""

import re

import pytest

from brinkwatch.operators import joins
from brinkwatch.operators.prices import normalize_quotes
from brinkwatch.operators.reactions import join_next_quotes
from brinkwatch.plans import monitoring, news, upkeep
from brinkwatch.sources.landed import LandingZone
from tests.support import assert_same_rows

_RAW_SCAN = re.compile(
    r"FileScan .*ReadSchema: struct<.*\b(?:trade_date|headline_id|published_utc|link):"
)
_BY_TICKER = re.compile(
    r"Exchange hashpartitioning\(ticker#\d+, (?:(?:day|date|trade_date)#\d+, )?\d+\)"
)


def quotes_after_bad_news(spark, data_dir):
    landing_zone = LandingZone(spark, data_dir)
    headlines_df = (
        landing_zone.read("headlines")
        .where("sentiment < -0.2 AND published_utc IS NOT NULL")
        .distinct()
    )
    return join_next_quotes(
        headlines_df, normalize_quotes(landing_zone.read("daily_quotes"))
    )


def unaggregated_shuffles(plans: str) -> list[str]:
    """Return the exchanges keyed by ticker, or ticker and day, that shuffle unaggregated raw quotes or headlines."""
    shuffles, ancestors = [], []
    for line in plans.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth] + [
            (depth, line)
        ]
        if _RAW_SCAN.search(line):
            nearest = next(
                (
                    node
                    for _, node in reversed(ancestors)
                    if "Aggregate(" in node or _BY_TICKER.search(node)
                ),
                "",
            )
            shuffles += _BY_TICKER.findall(nearest)
    return shuffles


@pytest.fixture
def plan_at_scale(spark, monkeypatch):
    """Yield a function that restricts broadcasts to hot-key lists and makes each checkpoint or write print its plan."""

    def configure(rows_per_task):
        dataframe_cls = type(spark.range(0))
        checkpoint = dataframe_cls.checkpoint
        write = dataframe_cls.write.fget
        monkeypatch.setattr(
            dataframe_cls, "checkpoint", lambda df: df.explain() or checkpoint(df)
        )
        monkeypatch.setattr(
            dataframe_cls, "write", property(lambda df: df.explain() or write(df))
        )
        monkeypatch.setattr(
            joins, "_fits_broadcast", lambda df, limit=None: "_shares" in df.columns
        )
        monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    yield configure
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_rows_per_ticker(spark, data_dir, table_name):
    return max(
        n_rows
        for _, n_rows in LandingZone(spark, data_dir)
        .read(table_name)
        .groupBy("ticker")
        .count()
        .collect()
    )


def test_detects_unsalted_join_of_raw_rows(spark, small_dir, plan_at_scale, capsys):
    plan_at_scale(1)
    landing_zone = LandingZone(spark, small_dir)
    for table_name in ("daily_quotes", "headlines"):
        landing_zone.read(table_name).join(
            landing_zone.read("issuers"), "ticker"
        ).explain()
    assert len(unaggregated_shuffles(capsys.readouterr().out)) == 2


@pytest.mark.parametrize(
    "job",
    [
        upkeep.refresh_features,
        upkeep.upsert_price_versions,
        news.co_mention_groups,
        monitoring.news_contagion_scores,
    ],
)
def test_raw_rows_are_preaggregated_or_salted_without_changing_results(
    spark, small_dir, plan_at_scale, capsys, job
):
    expected = job(spark, small_dir).toArrow()
    plan_at_scale(max_rows_per_ticker(spark, small_dir, "headlines") - 1)
    result_df = job(spark, small_dir)
    result_df.explain()
    plans = capsys.readouterr().out
    assert _RAW_SCAN.search(plans) and not unaggregated_shuffles(plans)
    assert_same_rows(result_df, expected)


def test_skewed_daily_quotes_are_salted_before_headline_join(
    spark, small_dir, plan_at_scale, capsys
):
    expected = quotes_after_bad_news(spark, small_dir).toArrow()
    plan_at_scale(3)
    result_df = quotes_after_bad_news(spark, small_dir)
    plans = capsys.readouterr().out
    assert "_salt" in plans and not unaggregated_shuffles(plans)
    assert_same_rows(result_df, expected)
