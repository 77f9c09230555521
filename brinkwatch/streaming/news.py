"""Streaming jobs that maintain the news tables from feed responses and headlines.

Spark's state store deduplicates redelivered records and holds the running aggregates. Each micro-batch then contains
the up-to-date aggregates of the groups that changed, which are upserted into the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.dates import time_bucket, utc_date
from brinkwatch.functions.sql import exprs
from brinkwatch.operators.news import (
    IS_NEGATIVE,
    FINITE_SENTIMENT,
    daily_sentiment,
    news_from_feeds,
)
from brinkwatch.runtime import checkpointed, empty_table
from brinkwatch.schemas import DAILY_NEWS, NEWS, to_ddl
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources import files
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.tables import Table
from brinkwatch.sources.workspace import Workspace
from brinkwatch.streaming.runner import run_stream

_SLIDING_WINDOW_SCHEMA = {
    "ticker": "string",
    "end_date": "date",
    "n_headlines": "bigint",
    "n_negative": "bigint",
    "mean_sentiment": "double",
}
_SPAN_SCHEMA = {
    "ticker": "string",
    "first_utc": "timestamp",
    "last_utc": "timestamp",
    "n_headlines": "bigint",
}
_SLOTS_SCHEMA = {
    **_SPAN_SCHEMA,
    "slot": "bigint",
    "tone_sum": "double",
    "min_sentiment": "double",
}
_BURSTS_SCHEMA = {**_SPAN_SCHEMA, "mean_sentiment": "double", "min_sentiment": "double"}


def _distinct_headlines(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    headlines = (
        LandingZone(spark, data_dir)
        .stream("headlines")
        .where(f"published_utc IS NOT NULL AND {condition}")
    )
    return headlines.selectExpr(
        "headline_id", "ticker", "published_utc", "sentiment"
    ).dropDuplicates(["headline_id"])


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Parse and score incoming feed responses, appending each response's headlines exactly once.

    Each micro-batch overwrites its own partition directory of the news table, so retries are idempotent.
    """
    landing_zone = LandingZone(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    path = f"{workspace.folder}/live/news"

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        news = news_from_feeds(
            responses,
            landing_zone.read("lexicon"),
            settings.lookback_days,
            settings.feed_limit,
        )
        Table(spark, f"{path}/batch={batch_id}", NEWS).write(news)

    run_stream(
        landing_zone.stream("feed_responses").dropDuplicates(["response_id"]),
        workspace,
        "feed_ingest",
        write_batch,
        every,
    )
    if not files.exists(spark, path):
        return empty_table(spark, NEWS)
    return spark.read.schema(to_ddl(NEWS)).parquet(path).drop("batch")


def stream_daily_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily news features per ticker from deduplicated headlines, including late-arriving ones."""
    workspace = Workspace(spark, out_dir)
    table = workspace.by_day("live/daily_news", DAILY_NEWS, ["ticker", "date"])
    daily_news = daily_sentiment(_distinct_headlines(spark, data_dir))
    run_stream(
        daily_news, workspace, "daily_news", lambda batch, _: table.upsert(batch), every
    )
    return table.read_or_empty()


def stream_sliding_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Maintain sentiment aggregates per ticker over a sliding window of ``days`` days with a one-day slide."""
    workspace = Workspace(spark, out_dir)
    table = workspace.by_day(
        "live/sliding_sentiment",
        _SLIDING_WINDOW_SCHEMA,
        ["ticker", "end_date"],
        day="end_date",
    )
    windowed_sentiment = (
        _distinct_headlines(spark, data_dir, f"{FINITE_SENTIMENT} IS NOT NULL")
        .groupBy(*exprs("ticker", f"window(published_utc, '{days} days', '1 day')"))
        .agg(
            *exprs(
                "count(*) AS n_headlines",
                f"count_if({IS_NEGATIVE}) AS n_negative",
                "avg(sentiment) AS mean_sentiment",
            )
        )
        .selectExpr(
            "* EXCEPT (window)", f"date_sub({utc_date('window.end')}, 1) AS end_date"
        )
    )
    run_stream(
        windowed_sentiment,
        workspace,
        "sliding_sentiment",
        lambda batch, _: table.upsert(batch),
        every,
    )
    return table.read_or_empty()


def _sessionize_slots(slots: DataFrame, gap_hours: int, fewest: int) -> DataFrame:
    """Merge time slots at most ``gap_hours`` apart into bursts, keeping those with at least ``fewest`` headlines.

    The size of each ticker's window partition is bounded by elapsed time rather than headline volume.
    """
    over_clause = "OVER (PARTITION BY ticker ORDER BY slot)"
    return (
        slots.selectExpr(
            "*",
            f"unix_micros(first_utc) - unix_micros(lag(last_utc) {over_clause}) AS pause",
        )
        .selectExpr(
            "*", f"count_if(pause > {gap_hours * 3_600_000_000}) {over_clause} AS burst"
        )
        .groupBy("ticker", "burst")
        .agg(
            *exprs(
                "min(first_utc) AS first_utc",
                "max(last_utc) AS last_utc",
                "sum(n_headlines) AS n_headlines",
                "sum(tone_sum) / sum(n_headlines) AS mean_sentiment",
                "min(min_sentiment) AS min_sentiment",
            )
        )
        .where(f"n_headlines >= {fewest}")
    )


def stream_bad_news_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    gap_hours: int = 6,
    fewest: int = 3,
) -> DataFrame:
    """Maintain a table of bursts: sequences of a ticker's negative headlines with no gap longer than ``gap_hours``.

    A session window would skew a high-volume ticker onto one task and could not merge two emitted bursts when a late
    headline bridges them. Instead, headlines are pre-aggregated into slots of ``gap_hours``, so no slot spans two
    bursts, and the slots of each updated ticker are sessionized again.
    """
    workspace = Workspace(spark, out_dir)
    slot_table = workspace.by_ticker(
        "live/bad_news_slots", _SLOTS_SCHEMA, ["ticker", "slot"]
    )
    burst_table = workspace.by_ticker(
        "live/bad_news_bursts", _BURSTS_SCHEMA, ["ticker"]
    )
    slots = (
        _distinct_headlines(spark, data_dir, IS_NEGATIVE)
        .groupBy(
            *exprs(
                "ticker", f"{time_bucket('published_utc', gap_hours * 3600)} AS slot"
            )
        )
        .agg(
            *exprs(
                "min(published_utc) AS first_utc",
                "max(published_utc) AS last_utc",
                "count(*) AS n_headlines",
                "sum(sentiment) AS tone_sum",
                "min(sentiment) AS min_sentiment",
            )
        )
    )

    def update_bursts(batch: DataFrame, _: int) -> None:
        updated_slots = checkpointed(batch)
        slot_table.upsert(updated_slots)
        tickers = updated_slots.select("ticker").distinct()
        burst_table.upsert(
            _sessionize_slots(slot_table.matching(tickers), gap_hours, fewest),
            removed=tickers,
        )

    run_stream(slots, workspace, "bad_news_bursts", update_bursts, every)
    return burst_table.read_or_empty()
