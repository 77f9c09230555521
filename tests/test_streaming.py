"""Test that streaming results match batch results regardless of arrival order, restarts or crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from brinkwatch.plans import ingest
from brinkwatch.schemas import LANDING_SCHEMAS
from brinkwatch.sources import landed
from brinkwatch.streaming import news, quotes, reactions
from brinkwatch.streaming.runner import run_stream
from tests.support import (
    assert_same_rows,
    at,
    copy_landing_tables,
    data_files,
    append_landing_file,
    read_landing_table,
    run_sql_statement,
)

STREAMS = [
    (quotes, "stream_latest_quotes", ["daily_quotes"]),
    (quotes, "stream_latest_scores", ["daily_quotes"]),
    (news, "stream_feed_ingest", ["feed_responses"]),
    (news, "stream_daily_news_sentiment", ["headlines"]),
    (news, "stream_sliding_sentiment", ["headlines"]),
    (news, "stream_bad_news_bursts", ["headlines"]),
    (reactions, "stream_headline_next_quote", ["headlines", "daily_quotes"]),
]


def crash_before_commit(stream, workspace, name, apply_batch, every):
    """Run a stream that writes a micro-batch to its tables, then fails before the checkpoint commit."""

    def apply_then_crash(batch, batch_id):
        apply_batch(batch, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(stream, workspace, name, apply_then_crash, every)


@pytest.mark.parametrize(
    "module, name, streamed", STREAMS, ids=[name for _, name, _ in STREAMS]
)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, module, name, streamed
):
    job = getattr(module, name)
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    copy_landing_tables(odd_dir, landing_dir, *(LANDING_SCHEMAS.keys() - streamed))
    sources = {source: read_landing_table(odd_dir, source) for source in streamed}
    random_values = {
        source: np.random.default_rng(9).random(rows.num_rows)
        for source, rows in sources.items()
    }

    for source, rows in sources.items():
        append_landing_file(
            landing_dir, source, rows.filter(random_values[source] < 0.5)
        )
    job(spark, landing_dir, out_dir)
    for source, rows in sources.items():
        append_landing_file(
            landing_dir, source, rows.filter(random_values[source] > 0.3)
        )
    with monkeypatch.context() as patch:
        patch.setattr(module, "run_stream", crash_before_commit)
        job(spark, landing_dir, out_dir)

    expected = (
        ingest.ingest_news(spark, odd_dir)
        if name == "stream_feed_ingest"
        else run_sql_statement(odd_dir, name)
    )
    assert_same_rows(job(spark, landing_dir, out_dir), expected)


def test_correction_rescores_one_ticker_and_new_date_rescores_all(
    spark, small_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    copy_landing_tables(small_dir, landing_dir, *LANDING_SCHEMAS)
    latest = quotes.stream_latest_scores(spark, landing_dir, out_dir).first()
    quote = {
        "ticker": latest.ticker,
        "adj_close": latest.price / 2,
        "pulled_at": at("2021-06-01"),
    }

    for trade_date, expect_single_ticker in (
        (latest.date, True),
        (quote["pulled_at"].date(), False),
    ):
        existing_files = data_files(out_dir / "live/latest_scores")
        append_landing_file(
            landing_dir, "daily_quotes", [quote | {"trade_date": trade_date}]
        )
        assert_same_rows(
            quotes.stream_latest_scores(spark, landing_dir, out_dir),
            run_sql_statement(landing_dir, "stream_latest_scores"),
        )
        new_scores = spark.read.parquet(
            *map(str, data_files(out_dir / "live/latest_scores") - existing_files)
        )
        assert (
            {row.ticker for row in new_scores.collect()} == {latest.ticker}
        ) == expect_single_ticker


def test_running_stream_processes_new_files_until_stopped(spark, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    headlines = read_landing_table(small_dir, "headlines")
    append_landing_file(landing_dir, "headlines", headlines[:700])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            news.stream_daily_news_sentiment,
            spark,
            landing_dir,
            tmp_path / "out",
            every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            # Stage the file elsewhere, backdate its mtime to simulate a backfill, then move it in atomically.
            append_landing_file(tmp_path, "headlines", headlines[600:])
            [backfill] = (tmp_path / "headlines.parquet").iterdir()
            os.utime(backfill, (1e9, 1e9))
            backfill.rename(landing_dir / "headlines.parquet" / "backfill.parquet")
            time.sleep(1)
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(
            future.result(), run_sql_statement(small_dir, "stream_daily_news_sentiment")
        )


def test_stream_defaults_to_one_state_store_per_core_and_leaves_shuffle_partitions_unset(
    spark, small_dir, tmp_path
):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    try:
        news.stream_daily_news_sentiment(spark, small_dir, tmp_path)
        assert spark.conf.get(config_key, None) is None
    finally:
        spark.conf.set(config_key, original_value)
    state_stores = list(tmp_path.glob("checkpoints/daily_news/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "first, second", [("headlines", "daily_quotes"), ("daily_quotes", "headlines")]
)
def test_next_quote_join_handles_either_source_arriving_late(
    spark, small_dir, tmp_path, first, second
):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    copy_landing_tables(small_dir, landing_dir, first)
    reactions.stream_headline_next_quote(spark, landing_dir, out_dir)
    copy_landing_tables(small_dir, landing_dir, second)
    matches = reactions.stream_headline_next_quote(spark, landing_dir, out_dir)
    assert_same_rows(
        matches, run_sql_statement(small_dir, "stream_headline_next_quote")
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "BATCH_BYTES_PER_CORE", 1)
    daily_quotes = read_landing_table(small_dir, "daily_quotes")
    for file_index in range(3):
        append_landing_file(
            tmp_path,
            "daily_quotes",
            daily_quotes.take(np.arange(file_index, daily_quotes.num_rows, 3)),
        )
    latest = quotes.stream_latest_quotes(spark, tmp_path, tmp_path / "out")
    assert_same_rows(latest, run_sql_statement(small_dir, "stream_latest_quotes"))
    assert len(list(tmp_path.glob("out/checkpoints/latest_quotes/commits/[0-9]*"))) == 3
