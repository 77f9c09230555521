"""Test that jobs batching many pipeline runs match separate runs on filtered inputs."""

import logging
import random
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from brinkwatch import Settings
from brinkwatch.learning import watchlists
from brinkwatch.operators import replay
from brinkwatch.plans import runs, scoring
from brinkwatch.plans.market import Market
from brinkwatch.schemas import FEATURES
from brinkwatch.sources.workspace import Workspace
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    copy_landing_tables,
    day,
    append_landing_file,
    read_landing_table,
    records,
    run_sql_statement,
    tuples,
)


def latest_scores_as_of(source_dir, target_dir, as_of):
    copy_landing_tables(
        source_dir, target_dir, "issuers", "macro_readings", "risk_models"
    )
    for name in ("daily_quotes", "headlines"):
        append_landing_file(
            target_dir,
            name,
            read_landing_table(source_dir, name).filter(
                pc.field("pulled_at") < at(str(as_of))
            ),
        )
    return {
        row["ticker"]: row
        for row in run_sql_statement(target_dir, "score_full_series")
        .sort_by("date")
        .to_pylist()
    }.values()


def assert_replayed(actual, source_dir, scratch_dir, month_starts):
    final_rows = {
        (row["ticker"], row["date"]): row
        for row in run_sql_statement(source_dir, "score_full_series").to_pylist()
    }
    expected = []
    for as_of in month_starts:
        for row in latest_scores_as_of(source_dir, scratch_dir / str(as_of), as_of):
            final_row = final_rows.get((row["ticker"], row["date"]), {})
            flipped = (
                (row["score"] >= 0.5) != (final_row["score"] >= 0.5)
                if final_row
                else None
            )
            final_fields = {
                "final_price": final_row.get("price"),
                "final_score": final_row.get("score"),
                "flipped": flipped,
            }
            expected.append(row | final_fields | {"as_of": as_of})
    assert expected
    assert_same_rows(
        actual.filter(pc.field("as_of").isin(month_starts)),
        pa.Table.from_pylist(expected, actual.schema),
    )


def test_replayed_months_match_point_in_time_runs(spark, odd_dir, tmp_path):
    month_starts = [
        date(2018, 2, 1),
        date(2018, 4, 1),
        date(2020, 5, 1),
        date(2020, 8, 1),
        date(2021, 4, 1),
    ]
    assert_replayed(
        scoring.replay_month_end_scores(spark, odd_dir).toArrow(),
        odd_dir,
        tmp_path,
        month_starts,
    )


def test_replay_keeps_last_scored_row_when_price_stays_at_zero(
    spark, small_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    copy_landing_tables(small_dir, landing_dir, "macro_readings", "risk_models")
    append_landing_file(
        landing_dir,
        "issuers",
        [{"ticker": ticker} for ticker in ("LIVE", "ZERO", "GONE")],
    )
    price_series = {
        "LIVE": [100.0 + n % 7 for n in range(240)],
        "ZERO": [50.0] * 40 + [0.0],
        "GONE": [5.0, 6.0],
    }
    quotes = [
        (ticker, n, price, day(n))
        for ticker, prices in price_series.items()
        for n, price in enumerate(prices)
    ]
    quotes += [
        ("GONE", 1, None, date(2020, 7, 1)),
        ("LIVE", 59, 1.0, date(2020, 3, 1)),
        ("LIVE", -40, 9.0, day(100)),
    ]
    columns = ("ticker", "trade_date", "adj_close", "pulled_at")
    append_landing_file(
        landing_dir,
        "daily_quotes",
        [
            dict(zip(columns, (t, day(n), p, at(str(pull_date)))))
            for t, n, p, pull_date in quotes
        ],
    )
    late_headline = {
        "ticker": "ZERO",
        "published_utc": at(str(day(46))),
        "sentiment": -0.9,
        "pulled_at": at("2020-06-15"),
    }
    append_landing_file(landing_dir, "headlines", [late_headline, late_headline])

    actual = scoring.replay_month_end_scores(spark, landing_dir).toArrow()
    assert set(actual.filter(pc.field("ticker") == "ZERO")["date"].to_pylist()) == {
        day(30),
        day(46),
    }
    assert_replayed(
        actual, landing_dir, tmp_path, [date(2020, month, 1) for month in range(2, 10)]
    )


def test_forward_fill_is_point_in_time_correct_for_retracted_and_late_prices(
    spark, small_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    rng = random.Random(6)
    copy_landing_tables(small_dir, landing_dir, "macro_readings", "risk_models")
    append_landing_file(
        landing_dir, "issuers", [{"ticker": f"T{i}"} for i in range(41)]
    )
    append_landing_file(landing_dir, "headlines", [])
    price_versions = {("T40", n, n): 100.0 + n % 7 for n in range(300)}
    for ticker in range(40):
        for n in rng.sample(range(150), 4):
            for pull_day in (n, *rng.sample(range(n, 300), 2)):
                price_versions[f"T{ticker}", n, pull_day] = rng.choice(
                    [None, None, 0.0, *map(float, range(1, 5))]
                )
    columns = ("ticker", "trade_date", "pulled_at", "adj_close")
    quotes = [
        (ticker, day(n), at(str(day(pull_day))), price)
        for (ticker, n, pull_day), price in price_versions.items()
    ]
    append_landing_file(
        landing_dir, "daily_quotes", [dict(zip(columns, quote)) for quote in quotes]
    )
    actual = scoring.replay_month_end_scores(spark, landing_dir).toArrow()
    assert_replayed(
        actual, landing_dir, tmp_path, [date(2020, month, 1) for month in range(2, 12)]
    )


def test_replay_row_count_scales_linearly_with_history(spark):
    def count_replay_rows(n_days):
        prices_df = spark.range(n_days).selectExpr(
            "date_add(DATE '2018-01-01', int(id)) AS date", "1.0D AS price"
        )
        # Restate every price at the end of the history, as happens after a stock split.
        known_from_expr = f"explode(array(add_months(trunc(date, 'MM'), 1), date_add(DATE '2018-03-01', {n_days}))) AS known_from"
        monthly_df = prices_df.selectExpr("'A' AS ticker", "*", known_from_expr)
        month_ends = replay._build_month_end_index(
            replay._build_as_of_calendars(monthly_df)
        )
        return replay._join_affected_month_ends(
            replay._build_price_versions(monthly_df, month_ends), month_ends
        ).count()

    short_count = count_replay_rows(1500)
    long_count = count_replay_rows(3000)
    assert short_count < 4 * 1500 and 1.9 < long_count / short_count < 2.1


def test_each_watchlist_matches_standalone_run(spark, small_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "brinkwatch")
    tickers = sorted(read_landing_table(small_dir, "issuers")["ticker"].to_pylist())
    watchlist_configs = {
        1: ([*tickers, " UNKNOWN"], None, None),
        2: (tickers[-3:], "IN", date(2017, 1, 1)),
        3: (tickers[-1:], "NOWHERE", date(2020, 1, 1)),
        4: ([], None, None),
    }
    landing_dir = tmp_path / "landing"
    copy_landing_tables(
        small_dir, landing_dir, "daily_quotes", "macro_readings", "headlines"
    )
    columns = ("watchlist_id", "tickers", "country", "start_date")
    append_landing_file(
        landing_dir,
        "watchlists",
        [
            dict(zip(columns, (n, ",".join(m * 2), *rest)))
            for n, (m, *rest) in watchlist_configs.items()
        ],
    )
    actual = records(runs.run_all_watchlists(spark, landing_dir, tmp_path / "out"))
    assert {row["watchlist_id"]: row["status"] for row in actual} == {
        1: "ok",
        2: "ok",
        3: "no_rows",
    }
    assert (
        "{'no_rows': 2}" in caplog.text and "Step scores finished after" in caplog.text
    )

    workspace = Workspace(spark, tmp_path / "out")
    for watchlist_id in (1, 2, 3):
        members, country, start_date = watchlist_configs[watchlist_id]
        standalone_dir = tmp_path / str(watchlist_id)
        copy_landing_tables(
            small_dir, standalone_dir, "daily_quotes", "macro_readings", "headlines"
        )
        append_landing_file(
            standalone_dir,
            "issuers",
            [{"ticker": ticker, "country": country} for ticker in members],
        )
        settings = Settings(start_date=start_date) if start_date else Settings()
        labeled = (
            Market(spark, standalone_dir, settings)
            .labeled.toPandas()
            .sort_values(["date", "ticker"])
        )
        complete = labeled.dropna(subset=FEATURES)
        train = complete[: len(complete) * 4 // 5]
        test = complete[len(complete) * 4 // 5 :]
        labeled["score"] = (
            plain.ReferenceLogisticFit(train).scores(labeled) if len(train) else None
        )

        rows_by_ticker = {
            row.pop("ticker"): row
            for row in actual
            if row["watchlist_id"] == watchlist_id
        }
        assert rows_by_ticker.keys() == set(members)
        for ticker, row in rows_by_ticker.items():
            history = labeled[labeled["ticker"] == ticker]
            scores = history["score"].dropna()
            assert (row["n_train"], row["n_test"], row["n_features"]) == (
                len(train),
                len(test),
                len(history),
            )
            assert row["last_date"] == max(history["date"], default=None)
            expected = (scores.iloc[-1], scores.mean()) if len(scores) else (None, None)
            assert (row["last_score"], row["mean_score"]) == pytest.approx(
                expected, abs=1e-6
            )
        assert (
            workspace.watchlist_scores.lookup("watchlist_id", watchlist_id).count()
            == labeled["score"].count()
        )
        auc = (
            plain.auc(test["distress"], labeled["score"][test.index].to_numpy())
            if len(train)
            else None
        )
        assert workspace.watchlist_metrics.read().where(
            f"watchlist_id = {watchlist_id}"
        ).first().auc == pytest.approx(auc)


def test_distributed_fit_of_large_watchlists_matches_single_task_fit(spark, small_dir):
    labeled_df = Market(spark, small_dir).labeled.selectExpr(
        "*", "explode(array(1L, 10000000000L)) AS watchlist_id"
    )
    split_df = watchlists.split_train_test(
        labeled_df.where("watchlist_id > 1 OR distress = 0")
    )
    statuses_df = watchlists.training_status(
        split_df.select("watchlist_id").distinct(), split_df
    )
    assert tuples(statuses_df, "status") == [("ok",), ("one_class",)]
    distributed_models_df = watchlists.fit_models(split_df, statuses_df, rows_in_task=1)
    assert_same_rows(
        distributed_models_df, watchlists.fit_models(split_df, statuses_df), 1e-6
    )
