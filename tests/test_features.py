"""Test prices, macro indicators, news features and labels against hand-computed values."""

from datetime import date

import pandas as pd
import pytest

from brinkwatch.operators.features import build_feature_rows
from brinkwatch.operators.labels import with_labels
from brinkwatch.operators.macro import with_macro
from brinkwatch.operators.news import daily_sentiment
from brinkwatch.operators.prices import fill_prices, price_factors
from brinkwatch.operators.splits import chronological_split
from brinkwatch.plans import ingest
from brinkwatch.plans.market import Market
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import ANNUAL_MACRO, LANDING_SCHEMAS, PRICES
from brinkwatch.settings import Settings
from brinkwatch.sources.sheets import read_sheet_files, unpivot_sheets
from brinkwatch.sources.workspace import Workspace
from tests.support import assert_same_rows, at, day, records, table, tuples


def prices(spark, **prices_by_ticker):
    rows = [
        (ticker, day(n), price)
        for ticker, values in prices_by_ticker.items()
        for n, price in enumerate(values)
    ]
    return create_local_dataframe(spark, rows, PRICES)


def factors_by_day(spark, price_series):
    rows = records(price_factors(fill_prices(prices(spark, A=price_series))))
    return {(row["date"] - day(0)).days: row for row in rows}


def test_prices_are_forward_filled_over_shared_calendar(spark):
    filled = fill_prices(
        prices(spark, A=[None, 10, None, 12, None], B=[None, None, 20], C=[None])
    )
    assert tuples(filled, "ticker", "date", "price", "stale_rows") == [
        ("A", day(1), 10, 0),
        ("A", day(2), 10, 1),
        ("A", day(3), 12, 0),
        ("A", day(4), 12, 1),
        ("B", day(2), 20, 0),
        ("B", day(3), 20, 1),
        ("B", day(4), 20, 2),
    ]


def test_facts_join_on_exact_date_without_adding_rows(spark):
    notes = [("A", day(n), f"on {n}") for n in (0, 1, 2, 9)] + [
        ("unpriced", day(2), "lost")
    ]
    facts = create_local_dataframe(
        spark, notes, {"ticker": "string", "date": "date", "note": "string"}
    )
    filled = fill_prices(prices(spark, A=[None, 10, None, None]), facts=facts)
    assert tuples(filled, "date", "price", "note") == [
        (day(1), 10, "on 1"),
        (day(2), 10, "on 2"),
        (day(3), 10, None),
    ]


def test_factors_start_after_thirty_rows(spark):
    factors = factors_by_day(spark, [100 + n for n in range(100)])
    assert sorted(factors) == list(range(30, 100))
    first_values = [
        factors[30][name]
        for name in ("ret_7d", "ret_30d", "mom_30d", "vol_30d", "mdd_90d")
    ]
    assert first_values == pytest.approx([0.056911, 0.3, 0.3, 0.004015, 0], abs=1e-6)


def test_drawdown_window_spans_exactly_ninety_rows(spark):
    factors = factors_by_day(spark, [100] * 30 + [200] + [100] * 100)
    assert sorted(n for n, row in factors.items() if row["mdd_90d"] == -0.5) == list(
        range(31, 120)
    )


@pytest.mark.parametrize("peak_rows, volatility_rows", [(1, 4), (2, 6), (11, 7)])
def test_lags_and_window_sizes_are_configurable(spark, peak_rows, volatility_rows):
    series = pd.Series([100 + (n * 37) % 23 for n in range(40)], dtype=float)
    filled = fill_prices(prices(spark, A=list(series)))
    actual = (
        price_factors(filled, 2, 3, volatility_rows, 4, peak_rows)
        .toPandas()
        .sort_values("date")
    )
    assert list(actual["vol_30d"]) == pytest.approx(
        list(series.pct_change(2).rolling(volatility_rows, 4).std()[5:])
    )
    assert list(actual["mdd_90d"]) == pytest.approx(
        list((series / series.rolling(peak_rows, 1).max() - 1)[5:])
    )


def test_volatility_returns_to_zero_after_outlier_leaves_window(spark):
    factors = factors_by_day(spark, [0.01] * 40 + [1e7] + [0.01] * 60)
    assert factors[76]["vol_30d"] > 0.1 and {
        factors[n]["vol_30d"] for n in range(77, 101)
    } == {0}


def test_drops_rows_that_divide_by_zero_price(spark):
    factors = factors_by_day(spark, [100] * 40 + [0] + [100] * 40)
    assert set(range(30, 81)) - set(factors) == {47, 70}


def test_features_do_not_leak_future_prices(spark, odd_dir):
    market = Market(spark, odd_dir)
    cutoff_filter = "date <= DATE '2020-06-30'"
    features_at_cutoff = build_feature_rows(
        market.prices.where(cutoff_filter),
        market.issuers,
        market.annual_macro,
        market.headlines,
    )
    assert_same_rows(features_at_cutoff, market.features.where(cutoff_filter))


def test_price_drop_of_exactly_ten_percent_is_not_distress(spark):
    labeled = with_labels(
        prices(spark, A=[100, 89.99], B=[100, 90], C=[100], D=[0, -5]), horizon=1
    )
    assert tuples(
        labeled.where("date = DATE '2020-01-01'"), "ticker", "distress"
    ) == list(zip("ABCD", [1, 0, 0, 0]))


def test_drop_unknown_removes_rows_without_outcome(spark):
    labeled = with_labels(
        prices(spark, A=[100, 99, 94]), horizon=2, threshold=-0.05, drop_unknown=True
    )
    assert tuples(labeled, "date", "label_date", "distress") == [(day(0), day(2), 1)]


def test_train_test_boundary_can_fall_within_a_date(spark):
    labeled = prices(spark, A=[1, 1, 1, None], B=[1, 1, 1], C=[1, 1, 1]).selectExpr(
        "*", "0 AS distress"
    )
    split = chronological_split(labeled, features=["price"])
    assert (split.n_train, tuples(split.test, "ticker", "date")) == (
        7,
        [("B", day(2)), ("C", day(2))],
    )


@pytest.mark.parametrize(
    "lag_months, carry_years, expected",
    [
        (0, 0, [(None, None), (6, 4), (3, None), (3, None), (9, 5), (None, None)]),
        (0, 1, [(None, None), (6, 4), (3, None), (3, None), (9, 5), (9, 5)]),
        (15, 0, [(None, None), (None, None), (6, 4), (3, None), (3, None), (3, None)]),
    ],
)
def test_macro_as_of_join_forward_fills_whole_annual_rows(
    spark, lag_months, carry_years, expected
):
    readings = [(2018, 6, 4), (2019, 3, None), (2021, 9, 5)]
    annual_macro = create_local_dataframe(
        spark,
        [("IN", date(year, 1, 1), *values) for year, *values in readings],
        ANNUAL_MACRO,
    )
    dates = [
        "2017-12-31",
        "2018-06-15",
        "2019-06-15",
        "2020-06-15",
        "2021-01-01",
        "2021-01-02",
    ]
    country_dates = create_local_dataframe(
        spark,
        [("IN", date.fromisoformat(d)) for d in dates],
        {"country": "string", "date": "date"},
    )
    joined = with_macro(country_dates, annual_macro, lag_months, carry_years)
    assert [
        row[1:] for row in tuples(joined, "date", "gdp_growth", "inflation")
    ] == expected


def test_unscored_headlines_count_only_in_negative_share_denominator(spark):
    sentiments = [-0.5, -0.2, 0.4, None, float("nan")]
    rows = [
        {
            "ticker": "A",
            "published_utc": at("2020-01-01 23:59:59"),
            "sentiment": sentiment,
        }
        for sentiment in sentiments
    ]
    [actual] = records(
        daily_sentiment(table(spark, LANDING_SCHEMAS["headlines"], rows))
    )
    assert list(actual.values()) == ["A", day(0), pytest.approx(-0.1), 3, 0.2]


@pytest.mark.parametrize("tickers", [("O'HARE\\.XA", "", "NOT-AN-ISSUER"), ()])
def test_ingest_prices_filters_by_tickers_and_start_date(spark, odd_dir, tickers):
    ingested_prices = ingest.ingest_prices(
        spark, odd_dir, settings=Settings(tickers=tickers, start_date=day(30))
    )
    first_dates = ingested_prices.groupBy("ticker").agg({"date": "min"})
    assert dict(first_dates.collect()) == dict.fromkeys(tickers[:2], day(30))


def test_exported_sheets_round_trip_to_forward_filled_watchlist_prices(
    spark, odd_dir, tmp_path
):
    exported = ingest.export_watchlist_sheets(spark, odd_dir, tmp_path / "out")
    (tmp_path / "sheets").mkdir()
    for sheet in records(Workspace(spark, tmp_path / "out").watchlist_sheets.read()):
        (tmp_path / "sheets" / str(sheet["watchlist_id"])).write_text(
            sheet["csv_text"], encoding="utf-8"
        )
    reloaded = unpivot_sheets(read_sheet_files(spark, str(tmp_path / "sheets")))

    exploded_prices = exported.join(
        Market(spark, odd_dir).watchlists, "watchlist_id"
    ).selectExpr(
        "watchlist_id", "date", "inline(arrays_zip(members, prices)) AS (ticker, price)"
    )
    forward_fill_expr = "last(price, true) OVER (PARTITION BY watchlist_id, ticker ORDER BY date) AS price"
    filled = exploded_prices.selectExpr(
        "watchlist_id", "date", "ticker", forward_fill_expr
    )
    assert_same_rows(
        reloaded.selectExpr(
            "bigint(substring_index(sheet_id, '/', -1)) AS watchlist_id",
            "date",
            "ticker",
            "price",
        ),
        filled.join(
            filled.where("price IS NOT NULL"), ["watchlist_id", "date"], "semi"
        ),
        tolerance=0,
    )
