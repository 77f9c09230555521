"""Test reports against hand-computed results on small datasets with ties, boundary values and nulls."""

import json
from datetime import date
from math import log

import pytest

from brinkwatch.learning.model import iter_model_batches
from brinkwatch.operators import (
    backtests,
    diagnostics,
    explanations,
    labels,
    macro,
    monitoring,
    news,
    prices,
    splits,
)
from brinkwatch.operators import watchlists as lists
from brinkwatch.plans import features, ingest
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import (
    CONTRIBUTIONS,
    FEATURES,
    INDICATOR_CODES,
    LABELED_ROWS,
    LANDING_SCHEMAS,
    PRICES,
    SCORES,
)
from brinkwatch.sources.indicators import map_indicator_codes, parse_responses
from tests.support import at, day, append_landing_file, table, tuples

ROWS = (
    LABELED_ROWS
    | SCORES
    | {"country": "string", "label_date": "date", "stale_rows": "int"}
)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def make_ticker_series(ticker, days=None, **columns):
    """Build a ticker's rows for the given days (consecutive by default). Features and contributions default to 0."""
    days = range(len(next(iter(columns.values())))) if days is None else days
    defaults = {
        "ticker": ticker,
        "country": "IN",
        "distress": 0,
        **dict.fromkeys(FEATURES + CONTRIBUTIONS, 0),
    }
    return [
        defaults | {"date": day(n)} | dict(zip(columns, values))
        for n, *values in zip(days, *columns.values())
    ]


@pytest.fixture
def rows(spark):
    return lambda *row_groups: table(
        spark, ROWS, [row for group in row_groups for row in group]
    )


def shown(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, rounding away floating-point noise."""
    collected = tuples(df, *(columns or df.columns))
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in collected
    ]


def test_alerts_fire_when_score_rises_to_threshold_and_break_contribution_ties_by_name(
    rows,
):
    contributions = {
        "contrib_vol_30d": [0, 0, 1, 1, 1, 1],
        "contrib_ret_7d": [0, 0, 1, 1, 1, -9],
    }
    alerts = monitoring.score_alerts(
        rows(
            make_ticker_series(
                "A", score=[0.9, 0.4, 0.5, 0.7, 0.1, 0.6], **contributions
            )
        )
    )
    assert shown(alerts) == [
        ("A", day(2), 0.5, 0.4, "ret_7d", 1, day(4)),
        ("A", day(5), 0.6, 0.1, "gdp_growth", 0, None),
    ]


def test_riskiest_per_day_keeps_previous_rank_from_outside_top_k(rows):
    scores = rows(
        make_ticker_series("A", score=[0.5, 0.1]),
        make_ticker_series("B", score=[0.5 + 1e-12, 0.2]),
        make_ticker_series("C", score=[0.1, 0.9]),
    )
    top = monitoring.riskiest_per_day(scores, k=1)
    assert shown(top, "date", "ticker", "previous_rank") == [
        (day(0), "A", None),
        (day(1), "C", 3),
    ]


def test_risk_rollup_uses_month_end_scores_and_exact_medians(spark, rows):
    scores = rows(
        make_ticker_series("A", score=[0.9, 0.1]),
        make_ticker_series("B", score=[0.5]),
        make_ticker_series("C", score=[0.6]),
    )
    issuers = create_local_dataframe(
        spark,
        [("A", "IN", "oil"), ("B", "IN", "oil"), ("C", "US", "oil")],
        LANDING_SCHEMAS["issuers"],
    )
    assert shown(monitoring.risk_rollup(scores, issuers).drop("month")) == [
        ("country", "IN", "ALL", 2, 1, 0.3, 0.3),
        ("country", "US", "ALL", 1, 1, 0.6, 0.6),
        ("sector", "IN", "oil", 2, 1, 0.3, 0.3),
        ("sector", "US", "oil", 1, 1, 0.6, 0.6),
        ("total", "ALL", "ALL", 3, 2, 0.4, 0.5),
    ]


def test_watchlist_risk_counts_distinct_exact_ticker_matches_from_start_date(
    spark, rows
):
    watchlists = table(
        spark,
        LANDING_SCHEMAS["watchlists"],
        [{"watchlist_id": 1, "tickers": "B,A,A,, C,c", "start_date": day(1)}],
    )
    scores = rows(*(make_ticker_series(ticker, score=[0.9, 0.5]) for ticker in "ABC"))
    assert shown(lists.watchlist_risk(lists.with_defaults(watchlists), scores)) == [
        (1, day(1), 2, 2, 0.5, 0.5, "A")
    ]


def test_band_migration_requires_consecutive_months(rows):
    scores = rows(
        make_ticker_series("A", [0, 31, 60, 130], score=[0.2, 1.0, 0.8, 0.0]),
        make_ticker_series("B", [0, 31], score=[0.39, 0.2]),
    )
    assert shown(monitoring.band_migration(scores)) == [
        (2, 2, 1, 1, 0.5),
        (2, 5, 1, 1, 0.5),
        (5, 5, 1, 1, 1),
    ]


def test_score_changes_span_thirty_rows_and_split_by_source(rows):
    rising_contributions = {
        f"contrib_{name}": range(31) for name in ("ret_7d", "mdd_90d", "inflation")
    }
    short_series = make_ticker_series("C", score=[0.5] * 30)
    scores = rows(
        make_ticker_series("B", score=[0.1] * 30 + [0.4], **rising_contributions),
        make_ticker_series("A", score=[0.5] * 32),
        short_series,
    )
    assert shown(explanations.rank_score_changes(scores)) == [
        ("A", 2, day(31), 0.5, day(1), 0.5, 0, 0, 0),
        ("B", 1, day(30), 0.4, day(0), 0.1, 60, 30, 0),
    ]


def test_contributions_rank_by_magnitude_then_name(rows):
    latest = rows(
        make_ticker_series(
            "A", contrib_vol_30d=[2], contrib_ret_7d=[-2], contrib_mom_30d=[-3]
        )
    )
    ranked = shown(
        explanations.ranked_contributions(latest), "rank", "feature", "contribution"
    )
    assert ranked[:4] == [
        (1, "mom_30d", -3),
        (2, "ret_7d", -2),
        (3, "vol_30d", 2),
        (4, "gdp_growth", 0),
    ]
    assert len(ranked) == 10


def test_feature_effects_average_signed_and_absolute_contributions(rows):
    effects = explanations.summarize_feature_effects(
        rows(make_ticker_series("A", contrib_vol_30d=[3, -6, 0]))
    ).where("n_leading > 0")
    assert shown(effects) == [
        ("IN", 2020, "gdp_growth", 3, 0, 0, 1),
        ("IN", 2020, "vol_30d", 3, -1, 3, 2),
    ]


def test_drawdowns_rank_only_the_latest_date(rows):
    drawdowns = {"B": [-0.9, -0.2], "A": [0, -0.2], "C": [0, -0.3], "GONE": [-0.99]}
    ranked = monitoring.rank_latest_drawdowns(
        rows(
            *(
                make_ticker_series(ticker, mdd_90d=series)
                for ticker, series in drawdowns.items()
            )
        )
    )
    assert shown(ranked, "rank", "ticker") == [(1, "C"), (2, "A"), (3, "B")]


def test_embargo_covers_labels_overlapping_test_period(rows):
    labeled = rows(
        make_ticker_series(
            "A",
            fwd_ret_30d=[0] * 10 + [None],
            label_date=[day(n + 2) for n in range(11)],
        )
    )
    split_names = [
        split_name
        for _, split_name in shown(splits.embargoed_split(labeled), "date", "split")
    ]
    assert split_names == ["train"] * 6 + ["embargo"] * 2 + ["test"] * 2


def test_distress_episodes_look_back_thirty_rows_for_warnings(rows):
    distress = [0] * 30 + [1, 1, 0, 1]
    returns = [0] * 30 + [-0.2, -0.3, 0, -0.1]
    scored = rows(
        make_ticker_series(
            "A", score=[0.5] + [0.1] * 33, distress=distress, fwd_ret_30d=returns
        )
    )
    assert shown(backtests.find_distress_episodes(scored)) == [
        ("A", day(30), day(31), 2, -0.3, day(0), 30),
        ("A", day(33), day(33), 1, -0.1, None, None),
    ]


def test_deciles_have_gaps_on_days_with_few_issuers(rows):
    outcomes = {
        "B": (0.2, 1, -0.5),
        "A": (0.2, 0, 0.1),
        "C": (0.9, 0, 0.3),
        "OPEN": (0.1, 0, None),
    }
    scored = rows(
        *(
            make_ticker_series(ticker, score=[s], distress=[d], fwd_ret_30d=[r])
            for ticker, (s, d, r) in outcomes.items()
        )
    )
    expected = [
        (2020, 1, 1, 0.2, 0, 0.1),
        (2020, 4, 1, 0.2, 1, -0.5),
        (2020, 7, 1, 0.9, 0, 0.3),
    ]
    assert shown(backtests.decile_backtest(scored)) == expected


def test_monthly_metrics_cover_all_models_across_batches(spark, rows):
    weights = {"flat": 0.0, "right": log(3), "wrong": -log(3)}
    models = create_local_dataframe(
        spark,
        [(n, 0, "ret_7d", 0.0, 1.0, w, 0.0) for n, w in weights.items()],
        LANDING_SCHEMAS["risk_models"],
    )
    labeled = rows(
        make_ticker_series(
            "A",
            [0, 1, 2, 31],
            ret_7d=[1, -1, 1, 1],
            distress=[1, 0, 0, 0],
            fwd_ret_30d=[0, 0, None, 0],
        )
    )
    assert shown(
        backtests.compute_monthly_metrics(labeled, iter_model_batches(models, size=1))
    ) == [
        ("flat", JANUARY, 2, 1, 2, 0.5, 0.25),
        ("flat", FEBRUARY, 1, 0, 1, None, 0.25),
        ("right", JANUARY, 2, 1, 1, 1, 0.0625),
        ("right", FEBRUARY, 1, 0, 1, None, 0.5625),
        ("wrong", JANUARY, 2, 1, 1, 0, 0.5625),
        ("wrong", FEBRUARY, 1, 0, 0, None, 0.0625),
    ]


def test_exact_ten_percent_drop_does_not_meet_label_threshold(rows):
    sensitivity = labels.label_sensitivity(
        rows(make_ticker_series("A", price=[100, 200] + [90] * 7))
    ).drop("year")
    expected = [
        (7, 5, 9, 7, 2, 1),
        (7, 10, 9, 7, 1, 0.5),
        (7, 20, 9, 7, 1, 0.5),
        (30, 5, 9, 9, 0, None),
    ]
    assert shown(sensitivity)[:4] == expected


def test_drift_compares_smoothed_decile_shares(rows):
    split = splits.chronological_split(
        rows(make_ticker_series("A", ret_7d=[*range(1, 11), 1, 1, 1]))
    )
    # Each bin holds 10% of the training rows. The test rows equal the first bin edge, so all three fall in bin 0.
    psi = sum((share - 0.1) * log(share / 0.1) for share in [3.5 / 8] + [0.5 / 8] * 9)
    drift = diagnostics.feature_drift(split).where("feature = 'ret_7d'")
    assert shown(drift) == [("ret_7d", JANUARY, 3, round(psi, 9))]


def test_correlations_use_pairwise_complete_rows(rows):
    feature_rows = rows(
        make_ticker_series("A", ret_7d=[1, 2, 3, 50], vol_30d=[1, 3, 2, None])
    )
    assert shown(
        diagnostics.pairwise_correlations(
            feature_rows, ["vol_30d", "ret_7d", "inflation"]
        )
    ) == [
        ("inflation", "ret_7d", 4, None),
        ("inflation", "vol_30d", 3, None),
        ("ret_7d", "vol_30d", 3, 0.5),
    ]


def test_feature_coverage_counts_row_once_per_missing_source(rows):
    incomplete_rows = make_ticker_series(
        "A", gdp_growth=[None, 1], news_sent_mean=[None, None], distress=[1, 1]
    )
    labeled = rows(
        incomplete_rows,
        make_ticker_series("B", distress=[1, 0], fwd_ret_30d=[-0.5, None]),
    )
    assert shown(diagnostics.feature_coverage(labeled)) == [
        ("IN", JANUARY, 4, 2, 1, 0, 2, 2, 1, 1)
    ]


def growth_response(response_id, pulled_at, *readings):
    payload = json.dumps(
        [{}, [{"date": str(year), "value": value} for year, value in readings]]
    )
    metadata = {
        "country": "IN",
        "indicator_code": INDICATOR_CODES["gdp_growth"],
        "http_status": 200,
    }
    return metadata | {
        "response_id": response_id,
        "pulled_at": at(pulled_at),
        "payload": payload,
    }


GROWTH_RESPONSES = [
    growth_response(1, "2020-01-01", (2018, 1.0)),
    growth_response(2, "2020-01-01", (2018, 1.0), (2018, 3.0)),
    growth_response(3, "2020-01-02 23:59:59", (2018, 2.0), (2019, 5.0), (2020, 9.0)),
]


def test_point_in_time_macro_uses_only_completed_years_pulled_before_each_date(
    spark, tmp_path
):
    append_landing_file(tmp_path, "issuers", [{"ticker": "A"}])
    append_landing_file(tmp_path, "macro_responses", GROWTH_RESPONSES)
    quote = {"ticker": "A", "adj_close": 1.0, "pulled_at": at("2020-02-01")}
    append_landing_file(
        tmp_path, "daily_quotes", [quote | {"trade_date": day(n)} for n in range(3)]
    )
    actual = shown(
        features.point_in_time_macro(spark, tmp_path), "date", "gdp_year", "gdp_growth"
    )
    assert actual == [(day(0), None, None), (day(1), 2018, 2), (day(2), 2019, 5)]


def test_revisions_exclude_unchanged_values(spark):
    parsed = parse_responses(
        map_indicator_codes(
            table(spark, LANDING_SCHEMAS["macro_responses"], GROWTH_RESPONSES * 2)
        )
    )
    revisions = shown(
        macro.find_revisions(parsed), "year", "response_id", "figure", "previous_figure"
    )
    assert revisions == [
        (2018, 1, 1, None),
        (2018, 2, 2, 1),
        (2019, 3, 5, None),
        (2020, 3, 9, None),
    ]


def test_parse_responses_requires_single_json_array_but_allows_duplicate_keys(spark):
    record = '[{"date":"2019","value":4.2}]'
    outcomes = {
        f'[{{}},{record}],"x":1': "unreadable",
        f'[{{}},{record}],["x"]': "unreadable",
        f"[{{}},{json.dumps(record)}]": "unreadable",
        f"[{{}},{record[1:-1]}]": "unreadable",
        f'[{{"page":1,"page":2}},{record}]': "ok",
        '[{},[{"date":"2019","unit":"","unit":"","value":4.2}]]': "ok",
    }
    responses = [
        {"response_id": n, "http_status": 200, "payload": payload}
        for n, payload in enumerate(outcomes)
    ]
    parsed = parse_responses(
        table(spark, LANDING_SCHEMAS["macro_responses"], responses)
    )
    assert shown(parsed, "response_id", "outcome") == list(enumerate(outcomes.values()))


def test_news_rolls_forward_to_next_priced_session(spark):
    sessions = create_local_dataframe(
        spark, [("A", day(1), 1.0), ("A", day(2), None), ("A", day(4), 1.0)], PRICES
    )
    sentiment_by_day = {0: 0.9, 2: -0.2, 3: None, 4: -0.6, 5: 0.9}
    headlines = [
        {"ticker": "A", "published_utc": at(f"{day(n)} 23:59:59"), "sentiment": s}
        for n, s in sentiment_by_day.items()
    ]
    session_sentiment = news.session_sentiment(
        table(spark, LANDING_SCHEMAS["headlines"], headlines), sessions
    )
    assert shown(session_sentiment) == [("A", day(4), -0.4, 2, round(1 / 3, 9), 2)]


def test_event_returns_are_relative_to_news_date(rows):
    price_series = rows(
        make_ticker_series(
            "A", price=[200, 100, 50, 0], news_sent_neg_rate=[None, 1, 0.5, 1]
        )
    )
    assert shown(
        backtests.compute_news_event_returns(price_series, rows_before=1, rows_after=1)
    ) == [
        ("bad", -1, 1, 1, 0),
        ("bad", 0, 1, 0, 0),
        ("bad", 1, 1, -0.5, 1),
        ("other", -1, 1, 1, 0),
        ("other", 0, 1, 0, 0),
        ("other", 1, 1, -1, 1),
    ]


def test_new_quote_ends_stale_run(spark):
    quotes = [
        ("A", day(n), price)
        for n, price in enumerate([4.0, None, None, 5.0, 5.0, 0.0, None, 1.0, None])
    ]
    assert shown(
        prices.find_stale_runs(
            prices.fill_prices(create_local_dataframe(spark, quotes, PRICES))
        )
    ) == [
        ("A", day(1), day(2), 2, 4, 5, 0.25),
        ("A", day(6), day(6), 1, 0, 1, None),
        ("A", day(8), day(8), 1, 1, None, None),
    ]


def test_out_of_lexicon_words_count_each_negative_headline_once(spark):
    titles = [
        (1, "Slump, slump bad", -0.5),
        (1, "Slump, slump bad", -0.5),
        (2, None, -0.9),
        (3, "borderline", -0.2),
    ]
    headlines = create_local_dataframe(
        spark,
        titles,
        {"headline_id": "bigint", "title": "string", "sentiment": "double"},
    )
    lexicon = create_local_dataframe(
        spark, [("bad", "word", -2.0)], LANDING_SCHEMAS["lexicon"]
    )
    assert shown(news.find_out_of_lexicon_words(headlines, lexicon)) == [
        ("slump", 1, 2)
    ]


def test_source_urls_are_encoded_and_deduplicated(spark, tmp_path):
    ticker_lists = ["M&M.XA,M&M.B.XA, é*~/", ""]
    append_landing_file(
        tmp_path,
        "watchlists",
        [
            {"watchlist_id": watchlist_id, "tickers": tickers}
            for watchlist_id, tickers in enumerate(ticker_lists)
        ],
    )
    feed_url = "https://news.example/rss/search?q={}&hl=en&gl=IN&ceid=IN:en"
    indicator_url = (
        "https://macro.example/v2/country/IN/indicator/{}?format=json&per_page=10000"
    )
    assert shown(ingest.source_urls(spark, tmp_path)) == [
        (indicator_url.format("FP.CPI.TOTL.ZG"), "macro", 2),
        (indicator_url.format("NY.GDP.MKTP.KD.ZG"), "macro", 2),
        (feed_url.format("%20%C3%A9%2A~/"), "news", 1),
        (feed_url.format("M%26M"), "news", 1),
    ]


def test_price_sheet_drift_flags_stock_splits_but_not_blank_cells(spark, tmp_path):
    append_landing_file(tmp_path, "issuers", [{"ticker": "A"}])
    quote = {"ticker": "A", "pulled_at": at("2020-02-01")}
    append_landing_file(
        tmp_path,
        "daily_quotes",
        [quote | {"trade_date": day(n), "adj_close": 100.0 + 2 * n} for n in range(3)],
    )
    cached_prices = [("50", "", "52"), ("100", "102", "52")]
    csv_texts = (
        "\n".join(["Date,A", *(f"{day(n)},{cell}" for n, cell in enumerate(cells))])
        for cells in cached_prices
    )
    append_landing_file(
        tmp_path,
        "price_sheets",
        [
            {"sheet_id": sheet_id, "csv_text": text}
            for sheet_id, text in enumerate(csv_texts)
        ],
    )
    drift = ingest.price_sheet_drift(spark, tmp_path)
    assert shown(drift) == [
        (0, "A", 2, 1, 0.5, 0.5, False),
        (1, "A", 3, 0, 0.5, 1, True),
    ]
