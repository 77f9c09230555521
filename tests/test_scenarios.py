"""Test stress scenarios and calendar coverage against hand-computed results."""

from datetime import date
from math import exp

import pytest

from brinkwatch.learning.model import Model
from brinkwatch.operators import stress
from brinkwatch.plans import ingest
from brinkwatch.schemas import FEATURE_ROWS, LANDING_SCHEMAS
from tests.support import at, day, append_landing_file, table, tuples


def test_stress_shifts_features_by_difference_between_scenario_and_baseline_month(
    spark,
):
    # The country's mean return is 2 in January and -1 in February. GONE has no row after January.
    returns = [
        ("GONE", "IN", 0, 5.0),
        ("GONE", "IN", 1, 1.0),
        ("LIVE", "IN", 1, None),
        ("LIVE", "IN", 40, -1.0),
    ]
    returns += [("FAR", "US", 40, 0.0)]
    rows = [
        {"ticker": ticker, "country": country, "date": day(n), "ret_7d": x}
        for ticker, country, n, x in returns
    ]
    features = table(spark, FEATURE_ROWS | {"country": "string"}, rows)
    issuers = table(
        spark,
        LANDING_SCHEMAS["issuers"],
        [{"ticker": name, "sector": "any"} for name in ("GONE", "LIVE", "FAR")],
    )
    stressed = stress.stressed_scores(
        features, issuers, Model({"ret_7d": 0}, {"ret_7d": 1}, {"ret_7d": 1}, 0)
    )

    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    log_odds = {("FAR", february): 0, ("GONE", january): 1, ("GONE", february): -2}
    log_odds |= {("LIVE", january): 2, ("LIVE", february): -1}
    actual = {
        (ticker, month): score
        for ticker, month, score in tuples(
            stressed, "ticker", "month", "stressed_score"
        )
    }
    assert actual == pytest.approx(
        {key: 1 / (1 + exp(-value)) for key, value in log_odds.items()}
    )
    summary = tuples(
        stress.stress_summary(stressed),
        "month",
        "country",
        "n_issuers",
        "n_flagged",
        "n_newly_flagged",
    )
    assert summary == [
        (january, "IN", 2, 2, 1),
        (february, "IN", 2, 0, 0),
        (february, "US", 1, 1, 0),
    ]


def test_calendar_coverage_counts_distinct_issuers_and_keeps_unpriced_dates(
    spark, tmp_path
):
    append_landing_file(tmp_path, "issuers", [{"ticker": "A"}, {"ticker": "B"}])
    quotes = [
        ("A", 0, 0, 1.0),
        ("A", 0, 1, 2.0),
        ("B", 0, 0, 3.0),
        ("A", 3, 3, 4.0),
        ("A", 3, 4, None),
    ]
    quotes += [("A", 5, 5, 5.0), ("B", 5, 5, float("nan")), ("STRANGER", 4, 4, 6.0)]
    columns = ("ticker", "trade_date", "pulled_at", "adj_close")
    append_landing_file(
        tmp_path,
        "daily_quotes",
        [
            dict(zip(columns, (t, day(n), at(str(day(pull_day))), p)))
            for t, n, pull_day, p in quotes
        ],
    )
    coverage = ingest.calendar_coverage(spark, tmp_path)
    assert tuples(coverage, *coverage.columns) == [
        (day(0), 1, 2, 2),
        (day(3), 2, 1, 0),
        (day(5), 3, 2, 1),
    ]
