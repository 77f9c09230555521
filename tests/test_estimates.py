"""Compare metrics and approximate results with exact reference values."""

import numpy as np
import pytest

from brinkwatch.operators.metrics import (
    binned_country_auc,
    classification_metrics,
    threshold_sweep,
)
from brinkwatch.operators.peers import find_correlated_peers
from brinkwatch.operators.prices import fill_prices
from brinkwatch.plans import evaluation, features, monitoring, news
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import PRICES, QUALITY_METRICS
from tests import plain
from tests.support import assert_same_rows, day, records, run_sql_statement, tuples

SCORED_SCHEMA = {"country": "string", "distress": "int", "score": "double"}


@pytest.mark.parametrize(
    "labels, scores, expected",
    [
        ([1, 0, 1, 0, 0], [0.9, 0.5, 0.5, 0.4, 0.1], (11 / 12, 0.8, 2 / 3, 1, 0.8)),
        ([0, 0], [0.1, 0.1], (None, 0, 0, 0, 1)),
        ([], [], (None, 0, 0, 0, 0)),
    ],
)
def test_classification_metrics_match_hand_computed_values(
    spark, labels, scores, expected
):
    scored = create_local_dataframe(
        spark, [("IN", *row) for row in zip(labels, scores)], SCORED_SCHEMA
    )
    assert tuples(classification_metrics(scored), *QUALITY_METRICS) == [
        pytest.approx(expected)
    ]


def test_auc_is_exact_with_ties_and_groups_spanning_range_partitions(spark):
    rng = np.random.default_rng(1)
    groups = rng.choice(["big", "big", "big", "small"], 4000)
    scores = np.where(rng.random(4000) < 0.3, 0.5, rng.random(4000).round(3))
    labels = (rng.random(4000) < scores).astype(int)
    scored = create_local_dataframe(
        spark, zip(groups.tolist(), labels.tolist(), scores.tolist()), SCORED_SCHEMA
    )
    expected = {
        name: plain.auc(labels[groups == name], scores[groups == name])
        for name in ("big", "small")
    }
    actual = classification_metrics(scored, ["country"])
    assert dict(tuples(actual, "country", "auc")) == pytest.approx(expected, abs=1e-12)


def test_score_equal_to_threshold_is_predicted_positive(spark):
    scores = [
        score
        for pct in range(101)
        for score in (pct / 100, max(float(np.nextafter(pct / 100, -1)), 0))
    ]
    sweep = threshold_sweep(
        create_local_dataframe(
            spark,
            [(1, score) for score in scores],
            {"y_true": "int", "score": "double"},
        )
    )
    assert tuples(sweep, "cutoff_pct", "tp") == [
        (pct, sum(s >= pct / 100 for s in scores)) for pct in range(101)
    ]


def test_binned_auc_is_close_to_exact_auc(spark, odd_dir):
    actual = evaluation.approx_country_auc(spark, odd_dir)
    assert_same_rows(
        actual, run_sql_statement(odd_dir, "exact_country_auc"), tolerance=0.005
    )


def test_binned_auc_is_exact_when_scores_fall_in_one_bin(spark):
    single_bin_rows = [("tight", int(n >= 5), 0.5 + n * 1e-12) for n in range(10)]
    multi_bin_rows = [("wide", 1, 0.1), ("wide", 0, 0.9), ("calm", 0, 0.2)]
    actual = binned_country_auc(
        create_local_dataframe(spark, single_bin_rows + multi_bin_rows, SCORED_SCHEMA)
    )
    assert tuples(actual, "country", "auc") == [
        ("ALL", 30 / 42),
        ("calm", None),
        ("tight", 1),
        ("wide", 0),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, odd_dir):
    feature_values = run_sql_statement(odd_dir, "feature_values").to_pandas().dropna()
    years = feature_values["date"].map(lambda date: date.year)
    values_by_group = {
        key: np.sort(group)
        for key, group in feature_values.groupby(["feature", years])["value"]
    }
    actual = records(features.approx_feature_quantiles(spark, odd_dir))
    assert len(actual) == 7 * len(values_by_group)
    for row in actual:
        sorted_values = values_by_group[row["feature"], row["year"]]
        ranks = np.flatnonzero(np.abs(sorted_values - row["estimate"]) <= 1e-9) + 1
        assert row["n_values"] == len(sorted_values)
        assert (
            np.abs(ranks - len(sorted_values) * row["pct"] / 100).min()
            <= 0.001 * len(sorted_values) + 1
        )


def test_approx_distinct_story_counts_are_close_to_exact_counts(spark, medium_dir):
    exact = run_sql_statement(medium_dir, "exact_distinct_stories").to_pandas()
    approx = news.approx_distinct_stories(spark, medium_dir).toPandas()
    joined = exact.merge(approx, on=["level", "ticker", "year", "n_rows"])
    assert len(joined) == len(exact) == len(approx)
    assert (
        (joined["n_stories_x"] - joined["n_stories_y"]).abs()
        <= np.maximum(0.03 * joined["n_stories_x"], 1)
    ).all()


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_return_peers_have_no_false_positives_and_high_recall(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    wide_prices = (
        run_sql_statement(folder, "filled_prices")
        .to_pandas()
        .pivot(index="date", columns="ticker", values="price")
    )
    wide_prices = wide_prices.reindex(
        sorted(set(run_sql_statement(folder, "ingest_prices")["date"].to_pylist()))
    )
    returns = (wide_prices / wide_prices.shift() - 1).where(
        (wide_prices > 0) & (wide_prices.shift() > 0), 0
    )[1:]
    corr_matrix = returns.corr()
    exact = {
        (a, b): corr_matrix[a][b]
        for a in corr_matrix
        for b in corr_matrix
        if a < b and corr_matrix[a][b] >= 0.8
    }
    actual = {
        (a, b): correlation
        for a, b, correlation in monitoring.approx_return_peers(spark, folder).collect()
    }
    assert actual == pytest.approx({pair: exact.get(pair) for pair in actual}, abs=1e-9)
    assert len(actual) >= 0.95 * len(exact) > 0


def test_correlated_peers_include_all_pairs_of_identical_series(spark):
    identical_rows = [
        (f"T{i:02}", day(n), 10.0 + n % 3) for i in range(30) for n in range(12)
    ]
    constant_rows = [("FLAT", day(n), 5.0) for n in range(12)]
    assert (
        find_correlated_peers(
            fill_prices(
                create_local_dataframe(spark, identical_rows + constant_rows, PRICES)
            ),
            bucket_rows_per_task=8,
        ).count()
        == 435
    )
