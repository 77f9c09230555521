"""Test co-mention edges, connected components and contagion scores against all-pairs reference implementations."""

import random

import numpy as np
import pytest

from brinkwatch import runtime
from brinkwatch.operators import overlaps
from brinkwatch.operators import ties as tie_steps
from brinkwatch.operators.components import find_component_roots
from brinkwatch.operators.ties import (
    find_co_mention_components,
    propagate_scores,
    story_ties,
)
from brinkwatch.plans import monitoring
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.sources.landed import LandingZone
from tests.support import (
    assert_same_rows,
    append_landing_file,
    records,
    run_sql_statement,
    tuples,
)


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write stories with varying ticker counts, two near-duplicate wide ones, and a hot ticker in a third of them."""
    rng = random.Random(2)
    tickers = [f"T{i:02}" for i in range(70)]
    stories = [
        rng.sample(tickers, rng.choice([1, 2, 2, 3, 4, 6, 9])) for _ in range(45)
    ]
    stories += [
        tickers[:12],
        tickers[1:13],
        tickers[5:40],
        ["X", "Y"],
        ["X", "Y"],
        ["X", "Z"],
    ]
    rows = [
        {"ticker": ticker, "link": str(story_id)}
        for story_id, story in enumerate(stories)
        for ticker in [
            *story,
            *story[:1],
            *["HOT"] * (story_id % 3 == 0 and story_id < 45),
        ]
    ]
    data_dir = tmp_path_factory.mktemp("tangled")
    append_landing_file(
        data_dir,
        "headlines",
        rows
        + [
            {"ticker": t, "link": link}
            for t in ("Z", "X", "LONE")
            for link in (None, "")
        ],
    )
    return data_dir


def assert_solves_contagion(actual, edges):
    ticker_index = {row["ticker"]: i for i, row in enumerate(actual)}
    weights = np.zeros((len(actual), len(actual)))
    for edge in edges.to_pylist():
        if edge["ticker"] in ticker_index and edge["other"] in ticker_index:
            weights[ticker_index[edge["ticker"]], ticker_index[edge["other"]]] = edge[
                "weight"
            ]
    assert [row["n_ties"] for row in actual] == list(np.count_nonzero(weights, axis=1))
    assert weights.any()
    weights += np.diag(weights.sum(axis=1) == 0)
    system_matrix = (
        np.eye(len(actual)) - weights / weights.sum(axis=1, keepdims=True) / 2
    )
    expected = np.linalg.solve(system_matrix, [row["score"] / 2 for row in actual])
    assert [row["spread_score"] for row in actual] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("widest_narrow", [1, 4, 11, 20, 100])
def test_components_are_independent_of_wide_story_threshold(
    spark, tangled_dir, widest_narrow
):
    components_df = find_co_mention_components(
        LandingZone(spark, tangled_dir).read("headlines"), widest_narrow
    )
    assert_same_rows(components_df, run_sql_statement(tangled_dir, "co_mention_groups"))


def test_stories_mentioning_all_tickers_are_not_exploded_into_pairs(spark):
    mentions_df = spark.range(20_000).selectExpr(
        "string(id) AS ticker", "explode(array('a', 'b', 'c')) AS link"
    )
    graph = story_ties(mentions_df)
    assert (graph.pairs.count(), graph.leaders.count()) == (0, 1)
    degree_counts_df = graph.degrees().groupBy("n_ties", "total_weight").count()
    assert tuples(degree_counts_df, "n_ties", "total_weight", "count") == [
        (19_999, 3 * 19_999, 20_000)
    ]


def test_partially_overlapping_wide_stories_give_exact_results_in_linear_space(
    spark, monkeypatch
):
    stored_row_counts = {}

    def with_row_count(materialize, n_tickers):
        def materialize_and_count(df):
            df = materialize(df)
            stored_row_counts[n_tickers] = (
                stored_row_counts.get(n_tickers, 0) + df.count()
            )
            return df

        return materialize_and_count

    for n_tickers in (300, 600):
        for module, name in ((tie_steps, "checkpointed"), (overlaps, "written")):
            monkeypatch.setattr(
                module, name, with_row_count(getattr(runtime, name), n_tickers)
            )
        incidence = np.random.default_rng(n_tickers).random((n_tickers, 20)) < 0.5
        mentions = [
            (f"{ticker:03}", str(story)) for ticker, story in np.argwhere(incidence)
        ]
        graph = story_ties(
            create_local_dataframe(
                spark, mentions, {"ticker": "string", "link": "string"}
            ),
            blocks_per_band=128,
        )
        co_mentions = (
            incidence.astype(int) @ incidence.T * (1 - np.eye(n_tickers, dtype=int))
        )
        co_mentions *= co_mentions >= 2
        expected = [
            (f"{ticker:03}", np.count_nonzero(row), row.sum())
            for ticker, row in enumerate(co_mentions)
        ]
        expected = [row for row in expected if row[1]]
        assert tuples(graph.degrees(), "ticker", "n_ties", "total_weight") == expected
    assert stored_row_counts[600] < 2.2 * stored_row_counts[300]
    assert tuples(graph.groups(), "group_ticker") == [("000",)] * (len(expected) - 1)


@pytest.mark.parametrize("edges_per_task", [200, 1000])
def test_finds_component_roots_of_long_chains(spark, edges_per_task):
    nodes = list(range(600))
    random.Random(4).shuffle(nodes)
    chains = nodes[:500], nodes[500:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (7, 7),
        (900, 900),
    ]
    roots_df = find_component_roots(
        create_local_dataframe(spark, edges, {"a": "int", "b": "int"}), edges_per_task
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert tuples(roots_df, "node", "root") == sorted(expected)


def test_contagion_scores_match_exact_solution(spark, medium_dir):
    actual = monitoring.news_contagion_scores(spark, medium_dir).toArrow()
    common_columns = ["ticker", "score"]
    assert_same_rows(
        actual.select(common_columns),
        run_sql_statement(medium_dir, "latest_explanations").select(common_columns),
    )
    assert_solves_contagion(
        actual.to_pylist(), run_sql_statement(medium_dir, "story_ties")
    )


def test_contagion_propagates_through_wide_stories_and_skips_unscored_tickers(
    spark, tangled_dir
):
    rng = random.Random(6)
    score_rows = [
        (ticker, rng.random())
        for ticker in ["HOT", "X", "NO-NEWS", *(f"T{n:02}" for n in range(2, 70))]
    ]
    scores_df = create_local_dataframe(
        spark, score_rows, {"ticker": "string", "score": "double"}
    )
    actual = records(
        propagate_scores(
            scores_df,
            LandingZone(spark, tangled_dir).read("headlines"),
            widest_narrow=5,
        )
    )
    assert len(actual) == len(score_rows)
    assert_solves_contagion(actual, run_sql_statement(tangled_dir, "story_ties"))
