"""Tests for URL classification: longest-match rules, falling back to trust and distrust propagated over links."""

import random

import numpy as np
import pytest

from brinkwatch.llm import queries, urls
from brinkwatch.runtime import create_local_dataframe
from tests.llm.support import sort_rows, pages
from tests.support import tuples

CASES = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/A#b": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/12?q": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "a://com/de/b://c": ("com", "/de/b://c", "com/de/", "block"),
    "http://shop.com:80/de/": ("shop.com:80", "/de/", None, "allow"),
    "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
    "http://alphabets.net/": ("alphabets.net", "/", None, "allow"),
}


def test_rules_match_hosts_and_paths(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(CASES)] + [
        (None, None, "")
    ] * 2
    actual = (
        urls.classify_urls(pages(spark, rows), queries.URL_RULES)
        .drop("trust", "distrust")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (page_id, *CASES[url]) for page_id, url, _ in rows
    )


def test_extracts_only_followable_cross_host_links(spark):
    html = """<A class=x HREF='HTTP://B.net/x'>b</a> <a href=//c.net>c</a> <a href="https://b.net/y">again</a>
        <a href="/own">own</a> <a href="http://a.net/">self</a> <a href="http://d.net" rel="external nofollow">d</a>
        <!-- <a href="http://e.net">e</a> --> <script>'<a href="http://f.net">'</script> <img src="http://g.net">"""
    links_df = urls.extract_host_links(
        pages(spark, [(1, "http://a.net/", html + "<!--" + "x" * 500_000)])
    )
    assert tuples(links_df, "source", "target") == [
        ("a.net", "b.net"),
        ("a.net", "c.net"),
    ]


@pytest.mark.parametrize("links_per_lane", [urls.LINKS_PER_SALT, 2])
def test_scores_solve_the_pagerank_equations(spark, links_per_lane):
    rng, n_hosts, damping = random.Random(1), 12, 0.3
    links = {(rng.randrange(n_hosts), rng.randrange(n_hosts)) for _ in range(30)} | {
        (host, 1) for host in range(2, 9)
    }
    seeds_df = spark.sql(
        "VALUES ('0', 1D, 0D), ('1', 0D, 0.5D) AS seeds(host, trust, distrust)"
    )
    edges_df = create_local_dataframe(
        spark,
        [tuple(map(str, link)) for link in links],
        {"source": "string", "target": "string"},
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in urls.propagate_trust(
        edges_df, seeds_df, damping, 1e-3, links_per_lane
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    for column, (graph, weight) in enumerate([(adjacency, 1.0), (adjacency.T, 0.5)]):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T,
            weight * np.eye(n_hosts)[column],
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-3)


def test_unrelated_seeds_do_not_cause_premature_convergence(spark):
    seeds_df = spark.range(50_000).selectExpr(
        "string(id) AS host", "0D AS trust", "1D AS distrust"
    )
    chain_df = spark.sql(
        "VALUES ('a', '0'), ('b', 'a'), ('c', 'b') AS links(source, target)"
    )
    scores_df = (
        urls.propagate_trust(chain_df, seeds_df)
        .where("host >= 'a'")
        .select("host", "distrust")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {"a": 0.85, "b": 0.85**2, "c": 0.85**3}
    )


def test_geometrically_decaying_updates_are_summed_in_closed_form(spark):
    ring_df = spark.range(5).selectExpr(
        "string(id) AS source", "string((id + 1) % 5) AS target"
    )
    rows = urls.propagate_trust(
        ring_df, ring_df.selectExpr("source AS host", "1D AS trust", "0D AS distrust")
    ).collect()
    assert [row.trust for row in rows] == pytest.approx([1 / (1 - 0.85)] * 5, abs=1e-9)


def test_host_linking_to_spam_is_blocked_unless_trusted(spark):
    links = {
        "good.org": ["vouched.net"],
        "vouched.net": ["casino.net"],
        "farm.net": ["casino.net"],
        "feeder.net": ["farm.net"],
        "casino.net": ["victim.net"],
        "victim.net": [],
    }
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(f"<a href=//{target}>x</a>" for target in links[host]),
        )
        for host in links
    ]
    blocked_df = urls.classify_urls(
        pages(spark, rows), queries.URL_RULES, trust_weight=1.0
    ).where("verdict = 'block'")
    assert tuples(blocked_df, "host") == [
        ("casino.net",),
        ("farm.net",),
        ("feeder.net",),
    ]


def test_blocked_path_penalizes_linking_hosts_but_not_its_own_host(spark):
    rows = [
        (1, "http://shop.com/de/", ""),
        (2, "http://shop.com/en/", ""),
        (3, "http://a.net", "<a href=//shop.com>"),
    ]
    classified_df = urls.classify_urls(pages(spark, rows), queries.URL_RULES)
    assert tuples(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
        (3, "block"),
    ]


def test_distrust_equal_to_weighted_trust_does_not_block(spark):
    seeds_df = spark.sql(
        "VALUES ('tied', 0.5D, 1D), ('worse', 0.25D, 1D) AS seeds(host, trust, distrust)"
    )
    classified_df = urls.classify_urls(
        pages(spark, [(1, "http://tied/", ""), (2, "http://worse/", "")]), [], seeds_df
    )
    assert tuples(classified_df, "page_id", "verdict") == [(1, "allow"), (2, "block")]
