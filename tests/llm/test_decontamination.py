"""Test that the filtered decontamination join matches a brute-force comparison of every window at every offset."""

import math
import random
import re

import pytest

from brinkwatch.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from brinkwatch.operators import joins
from brinkwatch.runtime import create_local_dataframe
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose


def benchmark(spark, items):
    return create_local_dataframe(
        spark, items, {"item_id": "bigint", "text": "string"}
    ).selectExpr("*", "1 words", "2 start")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def window_matches(window, span, config):
    if config.containment == 1:
        return window == span
    width = min(config.shingle, len(window))
    shingle_matches = [
        window[i : i + width] == span[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return sum(shingle_matches) >= math.ceil(config.containment * len(shingle_matches))


def brute_force(text, items, config):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        windows = [
            item[i : i + config.window]
            for i in range(max(1, len(item) - config.window + 1))
        ]
        for window in filter(None, windows):
            for start in range(len(words) - len(window) + 1):
                if window_matches(window, words[start : start + len(window)], config):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_matches_brute_force_on_passages_short_items_and_edge_cases(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    passage = tokenize(make_prose(1, 30))
    items = [
        (2, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (3, "Été"),
        (4, "word word"),
        (4, "word word"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "only nameless item"),
        (7, "one two three four"),
    ]
    texts = [
        " ".join(passage[:12]),
        "-".join(passage[:13]),
        " ".join(passage[17:]),
        " ".join(passage * 2),
    ]
    texts += [
        "ÉTé été",
        "ONLY nameless, item",
        "one two three",
        "two three four",
        "one two three four",
    ]
    texts += [
        "Été" + " x" * 19,
        "Été" + " x" * 20,
        f"{make_prose(2, 50)} {' '.join(passage[3:25])} {make_prose(3, 50)}",
    ]
    rows = [*edge_case_documents(), *enumerate(texts), (3, texts[3]), (None, texts[1])]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text, items, MatchConfig())) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(window=7), MatchConfig(window=9, shingle=2, containment=0.75)],
)
def test_matches_brute_force_when_all_shingles_are_frequent(spark, matching):
    rng = random.Random(1)
    items, rows = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(5, 40)))) for n in range(size)]
        for size in (8, 60)
    )
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), matching
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text, items, matching)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows(spark):
    item = make_prose(1, 20)
    clean_rows = [
        (1, make_prose(2, 30)),
        (2, f"{item} {make_prose(3, 500)}"),
        (3, None),
        (None, "x"),
        (None, "x"),
    ]
    actual = drop_contaminated(
        documents(spark, [*clean_rows, (1, item), (None, item)]),
        benchmark(spark, [(1, item)]),
    )
    assert sort_rows(actual.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )
