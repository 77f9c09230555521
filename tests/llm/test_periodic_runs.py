"""Periodic runs and collapsed texts match a brute-force search over all lags. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from brinkwatch.llm.periodic_runs import find_runs, find_stable_segments
from tests.llm import plain
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose


def make_repetitive_text(rng: random.Random) -> str:
    alphabet, words = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 6, 26])], []
    for _ in range(rng.randint(0, 5)):
        pattern = rng.choices(alphabet, k=rng.randint(1, 14))
        words += (pattern * 13)[: rng.randint(1, 3 * len(pattern) + 12)] + [
            f"lone{len(words)}"
        ] * rng.randint(0, 1)
    return "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in words)


def expected_row(doc_id, text, min_length):
    words = plain.split_words(text)
    runs = plain.find_periodic_runs(words, min_length)
    collapsed_text = plain.collapsed(words, runs)
    return (
        doc_id,
        len(words),
        runs,
        len(words) - len(plain.split_words(collapsed_text)),
        collapsed_text,
    )


def found(spark, rows, **options):
    result = find_runs(documents(spark, rows), **options).collect()
    return sort_rows(
        (*row[:2], [tuple(run) for run in row.runs], *row[3:]) for row in result
    )


@pytest.mark.parametrize("min_length", [1, 5, 12])
def test_runs_match_brute_force(spark, min_length):
    rng = random.Random(min_length)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = " ".join(str(i.bit_count() % 2) for i in range(256))
    rows = list(
        enumerate(
            [
                " ".join(fibonacci[-1]),
                thue_morse,
                *(make_repetitive_text(rng) for _ in range(600)),
            ]
        )
    )
    assert found(spark, rows, min_length=min_length) == sort_rows(
        expected_row(*row, min_length) for row in rows
    )


def test_handles_edge_case_documents_and_empty_input(spark):
    rows = [row for row in edge_case_documents() if len(row[1] or "") < 50_000]
    assert found(spark, rows) == sort_rows(expected_row(*row, 12) for row in rows)
    assert found(spark, []) == []


def test_runs_respect_document_boundaries_and_are_case_sensitive(spark):
    rows = [
        (1, "go " * 11),
        (2, "go " * 11),
        (3, "go Go " * 6),
        (4, "a b c d e f g a b c d e f"),
    ]
    assert [row[2] for row in found(spark, rows)] == [[], [], [(0, 12, 2)], []]


def test_detects_very_long_runs_in_full(spark):
    passage = make_prose(1, 70_000)
    rows = [(1, "again " * 400_000), (2, f"first {passage} {passage} {passage} last")]
    assert found(spark, rows) == [
        (1, 400_000, [(0, 400_000, 1)], 399_999, "again"),
        (
            2,
            210_002,
            [(1, 210_000, 70_000)],
            140_000,
            " ".join(["first", *passage.split(), "last"]),
        ),
    ]


def reference_split(token_ids, start, end):
    counts = Counter(token_ids[start:end])
    singleton_index = next(
        (index for index in range(start, end) if counts[token_ids[index]] == 1), None
    )
    if singleton_index is None:
        return [(start, end)] * (end - start >= 4)
    return reference_split(token_ids, start, singleton_index) + reference_split(
        token_ids, singleton_index + 1, end
    )


def make_nested_singletons(n_pairs):
    """Return token IDs where removing the outermost singletons always creates new ones: 1 0 2 1 3 2 4 3 ..."""
    return [token_id for i in range(n_pairs) for token_id in (i + 1, i)]


def test_splits_segments_until_no_singletons_remain():
    rng = random.Random(2)
    for _ in range(200):
        token_ids = make_nested_singletons(rng.randint(0, 40)) + [
            100 + token_id for token_id in rng.choices(range(rng.randint(1, 40)), k=60)
        ]
        segments = find_stable_segments(
            np.array(token_ids), np.array([len(token_ids)]), 4
        )
        assert list(zip(*segments)) == reference_split(token_ids, 0, len(token_ids))


def test_nested_singletons_do_not_require_one_pass_per_pair():
    token_ids = np.array(make_nested_singletons(100_000))
    assert not find_stable_segments(
        token_ids, np.array([len(token_ids)]), 12
    ).starts.size
