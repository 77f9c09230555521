"""Quality metrics are exact, and the label model estimates rule accuracies without ground-truth labels."""

import re
from collections import Counter

import numpy as np
import pytest

from brinkwatch.llm import quality, queries
from brinkwatch.llm.tables import read_table
from brinkwatch.runtime import create_local_dataframe
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose

BASE = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "a " * 8,
        "a " * 9,
        "a\x0bb\x1cc\xa0d <#> 5%",
        f"{ngram}\n" * 3,
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    actual = (
        quality.score_quality(documents(spark, rows).coalesce(1))
        .select(*BASE)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(1)
    is_good = rng.random((20_000, 1)) < 0.7
    accuracy_on_good = np.array([0.95, 0.8, 0.6, 0.9, 0.5])
    accuracy_on_bad = np.array([0.7, 0.9, 0.65, 0.85, 0.5])
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    rules = [quality.Rule(name, f"{name} = 1", f"{name} = -1") for name in "abcde"]
    model = quality.fit_label_model(
        create_local_dataframe(spark, votes.tolist(), dict.fromkeys("abcde", "int")),
        rules,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_tolerates_one_failed_rule_but_rejects_multiple_failures(spark):
    clean_texts = [make_prose(seed, 150) for seed in range(60)]
    noisy_texts = [
        " ".join(f"{word.upper()}$$!" for word in make_prose(seed, 80).split())
        for seed in range(60, 70)
    ]
    without_stop_words = re.sub(r"\b(the|of|and|to|in)\b", "ba", make_prose(70, 150))
    rows = enumerate([without_stop_words, *clean_texts, *noisy_texts])
    actual = quality.score_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert actual[0].objections == "stop_words"
    assert [row.kept for row in actual] == [True] * 61 + [False] * 10


def test_predictions_agree_with_unseen_labels(spark, medium_dir):
    predictions_df = (
        queries.quality_verdicts(spark, medium_dir)
        .where("n_words >= 20")
        .drop("quality")
    )
    labeled_df = predictions_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_keeps_document_with_posterior_exactly_at_threshold(spark, monkeypatch):
    accuracies = np.full(len(quality.RULES), 0.5)
    monkeypatch.setattr(
        quality,
        "fit_label_model",
        lambda _, rules: quality.LabelModel(rules, 0.5, accuracies, accuracies),
    )
    result = quality.score_quality(documents(spark, [(1, make_prose(1, 100))])).first()
    assert (result.quality, result.kept) == (0.5, True)
