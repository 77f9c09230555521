"""Tests for exact CRF marginals and toxic span detection without span labels. All insults are fictional."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from brinkwatch.llm import crf, queries, toxicity
from brinkwatch.llm.tables import read_table
from brinkwatch.runtime import create_local_dataframe
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose

LABELS = {"doc_id": "bigint", "toxic": "int"}


@pytest.mark.parametrize("size", [1, 2, 7, 10])
@pytest.mark.parametrize("coupling", [-2.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(size, coupling):
    emission = np.random.default_rng(size).normal(-1, 3, size)
    has_previous = np.arange(size) % 6 > 0
    tag_sequences = np.array(list(product([0, 1], repeat=size)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ emission + coupling * pairs.sum(axis=1))
    marginals = crf.forward_backward(emission, coupling, has_previous)
    assert marginals.log_normalizer == pytest.approx(np.log(weights.sum()))
    assert marginals.tokens == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.pairs == pytest.approx(weights @ pairs / weights.sum())


def test_crf_fit_matches_brute_force_likelihood_optimum():
    features = np.array([[0, -1], [0, 1], [0, 2]])
    token_types = np.array([0, 1, 1, 2, 0, 0, 2, 1, 0, 2, 1])
    tags = np.array([0, 1, 1, 1, 0, 0, 0, 1, 0, 0, 0], bool)
    has_previous = np.arange(11) % 6 > 0

    def compute_stats(sequence):
        feature_counts = [
            sequence @ (features[token_types] == feature).any(axis=1)
            for feature in range(3)
        ]
        return [*feature_counts, sequence @ (np.roll(sequence, 1) * has_previous)]

    stats = np.array(
        [compute_stats(np.array(seq)) for seq in product([0, 1], repeat=11)]
    )
    params = np.zeros(4)
    for _ in range(3000):
        weights = np.exp(stats @ params)
        params += 0.05 * (
            compute_stats(tags.astype(int))
            - weights @ stats / weights.sum()
            - 0.5 * params
        )
    weights, coupling = crf.fit(
        features, token_types, tags, has_previous, 3, penalty=0.5, tolerance=1e-13
    )
    assert [*weights, coupling] == pytest.approx(params, abs=1e-4)


def test_tags_benign_word_adjacent_to_insult():
    examples = [(f"blorp face {make_prose(seed, 20)}", [(0, 10)]) for seed in range(60)]
    examples += [
        (f"{make_prose(seed, 10)} face {make_prose(seed + 1, 10)}", [])
        for seed in range(300)
    ]
    texts = pa.array(["é😀 «BLORP face»!", "a face", "blorp face"])
    tagged = toxicity.fit_on_spans(examples).tag(texts).to_pylist()
    assert [
        [(span["start"], span["end"]) for span in doc["spans"]] for doc in tagged
    ] == [[(4, 14)], [], [(0, 10)]]
    assert [doc["score"] >= toxicity.THRESHOLD for doc in tagged] == [True, False, True]


@pytest.fixture(scope="module")
def tagger(spark):
    insults = ["blorpish", "blorper", "blorpy", "snarg"]
    toxic_texts = [
        f"{make_prose(n, 30)} {insults[n % 4]} {make_prose(n + 500, 30)}"
        for n in range(80)
    ]
    rows = [
        *enumerate(
            toxic_texts
            + [toxic_texts[0]] * 30
            + [make_prose(n, 60) for n in range(1000, 1400)]
        ),
        *edge_case_documents(),
    ]
    labels = [
        (doc_id, int(doc_id is not None and 0 <= doc_id < 110)) for doc_id, _ in rows
    ]
    labels += [(0, 0), (200, None), (9999, 1)]
    return toxicity.fit_on_documents(
        documents(spark, rows), create_local_dataframe(spark, labels, LABELS)
    )


def test_learns_toxic_spans_from_document_labels(spark, tagger):
    texts = [
        "zé, you Snarg!",
        f"{make_prose(1, 20_000)} blorpy",
        make_prose(0, 30),
        make_prose(2, 100_000),
        None,
        "",
    ]
    scored_rows = (
        toxicity.score_toxicity(documents(spark, enumerate(texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, scored_rows)
    ]
    assert span_texts == [["Snarg"], ["blorpy"], [], [], [], []]
    assert [row.score >= toxicity.THRESHOLD for row in scored_rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_learns_toxic_bigram_of_benign_words_from_document_labels(spark):
    def make_text(seed, first, second):
        return f"{make_prose(seed, 20)} {first} {make_prose(seed + 1000, 20)} {second} {make_prose(seed + 2000, 20)}"

    texts = [
        (
            make_text(seed, "wet sock", "")
            if seed < 150
            else make_text(seed, "sock", "wet")
        )
        for seed in range(600)
    ]
    labels_df = create_local_dataframe(
        spark, [(seed, int(seed < 150)) for seed in range(600)], LABELS
    )
    model = toxicity.fit_on_documents(documents(spark, enumerate(texts)), labels_df)
    tagged = model.tag(
        pa.array(["you Wet Sock!", "a wet day", "one sock", "sock wet"])
    ).to_pylist()
    assert [
        [(span["start"], span["end"]) for span in doc["spans"]] for doc in tagged
    ] == [[(4, 12)], [], [], []]
    assert [doc["score"] >= toxicity.THRESHOLD for doc in tagged] == [
        True,
        False,
        False,
        False,
    ]


def test_duplicate_rows_are_each_scored_and_threshold_is_inclusive(spark, tagger):
    docs_df = documents(spark, [(1, "snarg")] * 2)
    first, second = toxicity.score_toxicity(docs_df, tagger).collect()
    assert first == second
    constant_tagger = replace(tagger, calibration=(0.0, 0.0))
    assert [
        toxicity.drop_toxic(docs_df, constant_tagger, threshold).count()
        for threshold in (0.5, 0.501)
    ] == [0, 2]


def test_only_toxic_rows_are_dropped(spark, tagger):
    clean_df = toxicity.drop_toxic(
        documents(spark, [*edge_case_documents(), (1, "snarg"), (None, "snarg")]),
        tagger,
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        documents(spark, edge_case_documents()).collect()
    )


@pytest.mark.parametrize("flag", [0, 1, None])
def test_single_class_or_null_labels_warn_and_drop_no_rows(spark, caplog, flag):
    docs_df = documents(spark, [(1, "snarg"), (2, None)])
    model = toxicity.fit_on_documents(
        docs_df, create_local_dataframe(spark, [(1, flag), (2, flag)], LABELS)
    )
    assert toxicity.drop_toxic(docs_df, model).count() == 2
    assert "no toxic token" in caplog.text


def test_held_out_f1_exceeds_minimum(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    labeled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert (
        labeled_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.85
    )


def test_learns_from_few_toxic_examples(spark, small_dir):
    rows = (
        queries.toxicity_scores(spark, small_dir)
        .join(read_table(spark, small_dir, "labels"), "doc_id")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.7
    assert (
        toxic_scores >= toxicity.THRESHOLD
    ).mean() > 0.5 and clean_scores.max() < toxicity.THRESHOLD
