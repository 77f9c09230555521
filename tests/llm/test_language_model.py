"""Scores match a word-tuple reference model regardless of partitioning. All texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brinkwatch.llm import hash_shards, queries
from brinkwatch.llm.language_model import (
    PartitionConfig,
    fit_and_score,
    fit_language_model,
    load_language_model,
    score_texts,
    tokenized,
)
from brinkwatch.llm.tables import with_balanced_key
from tests.llm import plain
from tests.llm.support import documents, edge_case_documents, session_only_uri
from tests.support import read_landing_table

SMALL_SIZING = PartitionConfig(block_bytes=3000, shard_tokens=1500, waves=2)


def make_markov_texts(seed, n_texts):
    """Generate texts from a Markov chain with a few likely successors per word and a long tail of rare words."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        words = [0]
        for _ in range(rng.randint(0, 60)):
            is_rare = rng.random() < 0.1
            words.append(
                int(rng.paretovariate(0.4))
                if is_rare
                else (words[-1] * 7 + int(rng.expovariate(0.8))) % 50
            )
        yield " ".join(rng.choice("wW") + str(word) for word in words[1:])


def assert_scores(scored_df, rows, model):
    actual = sorted(scored_df.collect(), key=lambda row: (repr(row[0]), row[-1]))
    expected = sorted(
        ((doc_id, *model.scores(text)) for doc_id, text in rows),
        key=lambda row: (repr(row[0]), row[-1]),
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-10) for row in expected
    ]


@pytest.mark.parametrize(
    "order, sizing",
    [
        (1, PartitionConfig()),
        (2, PartitionConfig()),
        (3, SMALL_SIZING),
        (5, PartitionConfig()),
    ],
)
def test_scores_match_reference_model(spark, order, sizing):
    train_rows = [
        *enumerate(make_markov_texts(1, 300)),
        *([] if sizing == SMALL_SIZING else edge_case_documents()),
    ]
    rows = train_rows + list(
        enumerate([*make_markov_texts(2, 60), None, "never seen", "É é"], 1000)
    )
    with tokenized(documents(spark, train_rows), sizing) as corpus:
        model = fit_language_model(corpus, order)
    reference = plain.KneserNey((text for _, text in train_rows), order)
    assert [list(values) for values in model.smoothing.discounts] == [
        pytest.approx(values[1:]) for values in reference.discounts
    ]
    with tokenized(documents(spark, rows), sizing) as corpus:
        scored_df = score_texts(corpus, model)
    assert_scores(scored_df.drop("perplexity"), rows, reference)


@pytest.mark.parametrize(
    "order, sizing",
    [(1, PartitionConfig()), (4, PartitionConfig(block_bytes=3000, shard_tokens=6000))],
)
def test_fit_and_score_matches_reference_model(spark, order, sizing):
    rows = [*enumerate(make_markov_texts(1, 300)), *edge_case_documents()]
    with tokenized(documents(spark, rows), sizing) as corpus:
        _, scored_df = fit_and_score(corpus, order)
    assert_scores(
        scored_df.drop("perplexity"),
        rows,
        plain.KneserNey((text for _, text in rows), order),
    )


def test_conditional_probabilities_sum_to_one():
    model = plain.KneserNey(make_markov_texts(1, 300), 3)
    assert all(discounts != [0, 0.5, 1, 1.5] for discounts in model.discounts[1:])
    for context in [
        (),
        ("<S>",),
        ("<S>", "w0"),
        ("w1", "w7"),
        ("new", "w7"),
        ("w7", "new"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.occurrences, "new"]
        ) == pytest.approx(1)


def test_saved_model_is_memory_mapped_and_gives_reversed_text_higher_perplexity(
    spark, tmp_path
):
    model_dir = str(tmp_path / "with space")
    fit_language_model(
        documents(spark, enumerate(make_markov_texts(1, 300))), folder=model_dir
    )
    sources = hash_shards.shard_sources(spark, f"{model_dir}/ngrams").toArrow()
    assert sources["content"].null_count == len(sources)
    hashes = hash_shards.open_shard(sources).hashes
    assert not hashes.flags.owndata and (hashes[1:] > hashes[:-1]).all()

    unseen_texts = [text for text in make_markov_texts(3, 60) if len(text) > 100]
    rows = enumerate(
        unseen_texts + [" ".join(text.split()[::-1]) for text in unseen_texts]
    )
    # Use far more tokens than a shard can look up at once, so each shard's lookups are split across several lanes.
    with tokenized(
        documents(spark, rows), PartitionConfig(block_bytes=1000, shard_tokens=100)
    ) as corpus:
        scored_df = score_texts(corpus, load_language_model(spark, model_dir))
    perplexities = [row.perplexity for row in scored_df.orderBy("doc_id").collect()]
    assert all(
        forward < backward
        for forward, backward in zip(perplexities, perplexities[len(unseen_texts) :])
    )
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(tmp_path))


def test_supports_model_uri_readable_only_by_spark(spark, tmp_path):
    rows = [(1, "a b"), (2, None), (2, "b a b")]
    model = fit_language_model(
        documents(spark, rows), folder=f"{session_only_uri(spark, tmp_path)}/model"
    )
    reference = plain.KneserNey((text for _, text in rows), 3)
    rows += list(enumerate(make_markov_texts(1, 5), 10))
    assert_scores(
        score_texts(documents(spark, rows), model).drop("perplexity"), rows, reference
    )


@pytest.mark.parametrize("training", [[], [(1, None), (2, " ")]])
def test_scores_with_empty_vocabulary(spark, training):
    rows = [(1, "some words"), (2, "")]
    model = fit_language_model(documents(spark, training))
    reference = plain.KneserNey((text for _, text in training), 3)
    assert_scores(
        score_texts(documents(spark, rows), model).drop("perplexity"), rows, reference
    )


def test_query_excludes_holdout_documents_from_training(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_landing_table(small_dir, "documents").to_pylist()
    ]
    holdout_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = plain.KneserNey(
        (text for doc_id, text in rows if doc_id not in holdout_ids), 3
    )
    scored_df = queries.language_model_scores(spark, small_dir)
    assert_scores(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        rows,
        reference,
    )
    assert {row.doc_id for row in scored_df.where("held_out").collect()} == holdout_ids
    assert scored_df.select("train_tokens").distinct().collect() == [
        (reference.occurrences.total(),)
    ]


@pytest.mark.parametrize("n_tasks", [1, 8])
def test_block_keys_are_evenly_distributed_across_buckets(spark, n_tasks):
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = with_balanced_key(
        spark.range(64 * n_buckets, numPartitions=n_tasks), "block"
    )
    rows = keyed_df.selectExpr(
        "block", f"pmod(hash(block), {n_buckets}) AS bucket"
    ).collect()
    assert len({row.block for row in rows}) == len(rows)
    assert max(Counter(row.bucket for row in rows).values()) <= 67


def test_sum_of_unpacked_counts_avoids_int32_overflow():
    counts = np.array([[2**31 - 300], [299], [1]])
    unpacked = hash_shards.unpack_counts(
        pa.table(hash_shards.pack_counts(counts, np.array([0, 1, 3]))), 1
    )
    assert unpacked.sum(dtype=unpacked.dtype) == 2**31
