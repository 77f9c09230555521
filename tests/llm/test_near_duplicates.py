"""MinHash estimates are unbiased, and near-duplicate classes match a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brinkwatch.llm import bags, crowds, near_duplicates, tiles
from brinkwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose
from tests.support import read_landing_table


def count_shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def similarity(left, right):
    overlap = (min(left, right, key=len) & max(right, left, key=len)).total()
    return overlap / (left.total() + right.total() - overlap)


def brute_force(rows, threshold=0.8):
    """Compute near-duplicate classes by comparing every pair of texts that share a shingle."""
    shingle_counts, classes, inverted_index = (
        [count_shingles(text) for _, text in rows],
        list(range(len(rows))),
        defaultdict(list),
    )
    for row_index, shingles in enumerate(shingle_counts):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if (
            classes[left] != classes[right]
            and similarity(shingle_counts[left], shingle_counts[right]) >= threshold
        ):
            classes = [
                classes[left] if label == classes[right] else label for label in classes
            ]
    for (doc_id, _), label in zip(rows, classes):
        ids = [
            member_id
            for (member_id, _), member_label in zip(rows, classes)
            if member_label == label
        ]
        yield doc_id, min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "the", f"new{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "c d e"),
        ("a " * 5, "a " * 6),
        ("a " * 1000 + "b", "a " * 700 + "b " * 40),
        (make_prose(1, 900), make_prose(2, 500)),
        ("a", "b"),
    ],
    ids=range(5),
)
def test_minhash_collision_rate_approximates_bag_jaccard(texts):
    shingle_bags = bags.build_shingle_bags(pa.array(texts), 1)
    n_hashes = 8192
    expected = similarity(*(count_shingles(text, 1) for text in texts))
    assert bags.pairwise_bag_jaccard(shingle_bags)[0, 1] == pytest.approx(expected)
    assert np.equal(
        *bags.minhash_signatures(shingle_bags, n_hashes)
    ).mean() == pytest.approx(expected, abs=2 / n_hashes**0.5)


def test_signature_is_independent_of_other_texts_in_batch():
    single, batched = (
        bags.build_shingle_bags(pa.array([*others, make_prose(1, 80)]), 5)
        for others in ([], ["", make_prose(2, 900)])
    )
    assert np.array_equal(
        bags.minhash_signatures(single, 192)[-1],
        bags.minhash_signatures(batched, 192)[-1],
    )


def test_handles_edge_case_documents_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(9)]
    texts = [
        " ".join(words),
        " ".join(words[:8]).upper(),
        " ".join(words[2:]),
        "word " * 2500,
        "word " * 1000,
        "X",
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    assert sort_rows(
        near_duplicate_classes(documents(spark, rows)).collect()
    ) == sort_rows(brute_force(rows))


def test_classes_spanning_many_tiles_match_brute_force(spark):
    rng = random.Random(1)
    original = make_prose(1, 150)
    variant_prefix = make_prose(2, 120)
    edited = apply_random_edits(original, 5, rng)
    texts = [
        apply_random_edits(base, rng.randint(0, 6), rng)
        for base in (original, edited)
        for _ in range(110)
    ]
    texts += [
        f"{variant_prefix} {make_prose(seed, rng.randint(10, 40))}"
        for seed in range(100, 180)
    ]
    chain = [make_prose(3, 150)]
    while len(chain) < 30:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    rows = list(enumerate(rng.sample(texts + chain, len(texts + chain))))
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_shingles=1500)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))


@pytest.fixture
def shipped(monkeypatch):
    """Count the text and profile rows sent to tiles for comparison."""
    counts = Counter()

    def spy_spanning_links(tiled_df, compare, config):
        counts[
            "texts" if "text" in tiled_df.columns else "profiles"
        ] += tiled_df.count()
        return tiles.spanning_links(tiled_df, compare, config)

    for module in (near_duplicates, crowds):
        monkeypatch.setattr(module, "spanning_links", spy_spanning_links)
    return counts


def test_near_duplicates_and_shared_passages_scale_linearly(spark, shipped):
    texts = [f"{make_prose(1, 100)} {i}" for i in range(400)]
    texts += [f"{make_prose(2, 70)} {make_prose(seed, 30)}" for seed in range(100, 500)]
    # The pairwise similarity of these texts is just below the threshold.
    texts += [
        f"{make_prose(3, 104)} {seed} {make_prose(seed, 12)}"
        for seed in range(500, 900)
    ]
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_shingles=1500)
    )
    assert classes_df.select("class_id").distinct().count() == 801
    assert shipped.total() <= 2 * len(texts)


@pytest.mark.parametrize("texts_per_block", [3, 50])
def test_boilerplate_is_compared_within_buckets_without_losing_matches(
    spark, monkeypatch, shipped, texts_per_block
):
    monkeypatch.setattr(tiles, "TEXTS_PER_BLOCK", texts_per_block)
    rng = random.Random(2)
    paragraphs = [make_prose(seed, 40) for seed in range(13)]
    rows = [(doc_id, "\n".join(rng.sample(paragraphs, 5))) for doc_id in range(300)]
    expected = sort_rows(brute_force(rows))
    assert 20 < sum(size > 1 for *_, size in expected) < 200
    assert (
        sort_rows(near_duplicate_classes(documents(spark, rows)).collect()) == expected
    )
    assert shipped["texts"] <= 2 * len(rows) and shipped[
        "profiles"
    ] <= SimilarityConfig().bands * len(rows)


@pytest.mark.parametrize(
    "threshold, bands, rows_per_band",
    [(0.5, 64, 3), (0.8, 32, 6), (0.9, 19, 10), (1, 1, 192)],
)
def test_lsh_bands_are_derived_from_threshold(threshold, bands, rows_per_band):
    config = SimilarityConfig(threshold=threshold)
    assert (config.bands, config.rows_per_band) == (bands, rows_per_band)
    assert config.recall(threshold) >= 0.999
    with pytest.raises(ValueError, match="No bands"):
        SimilarityConfig(threshold=threshold / 100)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_near_duplicates_in_medium_dataset(spark, medium_dir, threshold):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_landing_table(medium_dir, "documents").to_pylist()
    ]
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(threshold=threshold)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, threshold))


def test_deduplication_keeps_one_row_per_class(spark):
    text = make_prose(1, 200)
    other_text = make_prose(2, 200)
    expected = [(1, f"{text} end"), (4, other_text), (5, None), (None, "nameless")]
    deduped_df = drop_near_duplicates(
        documents(
            spark, [*expected, (2, text), (None, text), (4, other_text), (6, " ")]
        )
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(
        documents(spark, expected).collect()
    )
