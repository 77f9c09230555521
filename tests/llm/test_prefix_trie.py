"""The trie matches a reference built from all prefixes, regardless of sharding. All chat turns are synthetic."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from brinkwatch.llm import prefix_trie
from brinkwatch.runtime import create_local_dataframe
from tests.llm import plain
from tests.llm.support import conversations, sort_rows

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def summarize_trie(trie):
    endings_by_node = defaultdict(list)
    for node, conv_ids in sorted(trie.endings.collect()):
        endings_by_node[node] += conv_ids
    nodes = {row.node: row for row in trie.nodes.collect()}
    assert all(row.n_ends == len(endings_by_node[node]) for node, row in nodes.items())
    assert all(
        nodes[row.parent].conv_id == row.parent_conv_id
        for row in nodes.values()
        if row.depth
    )
    return sort_rows(
        (*(row[name] for name in COLUMNS), endings_by_node[node])
        for node, row in nodes.items()
    )


def as_rows(dialogues):
    return [
        (conv_id, index, *turn)
        for conv_id, turns in dialogues.items()
        for index, turn in enumerate(turns)
    ]


def random_dialogues(n_dialogues):
    rng = random.Random(4)
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("", "hi", "é😀")
    ]
    shared_turns = rng.choices(turns, k=4)
    ids = rng.sample(range(-50, 100_000), n_dialogues)
    return {
        conv_id: (
            shared_turns
            if rng.random() < 0.35
            else rng.choices(turns, k=rng.randint(0, 6))
        )
        for conv_id in ids
    }


@pytest.mark.parametrize(
    "n_shards, skeleton_turns", [(1, 1000), (5, 1000), (30, 1000), (12, 24)]
)
def test_nodes_match_reference_trie(spark, monkeypatch, n_shards, skeleton_turns):
    monkeypatch.setattr(prefix_trie, "SKELETON_TURNS", skeleton_turns)
    dialogues = random_dialogues(600)
    conv_ids_df = create_local_dataframe(spark, zip(dialogues), {"conv_id": "bigint"})
    trie = prefix_trie.build_trie(
        conversations(spark, as_rows(dialogues)), conv_ids_df, n_shards
    )
    assert summarize_trie(trie) == sort_rows(plain.trie_nodes(dialogues))


def test_duplicate_conversations_do_not_skew_shards(spark):
    dialogues = {
        conv_id: [("user", "hello" if conv_id % 3 else str(conv_id))]
        for conv_id in range(15_000)
    }
    turns_df = conversations(spark, as_rows(dialogues))
    paths_df = prefix_trie._build_paths(turns_df, None)
    boundaries = prefix_trie._compute_shard_boundaries(paths_df, 20)
    shard_sizes = Counter(
        bisect_right(boundaries, (bytes(row.path), row.conv_id))
        for row in paths_df.collect()
    )
    assert max(shard_sizes.values()) < 2.5 * len(dialogues) / 20
    assert summarize_trie(prefix_trie.build_trie(turns_df, n_shards=2)) == sort_rows(
        plain.trie_nodes(dialogues)
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "x" * 300_000
    long_dialogue = [("user", str(i % 7)) for i in range(150)]
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9, "user", "b"),
        (2, 9, "user", "b"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "a", long_text),
    ]
    rows += [
        (6, 0, "a", long_text),
        *as_rows({7: long_dialogue, 8: long_dialogue[:120]}),
    ]
    dialogues = {
        1: [("", ""), ("user", "b")],
        2: [("", ""), ("user", "b"), ("user", "b")],
        3: [("ab", "c")],
    }
    dialogues |= {
        4: [("a", "bc")],
        5: [("a", long_text)],
        6: [("a", long_text)],
        7: long_dialogue,
        8: long_dialogue[:120],
    }
    assert summarize_trie(
        prefix_trie.build_trie(conversations(spark, rows))
    ) == sort_rows(plain.trie_nodes(dialogues))


def test_builds_very_deep_trie(spark):
    turns = [("user", "ok")] * 3000
    nodes_df = prefix_trie.build_trie(
        conversations(spark, as_rows({1: turns[:2000], 2: turns}))
    ).nodes
    expected = [
        (depth, 1 + (depth <= 2000), 2 * min(2000, max(0, 2001 - depth)))
        for depth in range(3001)
    ]
    assert (
        sorted(nodes_df.select("depth", "n_convs", "saved_tokens").collect())
        == expected
    )


def test_turn_number_ties_resolve_independently_of_row_order(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row.n_convs
        for row in prefix_trie.build_trie(conversations(spark, rows)).nodes.collect()
    ] == [2, 2, 2]


def test_empty_input_returns_no_nodes(spark):
    assert summarize_trie(prefix_trie.build_trie(conversations(spark, []))) == []
