"""Build a prefix trie of conversation turns, showing what a prefix cache would share and where conversations branch.

Each conversation is encoded as a path of turn digests. A few sampled paths (splitters) range-partition the paths into
shards. A node's conversations are contiguous in sort order, so a node can span shards only if it lies on a splitter's
path. The splitter trie is broadcast. One sorted scan per shard fully computes the shard-local nodes, including subtree
sums, and emits partial sums for the splitter trie's nodes, which one small aggregation then merges.

Conversation ids break ties between equal paths, so neither common prefixes nor heavily duplicated conversations cause
skew. No text is shuffled, and the number of passes is independent of trie depth.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brinkwatch.functions.sql import exprs
from brinkwatch.llm.batches import chunks
from brinkwatch.llm.tables import to_valid_utf8
from brinkwatch.operators.joins import lookup_join
from brinkwatch.runtime import written

TURNS_PER_SHARD = 1_000_000

# Maximum number of nodes in the splitter trie. Deeper splitters are truncated, which can only affect shard balance.
SKELETON_TURNS = 500_000

_SAMPLES_PER_SHARD = 8
_ROWS_PER_BATCH = 4096
_IDS_PER_ENDING = 4096

# Each path step is the digest of a turn's role and text, followed by the text length.
_DIGEST_BYTES = 16
_STEP_BYTES = _DIGEST_BYTES + 4

_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_SCHEMA = pa.schema(
    dict.fromkeys(
        ["node", "parent", "depth", "conv_id", "parent_conv_id", *_SUM_COLUMNS],
        pa.int64(),
    )
    | {"conv_ids": pa.list_(pa.int64())}
)


class Trie(NamedTuple):
    """A trie's ``nodes``, and the ``endings`` that map each conversation to its terminal node."""

    nodes: DataFrame
    endings: DataFrame


def _steps(path: bytes) -> list[bytes]:
    return [
        path[start : start + _STEP_BYTES] for start in range(0, len(path), _STEP_BYTES)
    ]


class _SplitterTrie:
    """Trie of splitter paths, with node ids starting at 0 for the root. Shard ``k`` starts at the k-th splitter.

    A node is owned by the last shard that contains any of its conversations. The owner counts the node itself and can
    determine whether it is a leaf, because conversations that continue past a node sort after those that end there.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.owners = {0: len(splitters)}
        for shard, (path, _) in enumerate(splitters, 1):
            node = 0
            for step in _steps(path):
                node = self.children.setdefault((node, step), len(self.owners))
                self.owners[node] = shard


@dataclass(slots=True)
class _OpenNode:
    """A node still being scanned. ``waiting`` buffers its child rows until its minimum ``conv_id`` is known."""

    node: int
    step: bytes
    conv_id: int
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    waiting: list[dict] = field(default_factory=list)


class _ShardScanner:
    """Converts one shard's sorted paths into node and ending rows, keeping only the current path on a stack."""

    def __init__(self, splitter_trie: _SplitterTrie, shard: int) -> None:
        self._skeleton = splitter_trie
        self._shard = shard
        self._own_numbers = count(
            len(splitter_trie.owners) + shard, len(splitter_trie.splitters) + 1
        )
        self._open: list[_OpenNode] = []

    def rows(self, conversations: Iterable[tuple[bytes, int]]) -> Iterator[dict]:
        for path, group in groupby(conversations, itemgetter(0)):
            for conv_ids in chunks((conv_id for _, conv_id in group), _IDS_PER_ENDING):
                yield from self._move_to([b"", *_steps(path)], conv_ids[0])
                terminal = self._open[-1]
                terminal.n_convs += len(conv_ids)
                terminal.n_ends += len(conv_ids)
                yield {"node": terminal.node, "conv_ids": conv_ids}
        while self._open:
            yield from self._close()

    def _move_to(self, steps: list[bytes], conv_id: int) -> Iterator[dict]:
        mismatches = (
            depth
            for depth, (open_node, step) in enumerate(zip(self._open, steps))
            if open_node.step != step
        )
        prefix_length = next(mismatches, len(self._open))
        while len(self._open) > prefix_length:
            yield from self._close()
        for step in steps[prefix_length:]:
            node = (
                self._skeleton.children.get((self._open[-1].node, step))
                if self._open
                else 0
            )
            self._open.append(
                _OpenNode(
                    next(self._own_numbers) if node is None else node, step, conv_id
                )
            )

    def _close(self) -> Iterator[dict]:
        closed = self._open.pop()
        is_owner = int(
            self._skeleton.owners.get(closed.node, self._shard) == self._shard
        )
        closed.n_leaves += is_owner * (closed.n_convs == closed.n_ends)
        closed.saved_tokens += (closed.n_convs - is_owner) * int.from_bytes(
            closed.step[_DIGEST_BYTES:]
        )
        yield from (
            child | {"parent_conv_id": closed.conv_id} for child in closed.waiting
        )

        row = {
            name: getattr(closed, name) for name in ("node", "conv_id", *_SUM_COLUMNS)
        } | {"depth": len(self._open)}
        if not self._open:
            yield row
            return
        parent = self._open[-1]
        parent.conv_id = min(parent.conv_id, closed.conv_id)
        parent.n_convs += closed.n_convs
        parent.n_children += is_owner
        parent.n_leaves += closed.n_leaves
        parent.saved_tokens += closed.saved_tokens
        row["parent"] = parent.node
        if parent.node in self._skeleton.owners:
            yield row
        else:
            parent.waiting.append(row)


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return ``conv_id`` and the encoded ``path`` of each conversation."""
    digest_sql = (
        f"left(sha2(concat(length(role), ':', role, text), 256), {2 * _DIGEST_BYTES})"
    )
    step_sql = f"unhex({digest_sql} || lpad(hex(length(text)), 8, '0'))"
    steps = turns.select(
        "conv_id",
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8().alias("text"),
    ).selectExpr(
        "bigint(conv_id) AS conv_id", f"struct(turn, {step_sql} AS step) AS turn"
    )
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.selectExpr("bigint(conv_id) AS conv_id"), allowMissingColumns=True
        )
    path_sql = "unhex(array_join(transform(sort_array(collect_list(turn)), turn -> hex(turn.step)), '')) AS path"
    return written(
        steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.expr(path_sql))
    )


def _compute_shard_boundaries(
    paths: DataFrame, n_shards: int | None
) -> list[tuple[bytes, int]]:
    """Sample ``(path, conv_id)`` boundaries that split the paths into shards with roughly equal turn counts."""
    weight_sql = f"length(path) / {_STEP_BYTES} + 1"
    total = paths.selectExpr(f"sum({weight_sql})").first()[0] or 1
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_shards or max(n_partitions, math.ceil(total / TURNS_PER_SHARD))
    n_samples = n_shards * _SAMPLES_PER_SHARD
    max_path_bytes = _STEP_BYTES * max(1, SKELETON_TURNS // n_shards)
    sampled = paths.where(
        f"shiftrightunsigned(xxhash64(conv_id), 11) < ({weight_sql}) * {2**53 * n_samples / total}D"
    )
    sample_rows = (
        sampled.selectExpr(f"substr(path, 1, {max_path_bytes})", "conv_id")
        .limit(2 * n_samples)
        .collect()
    )
    sorted_keys = sorted((bytes(path), conv_id) for path, conv_id in sample_rows)
    return sorted(
        {
            sorted_keys[len(sorted_keys) * shard // n_shards]
            for shard in range(1, n_shards)
            if sorted_keys
        }
    )


def _scan_shards(paths: DataFrame, splitter_trie: _SplitterTrie) -> DataFrame:
    broadcast_trie = paths.sparkSession.sparkContext.broadcast(splitter_trie)

    @F.arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        splitters = broadcast_trie.value.splitters
        return pa.array(
            [
                bisect_right(splitters, key)
                for key in zip(path.to_pylist(), conv_id.to_pylist())
            ],
            "int32",
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for shard, shard_records in groupby(records, itemgetter(0)):
            rows = _ShardScanner(broadcast_trie.value, shard).rows(
                record[1:] for record in shard_records
            )
            yield from (
                pa.RecordBatch.from_pylist(chunk, _PARTIAL_SCHEMA)
                for chunk in chunks(rows, _ROWS_PER_BATCH)
            )

    return written(
        paths.select(assign_shard("path", "conv_id").alias("shard"), "path", "conv_id")
        .repartitionById(len(splitter_trie.splitters) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(scan_partition, from_arrow_schema(_PARTIAL_SCHEMA))
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, n_shards: int | None = None
) -> Trie:
    """Build a conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the empty prefix as the root. A node's conversations are those that
    start with its prefix. ``nodes`` has one row per node:

    - ``node`` and ``parent`` (ids valid only within this result), and ``depth``
    - ``conv_id`` and ``parent_conv_id``, the minimum conversation id of the node and of its parent
    - ``n_convs`` conversations, of which ``n_ends`` end at this node, and ``n_children``
    - subtree totals, including the node itself: the leaf count ``n_leaves``, and ``saved_tokens``, the sum of each
      node's last turn length in code points multiplied by ``n_convs - 1``

    ``endings`` has ``node`` and ascending ``conv_ids``. Long id lists are split across rows with disjoint ranges.

    A null role or text is treated as empty, and texts of any length are hashed in full to a 128-bit digest. A null
    ``turn`` sorts first, ties on ``turn`` are broken by digest, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped. ``conv_ids`` may list additional conversations that have no turns. Other columns are
    ignored. With no conversations there are no nodes, not even a root. Each path must fit in a task's memory, at 20
    bytes per turn.
    """
    paths = _build_paths(turns, conv_ids)
    splitter_trie = _SplitterTrie(_compute_shard_boundaries(paths, n_shards))
    shard_rows = _scan_shards(paths, splitter_trie)

    node_rows = shard_rows.where("conv_ids IS NULL").drop("conv_ids")
    is_splitter_node = F.col("node") < len(splitter_trie.owners)
    agg_exprs = exprs(
        "min(conv_id) AS conv_id", *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    )
    splitter_nodes = written(
        node_rows.where(is_splitter_node)
        .groupBy("node", "parent", "depth")
        .agg(*agg_exprs)
    )
    nodes = splitter_nodes.unionByName(
        node_rows.where(~is_splitter_node), allowMissingColumns=True
    )
    parents = splitter_nodes.selectExpr("node AS parent", "conv_id AS reduced_conv_id")
    nodes = lookup_join(nodes, parents, ["parent"], "left").selectExpr(
        "node",
        "parent",
        "depth",
        "conv_id",
        "coalesce(reduced_conv_id, parent_conv_id) AS parent_conv_id",
        *_SUM_COLUMNS,
    )
    return Trie(
        nodes, shard_rows.where("conv_ids IS NOT NULL").select("node", "conv_ids")
    )
