"""Group near-duplicate documents into classes using BagMinHash LSH banding and exact verification.

Two texts share an edge if their bags of word shingles meet the similarity threshold, and each connected component is a
class. Bucket sizes are not capped, and document pairs are never materialized:

1. Exact duplicates are merged. Texts that share LSH buckets, directly or transitively, form a candidate component.
2. Each task verifies a tile, a bounded set of texts, and returns only a spanning set of edges. Most components fit in
   one tile. Larger ones are split into a ring of overlapping tiles, which connects any number of close duplicates.
3. This can miss edges between classes in a large component. ``crowds`` finds those bucket by bucket, without shuffling
   the texts again.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.llm.bags import (
    SimilarityConfig,
    lsh_buckets,
    build_shingle_bags,
    minhash_signatures,
    pairwise_bag_jaccard,
)
from brinkwatch.llm.batches import map_slices
from brinkwatch.llm.crowds import find_cross_class_edges
from brinkwatch.llm.tables import to_valid_utf8, texts
from brinkwatch.llm.tiles import block_fill_fraction, spanning_links
from brinkwatch.operators.components import find_component_roots
from brinkwatch.operators.joins import lookup_join
from brinkwatch.runtime import written

_SIGNATURE_BATCH_SIZE = 64

# In the candidate graph, node IDs at or above this value represent buckets rather than texts.
_FIRST_BUCKET_NODE = 1 << 62

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(to_valid_utf8(), 256), 1, 32)).alias("digest")


def _compute_lsh_buckets(likeness: SimilarityConfig, docs: pa.RecordBatch) -> dict:
    sizes = []
    buckets = []
    bands = likeness.bands
    signature_length = likeness.bands * likeness.rows_per_band
    for start in range(0, docs.num_rows, _SIGNATURE_BATCH_SIZE):
        bags = build_shingle_bags(
            docs["text"].slice(start, _SIGNATURE_BATCH_SIZE), likeness.shingle_words
        )
        sizes.extend(bags.sizes)
        buckets.extend(lsh_buckets(minhash_signatures(bags, signature_length), bands))
    return {
        "doc_id": docs["doc_id"],
        "digest": docs["digest"],
        "size": sizes,
        "buckets": buckets,
    }


def _deduplicate_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its ``node`` ID, bag ``size``, LSH ``buckets`` and number of ``copies``."""
    schema = {
        "doc_id": "bigint",
        "digest": "binary",
        "size": "bigint",
        "buckets": "array<bigint>",
    }
    return written(
        map_slices(
            texts(docs).select("*", _digest()),
            partial(_compute_lsh_buckets, likeness),
            schema,
        )
        .groupBy("digest")
        .agg(
            *exprs(
                "min(doc_id) AS doc_id",
                "count(*) AS copies",
                "first(size) AS size",
                "first(buckets) AS buckets",
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _emit_bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each text to the first text in its bucket. Input must be sorted by bucket.

    A batch's first and last buckets may span other batches, so each is also connected to a synthetic bucket node.
    """
    for batch in filter(len, batches):
        buckets, nodes = (batch[name].to_numpy() for name in ("bucket", "node"))
        _, group_starts, group_ids = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        edge_rows = np.flatnonzero(nodes != nodes[group_starts[group_ids]])
        boundary_rows = group_starts[[0, -1]]
        src_nodes = np.append(
            nodes[edge_rows],
            _FIRST_BUCKET_NODE + buckets[boundary_rows] % _FIRST_BUCKET_NODE,
        )
        yield pa.record_batch(
            {
                "one": src_nodes,
                "other": np.append(
                    nodes[group_starts[group_ids[edge_rows]]], nodes[boundary_rows]
                ),
            }
        )


def _find_candidate_components(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node, each with its component ID (``hood``).

    Sorting spreads hot buckets across partitions.
    """
    edges = (
        nodes.select("node", F.explode("buckets").alias("bucket"))
        .orderBy("bucket", "node")
        .mapInArrow(_emit_bucket_edges, "one bigint, other bigint")
    )
    roots = find_component_roots(edges).where(f"node < {_FIRST_BUCKET_NODE}")
    members = roots.selectExpr(
        "explode(array(node, root)) AS node", "root AS hood"
    ).distinct()
    return written(nodes.drop("buckets").join(members, "node"))


def _compare_texts(width: int, tile: pa.Table) -> np.ndarray:
    return pairwise_bag_jaccard(
        build_shingle_bags(tile["text"].combine_chunks(), width)
    )


def _get_candidates(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``node`` with its ``text``, component ID (``hood``) and that component's ``n_blocks``."""
    members = _find_candidate_components(nodes.withColumn("class", F.col("node")))
    n_blocks = F.ceil(F.sum(block_fill_fraction(F.col("size"), likeness))).alias(
        "n_blocks"
    )
    large_components = members.groupBy("hood").agg(n_blocks).where("n_blocks > 2")
    members = lookup_join(members, written(large_components), ["hood"], "left").fillna(
        1, "n_blocks"
    )
    candidate_lookup = written(members.select("digest", "node", "hood", "n_blocks"))
    candidates = lookup_join(
        docs.select(_digest(), to_valid_utf8().alias("text")),
        candidate_lookup,
        ["digest"],
    )
    return written(candidates.drop("digest").dropDuplicates(["node"]))


def _build_ring_tiles(candidates: DataFrame) -> DataFrame:
    current_tile, next_tile = (
        f"pmod(pmod(xxhash64(node), n_blocks) + {offset}, n_blocks)"
        for offset in (0, 1)
    )
    assignments = candidates.selectExpr(
        "*", f"explode(array_distinct(array({current_tile}, {next_tile}))) AS place"
    )
    return assignments.selectExpr("concat_ws(' ', hood, place) AS tile", "node", "text")


def _with_classes(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(nodes, roots, ["node"], "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, node) AS class"
    )


def _find_duplicate_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class``, ``class_id`` and ``class_size`` for texts in classes with more than one row."""
    nodes = _deduplicate_texts(docs, likeness)
    candidates = _get_candidates(docs, nodes, likeness)
    compare = partial(_compare_texts, likeness.shingle_words)
    roots = find_component_roots(
        spanning_links(_build_ring_tiles(candidates), compare, likeness)
    )

    large_component_nodes = candidates.where("n_blocks > 1").select("node", "text")
    edges = (
        None
        if large_component_nodes.isEmpty()
        else find_cross_class_edges(
            _with_classes(large_component_nodes, roots), nodes, likeness
        )
    )
    if edges is not None:
        roots = find_component_roots(roots.unionByName(edges))

    labelled_nodes = _with_classes(nodes.drop("buckets"), roots)
    classes = labelled_nodes.groupBy("class").agg(
        *exprs("min(doc_id) AS class_id", "sum(copies) AS class_size")
    )
    duplicates = lookup_join(
        labelled_nodes, written(classes.where("class_size > 1")), ["class"]
    )
    return written(duplicates.select("digest", "class", "class_id", "class_size"))


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest ID in the class) and ``class_size`` for each row.

    The similarity threshold is inclusive. Null and blank texts form one class, and texts shorter than a shingle match
    only word for word. Texts are never truncated; one larger than a block counts as several blocks. Repeated rows are
    treated like any other duplicates. ``class_id`` is null only if every ID in the class is null. Other columns are
    ignored, and empty input produces empty output.
    """
    joined = lookup_join(
        docs.select("doc_id", _digest()),
        _find_duplicate_texts(docs, likeness),
        ["digest"],
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row with the lowest ID from each of the ``near_duplicate_classes``.

    Null and blank texts are deduplicated to a single row, as are repeated rows. Other columns are preserved regardless
    of their names, and empty input produces empty output.
    """
    duplicates = _find_duplicate_texts(docs, likeness)
    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), _digest()),
        duplicates,
        ["digest"],
        "left",
    )
    representatives = joined.where(
        "class IS NOT NULL AND row.doc_id <=> class_id"
    ).dropDuplicates(["class"])
    return joined.where("class IS NULL").unionByName(representatives).select("row.*")
