"""Find the remaining similarity edges among heavily overlapping texts, such as pages that share boilerplate.

The texts are already assigned to classes, and only cross-class edges are needed. Each step is exact:

1. Shingles that occur in exactly the same texts are merged into a weighted passage, and shingles confined to one class
   are dropped. Each text is reduced to a profile of its passages, which preserves its exact similarity to any text in
   another class. Texts whose profile weight is too low cannot have an edge and are pruned.
2. Profiles are compared only within shared LSH buckets, so each is shuffled at most once per band.
3. Hot buckets are split by passage when that reduces the work. With passages ordered by rarity, two similar texts share
   a passage in their prefixes (Chaudhuri et al., ICDE 2006), so a text is assigned only to its prefix's sub-buckets.
4. Cells that are still hot contain texts that agree on a band and on their rarest passages, but are not all similar.
   Only these cells need an all-pairs comparison of blocks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.llm.bags import (
    SimilarityConfig,
    bags_to_sets,
    pairwise_set_jaccard,
    build_shingle_bags,
)
from brinkwatch.llm.batches import map_slices
from brinkwatch.llm.tiles import block_fill_fraction, spanning_links
from brinkwatch.operators.joins import lookup_join, salted_join
from brinkwatch.runtime import written

_BLOCKS_PER_TASK = 1000

# A cell (a bucket or sub-bucket) is hot if it fills more blocks than fit in one tile.
_IS_HOT_BUCKET = "filled > 2"

# The ``side`` value of a block that combines texts from many small classes.
_MIXED_CLASS = -1

# Sentinel class for texts with so much unshared content that only a shorter text can be similar to them. Two such texts
# cannot each be shorter than the other, so they are treated as one class and need not be compared.
_NEVER_SHORTER_SENTINEL = -2

_MEMBER_COLUMNS = ("node", "class", "share")


def _explode_elements(width: int, classed: pa.RecordBatch) -> dict:
    row_indices, elements = bags_to_sets(build_shingle_bags(classed["text"], width))
    return {name: classed[name].take(row_indices) for name in ("node", "class")} | {
        "element": elements.view(np.int64)
    }


def _build_profiles(
    classed: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate nodes with their ``passages`` and the ``rarest`` prefix, which any match must overlap."""
    schema = dict.fromkeys(["node", "class", "element"], "bigint")
    elements = map_slices(
        classed, partial(_explode_elements, config.shingle_words), schema
    )
    passages = written(
        elements.groupBy("element")
        .agg(
            *exprs(
                "bit_xor(xxhash64(node)) AS passage",
                "count(*) AS n_holders",
                "min(class) < max(class) AS shared",
            )
        )
        .where("shared")
        .groupBy("passage", "n_holders")
        .agg(*exprs("min(element) AS element", "count(*) AS weight"))
    )
    threshold = literal(config.threshold)
    frequency_desc_window = (
        "PARTITION BY node ORDER BY n_holders DESC, passage ROWS UNBOUNDED PRECEDING"
    )
    return written(
        lookup_join(elements, passages, ["element"])
        .selectExpr("*", f"sum(weight) OVER ({frequency_desc_window}) AS remaining")
        .groupBy("node", "class")
        .agg(
            *exprs(
                "collect_list(struct(passage, weight, remaining)) AS held",
                "sum(weight) AS shared",
            )
        )
        .join(nodes.select("node", "size", "buckets"), "node")
        .where(f"shared / size >= {threshold}")
        .withColumn("share", block_fill_fraction(F.size("held"), config))
        .selectExpr(
            "* EXCEPT (class, held, shared)",
            f"IF(shared / (2 * size - shared) >= {threshold}, class, {_NEVER_SHORTER_SENTINEL}) AS class",
            "held.passage AS passages",
            "held.weight AS weights",
            f"filter(held, own -> own.remaining / size >= {threshold}).passage AS rarest",
        )
    )


def _filter_multiclass_cells(members: DataFrame) -> DataFrame:
    """Keep members of multi-class cells, adding the cell's size in blocks (``filled``) and its ``lowest`` node."""
    aggregations = exprs(
        "sum(share) AS filled",
        "min(node) AS lowest",
        "min(class) < max(class) AS contested",
    )
    multiclass_cells = written(
        members.groupBy("cell").agg(*aggregations).where("contested").drop("contested")
    )
    return written(lookup_join(members, multiclass_cells, ["cell"]))


def _split_hot_buckets(hot_members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reassign members of hot buckets to sub-buckets wherever that produces fewer tiles."""
    sub_buckets = _filter_multiclass_cells(
        hot_members.join(profiles.select("node", "rarest"), "node")
        .selectExpr(
            *_MEMBER_COLUMNS,
            "cell AS bucket",
            "filled AS unsplit",
            "explode(rarest) AS passage",
        )
        .selectExpr("* EXCEPT (passage)", "xxhash64(bucket, passage) AS cell")
    )
    saves_work = F.expr(
        "sum(share * greatest(filled, 1)) < pow(max(unsplit), 2) AS saves_work"
    )
    to_split = written(
        sub_buckets.groupBy("bucket")
        .agg(saves_work)
        .where("saves_work")
        .select("bucket")
    )
    unsplit = lookup_join(hot_members, to_split.toDF("cell"), ["cell"], "anti")
    return written(
        lookup_join(sub_buckets, to_split, ["bucket"], "semi")
        .select(*unsplit.columns)
        .unionByName(unsplit)
    )


def _build_packed_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each cell to a tile, packing tiny cells into shared tiles.

    Tiny cells are grouped by ``lowest``, because buckets with the same minimum node mostly contain the same texts.
    """
    is_tiny = f"filled <= {1 / config.bands}"
    n_shared = max(
        1, math.ceil(2 * (members.where(is_tiny).agg(F.sum("share")).first()[0] or 0))
    )
    return members.selectExpr(
        f"string(IF({is_tiny}, pmod(xxhash64(lowest), {n_shared}), cell)) AS tile",
        "node",
    )


def _build_block_pair_tiles(hot_members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a cell, except pairs within the same large class."""
    large = (
        hot_members.groupBy("cell", "class")
        .agg(F.sum("share").alias("own"))
        .where("own >= 1")
    )
    sides = lookup_join(
        hot_members,
        written(large.selectExpr("cell", "class", "class AS side")),
        ["cell", "class"],
        "left",
    )
    sides = sides.fillna(_MIXED_CLASS, "side")
    block_counts = written(
        sides.groupBy("cell", "side").agg(F.expr("ceil(sum(share)) AS n_blocks"))
    )
    block_members = written(
        lookup_join(sides, block_counts, ["cell", "side"]).selectExpr(
            "node",
            "cell",
            "side",
            "concat_ws(' ', cell, side, pmod(xxhash64(node), n_blocks)) AS block",
        )
    )
    blocks = block_members.drop("node").distinct()
    other_blocks = blocks.selectExpr("cell", "side AS other_side", "block AS other")
    block_pairs = (
        salted_join(blocks, other_blocks, ["cell"], rows_per_task=_BLOCKS_PER_TASK)
        .where(f"block <= other AND (side != other_side OR side = {_MIXED_CLASS})")
        .selectExpr(
            "concat_ws(' ', block, other) AS tile",
            "explode(array_distinct(array(block, other))) AS block",
        )
    )
    return lookup_join(block_members, written(block_pairs), ["block"]).select(
        "tile", "node"
    )


def _compare_profiles(tile: pa.Table) -> np.ndarray:
    passages, weights = (
        tile[name].combine_chunks() for name in ("passages", "weights")
    )
    coo_arrays = passages.value_parent_indices(), passages.flatten(), weights.flatten()
    return pairwise_set_jaccard(
        *(values.to_numpy() for values in coo_arrays), tile["size"].to_numpy()
    )


def find_cross_class_edges(
    classed: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Return edges connecting all classes with similar texts in a shared bucket, or ``None`` if none are possible.

    ``classed`` provides the ``text`` and ``class`` of each ``node``; ``nodes`` provides its ``size`` and ``buckets``.
    """
    profiles = _build_profiles(classed, nodes, config)
    if profiles.isEmpty():
        return None
    members = _filter_multiclass_cells(
        profiles.selectExpr(*_MEMBER_COLUMNS, "explode(buckets) AS cell")
    )
    tiles = _build_packed_tiles(members.where(f"NOT {_IS_HOT_BUCKET}"), config)
    if not members.where(_IS_HOT_BUCKET).isEmpty():
        sub_buckets = _split_hot_buckets(members.where(_IS_HOT_BUCKET), profiles)
        # One node can be the minimum of any number of sub-buckets, so distribute tiny ones by cell id to avoid skew.
        packed_tiles = _build_packed_tiles(
            sub_buckets.where(f"NOT {_IS_HOT_BUCKET}").withColumn(
                "lowest", F.col("cell")
            ),
            config,
        )
        tiles = tiles.unionByName(packed_tiles).unionByName(
            _build_block_pair_tiles(sub_buckets.where(_IS_HOT_BUCKET))
        )
    tiled_profiles = tiles.distinct().join(
        profiles.select("node", "size", "passages", "weights"), "node"
    )
    return spanning_links(tiled_profiles, _compare_profiles, config)
