"""Verify near duplicates in tiles (groups of texts compared in one task), returning spanning links instead of all pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.bags import SimilarityConfig
from brinkwatch.operators.components import find_local_roots

TEXTS_PER_BLOCK = 600


def block_fill_fraction(size: Column, config: SimilarityConfig) -> Column:
    """Return the fraction of a block that a text occupies, with a lower bound to cap the number of texts per block."""
    return F.greatest(size / config.block_shingles, F.lit(1 / TEXTS_PER_BLOCK))


def spanning_links(
    tiled_df: DataFrame,
    similarity_fn: Callable[[pa.Table], np.ndarray],
    config: SimilarityConfig,
) -> DataFrame:
    """Return ``(node, root)`` links for the connected components of each ``tile``, comparing rows by ``similarity_fn``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        edges = np.nonzero(np.triu(similarity_fn(tile) >= config.threshold, 1))
        return pa.table(
            {"node": nodes, "root": nodes[find_local_roots(len(nodes), *edges)]}
        )

    # Use an explicit partition count: tiles are small but slow to verify, so they must not be coalesced by input size.
    n_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_df.repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node bigint, root bigint")
    )
