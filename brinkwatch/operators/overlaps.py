"""Neighbour sums and connectivity for ticker blocks that co-occur in enough high-fanout stories.

The full list of block pairs is never materialised. Blocks are numbered and split into bands of bounded size. For each
pair of bands that share a story, one task builds a small co-occurrence matrix and returns at most one row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.operators.components import find_local_roots
from brinkwatch.operators.joins import SaltedRows
from brinkwatch.runtime import written

BLOCKS_PER_BAND = 1024

_BANDS_PER_TASK = 100


def _count_shared_stories(
    batches: Iterator[pa.RecordBatch], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of shared story counts between two bands' blocks, and the second band's block values."""
    counts = np.zeros((size, size), np.int32)
    values = np.zeros(size)
    for batch in batches:
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("places", "other_places", "other_values")
        )
        for offsets, other_offsets, other_values in zip(*columns):
            counts[np.ix_(offsets, other_offsets)] += 1
            values[other_offsets] = other_values
    return counts, values


class BlockOverlaps:
    """A co-occurrence graph with an edge between blocks that share at least ``min_shared`` stories.

    A block that appears in at least that many stories also has a self-loop.
    """

    def __init__(
        self, mentions: DataFrame, min_shared: int, band_size: int = BLOCKS_PER_BAND
    ) -> None:
        """Initialise from ``mentions``, which must be distinct ``(block, link)`` rows with blocks numbered from 1."""
        self._fewest, self._size = min_shared, band_size
        self._mentions = SaltedRows(written(mentions), ["block"])
        band_members = self._rosters(
            self._mentions.rows.selectExpr("*", "0D AS value")
        ).drop("values")
        self._own_rosters = SaltedRows(written(band_members), ["link"], _BANDS_PER_TASK)

    def sums(self, totals: DataFrame) -> DataFrame:
        """Sum ``value`` over each block's neighbours, unweighted (``plain``) and ``weighted`` by shared story count."""
        min_shared, size = self._fewest, self._size

        def sum_neighbours(
            bands: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts, values = _count_shared_stories(batches, size)
            offsets = np.flatnonzero(counts.max(axis=1) >= min_shared)
            masked = (counts[offsets] >= min_shared) * values
            blocks = bands[0].as_py() * size + offsets
            yield pa.record_batch(
                {
                    "block": blocks,
                    "plain": masked.sum(1),
                    "weighted": (masked * counts[offsets]).sum(1),
                }
            )

        partial_sums = self._meetings(self._mentions.join(totals)).applyInArrow(
            sum_neighbours, "block bigint, plain double, weighted double"
        )
        return partial_sums.groupBy("block").agg(
            *exprs("sum(plain) AS plain", "sum(weighted) AS weighted")
        )

    def links(self) -> DataFrame:
        """Return a reduced set of ``(block, other)`` edges that preserves the graph's connectivity."""
        min_shared, size = self._fewest, self._size

        def reduce_edges(
            bands: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            offsets, other_offsets = np.nonzero(
                _count_shared_stories(batches, size)[0] >= min_shared
            )
            blocks = np.concatenate(
                [band.as_py() * size + np.arange(size) for band in bands]
            )
            roots = blocks[find_local_roots(2 * size, offsets, size + other_offsets)]
            yield pa.record_batch(
                {"block": blocks[blocks != roots], "other": roots[blocks != roots]}
            )

        band_pairs = self._meetings(self._mentions.rows.selectExpr("*", "0D AS value"))
        return band_pairs.applyInArrow(reduce_edges, "block bigint, other bigint")

    def _rosters(self, mention_values: DataFrame) -> DataFrame:
        """Collect the within-band offsets and the values of the mentioned blocks per story and band."""
        band_members = mention_values.groupBy(
            "link", F.expr(f"block DIV {self._size} AS band")
        ).agg(
            F.expr(
                f"collect_list(struct(int(block % {self._size}) AS place, double(value) AS value)) AS named"
            )
        )
        return band_members.selectExpr(
            "link", "band", "named.place AS places", "named.value AS values"
        )

    def _meetings(self, mention_values: DataFrame) -> GroupedData:
        other_members = self._rosters(mention_values).toDF(
            "link", "other_band", "other_places", "other_values"
        )
        return self._own_rosters.join(other_members).groupBy("band", "other_band")
