"""BagMinHash signatures (Ertl, KDD 2018) and exact weighted Jaccard similarity for bags (multisets) of word shingles.

The weighted Jaccard similarity of two bags is the sum of the element-wise minimum counts over the sum of the maximums.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brinkwatch.llm.batches import (
    hash_strings,
    mix64,
    factorize,
    lengths_to_offsets,
    split_words,
    expand_counts,
)

# The increment of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)

_COLUMNS_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Signatures of up to ``signature_length`` values are split into the longest bands whose false negative rate at
    ``threshold`` is at most ``most_missed``. The defaults give 32 bands of 6 rows, for a false negative rate of 6e-5.
    ``block_shingles`` limits the work per task; each task holds about two blocks at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    most_missed: float = 1e-3
    signature_length: int = 192
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self._missed(1, self.threshold) > self.most_missed
        ):
            raise ValueError(
                f"No bands of {self.signature_length} values find pairs at {self.threshold} that surely"
            )

    def _missed(self, rows_per_band: int, similarity: float) -> float:
        return (1 - similarity**rows_per_band) ** (
            self.signature_length // rows_per_band
        )

    @property
    def rows_per_band(self) -> int:
        """Number of signature values in each LSH band."""
        band_sizes = range(1, self.signature_length + 1)
        return max(
            n_rows
            for n_rows in band_sizes
            if self._missed(n_rows, self.threshold) <= self.most_missed
        )

    @property
    def bands(self) -> int:
        """Number of LSH bands. Each text is assigned to one bucket per band."""
        return self.signature_length // self.rows_per_band

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share at least one bucket."""
        return 1 - self._missed(self.rows_per_band, similarity)


class ShingleBags(NamedTuple):
    """Row index, hash and count of each distinct shingle per text, plus each text's total shingle count."""

    rows: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix64(hashes + _HASH_INCREMENT * (values.astype(np.uint64) + 1))


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's shingles of ``width`` lowercased words, keyed by 64-bit hash.

    A text with fewer than ``width`` words, including a blank one, yields a single shingle.
    """
    words = split_words(texts)
    vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.rows] = vocab_hashes[words.codes]

    sizes = np.maximum(words.counts - width + 1, 1)
    rows, positions = expand_counts(sizes)
    starts = lengths_to_offsets(words.counts + width)[rows] + positions
    shingles = np.zeros(len(rows), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[starts + offset])

    shingle_ids = factorize(_combine_hashes(shingles, rows))
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(shingle_ids), prepend=-1)
    )
    return ShingleBags(
        rows[first_indices], shingles[first_indices], np.bincount(shingle_ids), sizes
    )


def minhash_signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``length`` values for each bag.

    Two signatures match at any position with probability exactly equal to the bags' weighted Jaccard similarity.

    Weights are discretised into levels 1, 2, 3, ... Each (shingle, level) pair has a Poisson process of rate 1 whose
    points are assigned to random slots. A slot keeps the earliest point among the levels up to each shingle's weight.
    To avoid iterating over levels, they form a binary hierarchy: one process of rate ``2^j`` covers levels ``2^j`` to
    ``2^(j+1) - 1``, and ``j`` random bits assign each of its points to a level. A process stops once it exceeds its
    bag's maximum slot value, which for most shingles happens at the first or second point.
    """
    shingle_indices, tiers = expand_counts(np.frexp(bags.weights)[1])
    seeds, rates = (
        _combine_hashes(bags.shingles[shingle_indices], tiers)[:, None],
        (1 << tiers)[:, None],
    )
    rows, weights = (
        bags.rows[shingle_indices, None],
        bags.weights[shingle_indices, None],
    )
    last_arrivals = np.zeros(rows.shape)
    slots = np.full((len(bags.sizes), length), np.inf)

    n_drawn = 0
    while len(rows):
        draw_indices = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2))
        n_drawn += len(draw_indices)
        time_bits = _combine_hashes(seeds, draw_indices)
        placement_bits = (mix64(time_bits) >> 1).view(np.int64)
        arrivals = (
            last_arrivals
            - np.cumsum(np.log(((time_bits >> 11) + 1) * 2.0**-53), axis=1) / rates
        )
        levels = rates + (placement_bits & (rates - 1))
        slot_indices = rows * length + ((placement_bits >> 31) * length >> 32)
        np.minimum.at(
            slots.ravel(),
            slot_indices.ravel(),
            np.where(levels <= weights, arrivals, np.inf).ravel(),
        )

        is_active = arrivals[:, -1] < slots.max(axis=1)[rows[:, 0]]
        seeds, rates, rows, weights, last_arrivals = (
            arr[is_active] for arr in (seeds, rates, rows, weights, arrivals[:, -1:])
        )
    # Round to float32 because the last digits of a logarithm can differ between processors.
    return slots.astype(np.float32).view(np.uint32)


def lsh_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal bands and hash each one, seeded by its band index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    buckets = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        buckets = _combine_hashes(buckets, bands[:, :, row])
    return buckets.view(np.int64)


def bags_to_sets(bags: ShingleBags) -> tuple[np.ndarray, np.ndarray]:
    """Convert bags to sets with the same similarities, returning a row index and hash per shingle occurrence."""
    shingle_indices, occurrences = expand_counts(bags.weights)
    return bags.rows[shingle_indices], _combine_hashes(
        bags.shingles[shingle_indices], occurrences
    )


def pairwise_set_jaccard(
    rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix for a bounded number of weighted sets.

    An element must have the same weight in every set that contains it. ``sizes`` holds the total weight of each set,
    which may include elements omitted from the input because no other set contains them.
    """
    elements = factorize(elements)
    membership_hashes = np.zeros(elements.max() + 1, np.uint64)
    element_weights = np.zeros(elements.max() + 1)
    element_weights[elements] = weights

    # Merge elements that occur in exactly the same sets, such as those of a shared passage, into one weighted column.
    np.add.at(membership_hashes, elements, _combine_hashes(np.uint64(0), rows))
    shared = np.flatnonzero(np.bincount(elements) > 1)
    _, unique_indices, inverse = np.unique(
        membership_hashes[shared], return_index=True, return_inverse=True
    )
    column_weights = np.bincount(inverse, element_weights[shared])
    columns = np.full(len(membership_hashes), -1)
    columns[shared[unique_indices]] = np.arange(len(unique_indices))
    rows = rows[columns[elements] >= 0]
    columns = columns[elements[columns[elements] >= 0]]

    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(unique_indices), _COLUMNS_PER_BATCH):
        batch_weights = column_weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(sizes), len(batch_weights)))
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return np.divide(
        intersections, sizes[:, None] - intersections + sizes, out=intersections
    )


def pairwise_bag_jaccard(bags: ShingleBags) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix for a bounded number of bags."""
    rows, elements = bags_to_sets(bags)
    return pairwise_set_jaccard(rows, elements, np.ones(len(rows)), bags.sizes)
