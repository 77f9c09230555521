"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) for a single block of documents.

An n-gram's ``count`` is its raw frequency if it is of the highest order or starts a document. Otherwise it is the
continuation count: the number of distinct tokens that precede it. Each context also stores the ``total`` count of the
n-grams that extend it, and how many of them have a count of 1, 2 and 3+. With a discount ``D`` for each of those classes,

    p(w | h) = (count(hw) - D(count(hw))) / total(h) + sum of D over all n-grams hv / total(h) * p(w | shorter h)

An unseen context backs off to the lower-order probability. Unigrams back off to a uniform distribution over the
vocabulary plus one unknown token.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brinkwatch.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    pack_ints,
    configure_allocator,
    sort_hashes,
    split_words,
    unpack_ints,
)

BLOCK_SCHEMA = {"doc_ids": "array<bigint>", "n_tokens": "bigint"} | dict.fromkeys(
    ["lengths", "vocabulary", "codes"], "binary"
)

# Document start and end tokens. They contain whitespace, so they cannot collide with a word.
_BOUNDARY_TOKENS = pa.array([" start", " end"])

# Token hashes are already uniform, so a polynomial hash with any odd multiplier distributes n-grams evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CONTEXT_COUNT_NAMES = ("total", "n_once", "n_twice", "n_more")

# Conventional defaults for when discounts cannot be estimated from the counts, e.g. for very small corpora.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def get_count_names(order: int, max_order: int) -> tuple[str, ...]:
    """Return the names of the counts stored per n-gram of this order. Only unigrams store raw ``occurrences``."""
    return (
        "count",
        *(_CONTEXT_COUNT_NAMES if order < max_order else ()),
        *(("occurrences",) if order == 1 else ()),
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class SmoothingParams:
    """Global model parameters, including the ``discounts`` for each order and the counts for the empty context."""

    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    n_tokens: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    @property
    def n_distinct(self) -> int:
        """The number of distinct tokens seen in training."""
        return sum(self.empty_context[1:])


def tokenize(docs: pa.RecordBatch) -> dict:
    """Tokenize documents into one ``BLOCK_SCHEMA`` row by lowercasing ASCII letters and splitting on whitespace."""
    configure_allocator()
    words = split_words(pc.ascii_lower(docs["text"]))
    # Codes are assigned in order of first occurrence, so first occurrences can be stored as 0, which compresses better.
    codes = np.where(
        np.diff(np.maximum.accumulate(words.codes), prepend=-1),
        0,
        words.codes + len(_BOUNDARY_TOKENS),
    )
    return {
        "doc_ids": [docs["doc_id"].to_pylist()],
        "n_tokens": [len(words.codes) + docs.num_rows],
        "lengths": [pack_ints(words.counts)],
        "vocabulary": [
            hash_strings(pa.concat_arrays([_BOUNDARY_TOKENS, words.vocabulary]))
            .astype("<u8")
            .tobytes()
        ],
        "codes": [pack_ints(codes, level=1)],
    }


class NGrams(NamedTuple):
    """A block's distinct n-grams of one order, stored as sorted ``hashes``.

    ``numbers`` maps each token position to the index of the n-gram ending there, or ``len(hashes)`` if there is none.
    """

    hashes: np.ndarray
    numbers: np.ndarray

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count how many of ``positions`` each n-gram ends at, or sum their integer ``weights`` if given."""
        return np.bincount(self.numbers[positions], weights, len(self.hashes)).astype(
            np.int64, copy=False
        )

    def spread(self, ngram_values: np.ndarray, fill_value: float = 0) -> np.ndarray:
        """Return the value of the n-gram ending at each position, or ``fill_value`` if there is none."""
        return np.append(ngram_values, fill_value).take(self.numbers)


def is_group_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


class TokenBlock:
    """The documents of one ``BLOCK_SCHEMA`` row as a flat token sequence, each wrapped in boundary tokens."""

    def __init__(self, block_row: pa.Table) -> None:
        configure_allocator()
        self.doc_ids = block_row["doc_ids"][0].values
        self._vocabulary = np.frombuffer(block_row["vocabulary"][0].as_py(), "<u8")
        n_words, codes = (
            unpack_ints(block_row[name][0].as_buffer()) for name in ("lengths", "codes")
        )
        self._lengths = n_words + len(_BOUNDARY_TOKENS)
        offsets = lengths_to_offsets(self._lengths)
        self._starts = offsets[:-1]

        self._codes = np.full(offsets[-1], -1)
        self._codes[self._starts], self._codes[offsets[1:] - 1] = range(
            len(_BOUNDARY_TOKENS)
        )
        word_positions = np.flatnonzero(self._codes < 0)
        self._codes[word_positions] = codes
        self._codes[word_positions[codes == 0]] = np.arange(
            len(_BOUNDARY_TOKENS), len(self._vocabulary)
        )

    def _places_after(self, offset: int) -> np.ndarray:
        """Return the position ``offset`` tokens after the start of each document that is long enough."""
        return self._starts[self._lengths > offset] + offset

    def _hashes(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, or 0 if it would cross a document boundary."""
        token_hashes = self._vocabulary.take(self._codes)
        hashes = np.roll(token_hashes, order - 1)
        for lag in reversed(range(order - 1)):
            hashes *= _HASH_MULTIPLIER
            hashes[lag:] += token_hashes[: -lag or None]
        for offset in range(order - 1):
            hashes[self._places_after(offset)] = 0
        return hashes

    def distinct(self, order: int) -> np.ndarray:
        """Return the sorted distinct n-gram hashes. Equivalent to ``grams(order).hashes``, but faster."""
        sorted_hashes = np.sort(self._vocabulary if order == 1 else self._hashes(order))
        return sorted_hashes.compress(
            is_group_start(sorted_hashes) & (sorted_hashes > 0)
        )

    def _sorted(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted nonzero hashes, their positions, and a mask marking the first entry of each n-gram."""
        sorted_hashes, positions = sort_hashes(
            self._vocabulary if order == 1 else self._hashes(order)
        )
        n_missing = np.searchsorted(sorted_hashes, np.uint64(1))
        return (
            sorted_hashes[n_missing:],
            positions[n_missing:],
            is_group_start(sorted_hashes[n_missing:]),
        )

    def _first_places(self, order: int) -> np.ndarray:
        """Return one end position for each distinct n-gram of the given order."""
        _, positions, is_first = self._sorted(order)
        return positions.compress(is_first)

    def grams(self, order: int) -> NGrams:
        """Return the distinct n-grams of the given order."""
        sorted_hashes, positions, is_first = self._sorted(order)
        hashes = sorted_hashes.compress(is_first)
        indices = np.full(
            len(self._vocabulary if order == 1 else self._codes), len(hashes), np.int32
        )
        indices[positions] = np.cumsum(is_first, dtype=np.int32) - 1
        return NGrams(
            hashes, (indices[self._codes] if order == 1 else indices).astype(np.intp)
        )

    def tallies(
        self, order: int, assigned_counts: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the n-grams of the given order and this block's partial counts for them.

        Below the highest order, ``assigned_counts`` has one entry for each of the block's n-grams of the next order.
        The entry is the n-gram's corpus-wide count in the single block that owns it, and 0 in all other blocks.
        """
        if assigned_counts is None and order > 1:
            hashes, counts = np.unique(self._hashes(order), return_counts=True)
            return hashes[1:], counts[1:, None]
        ngrams = self.grams(order)
        occurrences = [ngrams.count(np.flatnonzero(self._codes))] if order == 1 else []
        if assigned_counts is None:
            return ngrams.hashes, np.column_stack(2 * occurrences)

        counts = np.zeros(len(self._codes), assigned_counts.dtype)
        counts[self._first_places(order + 1)] = assigned_counts
        ends = np.flatnonzero(counts)
        counts = counts[ends]
        doc_prefix_ends = self._places_after(order - 1) if order > 1 else ends[:0]
        partial_counts = np.empty(
            (len(ngrams.hashes), 1 + len(_CONTEXT_COUNT_NAMES)), assigned_counts.dtype
        )
        partial_counts[:, 0] = ngrams.count(np.append(ends, doc_prefix_ends))
        context_ends = np.subtract(ends, 1, out=ends)
        partial_counts[:, 1] = ngrams.count(context_ends, counts)
        for column, mask in enumerate((counts == 1, counts == 2, counts > 2), 2):
            partial_counts[:, column] = ngrams.count(context_ends.compress(mask))
        return ngrams.hashes, (
            np.column_stack([partial_counts, *occurrences])
            if occurrences
            else partial_counts
        )

    def scores(
        self, smoothing: SmoothingParams, get_counts: Callable[[int], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute the per-document score columns.

        ``get_counts(order)`` returns the model's counts for this block's n-grams of that order.
        """

        def compute_weights(
            context_counts: np.ndarray, order: int
        ) -> tuple[np.ndarray, np.ndarray]:
            scale = 1 / np.maximum(context_counts[..., 0], 1)
            discount_mass = sum(
                context_counts[..., k] * d
                for k, d in enumerate(smoothing.discounts[order - 1], 1)
            )
            return scale, np.where(context_counts[..., 0] > 0, discount_mass * scale, 1)

        def sum_per_document(token_values: np.ndarray) -> np.ndarray:
            token_values[self._starts] = 0
            return np.add.reduceat(token_values, self._starts)

        columns = {"n_tokens": self._lengths - 1}
        probability = 1 / (smoothing.n_distinct + 1)
        scale, backoff = compute_weights(np.array(smoothing.empty_context), 1)
        for order, discounts in enumerate(smoothing.discounts, 1):
            ngrams, counts = self.grams(order), get_counts(order)
            scale *= ngrams.spread(
                counts[:, 0] - np.array([0, *discounts]).take(counts[:, 0], mode="clip")
            )
            probability *= backoff
            probability += scale
            del scale, backoff
            if order == 1:
                laplace_probability = (counts[:, -1] + 1) / (
                    smoothing.n_tokens + smoothing.n_distinct + 1
                )
                columns["n_known"] = sum_per_document(ngrams.spread(counts[:, -1] > 0))
                columns["unigram_score"] = sum_per_document(
                    ngrams.spread(np.log10(laplace_probability))
                )
            if order < smoothing.order:
                context_counts = counts[:, 1 : 1 + len(_CONTEXT_COUNT_NAMES)]
                scale, backoff = (
                    np.roll(ngrams.spread(w, 1), 1)
                    for w in compute_weights(context_counts, order + 1)
                )
                del ngrams, counts, context_counts
        return columns | {"score": sum_per_document(np.log10(probability))}
