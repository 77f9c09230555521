"""Detect and collapse periodic runs of words, such as the repetition loops in degenerate generated text.

A run is a maximal span of words with smallest period ``q`` and length at least ``max(min_length, 2 * q)``. Detection
needs no shuffle and processes each text in two steps:

1. Every word in a run occurs at least twice in it, so segments can be split at singletons (words that occur only once
   in their segment). A split may create new singletons. Two or three passes eliminate ordinary prose.
2. The remaining stable segments are scanned at each lag. A run with lag ``q`` contains ``q`` consecutive matches, so
   only every ``q``-th word is probed. Matches are extended in both directions by comparing power-of-two blocks.

Both steps are exact and run in near-linear time on any text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brinkwatch.llm.batches import (
    map_slices,
    factorize,
    lengths_to_offsets,
    split_words,
    expand_counts,
)
from brinkwatch.llm.tables import texts

MIN_LENGTH = 12

# Vectorized splitting only pays off while segments shrink quickly. After this many passes, split the rest sequentially.
_VECTORIZED_STEPS = 8

_SCHEMA = {
    "doc_id": "bigint",
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_dropped": "bigint",
    "collapsed": "string",
}


class Segments(NamedTuple):
    """Half-open ``[start, end)`` ranges of word positions."""

    starts: np.ndarray
    ends: np.ndarray

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and position of every word in the segments."""
        segment_ids, offsets = expand_counts(self.ends - self.starts)
        return segment_ids, self.starts[segment_ids] + offsets

    def where(self, selector: np.ndarray) -> "Segments":
        """Select segments by boolean mask or index array."""
        return Segments(self.starts[selector], self.ends[selector])


def _find_prev_next_occurrences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each word's previous and next occurrence, or an out-of-range sentinel if there is none."""
    sorted_codes, positions = np.divmod(
        np.sort(codes << 32 | np.arange(len(codes))), 1 << 32
    )
    repeats = np.flatnonzero(sorted_codes[1:] == sorted_codes[:-1])
    prev_pos = np.full(len(codes), -1)
    next_pos = np.full(len(codes), len(codes))
    prev_pos[positions[repeats + 1]] = positions[repeats]
    next_pos[positions[repeats]] = positions[repeats + 1]
    return prev_pos, next_pos


def _split_sequentially(
    prev_pos: memoryview,
    next_pos: memoryview,
    pending: list[tuple[int, int]],
    min_length: int,
) -> Iterator[tuple[int, int]]:
    """Yield stable subsegments. Searching for singletons from both ends makes each split linear in its shorter side."""
    while pending:
        start, end = pending.pop()
        candidates = (
            pos
            for offset in range((end - start + 1) // 2)
            for pos in (start + offset, end - 1 - offset)
        )
        cut = next(
            (
                pos
                for pos in candidates
                if prev_pos[pos] < start and next_pos[pos] >= end
            ),
            None,
        )
        if cut is None:
            yield start, end
        else:
            pending += [
                (left, right)
                for left, right in ((start, cut), (cut + 1, end))
                if right - left >= min_length
            ]


def find_stable_segments(
    codes: np.ndarray, word_counts: np.ndarray, min_length: int
) -> Segments:
    """Find each text's maximal segments of at least ``min_length`` words in which every word occurs at least twice."""
    prev_pos, next_pos = _find_prev_next_occurrences(codes)
    offsets = lengths_to_offsets(word_counts)
    pending = Segments(offsets[:-1], offsets[1:]).where(word_counts >= min_length)
    stable = []
    for _ in range(_VECTORIZED_STEPS):
        segment_ids, pos = pending.positions()
        is_singleton = (prev_pos[pos] < pending.starts[segment_ids]) & (
            next_pos[pos] >= pending.ends[segment_ids]
        )
        needs_split = (
            np.bincount(segment_ids[is_singleton], minlength=len(pending.starts)) > 0
        )
        stable.append(pending.where(~needs_split))
        unstable = pending.where(needs_split)
        cuts = pos[is_singleton]
        parts = Segments(
            np.sort(np.append(unstable.starts, cuts + 1)),
            np.sort(np.append(unstable.ends, cuts)),
        )
        pending = parts.where(parts.ends - parts.starts >= min_length)
    remaining = _split_sequentially(
        prev_pos.data, next_pos.data, np.transpose(pending).tolist(), min_length
    )
    stable.append(np.fromiter(remaining, (np.int64, 2)).T)
    return Segments(*np.sort(np.concatenate(stable, axis=1)))


class _KmrIndex:
    """Karp-Miller-Rosenberg index of all blocks of 1, 2, 4, ... words. Same-width blocks share an id iff they match."""

    def __init__(self, codes: np.ndarray, max_length: int) -> None:
        self._names = [codes.astype(np.int32)]
        while 2 * (width := 1 << len(self._names) - 1) < max_length:
            half_ids = self._names[-1].astype(np.int64)
            self._names.append(
                factorize(half_ids[:-width] << 32 | half_ids[width:]).astype(np.int32)
            )

    def matches(
        self,
        positions: np.ndarray,
        lags: np.ndarray,
        limits: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Count consecutive words from (or before) ``positions`` that recur ``lags`` later, capped at ``limits``."""
        n_matched = np.zeros_like(positions)
        for level, block_ids in reversed(
            list(enumerate(self._names[: int(limits.max(initial=0)).bit_length()]))
        ):
            width = 1 << level
            active = np.flatnonzero(n_matched + width <= limits)
            starts = positions[active] + (
                -n_matched[active] - width if backwards else n_matched[active]
            )
            n_matched[
                active[block_ids[starts] == block_ids[starts + lags[active]]]
            ] += width
        return n_matched


def _scan_lags(codes: np.ndarray, segments: Segments, min_length: int) -> np.ndarray:
    """Return one ``(start, end, period)`` row per run, sorted by start and then period."""
    _, source_positions = segments.positions()
    lengths = segments.ends - segments.starts
    words = codes[source_positions]
    offsets = lengths_to_offsets(lengths)
    max_length = int(lengths.max(initial=0))
    index = _KmrIndex(words, max_length)
    run_batches = [np.empty((0, 3), np.int64)]
    # Batch the lags between consecutive powers of two, which gives about one anchor per word in each batch.
    for min_lag in (1 << power for power in range((max_length // 2).bit_length())):
        segment_ids, lags = expand_counts(
            np.clip(lengths // 2 - min_lag + 1, 0, min_lag)
        )
        lags += min_lag
        strides = np.maximum(lags, min_length - lags)
        scans, steps = expand_counts((lengths[segment_ids] - lags) // strides)
        anchors = offsets[segment_ids[scans]] + (steps + 1) * strides[scans] - 1
        hit = words[anchors] == words[anchors + lags[scans]]
        anchors = anchors[hit]
        segment_ids = segment_ids[scans[hit]]
        lags = lags[scans[hit]]
        strides = strides[scans[hit]]

        # Skip matches that reach the previous anchor, so a long run is extended only once per lag.
        n_before = index.matches(
            anchors,
            lags,
            np.minimum(strides, anchors - offsets[segment_ids]),
            backwards=True,
        )
        anchors, segment_ids, lags, starts = np.stack(
            [anchors, segment_ids, lags, anchors - n_before]
        )[:, n_before < strides]
        ends = (
            anchors
            + lags
            + index.matches(
                anchors,
                lags,
                offsets[segment_ids + 1] - anchors - lags,
                backwards=False,
            )
        )
        runs = np.column_stack(
            [source_positions[starts], source_positions[ends - 1] + 1, lags]
        )
        run_batches.append(runs[ends - starts >= np.maximum(min_length, 2 * lags)])

    # Runs also match at multiples of their period. Lags ascend within a segment, so deduplicate by keeping the first.
    candidates = np.concatenate(run_batches)
    runs = candidates[
        np.unique(candidates[:, 0] << 32 | candidates[:, 1], return_index=True)[1]
    ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_runs_in_batch(min_length: int, docs: pa.RecordBatch) -> dict:
    words = split_words(docs["text"])
    offsets = lengths_to_offsets(words.counts)
    n_bins = len(words.codes) + 1
    segments = find_stable_segments(words.codes, words.counts, min_length)
    starts, ends, periods = _scan_lags(words.codes, segments, min_length).T
    fields = {
        "start": starts - offsets[words.rows[starts]],
        "length": ends - starts,
        "period": periods,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))

    n_covering_runs = np.cumsum(
        np.bincount(starts + periods, minlength=n_bins)
        - np.bincount(ends, minlength=n_bins)
    )
    keep_mask = n_covering_runs[:-1] == 0
    n_kept = words.total(keep_mask)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(n_kept), words.vocabulary.take(words.codes[keep_mask])
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
        "n_dropped": words.counts - n_kept,
        "collapsed": pc.binary_join(kept_words, " "),
    }


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` have a ``start``, a ``length``
    and a ``period``, are sorted by start and then period, and may overlap. Collapsing drops every word that lies in a
    run beyond its first period, and joins the remaining words with single spaces.

    Null and blank texts have no runs and collapse to an empty string. Each text is processed in full by a single task,
    regardless of length. Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    return map_slices(texts(docs), partial(_find_runs_in_batch, min_length), _SCHEMA)
