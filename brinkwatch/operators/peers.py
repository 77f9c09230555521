"""Find issuers with correlated daily returns, using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Correlation is the cosine similarity of centred return series, and a random hyperplane separates two series with a
probability proportional to their angle (Charikar, STOC 2002). Tickers that hash to the same bucket in any band become
candidate pairs. A longer sketch prefilters them cheaply by Hamming distance, and the rest are verified exactly.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brinkwatch.functions.sql import TICKER_WINDOW, exprs, literal
from brinkwatch.operators.joins import salted_join
from brinkwatch.runtime import checkpointed

BUCKET_ROWS_PER_TASK = 2_000

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_PREFILTER_STDDEVS = 4


def _build_unit_return_vectors(filled_prices: DataFrame) -> DataFrame:
    """Build each ticker's centred, L2-normalised return vector over the full calendar, dropping constant series."""
    previous_price = f"lag(price) OVER ({TICKER_WINDOW})"
    daily_return = (
        f"IF(price > 0 AND {previous_price} > 0, price / {previous_price} - 1, 0D)"
    )
    # The first session has no return, and sessions before a ticker's listing are zero-padded.
    series = "concat(array_repeat(0D, min(session) - 1), sort_array(collect_list(struct(session, change))).change)"
    return (
        filled_prices.selectExpr("ticker", "session", f"{daily_return} AS change")
        .where("session > 0")
        .groupBy("ticker")
        .agg(*exprs(f"{series} AS series", "sum(change) / max(session) AS mean"))
        .where("array_min(series) < array_max(series)")
        .selectExpr("ticker", "transform(series, change -> change - mean) AS centred")
        .selectExpr(
            "*",
            "explode(array(sqrt(aggregate(centred, 0D, (total, x) -> total + x * x)))) AS length",
        )
        .selectExpr("ticker", "transform(centred, x -> x / length) AS unit")
    )


def _compute_lsh_signatures(
    n_bands: int, band_bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hyperplanes = None
    for batch in batches:
        unit_vectors = batch["unit"].flatten().to_numpy().reshape(len(batch), -1)
        if hyperplanes is None:
            shape = (unit_vectors.shape[1], _SKETCH_BITS + n_bands * band_bits)
            hyperplanes = np.random.default_rng(seed).standard_normal(
                shape, dtype=np.float32
            )
        sign_bits = unit_vectors.astype(np.float32) @ hyperplanes > 0
        sketches = np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
        buckets = sign_bits[:, _SKETCH_BITS:].reshape(
            len(batch), n_bands, band_bits
        ) @ (1 << np.arange(band_bits))
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "sketch": list(sketches),
                "buckets": list(buckets),
            }
        )


def find_correlated_peers(
    filled_prices: DataFrame,
    min_correlation: float = 0.8,
    recall: float = 0.995,
    seed: int = 7,
    bucket_rows_per_task: int = BUCKET_ROWS_PER_TASK,
) -> DataFrame:
    """Find ticker pairs whose return correlation is at least ``min_correlation``, and report the exact value.

    A pair at the threshold is found with probability ``recall``, and more correlated pairs with higher probability.
    Bits per band grow with the number of tickers to keep random collisions rare. Skewed buckets are split across
    tasks by salting, never truncated.
    """
    unit_vectors = checkpointed(_build_unit_return_vectors(filled_prices))
    p_mismatch = acos(min_correlation) / pi
    band_bits = max(ceil(log2(max(unit_vectors.count(), 1))), 4)
    n_bands = (
        ceil(log(1 - recall) / log(1 - (1 - p_mismatch) ** band_bits))
        if p_mismatch
        else 1
    )
    max_distance = ceil(
        _SKETCH_BITS * p_mismatch
        + _PREFILTER_STDDEVS * sqrt(_SKETCH_BITS * p_mismatch * (1 - p_mismatch))
    )

    signatures = checkpointed(
        unit_vectors.mapInArrow(
            partial(_compute_lsh_signatures, n_bands, band_bits, seed),
            "ticker string, sketch array<bigint>, buckets array<bigint>",
        )
    )
    left, right = (
        signatures.selectExpr(
            f"ticker AS ticker_{side}",
            f"sketch AS sketch_{side}",
            "posexplode(buckets) AS (band, bucket)",
        )
        for side in "ab"
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    dot_product = "aggregate(zip_with(unit_a, unit_b, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    return (
        salted_join(
            left,
            right.hint("merge"),
            ["band", "bucket"],
            rows_per_task=bucket_rows_per_task,
        )
        .where(f"ticker_a < ticker_b AND {hamming_distance} <= {max_distance}")
        .select("ticker_a", "ticker_b")
        .distinct()
        .join(unit_vectors.toDF("ticker_a", "unit_a"), "ticker_a")
        .join(unit_vectors.toDF("ticker_b", "unit_b"), "ticker_b")
        .selectExpr("ticker_a", "ticker_b", f"least({dot_product}, 1D) AS correlation")
        .where(f"correlation >= {literal(min_correlation)}")
    )
