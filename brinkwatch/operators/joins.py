"""Join helpers that handle skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.runtime import checkpointed

BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 32 << 20
ROWS_PER_TASK = 1_000_000
SORTED_ROWS_PER_TASK = 500_000

_COUNTING_BUCKETS = 1 << 14
_BLOOM_FILTER_WORDS = 1 << 19


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to sort ``n_rows`` without spilling, rounded up to a multiple of the core count.

    Spark sizes tasks by compressed bytes, but price history is many times larger in memory.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(-(-n_rows // (cores * SORTED_ROWS_PER_TASK)), 1)


def _fits_broadcast(known: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a materialized table is within ``max_rows`` and the byte limit for variable-length columns."""
    variable_length_cols = [
        name for name, dtype in known.dtypes if re.search("string|binary|array", dtype)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in variable_length_cols))
    )
    n_rows, text_bytes = known.agg(F.count("*"), F.sum(row_bytes)).first()
    return (
        n_rows <= (BROADCAST_ROWS if max_rows is None else max_rows)
        and (text_bytes or 0) <= BROADCAST_TEXT_BYTES
    )


def with_join_hint(known: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Measure a narrow, materialized table and add a broadcast hint, or a sort-merge hint if it is too large."""
    return known.hint("broadcast" if _fits_broadcast(known, max_rows) else "merge")


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint a narrow table and add a join hint based on its size."""
    return with_join_hint(checkpointed(rows), max_rows)


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame | None:
    """Return the keys whose ``count`` exceeds the per-task row limit, or ``None`` if there are none.

    The result has a join hint and gives the number of salt buckets each key needs in ``_shares``.
    """
    salt_counts = counts.selectExpr(
        *keys, f"int(ceil(count / {rows_per_task or ROWS_PER_TASK})) AS _shares"
    )
    hot_keys = checkpointed(salt_counts.where("_shares > 1"))
    return with_join_hint(hot_keys) if hot_keys.count() else None


def find_hot_keys_in_rows(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame | None:
    """Run ``find_hot_keys`` on unaggregated rows. Keys are shuffled for counting only if a hash bucket is oversized."""
    bucket_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), _COUNTING_BUCKETS)).count()
    if (bucket_counts.agg(F.max("count")).first()[0] or 0) <= (
        rows_per_task or ROWS_PER_TASK
    ):
        return None
    return find_hot_keys(rows.groupBy(*keys).count(), keys, rows_per_task)


class SaltedRows:
    """The skewed side of a join, with each hot key split into salt buckets of about ``rows_per_task`` rows.

    The other side's rows for a hot key are replicated to every bucket. The salt is a hash of the row's values,
    so it is deterministic across task retries. Falls back to a regular join if there are no hot keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self._hot = find_hot_keys_in_rows(rows, keys, rows_per_task)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self._hot is None:
            return self.rows.join(other, self.keys, how)
        salted = self._salted(self.rows, "int(pmod(xxhash64(*), coalesce(_shares, 1)))")
        replicated = self._salted(
            other, "explode(sequence(0, coalesce(_shares, 1) - 1))"
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def lookup(self, known: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``join``, but avoid a shuffle if the narrow, materialized lookup table is small enough to broadcast."""
        if _fits_broadcast(known):
            return self.rows.join(F.broadcast(known), self.keys, how)
        return self.join(known.hint("merge"), how)

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        # Fix the partition count: salt buckets grow in the join, so they must not be coalesced based on input size.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = df.join(self._hot, self.keys, "left").selectExpr(
            "* EXCEPT (_shares)", f"{salt_expr} AS _salt"
        )
        return salted.repartition(n_partitions, *self.keys, "_salt")


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``skewed``."""
    return SaltedRows(skewed, keys, rows_per_task).join(other, how)


def lookup_join(
    skewed: DataFrame, known: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if _fits_broadcast(known):
        return skewed.join(F.broadcast(known), list(keys), how)
    return salted_join(skewed, known.hint("merge"), keys, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select a small subset of a large table by semi-joining on all columns of the materialized ``keys_df``.

    If the keys are too large to broadcast, prefilter with a Bloom filter so that few unmatched rows are shuffled.
    """
    keys = keys_df.columns
    if _fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys, "semi")
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {_BLOOM_FILTER_WORDS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    candidates = (
        rows.selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "_word")
        .where(f"(({bitmask}) & ~_bits) = 0")
    )
    return salted_join(
        checkpointed(candidates.select(*rows.columns)),
        keys_df.hint("merge"),
        keys,
        "semi",
    )
