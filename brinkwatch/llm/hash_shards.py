"""Tables of 64-bit hashes with integer counts, sharded by hash range.

Hashes are shuffled between tasks as packed rows. A packed row holds all the sorted hashes that one block of texts has
for one shard, delta-encoded, plus a single byte for each count that fits in one. This takes about seven bytes per hash,
compared with over thirty for one row per hash.

On disk, a shard is an Arrow file of sorted hashes and their dictionary-encoded count vectors. Spark writes and lists
these files, so they can be stored on any file system that it supports. Tasks memory-map them if the directory is
mounted locally, and otherwise receive their bytes from Spark.
"""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    mix64,
    factorize,
)

HASH_FIELDS = {"low_gaps": pa.binary(), "high_gaps": pa.binary()}
COUNT_FIELDS = {"small": pa.binary(), "large": pa.binary()}

# The two high bytes of a delta are nearly always zero. Storing them separately lets shuffle compression remove them.
_DELTA_DTYPE = np.dtype([("low_gaps", "V6"), ("high_gaps", "V2")])

# Escape byte in ``small``: the actual count is the next value in ``large``.
_ESCAPE = 255


class Shard(NamedTuple):
    """Sorted ``hashes``, their dictionary indices (``numbers``) and the distinct rows of counts (``combinations``)."""

    hashes: np.ndarray
    numbers: np.ndarray
    combinations: np.ndarray

    def tallies_of(self, query_hashes: np.ndarray) -> np.ndarray:
        """Look up the row of counts for each hash, returning zeros for hashes that are not in the shard."""
        positions = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        counts = self.combinations.take(self.numbers[positions], axis=0)
        counts[self.hashes[positions] != query_hashes] = 0
        return counts


def split_by_shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted hashes. Return the non-empty shard ids, and their start offsets plus the end offset."""
    lower_bounds = (
        (np.arange(n_shards, dtype=np.uint64) << 32) + (n_shards - 1)
    ) // n_shards << 32
    offsets = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
    shard_ids = np.flatnonzero(np.diff(offsets))
    return shard_ids.astype(np.int32), np.append(offsets[shard_ids], len(hashes))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes_and_offsets(
        np.ascontiguousarray(values).view(np.uint8),
        offsets * values.itemsize,
        pa.binary(),
    )


def _from_binary_column(
    packed: pa.Table, column: str, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(packed[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode hashes into the ``HASH_FIELDS`` columns, split into rows at ``offsets``. No row may be empty."""
    deltas = np.empty(len(hashes), "<u8")
    np.subtract(hashes[1:], hashes[:-1], out=deltas[1:])
    deltas[offsets[:-1]] = hashes[offsets[:-1]]
    return {
        name: _to_binary_array(deltas.view(_DELTA_DTYPE)[name], offsets)
        for name in _DELTA_DTYPE.names
    }


def unpack_hashes(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into their concatenated hashes and the row offsets."""
    (low, offsets), (high, _) = (
        _from_binary_column(packed, name, _DELTA_DTYPE[name])
        for name in _DELTA_DTYPE.names
    )
    delta_parts = np.empty(len(low), _DELTA_DTYPE)
    delta_parts["low_gaps"], delta_parts["high_gaps"] = low, high
    deltas = delta_parts.view("<u8")
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return np.cumsum(deltas, out=deltas), offsets


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode one count vector per hash into the ``COUNT_FIELDS`` columns, split into rows at ``offsets``."""
    values = counts.ravel()
    offsets = offsets * counts.shape[1]
    escaped = np.flatnonzero(values >= _ESCAPE)
    small = values.astype(np.uint8)
    large = values[escaped].astype("<i8")
    small[escaped] = _ESCAPE
    return {
        "small": _to_binary_array(small, offsets),
        "large": _to_binary_array(large, np.searchsorted(escaped, offsets)),
    }


def unpack_counts(packed: pa.Table, width: int) -> np.ndarray:
    """Decode packed rows into a count matrix with ``width`` columns, in a dtype that no sum of them overflows."""
    (small, _), (large, _) = _from_binary_column(
        packed, "small", "u1"
    ), _from_binary_column(packed, "large", "<i8")
    values = small.astype(
        np.int32 if _ESCAPE * len(small) + large.sum() < 1 << 31 else np.int64
    )
    values[small == _ESCAPE] = large
    return values.reshape(-1, width)


def _serialize_shard(packed_row: pa.Table) -> pa.Buffer:
    hashes, _ = unpack_hashes(packed_row)
    counts = unpack_counts(packed_row, 1).reshape(len(hashes), -1)
    digests = np.zeros(len(hashes), np.uint64)
    for column in counts.T:
        digests = mix64(digests + column.astype(np.uint64) + 1)
    codes = factorize(digests)
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    dictionary = pa.FixedSizeListArray.from_arrays(
        counts[first_indices].ravel(), counts.shape[1]
    )
    encoded = pa.DictionaryArray.from_arrays(
        codes.astype(np.min_scalar_type(len(first_indices) - 1)), dictionary
    )
    batch = pa.record_batch({"hash": hashes, "tallies": encoded})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def write_shards(packed: DataFrame, directory: str) -> None:
    """Write shard files to a new directory, given one packed row per ``shard`` with all its hashes and counts."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed_row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            content = np.frombuffer(_serialize_shard(pa.table(packed_row)), np.uint8)
            yield pa.record_batch(
                {
                    "shard": packed_row["shard"],
                    "content": _to_binary_array(content, np.array([0, len(content)])),
                }
            )

    # The text writer passes bytes through unchanged, and the newline it appends falls after the Arrow stream's end.
    contents = packed.mapInArrow(
        serialize_batches, "shard int, content binary"
    ).selectExpr("shard", "string(content)")
    contents.write.partitionBy("shard").text(directory, compression="none")


def shard_sources(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per shard file with its partition columns, ``path`` and ``content`` (null if mounted locally)."""
    files = (
        spark.read.format("binaryFile")
        .load(directory)
        .drop("modificationTime", "length")
    )
    is_mounted = urlsplit(files.select("path").first().path).scheme == "file"
    return (
        files.withColumn("content", F.lit(None).cast("binary")) if is_mounted else files
    )


def open_shard(source: pa.Table) -> Shard:
    """Open the shard for one row of ``shard_sources``. Its arrays are zero-copy views of the file."""
    if source["content"][0].is_valid:
        stream = source["content"][0].as_py()
    else:
        stream = pa.memory_map(source["path"][0].as_py().removeprefix("file:"))
    hashes, counts = pa.ipc.open_stream(stream).read_next_batch().columns
    dictionary = (
        counts.dictionary.flatten().to_numpy().reshape(len(counts.dictionary), -1)
    )
    return Shard(hashes.to_numpy(), counts.indices.to_numpy(), dictionary)
