"""Parallel byte-range reads of large files on any file system available to the Spark session.

A range is a row with the file's path (``archive``) and ``size``, and the range's ``start`` and ``end`` offsets. When
PyArrow can open the files, tasks seek into them directly, so no file content is materialized or shuffled. Otherwise,
such as with mount tables or credentials only Spark has, Spark's readers prefetch each range into a ``content`` column.
"""

import io
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brinkwatch.runtime import create_scratch_dir, written

_RANGES_PER_TASK = 16

# Spark's text reader would decompress gzip files, so they are read whole as binary instead.
_IS_GZIPPED = r"_metadata.file_name RLIKE r'\.gz(ip)?$'"
_ARCHIVE_COLUMNS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS archive",
    "_metadata.file_size AS size",
)

_CHUNK_SCHEMA = pa.schema(
    {
        "archive": "string",
        "size": "int64",
        "split": "int64",
        "number": "int64",
        "content": "binary",
    }
)
_CHUNK_KEY = ["archive", "split", "number"]


class _RangeBuffer(io.BytesIO):
    """In-memory buffer for a byte range, addressed by absolute file offsets."""

    def __init__(self, content: bytes, start: int) -> None:
        super().__init__(content)
        self._start = start

    def seek(self, offset: int) -> int:
        return super().seek(offset - self._start) + self._start

    def tell(self) -> int:
        return super().tell() + self._start


def _open_file(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@")
    )
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 18)


def open_range(byte_range: dict) -> BinaryIO:
    """Open a stream addressed by absolute file offsets. For a prefetched range, EOF is the end of the range."""
    return (
        _RangeBuffer(byte_range["content"], byte_range["start"])
        if "content" in byte_range
        else _open_file(byte_range["archive"])
    )


class SeekableRanges:
    """Fixed-size byte ranges of files that tasks open directly."""

    def __init__(self, files: DataFrame, range_bytes: int) -> None:
        self._range_bytes = range_bytes
        starts = files.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
        )
        self._ranges = written(
            starts.selectExpr("*", f"least(start + {range_bytes}, size) AS end")
        )
        n_ranges, max_start = self._ranges.agg(F.count("*"), F.max("start")).first()
        self._tasks = max(
            files.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_ranges / _RANGES_PER_TASK),
        )
        self.most_per_file = (max_start or 0) // range_bytes + 1

    def whole(self) -> DataFrame:
        """Return all ranges."""
        return self._ranges.repartition(self._tasks)

    def from_offsets(self, offsets: DataFrame) -> DataFrame:
        """Return the ranges that contain a file start or an ``(archive, offset)``, each starting at its first one."""
        range_start = F.expr(f"offset - offset % {self._range_bytes} AS start")
        first_offsets = offsets.groupBy("archive", range_start).agg(
            F.min("offset").alias("entry")
        )
        return (
            self._ranges.join(first_offsets, ["archive", "start"], "left")
            .withColumn("start", F.expr("IF(start = 0, 0L, entry)"))
            .where("start IS NOT NULL")
            .repartition(self._tasks)
        )


def _join_lines(
    range_bytes: int, opening: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble the text reader's lines into chunks of about ``range_bytes``. Each file gains a trailing newline."""
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    for (archive, size, split_start), split_lines in groupby(
        lines, lambda line: line[:-1]
    ):
        content, line_number = bytearray(), 0
        for line_number, (*_, value) in enumerate(split_lines):
            if len(content) >= range_bytes:
                yield pa.record_batch(
                    [
                        [archive],
                        [size],
                        [split_start],
                        [line_number - 1],
                        [bytes(content)],
                    ],
                    _CHUNK_SCHEMA,
                )
                content.clear()
            content += (opening if split_start or line_number else b"") + value + b"\n"
        yield pa.record_batch(
            [[archive], [size], [split_start], [line_number], [bytes(content)]],
            _CHUNK_SCHEMA,
        )


def _materialize_chunks(chunks: DataFrame) -> DataFrame:
    """Materialize like ``written``, but check sizes after every row so large rows don't bloat Parquet row groups."""
    path = f"{create_scratch_dir(chunks.sparkSession)}/pieces"
    parquet_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    chunks.write.options(**parquet_options).parquet(path, compression="zstd")
    return chunks.sparkSession.read.schema(chunks.schema).parquet(path)


class PrefetchedRanges:
    """Byte ranges materialized from Spark's input splits. All but the first in each file start with ``opening``."""

    def __init__(
        self, spark: SparkSession, path: str, range_bytes: int, opening: str
    ) -> None:
        lines = spark.read.text(path, lineSep=f"\n{opening}").where(
            f"NOT {_IS_GZIPPED}"
        )
        lines = lines.selectExpr(
            *_ARCHIVE_COLUMNS, "_metadata.file_block_start", "binary(value)"
        )
        uncompressed = lines.mapInArrow(
            partial(_join_lines, range_bytes, opening.encode()),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        gzipped = (
            spark.read.format("binaryFile")
            .load(path)
            .where(_IS_GZIPPED)
            .where("length > 0")
        )
        chunks = uncompressed.unionByName(
            gzipped.selectExpr(
                *_ARCHIVE_COLUMNS, "0L AS split", "0L AS number", "content"
            )
        )
        self._pieces = _materialize_chunks(
            chunks.selectExpr("*", "bigint(length(content)) AS length")
        )

        cumulative_length = (
            "sum(length) OVER (PARTITION BY archive ORDER BY split, number)"
        )
        bounds = (
            f"{cumulative_length} - length AS start",
            f"least({cumulative_length}, size) AS end",
        )
        self._ranges = written(self._pieces.selectExpr(*_CHUNK_KEY, *bounds))
        self.most_per_file = (
            self._ranges.groupBy("archive").count().agg(F.max("count")).first()[0] or 1
        )

    def _with_content(self, ranges: DataFrame) -> DataFrame:
        return self._pieces.join(ranges, _CHUNK_KEY).withColumn(
            "content", F.expr("substr(content, 1, end - start)")
        )

    def whole(self) -> DataFrame:
        """Return all ranges."""
        return self._with_content(self._ranges)

    def from_offsets(self, offsets: DataFrame) -> DataFrame:
        """Re-split files so ranges begin at a file start or at the first ``(archive, offset)`` in an original range."""
        window_spec = "PARTITION BY archive ORDER BY start, offset NULLS FIRST"
        boundaries = self._ranges.unionByName(
            offsets.selectExpr("*", "offset AS start"), allowMissingColumns=True
        )
        ranges_with_entry = written(
            boundaries.selectExpr(
                "*", f"lead(offset) IGNORE NULLS OVER ({window_spec}) AS next"
            )
            .where("offset IS NULL")
            .selectExpr(
                "*",
                "CASE WHEN start = 0 THEN 0L WHEN next < end THEN next END AS entry",
            )
            .selectExpr(
                "*", f"lag(entry) IGNORE NULLS OVER ({window_spec}) AS last_entry"
            )
            .where("next IS NOT NULL OR start = 0")
        )
        head = "substr(content, 1, coalesce(entry, end) - start)"
        tail = "substr(content, entry - start + 1)"
        concat_expr = "aggregate(sort_array(collect_list(struct(start, part))).part, X'', (done, part) -> done || part)"
        return (
            self._with_content(ranges_with_entry)
            .selectExpr(
                "archive",
                "size",
                "start",
                f"stack(2, last_entry, {head}, entry, {tail}) AS (owner, part)",
            )
            .where("owner IS NOT NULL")
            .groupBy("archive", "size", "owner")
            .agg(F.expr(f"{concat_expr} AS content"))
            .selectExpr(
                "archive",
                "size",
                "owner AS start",
                "owner + length(content) AS end",
                "content",
            )
        )


def byte_ranges(
    spark: SparkSession, path: str, range_bytes: int, opening: str
) -> SeekableRanges | PrefetchedRanges:
    """Split the files under ``path`` into ranges of about ``range_bytes``.

    Lines starting with ``opening`` must occur frequently, since prefetched ranges can only be split there.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS archive", "length AS size")
        .where("size > 0")
    )
    try:
        for sample_file in files.take(1):
            _open_file(sample_file.archive).close()
    except (OSError, pa.ArrowException):
        return PrefetchedRanges(spark, path, range_bytes, opening)
    return SeekableRanges(files, range_bytes)
