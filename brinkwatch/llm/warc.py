"""Write and read WARC archives (ISO 28500).

Archives are split into byte ranges and read in parallel. A task cannot identify its first record boundary on its own,
because a payload may contain bytes that look like a record. Each task therefore first emits every candidate offset in
its range, along with the offset where the record chain starting there exits the range. Pointer jumping from the start
of the file then selects the reachable candidates, in a number of passes logarithmic in the ranges per file.

Archives can be stored on any file system the session supports; ``byte_ranges`` makes their bytes available to tasks.
"""

import io
import re
import zlib
from collections.abc import Container, Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brinkwatch.functions.sql import exprs
from brinkwatch.llm.byte_ranges import byte_ranges, open_range
from brinkwatch.llm.tables import to_valid_utf8
from brinkwatch.operators.joins import lookup_join
from brinkwatch.runtime import written

RANGE_BYTES = 8 << 20
MIN_REVISIT_BYTES = 1000

_BATCH_BYTES = 4 << 20
_READ_CHUNK_BYTES = 16 << 10

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_VERSION_PREFIX = "WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"

# Maps output columns to WARC header fields. The page ID is an extension field.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "page_id": "warc-page-id",
}
_READ_FIELDS = frozenset(["content-type", *_FIELDS.values()])
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_FIELDS, pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "target": pa.int64()}
)


def _format_header_line(name: str, value: Column | str) -> Column:
    """Format a header line. A null value yields null, which omits the line from the record."""
    return F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit(_LINE_END))


def _record_id(page: Column, payload_hash: Column) -> Column:
    digest = F.md5(F.concat(F.to_json(page), payload_hash))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the largest ID (then URL) is
    stored as a response, and the rest as revisit records that refer to it. Null ``html`` becomes an empty payload,
    a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows produce duplicate
    records, payloads are never truncated, other columns are ignored, and empty input produces an empty archive.
    """
    payload = F.col("payload")
    captures = pages.select(
        F.struct("page_id", "url").alias("page"), to_valid_utf8("html").alias("payload")
    )
    captures = captures.withColumn("identity", F.sha2(payload, 256))
    originals = (
        captures.where(F.octet_length(payload) >= min_revisit_bytes)
        .groupBy("identity")
        .agg(*exprs("max(page) AS original", "count(*) AS copies"))
        .where("copies > 1")
    )
    is_revisit = F.coalesce(F.col("page") != F.col("original"), F.lit(False))
    http_head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE_END}"),
        _format_header_line("Content-Type", "text/html; charset=utf-8"),
        _format_header_line("Content-Length", F.octet_length(payload)),
        F.lit(_LINE_END),
    )
    body = F.when(is_revisit, "").otherwise(payload)
    url = F.expr(
        r"replace(replace(coalesce(page.url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    record = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{_LINE_END}"),
        _format_header_line(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_line(
            "WARC-Record-ID", _record_id(F.col("page"), F.col("identity"))
        ),
        _format_header_line(
            "WARC-Date",
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        ),
        _format_header_line("WARC-Target-URI", url),
        _format_header_line("WARC-Page-ID", F.col("page.page_id")),
        _format_header_line(
            "WARC-Profile",
            F.when(
                is_revisit,
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
        ),
        _format_header_line(
            "WARC-Refers-To",
            F.when(is_revisit, _record_id(F.col("original"), F.col("identity"))),
        ),
        _format_header_line(
            "WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload))
        ),
        _format_header_line("Content-Type", "application/http; msgtype=response"),
        _format_header_line(
            "Content-Length", F.octet_length(http_head) + F.octet_length(body)
        ),
        F.lit(_LINE_END),
        http_head,
        body,
    )
    # Spark's built-in writer commits each task's file exactly once, even if the task is retried.
    records = lookup_join(captures, written(originals), ["identity"], "left").select(
        record.alias("record")
    )
    records.write.text(output_dir, compression="none", lineSep=_RECORD_END.decode())


class _Record(NamedTuple):
    fields: dict[str, str]
    block: bytes
    successor: int


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress the gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_CHUNK_BYTES
            )
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise zlib.error("The member is cut off")
        return 0

    def end(self) -> int:
        """Return the offset just past the member. Only valid once the member has been fully read."""
        return self._stream.tell() - len(self._inflater.unused_data)


def _read_header(
    stream: BinaryIO, field_names: Container[str]
) -> dict[str, str] | None:
    """Parse the content length and ``field_names`` from the header at the current position; ``None`` if malformed.

    Headers can be arbitrarily large, so they are read in chunks and all other fields are discarded.
    """
    if not _VERSION.fullmatch(stream.read(_VERSION_BYTES)):
        return None
    values, name, at_line_start = {"content-length": bytearray()}, None, True
    while (
        chunk := stream.readline(_READ_CHUNK_BYTES)
    ) != _LINE_END.encode() or not at_line_start:
        if not chunk or len(values["content-length"]) > _READ_CHUNK_BYTES:
            return None
        is_new_field = at_line_start and (
            name is None or not chunk.startswith((b" ", b"\t"))
        )
        at_line_start = chunk.endswith(b"\n")
        if is_new_field:
            name, colon, chunk = chunk.partition(b":")
            if not colon:
                return None
            if (
                name := name.decode(errors="replace").lower()
            ) in field_names or name in values:
                values[name] = bytearray()
        if name in values:
            values[name] += chunk
    unfolded = (
        b" ".join(line.strip() for line in value.split(b"\n")).strip()
        for value in values.values()
    )
    fields = {
        name: value.decode(errors="replace") for name, value in zip(values, unfolded)
    }
    return fields if re.fullmatch("[0-9]{1,18}", fields["content-length"]) else None


def _read_plain_record(
    stream: BinaryIO, file_size: int, with_block: bool
) -> _Record | None:
    if (fields := _read_header(stream, _READ_FIELDS if with_block else ())) is None:
        return None
    length = int(fields["content-length"])
    if (next_offset := stream.tell() + length + len(_RECORD_END)) > file_size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(next_offset - len(_RECORD_END))
    # A task given only its range's bytes cannot check a terminator beyond them, so defer that until the record is read.
    terminator = stream.read(len(_RECORD_END))
    return (
        _Record(fields, block, next_offset)
        if terminator == _RECORD_END or not (terminator or with_block)
        else None
    )


def _read_gzipped_record(stream: BinaryIO, with_block: bool) -> _Record | None:
    """Read a gzip member if it holds exactly one record. Non-WARC data is rejected after its first bytes."""
    member = _GzipMemberReader(stream)
    reader, chunks = io.BufferedReader(member), []
    try:
        if (fields := _read_header(reader, _READ_FIELDS if with_block else ())) is None:
            return None
        remaining_bytes = int(fields["content-length"])
        while chunk := reader.read(min(remaining_bytes, _READ_CHUNK_BYTES)):
            remaining_bytes -= len(chunk)
            if with_block:
                chunks.append(chunk)
        has_valid_end = reader.read(len(_RECORD_END) + 1) == _RECORD_END
    except zlib.error:
        return None
    return _Record(fields, b"".join(chunks), member.end()) if has_valid_end else None


def _read_record_at(
    stream: BinaryIO, offset: int, file_size: int, with_block: bool
) -> _Record | None:
    """Read the plain or individually gzipped record at ``offset``, or return ``None`` if there is no valid record."""
    stream.seek(offset)
    is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    return (
        _read_gzipped_record(stream, with_block)
        if is_gzipped
        else _read_plain_record(stream, file_size, with_block)
    )


def _find_start_offsets(data: bytes) -> Iterator[int]:
    """Yield the offsets at which a gzip member or a plain record may start.

    A version marker can appear mid-line, e.g. after a gzip member. It is then accepted only if it is the first since a
    blank line. Later ones would be inside that record's header, so skipping them avoids parsing a header repeatedly.
    """
    yield from (match.start() for match in re.finditer(_GZIP_MAGIC, data))
    prev_start = None
    for start in (match.start() for match in _VERSION.finditer(data)):
        if (
            prev_start is None
            or data.startswith(b"\n", start - 1)
            or data.find(_RECORD_END, prev_start, start) >= 0
        ):
            yield start
        prev_start = start


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def _find_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record offset with the first offset in its chain that is not a candidate in its range."""
    for byte_range in _iter_rows(ranges):
        start, end, targets = byte_range["start"], byte_range["end"], {}
        with open_range(byte_range) as stream:
            stream.seek(start)
            offsets = (
                start + pos
                for pos in _find_start_offsets(
                    stream.read(end - start + _VERSION_BYTES)
                )
            )
            for offset in sorted(offset for offset in offsets if offset < end):
                if record := _read_record_at(
                    stream, offset, byte_range["size"], with_block=False
                ):
                    targets[offset] = record.successor
        for offset in reversed(targets):
            targets[offset] = targets.get(targets[offset], targets[offset])
        yield pa.record_batch(
            [
                [byte_range["archive"]] * len(targets),
                list(targets),
                list(targets.values()),
            ],
            _CANDIDATE_SCHEMA,
        )


def _find_reachable_offsets(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return the ``(archive, offset)`` pairs reachable from offset 0. Each pointer-jumping pass doubles the hops."""
    entry_offsets = candidates.selectExpr(
        "archive", "explode(array(0L, target)) AS offset"
    ).distinct()
    nodes = entry_offsets.join(candidates, ["archive", "offset"], "left").selectExpr(
        "*", "offset = 0 AS reached"
    )
    for _ in range(max_hops.bit_length()):
        nodes = written(nodes)
        next_hops = nodes.selectExpr("archive", "offset AS target", "target AS beyond")
        nodes = (
            nodes.join(next_hops, ["archive", "target"], "left")
            .selectExpr(
                "archive",
                "reached",
                "stack(2, offset, beyond, target, NULL) AS (offset, beyond)",
            )
            .where("offset IS NOT NULL")
            .groupBy("archive", "offset")
            .agg(*exprs("max(beyond) AS target", "max(reached) AS reached"))
        )
    return nodes.where("reached").select("archive", "offset")


def _iter_range_records(byte_range: dict) -> Iterator[dict]:
    offset = byte_range["start"]
    with open_range(byte_range) as stream:
        while offset < byte_range["end"]:
            location = {"archive": byte_range["archive"], "offset": offset}
            if (
                record := _read_record_at(
                    stream, offset, byte_range["size"], with_block=True
                )
            ) is None:
                yield location | {"record_type": "unreadable", "payload": b""}
                return
            http_head, payload = None, record.block
            if record.fields.get("content-type", "").startswith("application/http"):
                http_head, _, payload = record.block.partition(_RECORD_END)
                http_head = http_head.decode("latin-1")
            fields = {
                column: record.fields.get(name) for column, name in _FIELDS.items()
            }
            yield location | fields | {"http_head": http_head, "payload": payload}
            offset = record.successor


def _read_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in (
        row
        for byte_range in _iter_rows(ranges)
        for row in _iter_range_records(byte_range)
    ):
        rows.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes | str)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read one row per record under ``path``, with its location, main header fields, ``http_head`` and ``payload``.

    Archives may be uncompressed or gzipped per record. A truncated or corrupt archive ends with an ``unreadable``
    row that gives the failing offset. Headers and payloads can be any size, and only the blocks of reachable records
    are decompressed into memory. Empty files and directories produce no rows.
    """
    ranges = byte_ranges(spark, path, range_bytes, _VERSION_PREFIX)
    candidates = written(
        ranges.whole().mapInArrow(
            _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    aligned_ranges = ranges.from_offsets(
        _find_reachable_offsets(candidates, ranges.most_per_file - 1)
    )
    records = aligned_ranges.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response each revisit refers to; null for other records."""
    referenced_ids = (
        records.where("record_type = 'revisit'").select("refers_to").distinct()
    )
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = written(
        responses.join(referenced_ids, "refers_to").dropDuplicates(["refers_to"])
    )
    revisits = lookup_join(
        records.where("refers_to IS NOT NULL"), originals, ["refers_to"], "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
