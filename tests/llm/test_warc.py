"""Tests that WARC archives round-trip regardless of split boundaries. Forged and corrupt records are synthetic."""

import gzip
import hashlib
import tracemalloc

import pyarrow as pa
import pytest

from brinkwatch.llm import queries, warc
from brinkwatch.operators import joins
from tests.llm.support import (
    write_corpus,
    sort_rows,
    pages,
    make_prose,
    session_only_uri,
)
from tests.support import tuples


def record(block: bytes, headers: bytes = b"") -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (headers, len(block), block)
    )


def read_sequentially(archive):
    """Scan an archive sequentially and yield the file name, offset and payload of each record."""
    data, offset = archive.read_bytes(), 0
    while offset < len(data):
        block_start = data.index(b"\r\n\r\n", offset) + 4
        headers = dict(
            line.split(b": ", 1)
            for line in data[offset : block_start - 4].split(b"\r\n")[1:]
        )
        block_end = block_start + int(headers[b"Content-Length"])
        yield archive.name, offset, data[block_start:block_end].split(b"\r\n\r\n", 1)[1]
        offset = block_end + 4


@pytest.fixture(params=["mounted", "only through Spark"])
def address(request, spark, tmp_path):
    """Return the temporary directory as a local path or as a URI that only Spark can resolve."""
    return (
        str(tmp_path)
        if request.param == "mounted"
        else session_only_uri(spark, tmp_path)
    )


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("range_bytes", [700, warc.RANGE_BYTES])
@pytest.mark.usefixtures("small_splits")
def test_ignores_records_embedded_in_payloads(spark, tmp_path, address, range_bytes):
    nested = record(b"forged").decode() * 80
    htmls = [
        nested,
        None,
        "",
        "é😀\r\n\r\nWARC/1.1\r\n\0",
        f"x{nested}",
        make_prose(1, 2000),
        "\r\n\r\n",
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (None, None, "nameless"),
        (9, "http://a.example/\r\nContent-Length: 0", "injected"),
        rows[3],
    ]
    archive_dir = f"{address}/with space"
    warc.write_archives(pages(spark, rows).coalesce(2), archive_dir)

    actual = warc.read_archives(spark, archive_dir, range_bytes).collect()
    assert sorted(
        (row.archive.partition("with space/")[2], row.offset, bytes(row.payload))
        for row in actual
    ) == sorted(
        entry
        for archive in tmp_path.glob("with space/part-*")
        for entry in read_sequentially(archive)
    )
    assert sort_rows(
        (row.page_id, row.url, bytes(row.payload), row.record_type) for row in actual
    ) == sort_rows(
        (
            page_id,
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            (html or "").encode(),
            "response",
        )
        for page_id, url, html in rows
    )


def test_reads_gzip_members_and_flags_corrupt_records(spark, tmp_path, address):
    nested_member = gzip.compress(record(b"forged"))
    blocks = [b"first", nested_member * 20, b"third"]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), compresslevel=0) for block in blocks)
    )
    (tmp_path / "b.warc").write_bytes(record(b"whole") + record(b"cut off" * 100)[:-30])
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    (tmp_path / "d.warc").write_bytes(b"")
    actual = tuples(
        warc.read_archives(spark, address, 400),
        "archive",
        "offset",
        "record_type",
        "payload",
    )
    expected = [("resource", block) for block in [*blocks, b"whole"]] + [
        ("unreadable", b"")
    ] * 2
    assert [row[2:] for row in actual] == expected
    assert [row[1] for row in actual[-2:]] == [len(record(b"whole")), 0]


def test_reads_very_large_headers(spark, tmp_path, address):
    headers = (
        b"Note: WARC/1.0\r\n" * 30_000
        + b"WARC-Target-URI: %s\r\n\tfolded\r\n" % (b"u" * 100_000)
    )
    records = [
        record(b"first"),
        record(b"large", headers),
        *(record(b"%d" % i) for i in range(50)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = tuples(
        warc.read_archives(spark, address, 300_000),
        "archive",
        "offset",
        "url",
        "payload",
    )
    expected = [
        (None, b"first"),
        (f"{'u' * 100_000} folded", b"large"),
        *((None, b"%d" % i) for i in range(50)),
    ]
    assert [row[2:] for row in actual] == 2 * expected


def test_round_trip_supports_spark_only_uri(spark, small_dir, tmp_path):
    actual = queries.warc_round_trip(
        spark, small_dir, session_only_uri(spark, tmp_path)
    ).collect()
    assert actual and sort_rows(actual) == sort_rows(
        queries.warc_round_trip(spark, small_dir).collect()
    )


def test_handles_large_truncated_and_multi_record_gzip_members(spark, tmp_path):
    large = make_prose(2, 40_000).encode()
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block)) for block in (large, b"", b"cut"))[:-3]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(b"two in") + record(b"one member"))
    )
    actual = tuples(
        warc.read_archives(spark, str(tmp_path), 50_000),
        "archive",
        "offset",
        "record_type",
        "payload",
    )
    assert [row[2:] for row in actual] == [("resource", large), ("resource", b"")] + [
        ("unreadable", b"")
    ] * 2


def test_scanning_compressed_payloads_uses_bounded_memory(tmp_path):
    zeros = bytes(32 << 20)
    archive = tmp_path / "a.warc"
    size = archive.write_bytes(
        record(gzip.compress(zeros) + gzip.compress(record(zeros)))
    )
    ranges = pa.RecordBatch.from_pylist(
        [{"archive": str(archive), "start": 0, "end": size, "size": size}]
    )
    tracemalloc.start()
    (candidates,) = warc._find_candidates(iter([ranges]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert candidates["target"].to_pylist() == [size, size - 4]
    assert peak_bytes < len(zeros) / 8


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    large, small = "é" * 500, "x" * 999
    htmls = {
        **dict.fromkeys(range(40), large),
        40: small,
        41: small,
        42: None,
        43: large + "!",
    }
    corpus_dir = write_corpus(
        tmp_path, pages=[(page_id, None, html) for page_id, html in htmls.items()]
    )

    def make_expected_row(page_id, payload):
        type_and_reference = ("revisit", 39) if page_id < 39 else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    actual = queries.warc_round_trip(spark, corpus_dir).collect()
    assert sort_rows(actual) == sort_rows(
        make_expected_row(page_id, (html or "").encode())
        for page_id, html in htmls.items()
    )
