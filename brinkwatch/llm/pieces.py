"""SentencePiece encoding with corpus-wide chunk deduplication, and decoding.

No piece crosses from one word into the next word's whitespace marker, so a text's token ids are the concatenated ids of
its marker-prefixed words ("chunks"). Each distinct chunk in the corpus is therefore tokenized once:

1. Texts are batched into blocks of bounded size. Each block dictionary-encodes its chunks.
2. The distinct chunks are hash-partitioned into buckets as requests. Each bucket tokenizes its distinct chunks and
   emits one response per request.
3. Responses are joined back to the stored blocks, which are not shuffled again, and ids are assembled by position.

Each word is shuffled at most once per block, regardless of frequency. Chunk lists are compressed because one row per
word would shuffle several times the size of the corpus.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from brinkwatch.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    map_slices,
    lengths_to_offsets,
    pack_ints,
    slice_batches,
    unpack_ints,
)
from brinkwatch.llm.tables import write_bucketed, texts

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 16 << 20

_WORD_BOUNDARY_MARKER = "▁"
_TEXTS_PER_BATCH = 256

# There is one bucket per shuffle partition. Its cache is cleared above this size, which only costs recomputation.
_CHUNKS_PER_BUCKET = 1_000_000

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# Appending this protobuf message to a model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_BLOCK_SCHEMA = {
    "doc_ids": "array<bigint>",
    "chunk_counts": "binary",
    "positions": "binary",
    "chunk_buckets": "binary",
    "requests": "array<struct<bucket: int, chunks: binary>>",
}
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "lengths": pa.binary(),
        "ids": pa.binary(),
    }
)


def load_model(path: str | None = None) -> bytes:
    """Read a model file, by default from ``TOKENIZER_DIR``. Raise ``ValueError`` if any piece spans multiple words."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    for piece in map(processor.id_to_piece, range(len(processor))):
        if re.search(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}", piece):
            raise ValueError(
                f"The piece {piece!r} crosses a white-space marker, so words cannot be encoded alone"
            )
    return model


def _split_chunks(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts at the start of each run of markers. Return the chunks and the chunk count per text."""
    data, text_offsets = to_bytes_and_offsets(normalized)
    first, second, third = _WORD_BOUNDARY_MARKER.encode()
    is_start = np.zeros(len(data) + 3, bool)
    is_start[: len(data[2:])] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_start[3:] &= ~is_start[:-3]
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return from_bytes_and_offsets(data, offsets, pa.binary()), np.diff(
        np.searchsorted(offsets, text_offsets)
    )


def _factorize_chunks(
    model: bytes, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct chunks, the dictionary index at each position, and the chunk count per text."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    dictionary, positions, counts = {}, [], []
    for batch in slice_batches([docs]):
        normalized = pa.array(
            [normalize(text.as_py()) for text in batch["text"].cast(pa.binary())],
            pa.binary(),
        )
        chunks, batch_counts = _split_chunks(normalized)
        encoded = chunks.dictionary_encode()
        block_codes = [
            dictionary.setdefault(chunk, len(dictionary))
            for chunk in encoded.dictionary.to_numpy(False)
        ]
        positions.append(np.array(block_codes, np.uint32)[encoded.indices.to_numpy()])
        counts.append(batch_counts)
    return (
        np.fromiter(dictionary, object, len(dictionary)),
        np.concatenate(positions),
        np.concatenate(counts),
    )


def _build_block(model: bytes, n_buckets: int, docs: pa.RecordBatch) -> dict:
    distinct_chunks, positions, counts = _factorize_chunks(model, docs)
    buckets = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, distinct_chunks), np.int64, len(distinct_chunks)
        )
        % n_buckets
    )
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    requests = [
        {"bucket": bucket, "chunks": zstandard.compress(_SEPARATOR.join(chunks))}
        for bucket, chunks in zip(
            bucket_ids.tolist(), np.split(distinct_chunks[order], starts[1:])
        )
    ]
    return {
        "doc_ids": [docs["doc_id"].to_pylist()],
        "chunk_counts": [pack_ints(counts)],
        "positions": [pack_ints(positions)],
        "chunk_buckets": [pack_ints(buckets)],
        "requests": [requests],
    }


def _encode_blocks(docs: DataFrame, model: bytes, block_bytes: int) -> DataFrame:
    """Return one row per block of texts, with the token ids of all its distinct chunks."""

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION).encode
        cache: dict[bytes, bytes] = {}
        for batch in requests:
            rows = batch.to_pylist()
            for row in rows:
                if len(cache) > _CHUNKS_PER_BUCKET:
                    cache.clear()
                chunks = zstandard.decompress(row.pop("chunks")).split(_SEPARATOR)
                cache |= {
                    chunk: np.array(tokenize(chunk), "<u4").tobytes()
                    for chunk in chunks
                    if chunk not in cache
                }
                encoded_chunks = [cache[chunk] for chunk in chunks]
                row["lengths"] = pack_ints([len(ids) // 4 for ids in encoded_chunks])
                row["ids"] = pack_ints(np.frombuffer(b"".join(encoded_chunks), "<u4"))
            yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)

    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    raw_blocks = map_slices(
        texts(docs),
        partial(_build_block, model, n_buckets),
        _BLOCK_SCHEMA,
        size=block_bytes,
    )
    # Materialize the blocks so that requests and responses use the same block ids even if a task is retried.
    blocks = write_bucketed(
        raw_blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    responses = (
        blocks.select("block", F.inline("requests"))
        .groupBy("bucket")
        .applyInArrow(
            encode_bucket, "block bigint, bucket int, lengths binary, ids binary"
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "lengths", "ids")).alias("answers"))
    )
    return blocks.drop("requests").join(responses.hint("merge"), "block", "left")


def _chunk_ids(block: dict) -> pa.ListArray:
    """Return the token ids of a block's distinct chunks, in dictionary order."""
    responses = sorted(block["answers"] or [], key=lambda response: response["bucket"])
    lengths, ids = (
        np.concatenate(
            [
                np.empty(0, np.int32),
                *(unpack_ints(response[field]) for response in responses),
            ]
        )
        for field in ("lengths", "ids")
    )
    request_order = np.argsort(unpack_ints(block["chunk_buckets"]), kind="stable")
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        np.argsort(request_order)
    )


def _assemble_doc_ids(
    before: list[int], after: list[int], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand encoded blocks into one row of ``doc_id`` and ``ids`` per document."""
    before, after = np.array(before, np.int32), np.array(after, np.int32)
    for (block,) in (
        batch.slice(row, 1).to_pylist()
        for batch in blocks
        for row in range(batch.num_rows)
    ):
        lookup = _chunk_ids(block)
        positions = np.split(
            unpack_ints(block["positions"]),
            np.cumsum(unpack_ints(block["chunk_counts"]))[:-1],
        )
        for start in range(0, len(positions), _TEXTS_PER_BATCH):
            rows = slice(start, start + _TEXTS_PER_BATCH)
            ids = [
                np.concatenate([before, lookup.take(codes).flatten().to_numpy(), after])
                for codes in positions[rows]
            ]
            doc_ids = pa.array(block["doc_ids"][rows], pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": pa.array(ids, pa.list_(pa.int32()))}
            )
        pa.default_memory_pool().release_unused()


def _make_id_assembler(model: bytes, add_begin: bool, add_end: bool) -> partial:
    processor = SentencePieceProcessor(model_proto=model)
    return partial(
        _assemble_doc_ids,
        processor.encode("", add_bos=add_begin),
        processor.encode("", add_eos=add_end),
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    sequences = ids.to_numpy(zero_copy_only=False)
    return pa.array(
        ["" if seq is None else processor.decode(seq.tolist()) for seq in sequences],
        pa.string(),
    )


def encode(
    docs: DataFrame,
    model: bytes,
    add_begin: bool = True,
    add_end: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to SentencePiece's encoding of the full ``text``.

    Null or empty text yields only the BOS and EOS ids. A text longer than ``block_bytes`` gets its own block.
    Null and duplicate document ids pass through, other columns are ignored, and empty input returns no rows.
    """
    blocks = _encode_blocks(docs, model, block_bytes)
    return blocks.mapInArrow(
        _make_id_assembler(model, add_begin, add_end), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null ids are skipped and null arrays yield empty text."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_ids(processor, batch["ids"]),
                }
            )

    compacted = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "array_compact(ids) AS ids"
    )
    return compacted.mapInArrow(decode_batches, "doc_id bigint, text string")


def round_trip(
    docs: DataFrame, model: bytes, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode with BOS and EOS ids and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, matching the training shard format.
    """
    assemble_ids = _make_id_assembler(model, add_begin=True, add_end=True)

    def pack_and_decode(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in assemble_ids(blocks):
            packed = [
                ids.astype("<u4").tobytes()
                for ids in batch["ids"].to_numpy(zero_copy_only=False)
            ]
            decoded = _decode_ids(processor, batch["ids"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "packed_ids": packed, "decoded": decoded}
            )

    blocks = _encode_blocks(docs, model, block_bytes)
    return blocks.mapInArrow(
        pack_and_decode, "doc_id bigint, packed_ids binary, decoded string"
    )
