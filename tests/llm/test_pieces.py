"""Chunk-table encoding and token ID decoding exactly match the SentencePiece library."""

import hashlib
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from brinkwatch.llm import pieces, queries
from tests.llm.support import (
    write_corpus,
    documents,
    sort_rows,
    edge_case_documents,
    make_prose,
)


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def edge_case_texts():
    rng = random.Random(1)
    parts = [" ", " ", " " * 17, "▁", "\n", "\t", "the", "ing", "é", "e\u0301"]
    parts += ["<s>", "<0x41>", "😀", "7", "\ufffd", "\xa0"]
    return [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for doc_id in range(600)
    ]


@pytest.mark.parametrize("block_bytes", [300, pieces.BLOCK_BYTES])
def test_token_ids_match_full_text_encoding(spark, model, library, block_bytes):
    rows = edge_case_documents() + edge_case_texts()
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    actual = pieces.encode(
        documents(spark, rows), model, block_bytes=block_bytes
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_encode_decode_round_trip(spark, model):
    rows = [(1, make_prose(1, 300)), (2, "  two  spaces\n😀 "), (3, "")]
    encoded_df = pieces.encode(
        documents(spark, rows), model, add_begin=False, add_end=False
    )
    with_nulls_df = encoded_df.union(
        spark.sql("VALUES (4L, NULL), (5L, array(int(NULL)))")
    )
    assert sort_rows(pieces.decode(with_nulls_df, model).collect()) == [
        *rows,
        (4, ""),
        (5, ""),
    ]


def test_query_hashes_token_ids_and_decoded_texts(spark, library, tmp_path):
    def compute_digests(text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    actual = queries.sentencepiece_round_trip(
        spark, write_corpus(tmp_path, documents=edge_case_documents())
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in edge_case_documents()
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(model, tmp_path):
    piece = "of▁the".encode()
    (tmp_path / "spanning.model").write_bytes(
        model + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="crosses a white-space marker"):
        pieces.load_model(str(tmp_path / "spanning.model"))
