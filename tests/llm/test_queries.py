"""End-to-end tests of the queries and pipeline on corpus directories. Toxic terms and credentials are synthetic."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from brinkwatch.llm import pieces, queries
from brinkwatch.llm.statements import get_statements
from brinkwatch.llm.tables import read_table
from brinkwatch.runtime import written
from tests.llm.support import (
    write_corpus,
    sort_rows,
    edge_case_documents,
    make_private_key,
    make_prose,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", get_statements())
def test_query_matches_duckdb_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(
                str(Path(small_dir, f"{table}.parquet"))
            ).create_view(table)
        assert_same_rows(
            getattr(queries, name)(spark, small_dir),
            pa.table(connection.sql(get_statements()[name])),
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.sentencepiece_round_trip,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.secret_findings,
        queries.benchmark_contamination,
        queries.warc_round_trip,
        queries.toxicity_scores,
        queries.duplicate_classes,
        queries.page_texts,
        queries.license_findings,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_pipeline_stage_transforms_expected_rows(spark, tmp_path):
    benchmark_text = make_prose(1, 30)
    clean_rows = [(doc_id, make_prose(doc_id, 60)) for doc_id in range(100, 300)]
    toxic_rows = [
        (doc_id, f"{make_prose(doc_id, 30)} snarg {make_prose(doc_id + 500, 30)}")
        for doc_id in range(300, 330)
    ]
    duplicate_rows = [(400, clean_rows[0][1]), (401, f"{clean_rows[1][1]} more")]
    contaminated_row = (402, f"{make_prose(2, 40)} {benchmark_text}")
    secret_row = (403, "log in with password=hunter2hunter2 today")
    rows = [
        *edge_case_documents(),
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        contaminated_row,
        secret_row,
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean_rows + toxic_rows]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = written(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_by_stage[name] = sort_rows(
            input_df.exceptAll(docs_df).select("doc_id", "text").collect()
        )
    blank_or_duplicate_rows = [(-19, ""), (-18, " \t\r\n"), (-50, make_prose(998, 40))]
    assert removed_by_stage == {
        "toxicity": toxic_rows,
        "near_dedup": sort_rows(duplicate_rows + blank_or_duplicate_rows),
        "decontamination": [contaminated_row],
        "secret_scans": [secret_row],
    }
    tokenizer = SentencePieceProcessor(model_proto=pieces.load_model())
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.packed_ids, "<u4").tolist()))
        for row in token_rows
    ]
    assert len(decoded) == docs_df.count()
    assert {*clean_rows, (403, "log in with [SECRET] today")} <= set(decoded)


def test_pipeline_redacts_private_key_before_tokenization(spark, tmp_path):
    text = make_prose(1, 200)
    key = make_private_key(1, 1190)
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, text), (2, f"{text} more"), (3, key), (4, None)]
    )
    tokenizer = SentencePieceProcessor(model_proto=pieces.load_model())
    redacted_key = "\n".join([key.splitlines()[0], "[SECRET]", key.splitlines()[-1]])
    token_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    actual = {
        row.doc_id: np.frombuffer(row.packed_ids, "<u4").tolist() for row in token_rows
    }
    assert actual == dict(
        zip(
            [1, 3, 4],
            tokenizer.encode([text, redacted_key, ""], add_bos=True, add_eos=True),
        )
    )
