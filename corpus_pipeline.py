"""Training data pipeline: toxicity filtering, near-deduplication, decontamination, secret redaction, tokenization.

Each stage takes the Spark session, the previous stage's output and the directory containing the other tables. Its
output is materialized in the shared directory, so a downstream failure never recomputes it.

All stages process texts of any length without truncation and return empty output for empty input. All but the last
pass extra columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.llm import (
    decontamination,
    near_duplicates,
    pieces,
    secret_scan,
    toxicity,
)
from brinkwatch.llm.queries import compute_token_digests, read_training_labels
from brinkwatch.llm.tables import read_table
from brinkwatch.runtime import written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop the documents it flags.

    Null and empty texts are kept, documents scoring exactly at the threshold are dropped, and duplicate rows are scored
    individually. If the labels are uninformative, a warning is logged and all documents are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_on_documents(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, identical rows are duplicates, and the similarity threshold is inclusive.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents. Null, empty and secret-free texts are unchanged."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids as ``packed_ids``, with digests to verify the ids and decoded text.

    A null or empty text yields only the BOS and EOS ids, and duplicate rows each produce an output row.
    """
    return compute_token_digests(
        pieces.round_trip(docs, pieces.load_model()), "packed_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in order to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
