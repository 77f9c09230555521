"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.llm import (
    decontamination,
    html_text,
    language_model,
    licenses,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
    toxicity,
    urls,
    warc,
)
from brinkwatch.llm.tables import read_table
from brinkwatch.runtime import create_scratch_dir, written

URL_RULES = (
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)

# Hold out a quarter of the documents from training so their labels can be used to evaluate the toxicity tagger.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"

# Hold out a seventh of the documents from the n-gram counts to measure perplexity on unseen text.
EXCLUDED_FROM_COUNTS = "crc32(string(doc_id)) % 7 <=> 2"


def compute_token_digests(round_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and any ``extra_columns``."""
    return round_trips.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_columns,
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return compute_token_digests(
        pieces.round_trip(
            read_table(spark, data_dir, "documents"), pieces.load_model(model_path)
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether to keep it, based on the weighted rule votes."""
    return quality.score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "objections",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to host trust and distrust scores."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(
            _format_spans(_filter_spans_by_kind(*secret_scan.BASE_KINDS)), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size(_filter_spans_by_kind("novel")).cast("bigint").alias("n_novel"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and digest of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages in a new ``warc`` directory, read them back, and return each page's record metadata."""
    warc_dir = f"{out_dir or create_scratch_dir(spark)}/warc"
    warc.write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_archives(spark, warc_dir).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS digest",
    )
    return warc.resolve_revisits(
        written(records), ["page_id", "size", "digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.size, size) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a word-level toxicity model on the training labels and return each document's score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, toxicity.fit_on_documents(docs, read_training_labels(spark, data_dir))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one representative per cluster to keep."""
    clusters = near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return clusters.selectExpr("*", "doc_id <=> class_id AS kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving block, list and table layout."""
    extracted = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    findings = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), licenses.fit_license_model(spark)
    )
    return findings.withColumn("families", F.array_join("families", ","))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trigram model on six sevenths of the documents and return every document's likelihood and perplexity."""
    docs = read_table(spark, data_dir, "documents")
    model, train_scores = language_model.fit_and_score(
        docs.where(f"NOT ({EXCLUDED_FROM_COUNTS})")
    )
    return train_scores.unionByName(
        language_model.score_texts(docs.where(EXCLUDED_FROM_COUNTS), model)
    ).selectExpr(
        "doc_id",
        f"{EXCLUDED_FROM_COUNTS} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.smoothing.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )
