"""Corpus table access and DataFrame helpers shared by the operators."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.operators.joins import with_join_hint
from brinkwatch.runtime import create_scratch_dir, written
from brinkwatch.schemas import Schema, to_ddl

_GOLDEN_RATIO_CONJUGATE = (5**0.5 - 1) / 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents`` or ``pages``, from the Parquet file or directory of that name."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))


def row_key() -> Column:
    """Build a join key from the document id and text hash, which works even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(to_valid_utf8()).alias("text_hash"),
    )


def join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join of their ``row_key`` to the ``key`` column of ``keys_df``."""
    keys = with_join_hint(written(keys_df.select("key")))
    return docs.join(keys, row_key() == keys["key"], how)


def _get_bucket_count(spark: SparkSession) -> int:
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(config_key)) for config_key in config_keys)


def with_balanced_key(df: DataFrame, key: str) -> DataFrame:
    """Add a unique 64-bit ``key`` so that ``write_bucketed`` distributes a small number of large rows evenly.

    Random keys would skew the largest bucket to several times the average. Instead, adjacent partitions start at
    adjacent buckets and advance by a golden-ratio stride, and each row tries keys until one hashes to its target bucket.
    """
    n_buckets = _get_bucket_count(df.sparkSession)
    target_bucket = f"pmod(shiftright({key}, 33) + bigint({key} % {1 << 33} * {_GOLDEN_RATIO_CONJUGATE * n_buckets}D), {n_buckets})"
    candidate_keys = (
        f"transform(sequence(0, {8 * n_buckets}), attempt -> xxhash64({key}, attempt))"
    )
    balanced_key = f"coalesce(get(filter({candidate_keys}, own -> pmod(hash(own), {n_buckets}) = {target_bucket}), 0), {key})"
    return df.withColumn(key, F.monotonically_increasing_id()).withColumn(
        key, F.expr(balanced_key)
    )


def write_bucketed(df: DataFrame, key: str, output_dir: str | None = None) -> DataFrame:
    """Write rows to a shared directory, bucketed by ``key``, so that a join on that key shuffles only the other side."""
    spark = df.sparkSession
    table_name = f"brinkwatch_{uuid.uuid4().hex}"
    path = f"{output_dir or create_scratch_dir(spark)}/rows"
    df.write.bucketBy(_get_bucket_count(spark), key).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry only supplies bucketing metadata to the plan. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame of constants, such as templates or weights, using only SQL expressions."""
    records = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), _array_type_ddl(schema)))
    )


def _array_type_ddl(schema: Schema) -> str:
    return f"array<struct<{to_ddl(schema)}>>"
