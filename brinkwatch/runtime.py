"""Storage for intermediate results, so that jobs can recover from executor loss."""

import logging
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinkwatch.schemas import PRICE_FEATURES, Schema, to_ddl
from brinkwatch.session import create_local_temp_dir
from brinkwatch.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# A daily row takes a few bytes on disk but over a hundred in a task's hash table or sort buffer.
TASK_BYTES = 16 << 20

# Apart from zeros, values in these columns rarely repeat, so dictionary encoding only increases their size.
_CONTINUOUS_COLUMNS = (
    *PRICE_FEATURES,
    *(f"contrib_{feature}" for feature in PRICE_FEATURES),
    "fwd_ret_30d",
    "score",
)

# Parquet options for tables with one row per ticker and day.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{column}": "false" for column in _CONTINUOUS_COLUMNS
    },
}


@contextmanager
def timed(step: str) -> Iterator[None]:
    """Log the start and duration of a step, even if it fails."""
    log.info("Running step %s", step)
    start_time, status = time.perf_counter(), "failed"
    try:
        yield
        status = "finished"
    finally:
        log.info(
            "Step %s %s after %.2f seconds",
            step,
            status,
            time.perf_counter() - start_time,
        )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, where it defaults to a temporary directory deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = create_local_temp_dir(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory for temporary tables that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/brinkwatch-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def temporary_shared_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a shared directory for large temporary tables that is deleted when the context exits."""
    return files.short_lived_subfolder(spark, get_checkpoint_dir(spark))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the context instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the target partition size at ``TASK_BYTES`` for actions and streams started in the context."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_conf = {key: spark.conf.get(key, None) for key in _TASK_SIZES}
    for key, value in original_conf.items():
        spark.conf.set(
            key, min(parse_bytes(value), TASK_BYTES) if value else TASK_BYTES
        )
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value:
                spark.conf.set(key, value)
            else:
                spark.conf.unset(key)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, **options: str) -> DataFrame:
    """Like ``checkpointed``, but materialize as Parquet for column pruning and accurate size statistics in joins.

    Iterative self-joins need this: a checkpoint inherits a size estimate that is squared on every iteration,
    until query planning alone takes hours.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context, unless already persisted. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, as a local relation so that reading it launches no tasks."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer eliminates from joins and unions."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
    )
