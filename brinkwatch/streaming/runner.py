"""Run Structured Streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.runtime import is_local_mode, small_tasks
from brinkwatch.sources.workspace import Workspace

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state store partition per core for queries started in this context.

    Applies only in local mode when the shuffle partition count is unset. Spark never coalesces state partitions, and
    committing the default 200 on a few cores takes far longer than processing the micro-batch.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) or not is_local_mode(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows until all available data is processed.

    An interrupted batch is replayed after a restart, so ``process_batch`` must be idempotent.
    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until it is stopped.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _local_state_partitions(stream.sparkSession), small_tasks(stream.sparkSession):
        query = writer.start(
            checkpointLocation=f"{workspace.folder}/checkpoints/{checkpoint_name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
