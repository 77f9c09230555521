"""Spark session configuration tuned for these jobs. None of the settings affect results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from brinkwatch.sources import files

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs share the feature query plan; these two settings let them reuse its generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_CONFIG = {
    # The streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_local_config(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "10g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:NewSize=2g -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "4m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def create_local_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory for a local session's intermediate results. It is deleted on exit."""
    temp_dir = f"{tempfile.gettempdir()}/brinkwatch-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, temp_dir)
    return temp_dir


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise."""
    deployment_config = (
        _build_local_config(local_cores) if local_cores else _CLUSTER_CONFIG
    )
    options = {**_COMMON_CONFIG, **deployment_config, **(overrides or {})}
    return SparkSession.builder.appName("brinkwatch").config(map=options).getOrCreate()
