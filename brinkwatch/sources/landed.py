"""Readers for the input tables that upstream fetchers write to the landing zone."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from brinkwatch.schemas import LANDING_SCHEMAS, to_ddl
from brinkwatch.sources import files

log = logging.getLogger(__name__)

# Timestamps in text files may use any ISO format and default to UTC. A malformed row fails the job.
_TEXT_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
    },
    "json": _TEXT_OPTIONS,
}

# By default, a file stream silently skips files over a week older than its latest file, which backfills often are.
_MAX_FILE_AGE = "36500d"

# Approximate micro-batch size per core when processing a backlog. Each micro-batch reads at least one file.
BATCH_BYTES_PER_CORE = 256 << 20


class LandingZone:
    """A directory with one file or subdirectory per input table, named ``<table>.parquet``, ``.csv`` or ``.json``."""

    def __init__(
        self, spark: SparkSession, folder: str, withheld: Collection[str] = ()
    ) -> None:
        """Tables in ``withheld`` are treated as missing, to simulate an outage."""
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.withheld = withheld

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        file_format = self._format_of(name)
        if file_format is None:
            raise FileNotFoundError(f"Source {name} is missing from {self.folder}")
        return self._load(self.spark.read, name, file_format, f"{name}.{file_format}")

    def read_optional(self, name: str) -> DataFrame | None:
        """Read the table, or log a warning and return ``None`` if it is missing."""
        try:
            return self.read(name)
        except FileNotFoundError as exc:
            log.warning("%s; going on without it", exc)
            return None

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream. The format defaults to Parquet if the table does not exist yet."""
        file_format = self._format_of(name)
        if file_format is None:
            log.warning("Source %s has not landed in %s yet", name, self.folder)
            file_format = "parquet"
        # A file stream requires a directory or a glob; using a glob also matches a single file.
        pattern = f"{{{name}.{file_format}}}"
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
        )
        return self._load(reader, name, file_format, pattern)

    def _format_of(self, name: str) -> str | None:
        if name in self.withheld:
            return None
        return next(
            (
                fmt
                for fmt in _READ_OPTIONS
                if files.exists(self.spark, f"{self.folder}/{name}.{fmt}")
            ),
            None,
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        name: str,
        file_format: str,
        pattern: str,
    ) -> DataFrame:
        return reader.load(
            f"{self.folder}/{pattern}",
            file_format,
            to_ddl(LANDING_SCHEMAS[name]),
            **_READ_OPTIONS[file_format],
        )
