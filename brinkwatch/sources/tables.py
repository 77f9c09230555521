"""Tables that are fully overwritten on each write: Parquet between stages, CSV and JSON for reports."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.runtime import COMPACT_PARQUET_OPTIONS, empty_table
from brinkwatch.schemas import Schema, to_ddl
from brinkwatch.sources import files

_FORMAT_OPTIONS = {
    "parquet": COMPACT_PARQUET_OPTIONS,
    "json": {"ignoreNullFields": "false"},
    # Spark's defaults would trim strings, split them at line breaks and truncate timestamps to milliseconds.
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name for registering bucket metadata. Dropping the table keeps its files."""
    name = f"brinkwatch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class IncompleteTableError(RuntimeError):
    """Raised when reading a table that was never written or was only partially written."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"{path} is missing or half-written; run the stage that produces it"
        )


class Table:
    """A directory of files with a declared schema. The table exists only once Spark has committed the write job."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
        folders: Sequence[str] = (),
    ) -> None:
        """``folders`` lists the partition columns; each partition directory can be read independently."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.folders = list(folders)

    def exists(self) -> bool:
        """Return whether the last write completed."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, selecting only the columns in the schema."""
        df.selectExpr(*self.schema).write.save(
            self.path,
            format=self.file_format,
            mode="overwrite",
            partitionBy=self.folders or None,
            partitionOverwriteMode="static",
            **_FORMAT_OPTIONS[self.file_format],
        )

    def write_by_ticker(self, df: DataFrame, n_partitions: int) -> None:
        """Overwrite a Parquet table with ``df``, already shuffled by ticker into ``n_partitions``, one bucket each."""
        n_buckets = min(
            n_partitions,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = (
            df.selectExpr(*self.schema)
            .write.bucketBy(n_buckets, "ticker")
            .sortBy("ticker", "date")
        )
        with _temporary_table_name(self.spark) as name:
            writer.saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=files.qualify_path(self.spark, self.path),
                **COMPACT_PARQUET_OPTIONS,
            )
        files.write_marker(self.spark, f"{self.path}/_BUCKETS", str(n_buckets))

    def write_absent(self) -> None:
        """Overwrite the table with an empty one and mark its source as missing rather than empty."""
        self.write(empty_table(self.spark, self.schema))
        files.write_marker(self.spark, f"{self.path}/_ABSENT")

    def read(self) -> DataFrame:
        """Read the table using its declared schema."""
        if not self.exists():
            raise IncompleteTableError(self.path)
        options = _FORMAT_OPTIONS[self.file_format]
        df = self.spark.read.load(
            self.path, self.file_format, to_ddl(self.schema), mode="FAILFAST", **options
        )
        return df.selectExpr(*map(self._restored, self.schema))

    def read_by_ticker(self) -> DataFrame:
        """Read the table using any buckets from ``write_by_ticker``, so per-ticker windows need no shuffle."""
        if not self.exists() or not (n_buckets := self.n_buckets()):
            return self.read()
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(self.schema)}) USING parquet CLUSTERED BY (ticker)"
                f" INTO {n_buckets} BUCKETS LOCATION {literal(files.qualify_path(self.spark, self.path))}"
            )
            # A union does not recognise the bucketing while the columns are qualified with the table name.
            return self.spark.table(name).toDF(*self.schema)

    def n_buckets(self) -> int:
        """Return the number of ticker buckets, or 0 if the table is not bucketed."""
        return int(files.read_marker(self.spark, f"{self.path}/_BUCKETS") or 0)

    def is_absent(self) -> bool:
        """Return whether the table's source was missing at write time."""
        return files.exists(self.spark, f"{self.path}/_ABSENT")

    def read_optional(self) -> DataFrame | None:
        """Read the table, or return ``None`` if its path or source is missing. Raises if it is partially written."""
        return (
            self.read()
            if files.exists(self.spark, self.path) and not self.is_absent()
            else None
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.write(df)
        return self.read()

    def _restored(self, column: str) -> str:
        """Coalesce null strings to empty strings in CSV and partition columns, which cannot distinguish the two."""
        if self.schema[column] == "string" and (
            self.file_format == "csv" or column in self.folders
        ):
            return f"coalesce({column}, '') AS {column}"
        return column
