"""Merge-on-read Parquet tables whose upsert cost is proportional to the size of the change.

Updates are scattered: a restated issuer touches every period, and a new day touches every issuer. Rewriting the
affected partitions would therefore rewrite the whole table. Instead, changes are stored as delta batches alongside the
base data. The latest batch for a key takes precedence, and batches are compacted once their size exceeds the base's.
"""

import json
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions.sql import is_in, literal
from brinkwatch.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_task_count,
)
from brinkwatch.runtime import (
    COMPACT_PARQUET_OPTIONS,
    checkpointed,
    empty_table,
    small_tasks,
)
from brinkwatch.schemas import Schema, to_ddl
from brinkwatch.sources import files
from brinkwatch.sources.tables import IncompleteTableError

_MAX_PERIOD_DAYS = 91
_BUCKETS_PER_CORE = 3
_SINGLE_MACHINE_CORES = 8
_MAX_BATCHES = 200


def _get_parallelism(spark: SparkSession) -> int:
    return max(_SINGLE_MACHINE_CORES, spark.sparkContext.defaultParallelism)


def hash_partition_expr(spark: SparkSession, key: str = "ticker") -> str:
    """Build a partition expression with a few hash buckets per core. Partitioning by value would create millions of tiny files.

    Spark shuffles use the same hash, so after a shuffle by key into ``estimate_task_count`` tasks, each holds few buckets.
    """
    return f"int(pmod(hash({key}), {_BUCKETS_PER_CORE * _get_parallelism(spark)}))"


def period_partition_expr(spark: SparkSession, date_column: str = "date") -> str:
    """Build a date range partition expression: a quarter per partition on one machine, down to a day on a large cluster."""
    period_days = max(
        _MAX_PERIOD_DAYS * _SINGLE_MACHINE_CORES // _get_parallelism(spark), 1
    )
    return f"int(floor(unix_date({date_column}) / {period_days}))"


@dataclass(frozen=True)
class _Commit:
    """Metadata for a committed write. Batch 0 is the base; generations alternate between two directories."""

    generation: int
    batch: int
    partition: str
    base_bytes: int
    change_bytes: int


class KeyedTable:
    """A table that supports upserts by key, stored in ``<generation>/batch=<n>/part=<n>`` directories.

    A write becomes visible only once its commit file exists, so an interrupted write can safely be retried.
    The commit also records the partition expression, so sessions with different parallelism can still locate rows.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition_expr: str,
    ) -> None:
        """Rows with the same non-null ``key`` are replaced together and must have the same ``partition_expr`` value."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._new_partition = partition_expr

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._last_commit() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        commit = self._required_commit()
        df = self._scan(commit)
        if commit.batch:
            latest_batches = (
                df.where("batch > 0")
                .groupBy(*self.key)
                .agg(F.expr("max(batch) AS _newest"))
            )
            df = df.join(broadcast_if_small(latest_batches), self.key, "left")
            df = df.where("batch = coalesce(_newest, 0) AND _removed IS NULL")
        return df.selectExpr(*self.schema)

    def read_or_empty(self) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return self.read() if self.exists() else empty_table(self.spark, self.schema)

    def inserted(self) -> DataFrame:
        """Read an append-only table (written only through ``insert``) without checking for superseded rows."""
        return self._scan(self._required_commit()).selectExpr(*self.schema)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Join the current rows to ``lookup_df`` on their common columns, scanning only the matching partitions.

        ``lookup_df`` must be narrow, be unique on the join keys, and match either all or none of a table key's rows.
        """
        join_keys = [column for column in lookup_df.columns if column in self.schema]
        commit = self._last_commit()
        if commit is None:
            return empty_table(self.spark, self.schema).join(lookup_df, join_keys)
        lookup_df = checkpointed(lookup_df)
        return self._current(
            lookup_join(self._scan(commit, lookup_df), lookup_df, join_keys), commit
        )

    def lookup(self, column: str, value: str | int) -> DataFrame:
        """Return the current rows where ``column`` equals ``value``. The table must be partitioned by that column."""
        commit = self._required_commit()
        value_expr = f"CAST({literal(str(value))} AS {self.schema[column]})"
        df = self._scan(commit, self.spark.sql(f"SELECT {value_expr} AS {column}"))
        return self._current(df.where(f"{column} = {value_expr}"), commit)

    def is_covered_by(self, df: DataFrame) -> bool:
        """Return whether ``df`` contains every stored key, making ``write`` a cheaper equivalent of ``upsert``."""
        commit = self._last_commit()
        if commit is None:
            return True
        stored_keys, incoming_keys = (
            table.select(*self.key).distinct() for table in (self._scan(commit), df)
        )
        return stored_keys.join(incoming_keys, self.key, "anti").isEmpty()

    def write(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the table. ``df`` may be derived from the table itself.

        Set ``grouped`` to skip the shuffle when each task's rows already fall in only a few partitions.
        It affects only the number of output files.
        """
        last_commit = self._last_commit()
        generation = last_commit.generation + 1 if last_commit else 0
        base_df = df.selectExpr(*self.schema, "0 AS batch")
        bytes_written = self._save(
            base_df,
            self._folder(generation),
            self._new_partition,
            ["batch", "part"],
            grouped,
        )
        # Ensure the base directory exists even when there are no rows.
        files.write_marker(self.spark, f"{self._folder(generation)}/batch=0/_SUCCESS")
        self._record(_Commit(generation, 0, self._new_partition, bytes_written, 0))

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        tidy: bool = True,
        grouped: bool = False,
    ) -> None:
        """Replace all stored rows whose key appears in ``df`` or ``removed`` with the rows of ``df``.

        When loading several batches, pass ``tidy=False`` to defer compaction and call ``tidy()`` once at the end.
        """
        last_commit = self._last_commit()
        if last_commit is None:
            self.write(df, grouped)
            return
        changes = df.selectExpr(*self.schema)
        if removed is not None:
            changes = changes.unionByName(
                removed.selectExpr(*self.key, "true AS _removed"),
                allowMissingColumns=True,
            )
        batch_dir = (
            f"{self._folder(last_commit.generation)}/batch={last_commit.batch + 1}"
        )
        bytes_written = self._save(
            changes, batch_dir, last_commit.partition, ["part"], grouped
        )
        if not bytes_written:
            return
        self._record(
            replace(
                last_commit,
                batch=last_commit.batch + 1,
                change_bytes=last_commit.change_bytes + bytes_written,
            )
        )
        if tidy:
            self.tidy()

    def insert(self, df: DataFrame, grouped: bool = False) -> None:
        """Append rows whose keys are new. No rows are superseded, so only the batch count triggers compaction."""
        self.upsert(df, tidy=False, grouped=grouped)
        if self._required_commit().batch >= _MAX_BATCHES:
            self.compact()

    def tidy(self) -> None:
        """Compact the table if the delta batches exceed the base in size or reach the batch limit."""
        commit = self._last_commit()
        if commit and (
            commit.change_bytes > commit.base_bytes or commit.batch >= _MAX_BATCHES
        ):
            self.compact()

    def compact(self) -> None:
        """Merge all batches into a new base. A single shuffle both finds the latest rows and clusters them for writing."""
        commit = self._required_commit()
        df = self._scan(commit)
        n_tasks = estimate_task_count(self.spark, df.count())
        has_key = " AND ".join(f"{column} IS NOT NULL" for column in self.key)
        repartitioned_df = df.where(f"batch = 0 OR {has_key}").repartitionByRange(
            n_tasks, "part", *self.key
        )
        self.write(
            self._current(repartitioned_df, commit, ["part"]),
            grouped=commit.partition == self._new_partition,
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{'odd' if generation % 2 else 'even'}"

    def _record(self, commit: _Commit) -> None:
        commit_path = f"{self._folder(commit.generation)}/_commits/{commit.batch}"
        files.write_marker(self.spark, commit_path, json.dumps(asdict(commit)))

    def _last_commit(self) -> _Commit | None:
        commits = []
        for commit_dir in (f"{self._folder(parity)}/_commits" for parity in (0, 1)):
            # A crash can leave the latest commit file empty.
            batches_desc = reversed(range(files.count(self.spark, commit_dir)))
            contents = (
                files.read_marker(self.spark, f"{commit_dir}/{batch}")
                for batch in batches_desc
            )
            if commit_json := next(filter(None, contents), None):
                commits.append(_Commit(**json.loads(commit_json)))
        return max(commits, key=lambda commit: commit.generation, default=None)

    def _required_commit(self) -> _Commit:
        if commit := self._last_commit():
            return commit
        raise IncompleteTableError(self.path)

    def _scan(self, commit: _Commit, lookup_df: DataFrame | None = None) -> DataFrame:
        """Scan all committed rows, including superseded ones, pruning to the partitions of ``lookup_df`` if given."""
        generation_dir = self._folder(commit.generation)
        reader = self.spark.read.schema(
            to_ddl(
                {**self.schema, "_removed": "boolean", "batch": "int", "part": "int"}
            )
        )
        df = reader.option("basePath", generation_dir).parquet(
            *(f"{generation_dir}/batch={n}" for n in range(commit.batch + 1))
        )
        if lookup_df is None:
            return df
        return df.where(
            is_in(
                "part",
                lookup_df.selectExpr(f"collect_set({commit.partition})").first()[0],
            )
        )

    def _current(
        self, df: DataFrame, commit: _Commit, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if commit.batch:
            df = df.selectExpr(
                "*",
                f"max(batch) OVER (PARTITION BY {', '.join([*partition_by, *self.key])}) AS _newest",
            )
            df = df.where("batch = _newest AND _removed IS NULL")
        return df.drop("_removed", "_newest", "batch", "part")

    def _save(
        self,
        df: DataFrame,
        path: str,
        partition_expr: str,
        partition_by: list[str],
        grouped: bool,
    ) -> int:
        """Write ``df`` and return the bytes written. Rebalancing yields one file per small partition and splits large ones."""
        sort_columns = dict.fromkeys(
            [*partition_by, *self.key, *(["date"] if "date" in self.schema else [])]
        )
        output_df = df.selectExpr("*", f"{partition_expr} AS part")
        output_df = (
            output_df if grouped else output_df.hint("rebalance", "part")
        ).sortWithinPartitions(*sort_columns)
        with small_tasks(df.sparkSession) if grouped else nullcontext():
            output_df.write.save(
                path,
                "parquet",
                "overwrite",
                partition_by,
                partitionOverwriteMode="static",
                **COMPACT_PARQUET_OPTIONS,
            )
        return files.size(self.spark, path)
