"""Shared test helpers for building small inputs and comparing tables."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brinkwatch import statements
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import LANDING_SCHEMAS, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2020-01-01."""
    return date(2020, 1, 1) + timedelta(days=offset)


def table(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema] for row in rows], schema
    )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps, sorted by the given columns."""
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(column, "ascending") for column in order_by])
        if order_by
        else arrow_table
    ).to_pylist()


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return [tuple(record.values()) for record in records(df.select(*columns), *columns)]


def append_landing_file(
    landing_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a landing table as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in LANDING_SCHEMAS[table_name].items()
            }
        )
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_landing_table(landing_dir: str | Path, table_name: str) -> pa.Table:
    """Read a landing table as an Arrow table."""
    return pq.read_table(Path(landing_dir) / f"{table_name}.parquet")


def copy_landing_tables(
    source_dir: str | Path, target_dir: Path, *table_names: str
) -> None:
    """Copy the named tables from one landing directory to another, appending to any existing data."""
    for table_name in table_names:
        append_landing_file(
            target_dir, table_name, read_landing_table(source_dir, table_name)
        )


def data_files(directory: str | Path) -> set[Path]:
    """Return the Parquet files under a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def run_sql_statement(landing_dir: str | Path, statement_name: str) -> pa.Table:
    """Run the named SQL statement against the landing tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(landing_dir).glob("*.parquet"):
            if path.stem in LANDING_SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(statements.sql(statement_name)))


def _sorted(arrow_table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])


def _within_tolerance(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> pa.ChunkedArray:
    return pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by up to ``tolerance``."""
    actual, expected = (
        _sorted(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_nested(actual_col.type):
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        else:
            is_float = pa.types.is_floating(actual_col.type)
            is_close = (
                _within_tolerance(actual_col, expected_col, tolerance)
                if is_float
                else pc.equal(actual_col, expected_col)
            )
            matches = pc.coalesce(
                is_close, pc.equal(actual_col.is_null(), expected_col.is_null())
            ).to_numpy()
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs on {np.sum(~matches)} rows, first:\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()} instead of\n{expected.slice(first_mismatch, 1).to_pylist()}"
            )
