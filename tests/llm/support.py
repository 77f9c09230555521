"""Helpers for building small test corpora. All texts are synthetic."""

import base64
import random
import textwrap
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brinkwatch.runtime import create_local_dataframe
from tests.support import append_landing_file

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row digest class class_id node size spans score verdict words shingle count block host original
    runs path shard rank depth
""".split()

_TABLES = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate pseudo-word text with realistic stop words, punctuation and line breaks."""
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        make_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def make_private_key(seed: int, n_bytes: int) -> str:
    """Generate a fake PEM private key from random bytes. A 2048-bit RSA key is about 1190 bytes."""
    lines = textwrap.wrap(
        base64.b64encode(random.Random(seed).randbytes(n_bytes)).decode(), 64
    )
    return "\n".join(
        ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blanks, special characters, very long text, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "a\0b",
        "  two  spaces ",
        "▁marker▁ ▁",
        "İ ΣΟΣ \N{KELVIN SIGN} 😀 漢字",
    ]
    texts += [
        "same line\n \nsame line\nsame line\r\n",
        "word " * 3000,
        "y" * 20_000,
        make_prose(999, 30_000),
    ]
    id_edge_cases = [(-50, make_prose(998, 40))] * 2 + [
        (-51, make_prose(997, 30)),
        (-51, make_prose(996, 30)),
        (None, make_prose(995, 30)),
    ]
    return [*enumerate(texts, -20), *id_edge_cases]


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return _with_conflicting_columns(
        create_local_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(page_id, url, html)`` rows, adding ``CONFLICTING_COLUMNS``."""
    return _with_conflicting_columns(
        create_local_dataframe(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


def conversations(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(conv_id, turn, role, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return _with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def session_only_uri(spark: SparkSession, directory: Path) -> str:
    """Mount the directory in ViewFS and return a URI that only the session's Hadoop configuration can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", directory.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def write_corpus(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``directory`` and return its path. Omitted tables are written empty."""
    for name, columns in _TABLES.items():
        rows = [
            dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "own")
            for row in tables.get(name, ())
        ]
        append_landing_file(
            directory,
            name,
            pa.Table.from_pylist(
                rows,
                pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())),
            ),
        )
    return str(directory)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples sorted by ``repr``, which handles nulls and lists."""
    return sorted(map(tuple, rows), key=repr)
