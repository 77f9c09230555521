"""Stored tables: round trips, upserts and recovery from interrupted writes."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from brinkwatch.functions.sql import literal
from brinkwatch.runtime import (
    checkpointed,
    create_scratch_dir,
    get_checkpoint_dir,
    create_local_dataframe,
)
from brinkwatch.schemas import METRICS, PRICES
from brinkwatch.sources import files
from brinkwatch.sources.keyed import KeyedTable, hash_partition_expr
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.tables import IncompleteTableError, Table
from tests.support import assert_same_rows, at, data_files, day, table, tuples


def prices(spark, *rows):
    return create_local_dataframe(
        spark, [(ticker, day(offset), price) for ticker, offset, price in rows], PRICES
    )


@pytest.fixture
def monthly(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), PRICES, ["ticker", "date"], "month(date)"
    )
    keyed_table.write(
        prices(spark, ("A", 0, 1), ("B", 0, 2), ("A", 40, 3), ("A", 70, 4))
    )
    return keyed_table


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    # Generate random strings from characters that need special handling in CSV.
    rng = random.Random(8)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "'",
        "a",
        "\0",
        "\ufeff",
        "\uffff",
        "\N{ROCKET}",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(6000)
    ] + ["x" * 3_000_000]
    timestamps = [None, at("2020-03-08 05:30:00.000001"), at("1969-12-31 23:59:59.5")]
    rows = [
        (
            row_id,
            text,
            rng.choice(timestamps),
            rng.choice([None, rng.random() * 1e-9]),
            rng.choice(texts[:-1]),
        )
        for row_id, text in enumerate(texts)
    ]
    schema = {
        "id": "int",
        "middle": "string",
        "instant": "timestamp",
        "number": "double",
        "last": "string",
    }
    input_df = create_local_dataframe(spark, rows, schema)
    assert_same_rows(
        Table(spark, str(tmp_path / "csv"), schema, "csv").store(input_df),
        input_df,
        tolerance=0,
    )


@pytest.mark.parametrize(
    "suffix, text",
    [
        (
            "csv",
            'ticker,trade_date,adj_close,volume,pulled_at\n"A,""B""",2020-01-01,1.5,,2020-01-01 18:00:00\n',
        ),
        (
            "json",
            r'{"ticker":"A,\"B\"","trade_date":"2020-01-01","adj_close":1.5,"pulled_at":"2020-01-01T18:00:00Z"}',
        ),
    ],
)
def test_landing_zone_reads_csv_and_json(spark, tmp_path, suffix, text):
    (tmp_path / f"daily_quotes.{suffix}").write_text(text)
    quotes_df = LandingZone(spark, tmp_path).read("daily_quotes")
    assert tuples(quotes_df, *quotes_df.columns) == [
        ('A,"B"', day(0), 1.5, None, at("2020-01-01 18:00:00"))
    ]
    with pytest.raises(FileNotFoundError, match="issuers is missing"):
        LandingZone(spark, tmp_path).read("issuers")


def test_undefined_metric_is_stored_as_json_null(spark, tmp_path):
    metrics_df = table(spark, METRICS, [{"f1": 0.5, "n_test": 3}])
    assert_same_rows(
        Table(spark, str(tmp_path), METRICS, "json").store(metrics_df), metrics_df
    )
    [line] = [
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert json.loads(line) == dict.fromkeys(METRICS) | {"f1": 0.5, "n_test": 3}


def test_write_overwrites_all_existing_partitions(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), PRICES, folders=["ticker"])
    target_table.write(prices(spark, ("gone", 0, 1)))
    replacement_df = prices(spark, ("", 0, 1), ("007", 0, 2), ("a/b=c", 0, 3))
    assert_same_rows(target_table.store(replacement_df), replacement_df)


def test_read_after_failed_write_raises_incomplete_table_error(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "table"), {"id": "bigint"})
    target_table.write(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        target_table.write(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    for read in (target_table.read, target_table.read_optional):
        with pytest.raises(IncompleteTableError):
            read()


def test_upsert_writes_only_changes_and_preserves_existing_files(spark, monthly):
    files_before = data_files(monthly.path)
    monthly.upsert(
        prices(spark, ("A", 0, 9)),
        removed=prices(spark, ("A", 40, 0), ("nobody", 0, 0)),
    )
    assert tuples(monthly.read(), "price") == [(2,), (4,), (9,)]
    assert files_before < data_files(monthly.path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in data_files(monthly.path) - files_before
        )
        == 3
    )


def test_upserts_deletes_and_compactions_match_reference_dict(spark, monthly):
    rng = random.Random(5)
    keys = [(ticker, offset) for ticker in "ABC" for offset in (0, 40, 70, 100)]
    expected = {
        (row.ticker, (row.date - day(0)).days): row.price
        for row in monthly.read().collect()
    }
    for step in range(9):
        upserts, deletes = dict.fromkeys(rng.sample(keys, 2), step), rng.sample(
            keys, step % 2
        )
        monthly.upsert(
            prices(spark, *((*key, step) for key in upserts)),
            prices(spark, *((*key, 0) for key in deletes)),
        )
        expected = {
            key: price for key, price in expected.items() if key not in deletes
        } | upserts
        expected_df = prices(spark, *((*key, price) for key, price in expected.items()))
        assert_same_rows(monthly.read(), expected_df)
        dates_df = prices(spark, ("A", 0, 0), ("A", 70, 0)).select("date")
        assert_same_rows(monthly.matching(dates_df), expected_df.join(dates_df, "date"))
    assert len(list(Path(monthly.path).glob("*/batch=*"))) < 9


@pytest.mark.parametrize("method", ["upsert", "write"])
@pytest.mark.parametrize("leaves_empty_note", [False, True])
def test_uncommitted_write_is_not_visible_to_readers(
    spark, monthly, monkeypatch, method, leaves_empty_note
):
    write_marker = files.write_marker

    def crash_at_commit(session, path, text=""):
        if not text or leaves_empty_note:
            write_marker(session, path)
        if text:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_marker", crash_at_commit)
        getattr(monthly, method)(prices(spark, ("A", 0, 9)))
    assert tuples(monthly.read(), "price") == [(1,), (2,), (3,), (4,)]
    monthly.upsert(prices(spark, ("B", 0, 8)))
    assert tuples(monthly.read(), "price") == [(1,), (3,), (4,), (8,)]


def test_lookup_prunes_partitions_regardless_of_session_parallelism(
    spark, tmp_path, capsys
):
    tickers = ["M&M.XA", "it's\\", "${spark.master}", *map(str, range(40))]
    history_df = prices(
        spark, *((ticker, offset, 1) for ticker in tickers for offset in (0, 1))
    )
    KeyedTable(
        spark, str(tmp_path), PRICES, ["ticker"], "int(pmod(hash(ticker), 5))"
    ).write(history_df)
    reopened_table = KeyedTable(
        spark, str(tmp_path), PRICES, ["ticker"], hash_partition_expr(spark)
    )
    reopened_table.upsert(prices(spark, ("M&M.XA", 5, 2)))
    assert [
        reopened_table.lookup("ticker", ticker).count()
        for ticker in [*tickers[:3], "nobody"]
    ] == [1, 2, 2, 0]
    reopened_table.lookup("ticker", "7").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(ticker,7)" in plan


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "'; --",
        "\\'\n%_\\%",
        "\N{ROCKET}",
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        day(0),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = get_checkpoint_dir(spark)
    assert create_scratch_dir(spark).startswith(shared_dir) and create_scratch_dir(
        spark
    ) != create_scratch_dir(spark)
    assert (
        "ReliableCheckpointRDD"
        in checkpointed(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
