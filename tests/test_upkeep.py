"""Incremental merges produce the same tables as a full rebuild."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from brinkwatch.plans import upkeep
from brinkwatch.schemas import FEATURES, LANDING_SCHEMAS, NEWS
from brinkwatch.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    at,
    copy_landing_tables,
    data_files,
    day,
    append_landing_file,
    read_landing_table,
    run_sql_statement,
    table,
    tuples,
)


def expected_changes(old, new):
    old, new = (
        {(row["date"], row["ticker"]): row for row in snapshot.to_pylist()}
        for snapshot in (old, new)
    )

    def differs(before, after):
        return before != after and (
            before is None or after is None or abs(before - after) > 1e-7
        )

    columns = ("price", *FEATURES)
    updated = [
        key
        for key in old.keys() & new.keys()
        if any(differs(old[key][col], new[key][col]) for col in columns)
    ]
    return [
        *(new[key] | {"change": "insert"} for key in new.keys() - old.keys()),
        *(old[key] | {"change": "delete"} for key in old.keys() - new.keys()),
        *(new[key] | {"change": "update"} for key in updated),
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    baseline_dir = tmp_path / "before"
    copy_landing_tables(odd_dir, baseline_dir, "issuers", "macro_readings")
    for name in ("daily_quotes", "headlines"):
        append_landing_file(
            baseline_dir,
            name,
            read_landing_table(odd_dir, name).filter(
                pc.field("pulled_at") < upkeep.LAST_REFRESH
            ),
        )
    rebuilt = run_sql_statement(odd_dir, "build_features")
    expected = expected_changes(
        run_sql_statement(baseline_dir, "build_features"), rebuilt
    )
    assert {row["change"] for row in expected} == {"insert", "update", "delete"}

    changes = upkeep.refresh_features(spark, odd_dir, tmp_path / "out").toArrow()
    assert_same_rows(changes, pa.Table.from_pylist(expected, changes.schema))
    history_table = Workspace(spark, tmp_path / "out").feature_history
    assert_same_rows(history_table.read(), rebuilt)

    files_before = data_files(history_table.path)
    assert upkeep.refresh_features(spark, odd_dir, tmp_path / "out").isEmpty()
    assert data_files(history_table.path) == files_before


def test_incremental_refresh_requires_only_new_pulls(spark, small_dir, tmp_path):
    since = at("2021-03-15")
    pulled_at = pc.field("pulled_at")
    for batch_name, predicate in (
        ("early", pulled_at < at("2021-03-20 12:00")),
        ("new", pulled_at >= since),
    ):
        copy_landing_tables(
            small_dir, tmp_path / batch_name, "issuers", "macro_readings"
        )
        for name in ("daily_quotes", "headlines"):
            append_landing_file(
                tmp_path / batch_name,
                name,
                read_landing_table(small_dir, name).filter(predicate),
            )
    upkeep.refresh_features(spark, tmp_path / "early", tmp_path / "out")
    upkeep.refresh_features(spark, tmp_path / "new", tmp_path / "out", since=since)
    assert_same_rows(
        Workspace(spark, tmp_path / "out").feature_history.read(),
        run_sql_statement(small_dir, "build_features"),
    )


@pytest.fixture
def batch(spark):
    def create_quotes_df(*pulls):
        base_quote = {"ticker": "A", "trade_date": day(0)}
        rows = [
            base_quote | {"adj_close": price, "pulled_at": at(f"2020-01-01 {time}")}
            for time, price in pulls
        ]
        return table(spark, LANDING_SCHEMAS["daily_quotes"], rows)

    return create_quotes_df


def test_late_arriving_quote_splits_existing_version(spark, tmp_path, batch):
    workspace = Workspace(spark, tmp_path)
    upkeep.apply_quotes(
        workspace, batch(("10:00", 5.0), ("10:30", 5.0), ("12:00", 5.0))
    )
    upkeep.apply_quotes(workspace, batch(("11:00", 7.0), ("12:00", 5.0)))
    versions = tuples(workspace.price_versions.read(), "version", "price", "n_pulls")
    assert versions == [(1, 5.0, 2), (2, 7.0, 1), (3, 5.0, 1)]
    files_before = data_files(tmp_path)
    upkeep.apply_quotes(workspace, batch(("11:00", 7.0)))
    assert data_files(tmp_path) == files_before


def test_version_spans_batches_until_price_changes(spark, tmp_path, batch):
    workspace = Workspace(spark, tmp_path)
    first = batch(("10:00:00", 5.0), ("10:00:01", None))
    second = batch(("10:00:02", float("nan")), ("11:00:00", 5.0))
    for quotes_df in (first, second, first):
        upkeep.apply_quotes(workspace, quotes_df)
    assert tuples(
        workspace.price_versions.read(), "version", "price", "n_pulls", "valid_to"
    ) == [
        (1, 5.0, 1, at("2020-01-01 10:00:01")),
        (2, None, 2, at("2020-01-01 11:00:00")),
        (3, 5.0, 1, None),
    ]


def test_splitting_skewed_keys_across_tasks_preserves_versions(spark, tmp_path):
    rng = random.Random(12)
    pulls = [
        {
            "ticker": rng.choice(["BUSY"] * 30 + ["ALSO-BUSY"] * 9 + [str(i % 50)]),
            "trade_date": day(0),
            "adj_close": rng.choice([1.0] * 8 + [2.0, None]) if i % 1000 < 400 else 3.0,
            "pulled_at": at("2020-01-01") + timedelta(microseconds=i),
        }
        for i in range(3000)
    ]
    append_landing_file(tmp_path, "daily_quotes", pulls)
    workspace = Workspace(spark, tmp_path / "out")
    for batch_rows in (pulls[:1500] * 2, pulls[1400:]):
        upkeep.apply_quotes(
            workspace,
            table(spark, LANDING_SCHEMAS["daily_quotes"], batch_rows),
            pulls_per_task=100,
        )
    assert_same_rows(
        workspace.price_versions.read(),
        run_sql_statement(tmp_path, "upsert_price_versions"),
    )


@pytest.mark.parametrize("years", [(2019, 2020, 2019), (2020, 2019, 2020)])
def test_news_merge_is_idempotent_and_order_independent(spark, tmp_path, years):
    stories_table = Workspace(spark, tmp_path).stories
    for year in years:
        pull = {"response_id": year, "ticker": "A", "pulled_at": at(f"{year}-06-01")}
        entries = [
            (1, "shared", f"first of {year}"),
            (2, "shared", "repeat"),
            (3, str(year), "own"),
        ]
        rows = [
            pull | {"entry_pos": pos, "link": link, "title": title}
            for pos, link, title in entries
        ]
        upkeep.apply_news(
            stories_table, table(spark, NEWS | {"pulled_at": "timestamp"}, rows), year
        )
    assert tuples(
        stories_table.read(), "link", "title", "n_responses", "first_seen", "last_seen"
    ) == [
        ("2019", "own", 1, at("2019-06-01"), at("2019-06-01")),
        ("2020", "own", 1, at("2020-06-01"), at("2020-06-01")),
        ("shared", "first of 2020", 2, at("2019-06-01"), at("2020-06-01")),
    ]
