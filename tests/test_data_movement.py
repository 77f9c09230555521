"""Check that jobs over long histories avoid unnecessary shuffles and shuffle only the columns they need."""

import random
import re

import pyarrow.parquet as pq
import pytest

from brinkwatch import Settings
from brinkwatch.operators import joins
from brinkwatch.operators.prices import (
    daily_prices,
    get_latest_prices,
    calendar_from_quotes,
    trading_calendar,
)
from brinkwatch.plans import (
    evaluation,
    features,
    monitoring,
    runs,
    scoring,
    training,
    upkeep,
)
from brinkwatch.runtime import written
from brinkwatch.schemas import FEATURES, INDICATOR_CODES
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.tables import Table
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run
from brinkwatch.streaming.quotes import stream_latest_scores
from brinkwatch.streaming.reactions import stream_headline_next_quote
from brinkwatch.streaming.runner import run_stream
from tests.support import (
    assert_same_rows,
    at,
    copy_landing_tables,
    data_files,
    day,
    append_landing_file,
    run_sql_statement,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Create a landing directory with 200 days of synthetic quotes and headlines for six issuers."""
    landing_dir = tmp_path_factory.mktemp("landing")
    rng = random.Random(3)
    quotes, headlines = [], []
    for ticker in "ABCDEF":
        price = 100.0
        for day_offset in sorted(rng.sample(range(240, 440), 170)):
            price *= rng.uniform(0.94, 1.06)
            pull_metadata = {
                "ticker": ticker,
                "pulled_at": at(f"{day(day_offset)} 18:00"),
            }
            quotes.append(
                pull_metadata
                | {
                    "trade_date": day(day_offset),
                    "adj_close": rng.choice([price] * 19 + [None]),
                }
            )
            headline = {
                "headline_id": len(headlines),
                "published_utc": at(f"{day(day_offset + rng.randrange(2))} 09:00"),
            }
            headlines.append(
                pull_metadata | headline | {"sentiment": rng.uniform(-1, 1)}
            )
    late_corrections = [
        quote | {"adj_close": 90.0, "pulled_at": at("2021-03-20")}
        for quote in rng.sample(quotes, 30)
    ]
    append_landing_file(
        landing_dir, "daily_quotes", quotes + late_corrections + quotes[:9]
    )
    append_landing_file(landing_dir, "headlines", headlines)
    append_landing_file(
        landing_dir,
        "issuers",
        [
            {"ticker": ticker, "country": "IN" if ticker < "C" else "XA"}
            for ticker in "ABCDEF"
        ],
    )
    readings = [
        {
            "country": country,
            "indicator_code": code,
            "obs_year": year,
            "obs_value": rng.random(),
        }
        for country in ("IN", "XA")
        for code in INDICATOR_CODES.values()
        for year in (2020, 2021, 2022)
    ]
    append_landing_file(landing_dir, "macro_readings", readings)
    model_defaults = {"feature_mean": 0.0, "feature_scale": 1.0, "intercept": 0.0}
    weights = [
        model_defaults
        | {
            "model_name": name,
            "feature": feature,
            "feature_pos": position,
            "weight": rng.uniform(-1, 1),
        }
        for name in ("current", "candidate")
        for position, feature in enumerate(FEATURES)
    ]
    append_landing_file(landing_dir, "risk_models", weights)
    watchlists = [(1, "A,B,C,UNKNOWN", None), (2, "A,F", day(270)), (3, "D", None)]
    append_landing_file(
        landing_dir,
        "watchlists",
        [
            dict(zip(("watchlist_id", "tickers", "start_date"), row))
            for row in watchlists
        ],
    )
    return landing_dir


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Return a function that lists the physical plans of DataFrames written or checkpointed since its last call."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")[1:]


@pytest.fixture(params=["10m", "4k"], ids=["issuers broadcast", "issuers shuffled"])
def many_issuers(request, spark, landing, tmp_path):
    """Yield a landing directory with 5,000 extra synthetic issuers.

    The broadcast join threshold is parametrized to be above or below the size of the issuers table.
    """
    landing_dir = tmp_path / "landing"
    copy_landing_tables(
        landing,
        landing_dir,
        "daily_quotes",
        "headlines",
        "issuers",
        "macro_readings",
        "risk_models",
    )
    append_landing_file(
        landing_dir, "issuers", [{"ticker": f"UNQUOTED{i}"} for i in range(5000)]
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield landing_dir
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles_with_column(column_pattern, plans):
    """Return the partitioning of each shuffle whose input columns match the pattern."""
    assert any(re.search(column_pattern, plan) for plan in plans)
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", "".join(plans))
    return [
        partitioning
        for columns, partitioning in exchanges
        if re.search(column_pattern, columns)
    ]


def test_quote_batch_is_shuffled_once_per_table(spark, landing, tmp_path, stored_plans):
    workspace = Workspace(spark, tmp_path)
    quotes = LandingZone(spark, landing).read("daily_quotes")
    upkeep.apply_quotes(workspace, quotes.where("year(pulled_at) = 2020"))
    stored_plans()
    upkeep.apply_quotes(workspace, quotes.where("year(pulled_at) = 2021"))
    assert len(shuffles_with_column("pulled_at|valid_from", stored_plans())) == 2
    workspace.price_versions.compact()
    assert len(shuffles_with_column("ticker", stored_plans())) == 1
    assert_same_rows(
        workspace.price_versions.read(),
        run_sql_statement(landing, "upsert_price_versions"),
    )


def test_upsert_matches_prior_versions_when_corrections_exceed_broadcast_limit(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    assert_same_rows(
        upkeep.upsert_price_versions(spark, landing),
        run_sql_statement(landing, "upsert_price_versions"),
    )


def test_watchlist_series_are_shuffled_once_regardless_of_calendar_count(
    spark, landing, stored_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    runs.run_all_watchlists(spark, landing)
    plans = stored_plans()
    assert len(
        shuffles_with_column(r"\bprice#", plans)
    ) == 1 and not shuffles_with_column("contrib_", plans)


def test_latest_prices_match_daily_group_by(spark):
    quotes = spark.range(900).selectExpr(
        "IF(id % 7 = 0, NULL, string(id % 3)) AS ticker",
        "IF(id % 11 = 0, NULL, date_from_unix_date(int(id * id % 61) - 30)) AS date",
        "IF(id % 5 = 0, NULL, double(id)) AS price",
        "id AS pulled_at",
    )
    expected = spark.sql(
        "SELECT ticker, date, max_by(price, pulled_at) AS price FROM {rows} GROUP BY ALL",
        rows=quotes,
    )
    assert_same_rows(get_latest_prices(quotes), expected)


def test_replay_partition_count_scales_with_row_count(
    spark, landing, stored_plans, monkeypatch
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 300)
    scoring.replay_month_end_scores(spark, landing)
    partition_counts = re.findall(
        r"ticker#\d+, (\d+)\), REPARTITION_BY_NUM",
        str(shuffles_with_column("news_sent_mean", stored_plans())),
    )
    assert partition_counts and min(map(int, partition_counts)) > 12


def test_monthly_scores_are_ranked_without_range_partitioning(
    spark, landing, stored_plans
):
    metrics = written(evaluation.monthly_model_metrics(spark, landing))
    assert "rangepartitioning" not in str(
        shuffles_with_column("n_calm", stored_plans())
    )
    assert_same_rows(metrics, run_sql_statement(landing, "monthly_model_metrics"))


def test_initial_feature_history_is_written_without_shuffle(
    spark, landing, tmp_path, stored_plans
):
    upkeep.refresh_features(spark, landing, tmp_path)
    assert not shuffles_with_column("vol_30d", stored_plans()[:1])
    assert_same_rows(
        Workspace(spark, tmp_path).feature_history.read(),
        run_sql_statement(landing, "build_features"),
    )


def test_labels_stage_reads_bucketed_features_and_leaves_no_catalog_entry(
    spark, landing, tmp_path, stored_plans
):
    run = Run(spark, landing, tmp_path / "it's 100% odd", Settings(use_archives=True))
    run.ingest_prices()
    for _ in range(2):
        run.execute("features")
    stored_plans()
    run.execute("labels")
    assert not shuffles_with_column("ticker", stored_plans())
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("brinkwatch_")
    ]
    assert_same_rows(
        run.stored.labeled.read(), run_sql_statement(landing, "create_labels")
    )


def test_resumed_run_does_not_shuffle_features_or_scores(spark, landing, stored_plans):
    runs.resume_stopped_run(spark, landing, stop_after="features")
    assert not shuffles_with_column("vol_30d", stored_plans())


def test_resumed_run_shuffles_prices_only_in_date_chunks(
    spark, many_issuers, stored_plans
):
    summary = runs.resume_stopped_run(spark, many_issuers)
    assert not shuffles_with_column(
        r"\bdate#.*\bprice#|\bprice#.*\bsession#", stored_plans()
    )
    assert_same_rows(summary, run_sql_statement(many_issuers, "resume_stopped_run"))


def test_features_match_for_bucketed_and_unbucketed_prices(spark, landing, tmp_path):
    run = Run(spark, landing, tmp_path, Settings(use_archives=True))
    run.ingest_prices()
    prices = written(run.stored.prices.read())
    for n_buckets in (3, 0):
        if n_buckets:
            run.stored.prices.write_by_ticker(prices, n_buckets)
        else:
            run.stored.prices.write(prices)
        run.build_features()
        assert run.stored.prices.n_buckets() == n_buckets
        assert_same_rows(
            run.stored.features.read(), run_sql_statement(landing, "build_features")
        )


def test_continuous_column_with_repeated_zeros_is_not_dictionary_encoded(
    spark, tmp_path
):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 0D, -rand(1)) AS mdd_90d", "1D AS price"
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/rows", dict(df.dtypes)).store(df), df, tolerance=0
    )
    (file,) = data_files(tmp_path)
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [False, True]


def test_training_shuffles_only_complete_rows(spark, landing, stored_plans):
    training.train_and_score(spark, landing)
    assert not shuffles_with_column("price#.*vol_30d", stored_plans())


def test_rescored_histories_are_written_without_shuffle(spark, landing, stored_plans):
    rescored = scoring.rescore_country(spark, landing)
    assert not shuffles_with_column("vol_30d", stored_plans())
    assert_same_rows(rescored, run_sql_statement(landing, "rescore_country"))


def test_skew_detection_skips_shuffle_when_there_are_no_hot_keys(spark, stored_plans):
    joins.SaltedRows(spark.range(1000), ["id"], rows_per_task=100)
    assert not stored_plans()


def test_pull_log_is_shuffled_once_without_broadcast(
    spark, landing, stored_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    matches = stream_headline_next_quote(spark, landing)
    assert len([plan for plan in stored_plans() if "pull_log" in plan]) == 1
    assert_same_rows(matches, run_sql_statement(landing, "stream_headline_next_quote"))


def test_scores_are_written_as_one_file_per_bucket_without_shuffle(
    spark, landing, tmp_path, stored_plans
):
    scores = scoring.score_full_series(spark, landing, tmp_path)
    assert not shuffles_with_column("vol_30d", stored_plans())
    files = data_files(tmp_path / "scores")
    assert len(files) == len({file.parent for file in files})
    assert_same_rows(scores, run_sql_statement(landing, "score_full_series"))


def test_labeling_does_not_shuffle_features(spark, landing, stored_plans):
    labeled = features.create_labels(spark, landing)
    assert not shuffles_with_column("vol_30d", stored_plans())
    assert_same_rows(labeled, run_sql_statement(landing, "create_labels"))


def test_labeling_shuffles_prices_and_dates_only_in_date_chunks(
    spark, many_issuers, stored_plans
):
    labeled = features.create_labels(spark, many_issuers)
    assert not shuffles_with_column(
        r"\bdate#.*\bprice#|\bprice#.*\bsession#|\[ticker#\d+, date#\d+\]",
        stored_plans(),
    )
    assert_same_rows(labeled, run_sql_statement(many_issuers, "create_labels"))


def test_issuer_join_does_not_shuffle_daily_prices(spark, many_issuers, stored_plans):
    actual = features.build_features(spark, many_issuers)
    assert (
        len(
            shuffles_with_column(
                r"\bdate#.*\bprice#|\[ticker#\d+, date#\d+\]", stored_plans()
            )
        )
        == 1
    )
    assert_same_rows(actual, run_sql_statement(many_issuers, "build_features"))


def test_calendar_from_quotes_matches_price_table_calendar(spark):
    quotes = spark.range(600).selectExpr(
        "IF(id % 7 = 0, NULL, string(id % 3)) AS ticker",
        "IF(id % 11 = 0, NULL, date_add(DATE '2020-01-01', int(id % 450) - 50)) AS trade_date",
        "IF(id % 5 = 0, NULL, double(id)) AS adj_close",
        "id AS volume",
        "timestamp_seconds(id) AS pulled_at",
    )
    inputs = quotes, spark.range(4).selectExpr("string(id % 2) AS ticker"), day(0)
    assert_same_rows(
        calendar_from_quotes(*inputs, n_tasks=3),
        trading_calendar(daily_prices(*inputs)),
    )


def test_stream_uses_small_partitions_and_preserves_session_config(
    spark, landing, tmp_path
):
    def get_partition_sizes(session):
        config_keys = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
        return [session.conf.get(key) for key in config_keys]

    original_sizes = get_partition_sizes(spark)
    stream_sizes = []
    quotes = LandingZone(spark, landing).stream("daily_quotes")
    run_stream(
        quotes,
        Workspace(spark, tmp_path),
        "sizes",
        lambda batch, _: stream_sizes.append(get_partition_sizes(batch.sparkSession)),
    )
    assert (
        stream_sizes == [[str(16 << 20), str(8 << 20)]]
        and get_partition_sizes(spark) == original_sizes
    )


def test_first_quote_micro_batch_is_deduplicated_once(spark, landing, stored_plans):
    latest_scores = stream_latest_scores(spark, landing)
    assert len([plan for plan in stored_plans() if "max_by(volume" in plan]) == 1
    assert_same_rows(latest_scores, run_sql_statement(landing, "stream_latest_scores"))


def test_model_promotion_publishes_scores_without_shuffle(spark, landing, stored_plans):
    training.retrain_and_promote(spark, landing)
    assert not shuffles_with_column("contrib_", stored_plans())


def test_analyst_overview_writes_scores_without_shuffle(spark, landing, stored_plans):
    monitoring.analyst_overview(spark, landing)
    assert not shuffles_with_column("contrib_", stored_plans())
