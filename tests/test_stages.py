"""Test the staged pipeline end to end, including missing sources and interrupted runs."""

import logging
import re
from pathlib import Path

import numpy as np
import pytest

from brinkwatch import Run, Settings, cli
from brinkwatch.learning.moments import UntrainableError
from brinkwatch.plans import ingest, monitoring, runs, scoring, training
from brinkwatch.schemas import (
    CONTRIBUTIONS,
    FEATURES,
    INDICATOR_CODES,
    MACRO_FEATURES,
    NEWS_FEATURES,
)
from brinkwatch.sources.tables import IncompleteTableError
from brinkwatch.sources.workspace import Workspace
from tests import plain
from tests.support import (
    assert_same_rows,
    copy_landing_tables,
    append_landing_file,
    records,
    run_sql_statement,
    tuples,
)

ARCHIVES = Settings(use_archives=True)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("finished")
    return runs.run_all_stages(spark, odd_dir, out_dir).toPandas(), Run(
        spark, odd_dir, out_dir
    )


@pytest.fixture
def prices_only(small_dir, tmp_path):
    copy_landing_tables(
        small_dir,
        tmp_path / "landed",
        "daily_quotes",
        "issuers",
        "lexicon",
        "risk_models",
    )
    return tmp_path / "landed"


def land_as_archives(source_dir, target_dir):
    """Write the ingested responses to the bulk macro and headline archive tables that the SQL statements read."""
    copy_landing_tables(source_dir, target_dir, "daily_quotes", "issuers")
    append_landing_file(target_dir, "headlines", plain.news(source_dir))
    readings = [
        {
            "country": row["country"],
            "indicator_code": code,
            "obs_year": row["date"].year,
            "obs_value": row[name],
        }
        for row in run_sql_statement(source_dir, "ingest_macro").to_pylist()
        for name, code in INDICATOR_CODES.items()
    ]
    append_landing_file(target_dir, "macro_readings", readings)


def test_full_pipeline_matches_single_node_reference(finished, odd_dir, tmp_path):
    land_as_archives(odd_dir, tmp_path)
    split = plain.split_rows(tmp_path)
    labeled = (
        run_sql_statement(tmp_path, "create_labels")
        .to_pandas()
        .merge(split[["date", "ticker", "split"]], how="left")
    )
    labeled["score"] = plain.ReferenceLogisticFit(
        split[split["split"] == "train"]
    ).scores(labeled)
    expected = (
        labeled.sort_values("date")
        .groupby("ticker", as_index=False)
        .agg(
            n_scores=("score", "size"),
            n_distress=("distress", "sum"),
            n_train=("split", lambda split_names: (split_names == "train").sum()),
            n_test=("split", lambda split_names: (split_names == "test").sum()),
            last_date=("date", "last"),
            last_score=("score", "last"),
            mean_score=("score", "mean"),
        )
    )
    actual = finished[0].sort_values("ticker")
    assert list(actual.columns) == list(expected.columns)
    assert (
        actual.iloc[:, :-2].to_numpy().tolist()
        == expected.iloc[:, :-2].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        actual.iloc[:, -2:], expected.iloc[:, -2:], rtol=0, atol=1e-3
    )


def test_running_stages_individually_matches_full_run(
    spark, finished, odd_dir, tmp_path
):
    for stage in ("ingest", "features", "labels", "train", "score"):
        arguments = [
            "run",
            "--stage",
            stage,
            "--data-dir",
            odd_dir,
            "--out-dir",
            str(tmp_path),
        ]
        cli.execute(spark, cli.parse_arguments(arguments))
    workspace = Workspace(spark, tmp_path)
    for name in (
        "labeled",
        "model",
        "metrics",
        "coefficients",
        "holdout_scores",
        "scores",
        "explanations",
    ):
        assert_same_rows(
            getattr(workspace, name).read(),
            getattr(finished[1].stored, name).read(),
            tolerance=1e-4,
        )


def test_ingest_summary_matches_stored_tables(finished, odd_dir):
    tables = {
        "macro": (run_sql_statement(odd_dir, "ingest_macro").to_pylist(), "country"),
        "news": (plain.news(odd_dir), "ticker"),
        "prices": (run_sql_statement(odd_dir, "ingest_prices").to_pylist(), "ticker"),
    }
    summary = finished[1].ingest_summary()
    assert tuples(summary, *summary.columns) == [
        (
            source,
            len(rows),
            len({row[key] for row in rows}),
            min(r["date"] for r in rows),
            max(r["date"] for r in rows),
        )
        for source, (rows, key) in tables.items()
    ]


def test_overview_reads_stored_run_outputs(spark, finished, odd_dir):
    summary, run = finished
    overview = monitoring.analyst_overview(spark, odd_dir, run.stored.folder).toPandas()
    assert set(overview["auc"]) == {run.stored.metrics.read().first().auc}
    assert len(
        overview.merge(summary, on=["ticker", "n_scores", "last_date", "last_score"])
    ) == len(summary)


def test_trained_model_outputs_match_reference_fit(spark, medium_dir, tmp_path):
    latest_scores = training.train_and_score(spark, medium_dir, tmp_path).toPandas()
    split = plain.split_rows(medium_dir)
    train = split[split["split"] == "train"]
    test = split[split["split"] == "test"]
    reference_fit = plain.ReferenceLogisticFit(train)

    latest_features = (
        run_sql_statement(medium_dir, "build_features")
        .to_pandas()
        .sort_values("date")
        .groupby("ticker")
        .tail(1)
    )
    joined = latest_scores.merge(latest_features, on=["ticker", "date", "price"])
    assert len(joined) == len(latest_scores) == len(latest_features)
    np.testing.assert_allclose(joined["score"], reference_fit.scores(joined), atol=1e-3)
    contributions = (
        joined[list(FEATURES)].fillna(0) * reference_fit.weights / reference_fit.scales
    )
    np.testing.assert_allclose(joined[list(CONTRIBUTIONS)], contributions, atol=1e-3)

    workspace = Workspace(spark, tmp_path)
    scores = reference_fit.scores(test)
    expected = (
        plain.auc(test["distress"], scores),
        plain.f1(test["distress"], scores),
        len(train),
        len(test),
    )
    assert tuples(workspace.metrics.read(), "auc", "f1", "n_train", "n_test") == [
        pytest.approx(expected, abs=2e-3)
    ]
    assert [
        row["magnitude_rank"] for row in records(workspace.coefficients.read())
    ] == list(range(1, 11))


def test_model_saved_to_custom_path_scores_another_workspace(
    spark, small_dir, tmp_path
):
    metrics = training.train_model(
        spark, small_dir, tmp_path / "trained", model_dir=tmp_path / "model"
    ).first()
    scoring_run = Run(
        spark, small_dir, tmp_path / "other", ARCHIVES, model_dir=tmp_path / "model"
    )
    scoring_run.execute(stop_after="features")
    scoring_run.execute("score")
    holdout = Workspace(spark, tmp_path / "trained").holdout_scores.read()
    assert (
        holdout.join(
            scoring_run.stored.scores.read(), ["date", "ticker", "score"]
        ).count()
        == metrics.n_test
        > 0
    )


def test_ingest_tolerates_missing_sources_and_training_reports_missing_features(
    spark, small_dir, prices_only, tmp_path, caplog
):
    Run(spark, small_dir, tmp_path / "out").execute("ingest")
    summary = ingest.ingest_all_sources(spark, prices_only, tmp_path / "out")
    assert tuples(summary, *summary.columns)[:2] == [
        ("macro", 0, 0, None, None),
        ("news", 0, 0, None, None),
    ]
    assert (
        "macro_responses is missing" in caplog.text
        and "feed_responses is missing" in caplog.text
    )

    run = Run(spark, prices_only, tmp_path / "out")
    with pytest.raises(
        UntrainableError,
        match="gdp_growth, inflation, news_sent_mean, news_sent_neg_rate",
    ):
        run.execute(resume=True)
    joined = (
        run.stored.features.read().select(*MACRO_FEATURES, *NEWS_FEATURES).distinct()
    )
    assert tuples(joined, *joined.columns) == [(None, None, None, 0, None)]


def test_feeds_without_headlines_produce_empty_table_and_null_counts(
    spark, prices_only, caplog
):
    append_landing_file(
        prices_only,
        "feed_responses",
        [{"response_id": 1, "ticker": "A", "payload": "<rss/>"}],
    )
    append_landing_file(
        prices_only,
        "macro_responses",
        [{"response_id": 1, "indicator_code": INDICATOR_CODES["inflation"]}],
    )
    run = Run(spark, prices_only)
    run.execute(stop_after="features")
    assert (
        "the news table is empty" in caplog.text and "{'no_payload': 1}" in caplog.text
    )
    assert tuples(
        run.stored.features.read().select("news_sent_count").distinct(),
        "news_sent_count",
    ) == [(None,)]


def test_missing_quotes_fail_features_stage_without_blocking_other_sources(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "brinkwatch")
    copy_landing_tables(
        small_dir, tmp_path, "issuers", "macro_responses", "feed_responses", "lexicon"
    )
    summary = tuples(
        ingest.ingest_all_sources(spark, tmp_path, tmp_path / "out"), "source", "n_rows"
    )
    assert [(source, n_rows > 0) for source, n_rows in summary] == [
        ("macro", True),
        ("news", True),
        ("prices", False),
    ]
    with pytest.raises(FileNotFoundError, match="daily_quotes"):
        Run(spark, tmp_path, tmp_path / "out").execute("features")
    assert re.search(r"Step features failed after [\d.]+ seconds", caplog.text)


def test_incomplete_news_table_is_not_treated_as_missing_source(
    spark, prices_only, tmp_path
):
    run = Run(spark, prices_only, tmp_path / "out")
    run.execute(stop_after="macro")
    Path(run.stored.news.path).mkdir()
    with pytest.raises(IncompleteTableError):
        run.execute("features")


def test_full_rescore_overwrites_table_instead_of_appending(spark, small_dir, tmp_path):
    first = scoring.score_full_series(spark, small_dir, tmp_path).toArrow()
    second = scoring.score_full_series(spark, small_dir, tmp_path)
    assert_same_rows(second, first)
    assert not list(tmp_path.glob("scores/*/batch=1"))


def test_resume_reruns_only_incomplete_or_stale_steps(spark, small_dir, tmp_path):
    run = Run(spark, small_dir, tmp_path, ARCHIVES, landed_model="current")
    assert run.execute(stop_after="prices") == ["prices"]
    # Simulate the partial file that a crashed write would leave behind.
    Path(run.stored.features.path).mkdir(parents=True)
    Path(run.stored.features.path, "part-0.parquet").write_text("PAR1")
    with pytest.raises(IncompleteTableError):
        run.execute("labels")

    assert run.execute(resume=True) == ["features", "labels", "scores"]
    assert run.execute(resume=True) == []
    run.execute("features")
    assert run.execute(resume=True) == ["labels", "scores"]
    reconfigured_run = Run(
        spark,
        small_dir,
        tmp_path,
        Settings(use_archives=True, horizon=5),
        landed_model="current",
    )
    assert reconfigured_run.execute("labels", resume=True) == ["labels"]


def test_scoring_ticker_subset_overwrites_only_selected_tickers(
    spark, odd_dir, tmp_path
):
    full_run = Run(spark, odd_dir, tmp_path, ARCHIVES, landed_model="current")
    full_run.execute()
    other_ticker_scores = (
        full_run.stored.scores.read().where("ticker != 'TWIN.XA'").toArrow()
    )

    subset_run = Run(
        spark,
        odd_dir,
        tmp_path,
        Settings(use_archives=True, tickers=("TWIN.XA",)),
        landed_model="candidate",
    )
    subset_run.execute()
    scores = subset_run.stored.scores.read()
    assert_same_rows(scores.where("model_name = 'current'"), other_ticker_scores)
    assert (
        scores.where("model_name = 'candidate'").count()
        == subset_run.stored.features.read().count()
        == 170
    )


def test_rescore_country_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(3):
        assert_same_rows(
            scoring.rescore_country(spark, odd_dir, tmp_path),
            run_sql_statement(odd_dir, "rescore_country"),
        )
    assert scoring.issuer_score_history(
        spark, odd_dir, tmp_path, ticker="UNQUOTED"
    ).isEmpty()


def test_overview_leaves_missing_news_and_metrics_empty(spark, prices_only, tmp_path):
    scoring.score_full_series(spark, prices_only, tmp_path / "out")
    overview = monitoring.analyst_overview(spark, prices_only, tmp_path / "out").where(
        "n_scores > 0"
    )
    assert set(tuples(overview, "n_headlines", "newest_title", "auc", "f1")) == {
        (0, None, None, None)
    }


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", job_docs, re.MULTILINE)) == set(cli.jobs())


def test_cli_saves_job_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.execute(
        spark,
        cli.parse_arguments(
            ["job", "source_urls", "--data-dir", small_dir, "--save", output_path]
        ),
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql_statement(small_dir, "source_urls")
    )
    with pytest.raises(SystemExit, match="takes no every"):
        cli.execute(
            spark,
            cli.parse_arguments(
                ["job", "source_urls", "--data-dir", small_dir, "--every", "1 minute"]
            ),
        )


def test_cli_forwards_job_specific_parameters(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    arguments = [
        "job",
        "recent_headlines",
        "--data-dir",
        odd_dir,
        "--save",
        output_path,
    ]
    cli.execute(
        spark,
        cli.parse_arguments([*arguments, "--set", "ticker=FALLS.XA", "--set", "k=2"]),
    )
    assert tuples(spark.read.parquet(output_path), "ticker", "rank") == [
        ("FALLS.XA", 1),
        ("FALLS.XA", 2),
    ]


@pytest.mark.parametrize(
    "choice", [{"horizon": 0}, {"train_share": 1.0}, {"lookback_days": -1}]
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError):
        Settings(**choice)
