"""Jobs that run multiple pipeline stages and summarise each stage's output."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import exprs
from brinkwatch.learning import watchlists
from brinkwatch.operators.labels import with_labels
from brinkwatch.operators.prices import normalize_quotes, get_latest_prices
from brinkwatch.operators.splits import is_complete
from brinkwatch.plans.market import Market
from brinkwatch.runtime import COMPACT_PARQUET_OPTIONS, timed, written
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run

log = logging.getLogger(__name__)


def _join_ticker_summaries(*summary_specs: tuple[DataFrame, list[str]]) -> DataFrame:
    """Aggregate each DataFrame by ticker and left-join the results to the first, filling null counts with 0."""
    summaries = (
        df.groupBy("ticker").agg(*exprs(*agg_exprs)) for df, agg_exprs in summary_specs
    )
    joined = reduce(lambda left, right: left.join(right, "ticker", "left"), summaries)
    return joined.fillna(
        0, [column for column in joined.columns if column.startswith("n_")]
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the pipeline from raw quotes, indicator responses and feeds to a trained model, scores and explanations."""
    run = Run(spark, data_dir, out_dir, settings)
    run.execute("all")
    score_aggs = [
        "count(*) AS n_scores",
        "max(date) AS last_date",
        "max_by(score, date) AS last_score",
        "avg(score) AS mean_score",
    ]
    label_aggs = [
        "count_if(distress = 1) AS n_distress",
        f"count_if({is_complete()}) AS n_complete",
    ]
    summary = _join_ticker_summaries(
        (run.stored.scores.read(), score_aggs),
        (run.stored.labeled.read(), label_aggs),
        (run.stored.holdout_scores.read(), ["count(*) AS n_test"]),
    )
    return summary.selectExpr(
        "ticker",
        "n_scores",
        "n_distress",
        "n_complete - n_test AS n_train",
        "n_test",
        "last_date",
        "last_score",
        "mean_score",
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stop_after: str = "prices",
) -> DataFrame:
    """Stop a scoring run midway, resume it from its stored tables, and reconcile row counts across stages."""
    settings = replace(settings, use_archives=True)
    stopped_run = Run(
        spark, data_dir, out_dir, settings, landed_model=settings.model_name
    )
    stopped_run.execute(stop_after=stop_after)

    resumed_run = Run(
        spark,
        data_dir,
        stopped_run.stored.folder,
        settings,
        landed_model=settings.model_name,
    )
    resumed_run.execute(resume=True)
    workspace = resumed_run.stored
    summary = _join_ticker_summaries(
        (workspace.prices.read(), ["count(*) AS n_prices"]),
        (workspace.features.read(), ["count(*) AS n_features"]),
        (
            workspace.labeled.read(),
            ["count(*) AS n_labeled", "count_if(distress = 1) AS n_distress"],
        ),
        (
            workspace.scores.read(),
            ["count(*) AS n_scores", "max_by(score, date) AS last_score"],
        ),
    )
    return summary.selectExpr(
        "ticker",
        "n_prices",
        "n_features",
        "n_labeled",
        "n_scores",
        "n_distress",
        "last_score",
    )


def run_all_watchlists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and score every watchlist with its own tickers, start date and country, and summarise each member.

    Stores models, holdout metrics, scores and explanations. Watchlists that cannot be trained are logged and skipped.
    """
    market = Market(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    members = watchlists.explode_members(market.watchlists)
    with timed("prices"):
        prices = written(
            get_latest_prices(normalize_quotes(market.landed.read("daily_quotes"))),
            **COMPACT_PARQUET_OPTIONS,
        )
    with timed("features and labels"):
        features = watchlists.build_member_features(
            members, prices, market.annual_macro, market.headlines, settings
        )
        labeled = with_labels(features, settings.horizon, settings.threshold)
        labeled = labeled.selectExpr(
            "* EXCEPT (ticker)", "ticker.watchlist_id", "ticker.name AS ticker"
        )
        labeled = written(
            labeled.drop("country", "fwd_ret_30d", "label_date"),
            **COMPACT_PARQUET_OPTIONS,
        )
    with timed("models"):
        split = watchlists.split_train_test(labeled, settings.train_share)
        statuses = written(watchlists.training_status(market.watchlists, split))
        models = workspace.watchlist_models.store(
            watchlists.fit_models(split, statuses)
        )
        workspace.watchlist_metrics.write(
            watchlists.holdout_reports(split, statuses, models, settings.cutoff)
        )
        if skipped_counts := dict(
            sorted(statuses.where("status != 'ok'").groupBy("status").count().collect())
        ):
            log.warning(
                "Watchlists that cannot be trained: %s; see %s",
                skipped_counts,
                workspace.watchlist_metrics.path,
            )
    with timed("scores"):
        workspace.watchlist_scores.write(
            watchlists.with_watchlist_scores(labeled, models), grouped=True
        )
    return watchlists.member_summary(
        members, statuses, labeled, workspace.watchlist_scores.read()
    )
