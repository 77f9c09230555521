"""Pipeline stages from landed data to scores and explanations. Stages exchange data only through stored tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.learning.logistic import (
    fit_logistic,
    holdout_report,
    score_holdout,
    training_split,
)
from brinkwatch.learning.model import Model, load_model
from brinkwatch.operators.explanations import (
    latest_explanations,
    ranked_coefficients,
    with_scores,
)
from brinkwatch.operators.features import select_configured_issuers, build_feature_rows
from brinkwatch.operators.joins import estimate_task_count
from brinkwatch.operators.labels import with_labels
from brinkwatch.operators.macro import annual_from_readings, annual_from_responses
from brinkwatch.operators.news import news_from_feeds
from brinkwatch.operators.prices import daily_prices
from brinkwatch.operators.quality import summarize_table
from brinkwatch.operators.splits import Split
from brinkwatch.runtime import cached, timed
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources import files
from brinkwatch.sources.indicators import map_indicator_codes, parse_responses
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

TRAINED = "trained"

STEPS = ("prices", "macro", "news", "features", "labels", "model", "scores")
STAGES = {
    "all": STEPS,
    "ingest": ("prices", "macro", "news"),
    "features": ("features",),
    "labels": ("labels",),
    "train": ("model", "scores"),
    "score": ("scores",),
}


class Run:
    """A configured pipeline run over a landing directory and an output directory. Every step is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
        landed_model: str | None = None,
        model_dir: str | None = None,
    ) -> None:
        """Configure a run without reading or writing any data.

        Args:
            spark: The Spark session.
            data_dir: The landing directory.
            out_dir: The directory for stage output tables.
            settings: The run configuration.
            landed_model: The name of a model in the landed model table to score with. If set, training is skipped.
            model_dir: Where the trained model is stored and loaded, if not under ``out_dir``.
        """
        self.spark = spark
        self.landed = LandingZone(spark, data_dir)
        self.stored = Workspace(spark, out_dir, model_dir)
        self.settings = settings
        self.landed_model = landed_model

        # Map each step name to its method and the last table it writes.
        self._steps = {
            "prices": (self.ingest_prices, self.stored.prices),
            "macro": (self.ingest_macro, self.stored.macro),
            "news": (self.ingest_news, self.stored.news),
            "features": (self.build_features, self.stored.features),
            "labels": (self.create_labels, self.stored.labeled),
            "model": (self.train_model, self.stored.metrics),
            "scores": (self.score_history, self.stored.explanations),
        }
        if settings.use_archives:
            del self._steps["macro"], self._steps["news"]
        if landed_model:
            del self._steps["model"]

    def execute(
        self, stage: str = "all", resume: bool = False, stop_after: str | None = None
    ) -> list[str]:
        """Run the steps of a stage and return the names of the executed steps.

        A completed step writes its settings to a marker file in its output. With ``resume``, a step is skipped if its
        marker has the same settings and is no older than the markers of the upstream steps.
        ``stop_after`` ends the run after the named step.
        """
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}")
        if stop_after not in (None, *self._steps):
            raise ValueError(
                f"stop_after must be one of {', '.join(self._steps)}, not {stop_after!r}"
            )
        config = repr((self.landed.folder, self.settings, self.landed_model))
        executed = []
        upstream_mtime = 0
        for name, (step, output) in self._steps.items():
            marker_path = f"{output.path}/_SETTINGS"
            mtime = files.get_modification_time(self.spark, marker_path) or 0
            is_current = (
                not executed
                and mtime >= upstream_mtime
                and files.read_marker(self.spark, marker_path) == config
            )
            if name in STAGES[stage] and not (resume and is_current):
                files.write_marker(self.spark, marker_path)
                with timed(name):
                    step()
                files.write_marker(self.spark, marker_path, config)
                executed.append(name)
            upstream_mtime = max(upstream_mtime, mtime)
            if name == stop_after:
                break
        return executed

    def ingest_prices(self) -> None:
        """Overwrite the price table. Without quotes, other sources are still ingested but the features step fails."""
        quotes = self.landed.read_optional("daily_quotes")
        if quotes is None:
            self.stored.prices.write_absent()
            return
        n_tasks = estimate_task_count(self.spark, quotes.count())
        prices = daily_prices(
            quotes, self._issuers(), self.settings.start_date, n_tasks
        )
        self.stored.prices.write_by_ticker(prices, n_tasks)

    def ingest_macro(self) -> None:
        """Overwrite the annual macro table, logging a warning for unusable responses."""
        responses = self.landed.read_optional("macro_responses")
        if responses is None:
            self.stored.macro.write_absent()
            return
        with cached(parse_responses(map_indicator_codes(responses))) as parsed:
            failures = (
                parsed.where("outcome != 'ok'").groupBy("outcome").count().collect()
            )
            if failures:
                log.warning(
                    "Skipping unusable macro responses: %s", dict(sorted(failures))
                )
            self.stored.macro.write(annual_from_responses(parsed))

    def ingest_news(self) -> None:
        """Overwrite the news table, logging a warning if the feeds yield no headlines."""
        responses = self.landed.read_optional("feed_responses")
        lexicon = None if responses is None else self.landed.read_optional("lexicon")
        if lexicon is None:
            self.stored.news.write_absent()
            return
        news = news_from_feeds(
            responses, lexicon, self.settings.lookback_days, self.settings.feed_limit
        )
        if self.stored.news.store(news).isEmpty():
            log.warning(
                "The feeds hold no dated headline inside the look-back; the news table is empty"
            )

    def ingest_summary(self) -> DataFrame:
        """Return the size, distinct key count and date range of the three ingested tables."""
        summaries = (
            summarize_table("prices", self.stored.prices.read(), "ticker"),
            summarize_table("macro", self.stored.macro.read(), "country"),
            summarize_table("news", self.stored.news.read(), "ticker"),
        )
        return reduce(DataFrame.unionByName, summaries)

    def build_features(self) -> None:
        """Overwrite the feature table. Macro and news inputs are optional."""
        if self.stored.prices.is_absent():
            raise FileNotFoundError(
                "Features need prices, but daily_quotes was missing when they were ingested"
            )
        if self.settings.use_archives:
            readings = self.landed.read_optional("macro_readings")
            news = self.landed.read_optional("headlines")
            macro = None if readings is None else annual_from_readings(readings)
        else:
            macro = self.stored.macro.read_optional()
            news = self.stored.news.read_optional()
        prices = self.stored.prices.read_by_ticker()
        n_buckets = self.stored.prices.n_buckets()
        n_tasks = n_buckets or estimate_task_count(self.spark, prices.count())
        sources = prices, self._issuers(), macro, news
        features = build_feature_rows(
            *sources, self.settings, n_tasks=n_tasks, in_place=bool(n_buckets)
        )
        self.stored.features.write_by_ticker(features, n_tasks)

    def create_labels(self) -> None:
        """Label the feature rows and overwrite the labelled table."""
        features = self.stored.features.read_by_ticker()
        self.stored.labeled.write(
            with_labels(features, self.settings.horizon, self.settings.threshold)
        )

    def train_model(self) -> None:
        """Fit the model and store it with its coefficients, holdout scores and metrics."""
        split = training_split(self.stored.labeled.read(), self.settings.train_share)
        model = fit_logistic(split.train)
        model_df = model.to_table(self.spark).selectExpr(
            "*", f"{literal(TRAINED)} AS model_name"
        )
        self.stored.coefficients.write(
            ranked_coefficients(self.stored.model.store(model_df.coalesce(1)))
        )
        self.evaluate(split, model)

    def write_holdout(self, split: Split, model: Model) -> None:
        """Overwrite the holdout score table, sorted by ticker and date."""
        holdout = score_holdout(split.test, model, self.settings.cutoff)
        self.stored.holdout_scores.write(holdout.orderBy("ticker", "date"))

    def evaluate(self, split: Split, model: Model) -> None:
        """Write a model's holdout scores and the metrics computed from the stored scores."""
        self.write_holdout(split, model)
        holdout = self.stored.holdout_scores.read()
        self.stored.metrics.write(
            holdout_report(holdout, split.n_train, self.settings.cutoff)
        )

    def score_history(self) -> None:
        """Score every stored feature row and refresh the latest explanations report."""
        if self.landed_model:
            model_name = self.landed_model
            models = self.landed.read("risk_models")
        else:
            model_name = TRAINED
            models = self.stored.model.read()
        self.publish_scores(
            self.stored.features.read(), load_model(models, model_name), model_name
        )
        self.stored.explanations.write(latest_explanations(self.stored.scores.read()))

    def publish_scores(
        self, features: DataFrame, model: Model, model_name: str
    ) -> None:
        """Overwrite the full score history of the tickers in ``features``, leaving other tickers unchanged."""
        scores = with_scores(features, model).selectExpr(
            "*", f"{literal(model_name)} AS model_name"
        )
        if self.stored.scores.is_covered_by(scores):
            self.stored.scores.write(scores, grouped=True)
        else:
            self.stored.scores.upsert(scores, grouped=True)

    def _issuers(self) -> DataFrame:
        return select_configured_issuers(self.landed.read("issuers"), self.settings)
