"""Base tables shared by most jobs, exposed as lazy DataFrames over a landing directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.learning.logistic import training_split
from brinkwatch.learning.model import Model, load_model
from brinkwatch.operators.explanations import with_scores
from brinkwatch.operators.features import select_configured_issuers, build_feature_rows
from brinkwatch.operators.joins import estimate_task_count
from brinkwatch.operators.labels import with_labels
from brinkwatch.operators.macro import annual_from_readings
from brinkwatch.operators.prices import (
    daily_prices,
    fill_prices,
    price_factors,
    calendar_from_quotes,
)
from brinkwatch.operators.splits import Split, chronological_split
from brinkwatch.operators.watchlists import with_defaults
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.tables import Table


class Market:
    """Prices, features, labels and scores derived from the quotes, the bulk macro release and the headline archive.

    Intermediate results are not materialised, so Spark can apply column pruning to each job's plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        withheld: Collection[str] = (),
    ) -> None:
        self.landed = LandingZone(spark, data_dir, withheld)
        self.settings = settings

    @cached_property
    def issuers(self) -> DataFrame:
        """The configured issuers, each with a country and a sector."""
        return select_configured_issuers(self.landed.read("issuers"), self.settings)

    @cached_property
    def watchlists(self) -> DataFrame:
        """The watchlists and their members, with defaults applied to missing settings."""
        return with_defaults(self.landed.read("watchlists"), self.settings)

    @cached_property
    def n_tasks(self) -> int:
        """The number of tasks for processing ticker histories, estimated from the quote count."""
        return estimate_task_count(
            self.landed.spark, self.landed.read("daily_quotes").count()
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The most recently pulled price for each issuer and trading day."""
        return daily_prices(
            self.landed.read("daily_quotes"), self.issuers, self.settings.start_date
        )

    @cached_property
    def filled(self) -> DataFrame:
        """The prices aligned to the shared trading calendar, with gaps filled."""
        return fill_prices(self.prices, n_tasks=self.n_tasks)

    @cached_property
    def factors(self) -> DataFrame:
        """The feature table restricted to price features."""
        return price_factors(self.filled)

    @cached_property
    def annual_macro(self) -> DataFrame | None:
        """The annual macro table, or ``None`` if the landing zone has no macro readings."""
        readings = self.landed.read_optional("macro_readings")
        return None if readings is None else annual_from_readings(readings)

    @cached_property
    def headlines(self) -> DataFrame | None:
        """The headline archive, or ``None`` if it is missing from the landing zone."""
        return self.landed.read_optional("headlines")

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, with each issuer's country."""
        sources = self.prices, self.issuers, self.annual_macro, self.headlines
        return build_feature_rows(*sources, self.settings, n_tasks=self.n_tasks)

    @cached_property
    def labeled(self) -> DataFrame:
        """The features with forward returns and distress labels."""
        return with_labels(
            self.features, self.settings.horizon, self.settings.threshold
        )

    @cached_property
    def model(self) -> Model:
        """The pretrained model named by ``settings.model_name``, loaded from the landing zone."""
        return load_model(self.landed.read("risk_models"), self.settings.model_name)

    @cached_property
    def scores(self) -> DataFrame:
        """The labelled rows with model scores and feature contributions."""
        return with_scores(self.labeled, self.model)

    def store_features(self, table: Table) -> None:
        """Overwrite ``table`` with ``features`` bucketed by ticker, shuffling prices only as multi-day chunks."""
        quote_args = (
            self.landed.read("daily_quotes"),
            self.issuers,
            self.settings.start_date,
            self.n_tasks,
        )
        sources = (
            daily_prices(*quote_args),
            self.issuers,
            self.annual_macro,
            self.headlines,
        )
        features = build_feature_rows(
            *sources,
            self.settings,
            calendar_from_quotes(*quote_args),
            self.n_tasks,
            in_place=True
        )
        table.write_by_ticker(features, self.n_tasks)

    def split(self) -> Split:
        """Compute the chronological train/test split, which may be empty."""
        return chronological_split(self.labeled, self.settings.train_share)

    def training_split(self) -> Split:
        """Compute the chronological split, failing with the reason if it has no training rows."""
        return training_split(self.labeled, self.settings.train_share)
