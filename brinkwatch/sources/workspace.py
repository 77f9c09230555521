"""Table layout of the output directory."""

from pyspark.sql import SparkSession

from brinkwatch import schemas
from brinkwatch.runtime import create_scratch_dir
from brinkwatch.sources.keyed import (
    KeyedTable,
    hash_partition_expr,
    period_partition_expr,
)
from brinkwatch.sources.tables import Table

# Every scoring task writes one file per bucket, so the bucket count must not scale with cluster size.
_WATCHLIST_BUCKETS = 16


class Workspace:
    """Job output tables under one directory. Defaults to a scratch directory that lasts as long as the application."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        model_dir: str | None = None,
    ) -> None:
        """``model_dir`` overrides the trained model's location, for example to share it with other workspaces."""
        self.spark = spark
        self.folder = root = (
            str(folder).rstrip("/") if folder else create_scratch_dir(spark)
        )

        self.prices = Table(spark, f"{root}/raw/prices", schemas.PRICES)
        self.macro = Table(
            spark, f"{root}/raw/macro", schemas.ANNUAL_MACRO, folders=["country"]
        )
        self.news = Table(spark, f"{root}/raw/news", schemas.NEWS)
        self.judged_quotes = Table(
            spark,
            f"{root}/raw/judged_quotes",
            schemas.VALIDATED_QUOTES,
            folders=["status"],
        )

        self.features = Table(spark, f"{root}/processed/features", schemas.FEATURE_ROWS)
        self.labeled = Table(spark, f"{root}/processed/labeled", schemas.LABELED_ROWS)
        self.holdout_scores = Table(
            spark, f"{root}/processed/holdout_scores", schemas.HOLDOUT_SCORES
        )

        self.model = Table(
            spark,
            str(model_dir or f"{root}/models/trained"),
            schemas.LANDING_SCHEMAS["risk_models"],
        )
        self.country_models = Table(
            spark, f"{root}/models/by_country", schemas.COUNTRY_MODELS
        )
        self.contenders = Table(
            spark, f"{root}/models/contenders", schemas.LANDING_SCHEMAS["risk_models"]
        )
        self.fallback_model = Table(
            spark, f"{root}/models/fallback", schemas.LANDING_SCHEMAS["risk_models"]
        )
        self.scores = self.by_ticker("scores", schemas.SCORES, ["ticker"])

        self.metrics = Table(spark, f"{root}/reports/metrics", schemas.METRICS, "json")
        self.coefficients = Table(
            spark, f"{root}/reports/coefficients", schemas.COEFFICIENTS, "csv"
        )
        self.explanations = Table(
            spark, f"{root}/reports/latest_explanations", schemas.EXPLANATIONS, "csv"
        )
        self.comparison = Table(
            spark, f"{root}/reports/model_comparison", schemas.MODEL_COMPARISON, "json"
        )
        self.stressed_scores = Table(
            spark, f"{root}/reports/stressed_scores", schemas.STRESSED_SCORES
        )

        self.news_export = Table(
            spark, f"{root}/exports/news", schemas.NEWS_EXPORT, "csv"
        )
        self.watchlist_sheets = Table(
            spark, f"{root}/exports/watchlist_sheets", schemas.WATCHLIST_SHEETS
        )

        version_key = ["ticker", "date", "version"]
        self.price_versions = self.by_day(
            "history/price_versions", schemas.PRICE_VERSIONS, version_key
        )
        self.applied_pulls = self.by_day(
            "history/applied_pulls", schemas.PULLS, ["ticker", "date", "pulled_at"]
        )
        self.stories = self.by_ticker(
            "history/stories", schemas.STORIES, ["ticker", "link"]
        )
        self.unlinked_news = self.by_day(
            "history/unlinked_news", schemas.NEWS, ["response_id", "entry_pos"]
        )
        # Putting date first in the key sorts files by date, so reads of recent days can skip the other Parquet pages.
        self.feature_history = self.by_ticker(
            "history/features", schemas.FEATURE_ROWS, ["date", "ticker"]
        )
        self.price_history = self.by_ticker(
            "history/prices", schemas.LIVE_PRICES, ["ticker", "date"]
        )
        self.news_history = self.by_ticker(
            "history/news", schemas.NEWS_AGGREGATES, ["ticker", "date", "pulled_on"]
        )
        self.calendar_history = KeyedTable(
            spark, f"{root}/history/calendar", schemas.TRADING_DAYS, ["date"], "0"
        )

        self.watchlist_models = Table(
            spark, f"{root}/watchlists/models", schemas.WATCHLIST_MODELS
        )
        self.watchlist_metrics = Table(
            spark, f"{root}/watchlists/metrics", schemas.WATCHLIST_METRICS
        )
        bucket_expr = f"int(pmod(xxhash64(watchlist_id), {_WATCHLIST_BUCKETS}))"
        self.watchlist_scores = KeyedTable(
            spark,
            f"{root}/watchlists/scores",
            schemas.WATCHLIST_SCORES,
            ["watchlist_id", "ticker"],
            bucket_expr,
        )

    def by_day(
        self, name: str, schema: schemas.Schema, key_cols: list[str], day: str = "date"
    ) -> KeyedTable:
        """Return a keyed table in this workspace, partitioned by period so date filters can prune partitions."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key_cols,
            period_partition_expr(self.spark, day),
        )

    def by_ticker(
        self, name: str, schema: schemas.Schema, key_cols: list[str]
    ) -> KeyedTable:
        """Return a keyed table in this workspace, hash-partitioned so ticker lookups can prune partitions."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key_cols,
            hash_partition_expr(self.spark),
        )
