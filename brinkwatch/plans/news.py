"""Jobs that analyse the headline archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.learning import tone
from brinkwatch.operators import backtests, news, prices, sentiment, ties
from brinkwatch.plans.market import Market
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.landed import LandingZone


def _distinct_titles(landing_zone: LandingZone) -> DataFrame:
    return landing_zone.read("headlines").selectExpr("headline_id", "title").distinct()


def _score_with_full_rules(landing_zone: LandingZone, titles: DataFrame) -> DataFrame:
    lexicon = landing_zone.read("lexicon")
    lexicon_extras = landing_zone.read_optional("lexicon_extras")
    return sentiment.with_full_sentiment(
        titles, lexicon, ["headline_id"], lexicon_extras
    ).drop("title")


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title using the lexicon and rules for case, degree modifiers, negation, contrast and punctuation."""
    landing_zone = LandingZone(spark, data_dir)
    return sentiment.with_sentiment(
        _distinct_titles(landing_zone), landing_zone.read("lexicon"), ["headline_id"]
    ).drop("title")


def headline_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title with the full rule set, which adds idioms, degree phrases, emoticons and special negations."""
    landing_zone = LandingZone(spark, data_dir)
    return _score_with_full_rules(landing_zone, _distinct_titles(landing_zone))


def informal_headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score blog and forum titles, whose sentiment depends heavily on idioms, emoticons and informal negations."""
    landing_zone = LandingZone(spark, data_dir)
    return _score_with_full_rules(
        landing_zone, landing_zone.read("informal_headlines").distinct()
    )


def learn_headline_sentiment(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: datetime = tone.TRAIN_CUTOFF,
    n_features: int = tone.N_HASH_FEATURES,
) -> DataFrame:
    """Train on scored titles before ``train_cutoff`` and predict sentiment for later and unscored titles."""
    return tone.predict_tone(
        LandingZone(spark, data_dir).read("headlines"), train_cutoff, n_features
    )


def daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily mean sentiment, headline count and share of negative headlines."""
    return news.daily_sentiment(LandingZone(spark, data_dir).read("headlines"))


def news_to_next_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute news features, assigning weekend and holiday news to the next trading session."""
    market = Market(spark, data_dir, settings)
    return news.session_sentiment(market.landed.read("headlines"), market.prices)


def recent_headlines(
    spark: SparkSession,
    data_dir: str,
    k: int = news.MAX_HEADLINES_SHOWN,
    ticker: str | None = None,
) -> DataFrame:
    """Return the latest ``k`` headlines per ticker, optionally filtered to one ticker."""
    headlines = LandingZone(spark, data_dir).read("headlines")
    if ticker is not None:
        headlines = headlines.where(f"ticker = {literal(ticker)}")
    latest_headlines = news.get_latest_headlines(news.news_from_archive(headlines), k)
    return latest_headlines.selectExpr(
        "ticker", "rank", "headline_id", "published_utc", "title", "sentiment", "link"
    )


def bad_news_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare returns around days of mostly negative news with returns around other news days."""
    market = Market(spark, data_dir, settings)
    filled_prices = prices.fill_prices(
        market.prices, facts=news.daily_sentiment(market.landed.read("headlines"))
    )
    return backtests.compute_news_event_returns(prices.price_factors(filled_prices))


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story counts by ticker, by year and overall."""
    return news.estimate_distinct_stories(
        LandingZone(spark, data_dir).read("headlines")
    )


def approx_unscored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lexicon additions from out-of-vocabulary words that are frequent in negative headlines."""
    landing_zone = LandingZone(spark, data_dir)
    return news.find_out_of_lexicon_words(
        landing_zone.read("headlines"), landing_zone.read("lexicon")
    )


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the ticker co-mention graph."""
    return ties.find_co_mention_components(
        LandingZone(spark, data_dir).read("headlines")
    )
