"""Feature names and schemas for all landing and stored tables."""

Schema = dict[str, str]

PRICE_FEATURES = ("ret_7d", "ret_30d", "vol_30d", "mom_30d", "mdd_90d")
MACRO_FEATURES = ("gdp_growth", "inflation")
NEWS_FEATURES = ("news_sent_mean", "news_sent_count", "news_sent_neg_rate")
FEATURES = PRICE_FEATURES + MACRO_FEATURES + NEWS_FEATURES
CONTRIBUTIONS = tuple(f"contrib_{feature}" for feature in FEATURES)

# The series codes under which the two macro features are published.
INDICATOR_CODES = {"gdp_growth": "NY.GDP.MKTP.KD.ZG", "inflation": "FP.CPI.TOTL.ZG"}

LANDING_SCHEMAS: dict[str, Schema] = {
    "issuers": {"ticker": "string", "country": "string", "sector": "string"},
    "watchlists": {
        "watchlist_id": "bigint",
        "tickers": "string",
        "country": "string",
        "start_date": "date",
        "news_lang": "string",
        "news_region": "string",
    },
    "daily_quotes": {
        "ticker": "string",
        "trade_date": "date",
        "adj_close": "double",
        "volume": "bigint",
        "pulled_at": "timestamp",
    },
    "price_sheets": {
        "sheet_id": "bigint",
        "saved_at": "timestamp",
        "csv_text": "string",
    },
    "headlines": {
        "headline_id": "bigint",
        "ticker": "string",
        "published_utc": "timestamp",
        "title": "string",
        "link": "string",
        "sentiment": "double",
        "pulled_at": "timestamp",
    },
    "feed_responses": {
        "response_id": "bigint",
        "ticker": "string",
        "pulled_at": "timestamp",
        "payload": "string",
    },
    "macro_responses": {
        "response_id": "bigint",
        "country": "string",
        "indicator_code": "string",
        "pulled_at": "timestamp",
        "http_status": "int",
        "payload": "string",
    },
    "macro_readings": {
        "country": "string",
        "indicator_code": "string",
        "obs_year": "int",
        "obs_value": "double",
    },
    "lexicon": {"token": "string", "kind": "string", "valence": "double"},
    "lexicon_extras": {"token": "string", "kind": "string", "valence": "double"},
    "informal_headlines": {
        "headline_id": "bigint",
        "ticker": "string",
        "published_utc": "timestamp",
        "title": "string",
    },
    "risk_models": {
        "model_name": "string",
        "feature_pos": "int",
        "feature": "string",
        "feature_mean": "double",
        "feature_scale": "double",
        "weight": "double",
        "intercept": "double",
    },
}

PRICES: Schema = {"ticker": "string", "date": "date", "price": "double"}
PULLS: Schema = {**PRICES, "pulled_at": "timestamp"}
TRADING_DAYS: Schema = {"date": "date", "first_pulled_at": "timestamp"}
LIVE_PRICES: Schema = {
    **PRICES,
    "volume": "bigint",
    "pulled_at": "timestamp",
    "first_pulled_at": "timestamp",
}
PRICE_VERSIONS: Schema = {
    "ticker": "string",
    "date": "date",
    "version": "int",
    "price": "double",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "n_pulls": "bigint",
}
VALIDATED_QUOTES: Schema = {
    **LANDING_SCHEMAS["daily_quotes"],
    "verdict": "string",
    "status": "string",
}
WATCHLIST_SHEETS: Schema = {"watchlist_id": "bigint", "csv_text": "string"}

ANNUAL_MACRO: Schema = {
    "country": "string",
    "date": "date",
    **dict.fromkeys(MACRO_FEATURES, "double"),
}

_NEWS_FIELDS: Schema = {
    "published_utc": "timestamp",
    "ticker": "string",
    "query": "string",
    "title": "string",
    "sentiment": "double",
    "link": "string",
    "date": "date",
}
NEWS: Schema = {"response_id": "bigint", "entry_pos": "int", **_NEWS_FIELDS}
NEWS_EXPORT: Schema = {"headline_id": "bigint", **_NEWS_FIELDS}
DAILY_NEWS: Schema = {
    "ticker": "string",
    "date": "date",
    "news_sent_mean": "double",
    "news_sent_count": "bigint",
    "news_sent_neg_rate": "double",
}
NEWS_AGGREGATES: Schema = {
    "ticker": "string",
    "date": "date",
    "pulled_on": "date",
    "tone_sum": "double",
    **dict.fromkeys(("n_scored", "n_negative", "n_rows"), "bigint"),
}
STORIES: Schema = {
    "ticker": "string",
    "link": "string",
    "title": "string",
    "published_utc": "timestamp",
    "sentiment": "double",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "n_responses": "bigint",
    "last_response_id": "bigint",
    "batches": "array<struct<batch: bigint, n_responses: bigint>>",
}

FEATURE_ROWS: Schema = {
    "date": "date",
    "ticker": "string",
    "price": "double",
    **{feature: DAILY_NEWS.get(feature, "double") for feature in FEATURES},
}
LABELED_ROWS: Schema = {**FEATURE_ROWS, "fwd_ret_30d": "double", "distress": "int"}

MODEL: Schema = {
    "feature": "string",
    "feature_pos": "int",
    "feature_mean": "double",
    "feature_scale": "double",
    "weight": "double",
    "intercept": "double",
}
COUNTRY_MODELS: Schema = {
    "country": "string",
    "feature": "string",
    "n_train": "bigint",
    **dict.fromkeys(("feature_mean", "feature_scale", "weight", "intercept"), "double"),
}
QUALITY_METRICS = ("auc", "f1", "precision", "recall", "accuracy")
METRICS: Schema = {
    **dict.fromkeys(QUALITY_METRICS, "double"),
    "n_train": "bigint",
    "n_test": "bigint",
}
COEFFICIENTS: Schema = {
    "model_name": "string",
    "feature": "string",
    "coef": "double",
    "magnitude_rank": "int",
    "signed_rank": "int",
}
HOLDOUT_SCORES: Schema = {
    "date": "date",
    "ticker": "string",
    "y_true": "int",
    "score": "double",
    "pred": "int",
}

SCORES: Schema = {
    "date": "date",
    "ticker": "string",
    "price": "double",
    **dict.fromkeys(CONTRIBUTIONS, "double"),
    "score": "double",
    "model_name": "string",
}
EXPLANATIONS: Schema = {
    "ticker": "string",
    "date": "date",
    "score": "double",
    **dict.fromkeys(CONTRIBUTIONS, "double"),
}
MODEL_COMPARISON: Schema = {
    "model_name": "string",
    **dict.fromkeys(("n_rows", "n_tickers"), "bigint"),
    **dict.fromkeys(("auc", "gain", "gain_se"), "double"),
    "serving": "boolean",
}
STRESSED_SCORES: Schema = {
    "ticker": "string",
    "month": "date",
    **dict.fromkeys(("country", "sector"), "string"),
    **dict.fromkeys(("base_score", "stressed_score"), "double"),
}

WATCHLIST_MODELS: Schema = {"watchlist_id": "bigint", **MODEL}
WATCHLIST_METRICS: Schema = {"watchlist_id": "bigint", "status": "string", **METRICS}
WATCHLIST_SCORES: Schema = {"watchlist_id": "bigint", "price": "double", **EXPLANATIONS}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
