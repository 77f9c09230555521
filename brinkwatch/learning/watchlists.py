"""Feature, training and scoring steps for all watchlists at once, each with its own trading calendar and model.

No step loops over watchlists. Each watchlist member is a separate time series in the standard feature steps, the
train/test split is ranked with a distributed sort, and models are stored in a table joined to the rows they score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.learning.families import DEFAULT_VARIANT, fit_groups, fit_in_memory
from brinkwatch.learning.model import SCALE_EPSILON
from brinkwatch.operators.features import complete_features
from brinkwatch.operators.joins import (
    SaltedRows,
    lookup_join,
    salted_join,
    estimate_task_count,
)
from brinkwatch.operators.metrics import classification_metrics
from brinkwatch.operators.news import daily_sentiment
from brinkwatch.operators.prices import fill_gaps, price_factors
from brinkwatch.operators.ranking import number_within
from brinkwatch.operators.splits import is_complete
from brinkwatch.operators.watchlists import MEMBERSHIPS_PER_TASK
from brinkwatch.runtime import create_local_dataframe, written
from brinkwatch.schemas import (
    FEATURES,
    NEWS_FEATURES,
    QUALITY_METRICS,
    WATCHLIST_MODELS,
    to_ddl,
)
from brinkwatch.settings import DEFAULTS, Settings

MAX_IN_MEMORY_ROWS = 250_000

_WATCHLIST_KEY = ["watchlist_id"]


def explode_members(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and member ``ticker``, with the watchlist's ``country`` and ``start_date``."""
    return watchlists.selectExpr(
        *_WATCHLIST_KEY, "country", "start_date", "explode(members) AS ticker"
    )


def _build_calendar_bitmaps(members: SaltedRows, prices: DataFrame) -> DataFrame:
    """Build bitmaps of watchlist ``sessions`` and ``unpriced`` sessions per member and 64-day block (``stretch``)."""
    day_offset = "pmod(unix_date(date), 64)"
    day_bit = f"shiftleft(1L, {day_offset})"
    prices_by_block = prices.groupBy(
        "ticker", F.expr(f"date_sub(date, {day_offset}) AS stretch")
    )
    ticker_bitmaps = prices_by_block.agg(
        *exprs(
            f"bit_or({day_bit}) AS quoted",
            f"bit_or(IF(price IS NULL, 0L, {day_bit})) AS priced",
        )
    )
    quoted_since_start = (
        "quoted & shiftleft(-1L, greatest(datediff(start_date, stretch), 0)) AS quoted"
    )
    member_bitmaps = members.join(ticker_bitmaps).where(
        "datediff(start_date, stretch) < 64"
    )
    member_bitmaps = written(
        member_bitmaps.selectExpr(
            *_WATCHLIST_KEY, "ticker", "stretch", "priced", quoted_since_start
        )
    )
    calendars = member_bitmaps.groupBy(*_WATCHLIST_KEY, "stretch").agg(
        F.expr("bit_or(quoted) AS sessions")
    )
    member_calendars = salted_join(
        members.rows, calendars, _WATCHLIST_KEY, rows_per_task=MEMBERSHIPS_PER_TASK
    )
    return written(
        member_calendars.join(
            member_bitmaps, [*_WATCHLIST_KEY, "ticker", "stretch"], "left"
        ).selectExpr(
            *_WATCHLIST_KEY,
            "ticker",
            "country",
            "stretch",
            "sessions",
            "sessions & ~coalesce(priced, 0L) AS unpriced",
        )
    )


def build_member_features(
    members: DataFrame,
    prices: DataFrame,
    annual_macro: DataFrame | None,
    headlines: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features on each watchlist's calendar. ``ticker`` is a struct including ``watchlist_id`` and ``name``."""
    salted_members = SaltedRows(members, ["ticker"], MEMBERSHIPS_PER_TASK)
    # Put the name first so that series of the same ticker sort together and their repeated values compress well.
    series_key = "struct(ticker AS name, watchlist_id, country) AS ticker"
    member_prices = salted_members.join(prices).where("date >= start_date")
    calendars = _build_calendar_bitmaps(salted_members, prices)
    n_tasks = estimate_task_count(
        prices.sparkSession,
        calendars.selectExpr("sum(bit_count(sessions))").first()[0] or 0,
    )
    gaps = (
        calendars.where("unpriced != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS day")
        .where("getbit(unpriced, day) = 1")
        .selectExpr("date_add(stretch, day) AS date", series_key)
    )
    news = None
    if headlines is not None:
        news = salted_members.join(daily_sentiment(headlines)).selectExpr(
            "date", *NEWS_FEATURES, series_key
        )
    filled = fill_gaps(
        member_prices.selectExpr("date", "price", series_key), gaps, news, n_tasks
    )
    return complete_features(
        price_factors(filled).selectExpr("*", "ticker.country"), annual_macro, settings
    )


def split_train_test(
    labeled: DataFrame, train_fraction: float = DEFAULTS.train_share
) -> DataFrame:
    """Split each watchlist's complete rows chronologically, adding an ``is_train`` flag. Scans ``labeled`` twice."""
    complete = labeled.where(is_complete()).select(
        *_WATCHLIST_KEY, "date", "ticker", "distress", *FEATURES
    )
    # Rank only the keys, then compare each row to its watchlist's last training key, to avoid sorting full rows.
    ranked = number_within(
        complete.select(*_WATCHLIST_KEY, "date", "ticker"),
        _WATCHLIST_KEY,
        ["date", "ticker"],
    )
    boundaries = ranked.where(
        f"rank = floor({train_fraction}BD * group_size)"
    ).selectExpr(*_WATCHLIST_KEY, "struct(date, ticker) AS _end")
    with_boundaries = lookup_join(complete, written(boundaries), _WATCHLIST_KEY, "left")
    return with_boundaries.selectExpr(
        *complete.columns, "coalesce(struct(date, ticker) <= _end, false) AS is_train"
    )


def training_status(watchlists: DataFrame, split: DataFrame) -> DataFrame:
    """Return each watchlist's ``n_train``, ``n_test`` and ``status`` (``no_rows``, ``one_class`` or ``ok``)."""
    row_counts = split.groupBy(*_WATCHLIST_KEY).agg(
        *exprs("count_if(is_train) AS n_train", "count_if(NOT is_train) AS n_test"),
        F.expr("count_if(is_train AND distress = 1) AS n_distress"),
    )
    status_expr = "CASE WHEN n_train = 0 THEN 'no_rows' WHEN n_distress IN (0, n_train) THEN 'one_class' ELSE 'ok' END"
    watchlist_counts = (
        watchlists.select(*_WATCHLIST_KEY)
        .join(row_counts, _WATCHLIST_KEY, "left")
        .fillna(0)
    )
    return watchlist_counts.selectExpr(
        *_WATCHLIST_KEY, f"{status_expr} AS status", "n_train", "n_test"
    )


def fit_models(
    split: DataFrame, statuses: DataFrame, rows_in_task: int = MAX_IN_MEMORY_ROWS
) -> DataFrame:
    """Fit one model per trainable watchlist and return the model table.

    Watchlists with at most ``rows_in_task`` training rows are each fitted in memory within a task. Larger ones are
    fitted together in shared distributed passes.
    """
    schema = StructType.fromDDL(to_ddl(WATCHLIST_MODELS))
    arrow_schema = to_arrow_schema(schema)

    def fit_watchlist(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        feature_matrix = np.column_stack(
            [table[feature].to_numpy() for feature in FEATURES]
        )
        model_rows = [
            (key[0].as_py(), *row)
            for row in fit_in_memory(
                feature_matrix, table["distress"].to_numpy()
            ).to_rows()
        ]
        return pa.table([list(column) for column in zip(*model_rows)], arrow_schema)

    def get_training_rows(watchlists: DataFrame) -> DataFrame:
        return lookup_join(
            split.where("is_train"), watchlists.select(*_WATCHLIST_KEY), _WATCHLIST_KEY
        ).select(*_WATCHLIST_KEY, "distress", *FEATURES)

    small, large = (
        statuses.where(f"status = 'ok' AND n_train {op} {rows_in_task}")
        for op in ("<=", ">")
    )
    models = (
        get_training_rows(small)
        .groupBy(*_WATCHLIST_KEY)
        .applyInArrow(fit_watchlist, schema)
    )
    if large.isEmpty():
        return models
    fit_results = fit_groups(get_training_rows(large), "watchlist_id")
    large_model_rows = [
        (result.group, *row)
        for result in fit_results
        for row in result.models[DEFAULT_VARIANT].to_rows()
    ]
    return models.unionByName(
        create_local_dataframe(split.sparkSession, large_model_rows, WATCHLIST_MODELS)
    )


def with_watchlist_scores(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score`` and one ``contrib_<feature>`` column per feature, dropping rows whose watchlist has no model."""
    pivot_exprs = (
        f"max(IF(feature = '{feature}', {param}, NULL)) AS {param}_{i}"
        for i, feature in enumerate(FEATURES)
        for param in ("feature_mean", "feature_scale", "weight")
    )
    pivoted_models = written(
        models.groupBy(*_WATCHLIST_KEY).agg(
            *exprs(*pivot_exprs, "max(intercept) AS intercept")
        )
    )
    terms, contributions = [], []
    for i, feature in enumerate(FEATURES):
        value = f"coalesce({feature}, 0)"
        scale = f"feature_scale_{i}"
        terms.append(f"weight_{i} * ({value} - feature_mean_{i}) / {scale}")
        contributions.append(
            f"{value} * weight_{i} / ({scale} + {literal(SCALE_EPSILON)}) + 0D AS contrib_{feature}"
        )
    score_expr = f"1 / (1 + exp(-(intercept + {' + '.join(terms)}))) AS score"
    return lookup_join(df, pivoted_models, _WATCHLIST_KEY).selectExpr(
        *df.columns, *contributions, score_expr
    )


def holdout_reports(
    split: DataFrame,
    statuses: DataFrame,
    models: DataFrame,
    cutoff: float = DEFAULTS.cutoff,
) -> DataFrame:
    """Return each watchlist's status and holdout metrics. Metrics are null for watchlists without a model."""
    metrics = classification_metrics(
        with_watchlist_scores(split.where("NOT is_train"), models),
        _WATCHLIST_KEY,
        cutoff=cutoff,
    )
    return statuses.join(
        metrics.select(*_WATCHLIST_KEY, *QUALITY_METRICS), _WATCHLIST_KEY, "left"
    )


def member_summary(
    members: DataFrame, statuses: DataFrame, features: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each member's watchlist status, feature row count, latest feature date, and latest and mean score."""
    member_key = [*_WATCHLIST_KEY, "ticker"]
    feature_stats = features.groupBy(*member_key).agg(
        *exprs("count(*) AS n_features", "max(date) AS last_date")
    )
    score_stats = scores.groupBy(*member_key).agg(
        *exprs("max_by(score, date) AS last_score", "avg(score) AS mean_score")
    )
    members_with_status = lookup_join(
        members.select(*member_key), statuses, _WATCHLIST_KEY
    )
    return (
        members_with_status.join(feature_stats, member_key, "left")
        .join(score_stats, member_key, "left")
        .fillna(0, "n_features")
    )
