"""Issuer risk monitoring: rankings, alerts, rollups and the analyst overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import month_start
from brinkwatch.functions.numbers import nine_places
from brinkwatch.functions.sql import TICKER_WINDOW, array, exprs, literal, struct
from brinkwatch.operators.explanations import (
    FEATURES_BY_NAME,
    feature_at,
    argmax_position,
    top_contribution_position,
)
from brinkwatch.operators.joins import broadcast_if_small
from brinkwatch.operators.news import get_latest_headlines
from brinkwatch.operators.ranking import (
    get_latest_rows,
    number_rows,
    number_within,
    get_top_rows,
)
from brinkwatch.runtime import checkpointed, empty_table
from brinkwatch.schemas import CONTRIBUTIONS, NEWS, QUALITY_METRICS
from brinkwatch.settings import DEFAULTS


def rank_latest_drawdowns(factors: DataFrame) -> DataFrame:
    """Rank tickers on the latest date by drawdown, deepest first."""
    columns = ("price", "mdd_90d", "ret_30d", "vol_30d", "stale_rows")
    latest = checkpointed(get_latest_rows(factors, ["ticker"], columns))
    current = latest.where(F.col("date") == latest.selectExpr("max(date)").scalar())
    return number_rows(current, ["mdd_90d", "ticker"], "rank").rows.selectExpr(
        "ticker", "date", "rank", *columns
    )


def riskiest_per_day(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` scores per ``country`` and date, with each ticker's rank on its previous scored date.

    To avoid ranking every row, the previous rank is computed by counting that day's rows that sort at or above the
    ticker. This needs only a join with the small top-k result and a partial aggregation.
    """
    history = checkpointed(
        scores.selectExpr(
            "country",
            "date",
            "ticker",
            "score",
            f"lag(date) OVER ({TICKER_WINDOW}) AS previous_date",
            f"lag(score) OVER ({TICKER_WINDOW}) AS previous_score",
        )
    )
    rounded_score = nine_places("score")
    top_k = checkpointed(
        get_top_rows(history, ["country", "date"], f"{rounded_score} DESC, ticker", k)
    )
    previous_scores = top_k.selectExpr(
        "country",
        "previous_date AS date",
        "date AS top_date",
        "ticker AS top_ticker",
        f"{nine_places('previous_score')} AS top_level",
    )
    previous_ranks = (
        history.join(broadcast_if_small(previous_scores), ["country", "date"])
        .where(
            f"{rounded_score} > top_level OR ({rounded_score} = top_level AND ticker <= top_ticker)"
        )
        .groupBy(*exprs("top_date AS date", "top_ticker AS ticker"))
        .agg(F.expr("int(count(*)) AS previous_rank"))
    )
    return top_k.join(previous_ranks, ["date", "ticker"], "left").selectExpr(
        "country", "date", "rank", "ticker", "score", "previous_rank"
    )


def score_alerts(scores: DataFrame, cutoff: float = DEFAULTS.cutoff) -> DataFrame:
    """Return an alert each time a score rises from below ``cutoff`` to at or above it.

    Each alert includes the feature whose contribution increased most and the date the alert cleared.
    """
    deltas = {
        f"step_{name}": f"contrib_{name} - lag(contrib_{name}) OVER ({TICKER_WINDOW})"
        for name in FEATURES_BY_NAME
    }
    return (
        scores.selectExpr(
            "ticker",
            "date",
            "score",
            f"lag(score) OVER ({TICKER_WINDOW}) AS previous_score",
            *(f"{delta} AS {name}" for name, delta in deltas.items()),
        )
        .where(f"(score >= {literal(cutoff)}) != (previous_score >= {literal(cutoff)})")
        .selectExpr(
            "*",
            f"lead(date) OVER ({TICKER_WINDOW}) AS cleared_date",
            f"{argmax_position(list(deltas))} AS place",
        )
        .where("score > previous_score")
        .selectExpr(
            "ticker",
            "date",
            "score",
            "previous_score",
            f"{feature_at('place')} AS driver",
            f"element_at({array(*deltas)}, place) AS driver_change",
            "cleared_date",
        )
    )


def _get_month_end_scores(scores: DataFrame) -> DataFrame:
    monthly = scores.selectExpr(
        "ticker", "date", "score", f"{month_start('date')} AS month"
    )
    return get_latest_rows(monthly, ["ticker", "month"], ["score"]).drop("date")


def risk_rollup(
    scores: DataFrame, issuers: DataFrame, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Aggregate month-end scores by country and sector, by country and overall.

    The exact median is computed from distributed ranks, because Spark's ``median`` buffers a whole group in one task.
    """
    group_cols = ["month", "level", "country", "sector"]
    levels = array(
        struct(level="'sector'", country="country", sector="sector"),
        struct(level="'country'", country="country", sector="'ALL'"),
        struct(level="'total'", country="'ALL'", sector="'ALL'"),
    )
    expanded = (
        _get_month_end_scores(scores)
        .join(issuers, "ticker")
        .selectExpr("month", f"inline({levels})", "ticker", "score")
    )
    return (
        number_within(expanded, group_cols, ["score", "ticker"])
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS n_issuers",
                f"count_if(score >= {literal(cutoff)}) AS n_flagged",
                "avg(score) AS mean_score",
                "avg(IF(2 * rank BETWEEN group_size AND group_size + 2, score, NULL)) AS median_score",
            )
        )
    )


def band_migration(scores: DataFrame, n_bands: int = 5) -> DataFrame:
    """Compute the month-over-month transition matrix between equal-width score bands, as counts and shares."""
    month_window = "OVER (PARTITION BY ticker ORDER BY month)"
    return (
        _get_month_end_scores(scores)
        .selectExpr(
            "*", f"int(least(floor({n_bands} * score) + 1, {n_bands})) AS to_band"
        )
        .selectExpr(
            "*",
            f"lag(to_band) {month_window} AS from_band",
            f"lag(month) {month_window} AS from_month",
        )
        .where("add_months(from_month, 1) = month")
        .groupBy("from_band", "to_band")
        .agg(*exprs("count(*) AS n_moves", "count(DISTINCT ticker) AS n_tickers"))
        .selectExpr(
            "*", "n_moves / sum(n_moves) OVER (PARTITION BY from_band) AS share"
        )
    )


def analyst_overview(
    issuers: DataFrame,
    scores: DataFrame,
    news: DataFrame | None,
    metrics: DataFrame | None,
) -> DataFrame:
    """Summarise each issuer's score range, top contributing feature and latest headline, with model quality metrics.

    If ``news`` or ``metrics`` is None, its columns are null, except for ``n_headlines``, which is 0.
    """
    contributions = array(*(f"contrib_{feature}" for feature in FEATURES_BY_NAME))
    score_summary = (
        scores.groupBy("ticker")
        .agg(
            *exprs(
                "count(*) AS n_scores",
                "min(score) AS min_score",
                "max(score) AS max_score",
                "max(date) AS last_date",
                "max_by(score, date) AS last_score",
                *(f"max_by({column}, date) AS {column}" for column in CONTRIBUTIONS),
            )
        )
        .selectExpr("*", f"{top_contribution_position()} AS place")
    )
    headline_summary = (
        get_latest_headlines(
            empty_table(issuers.sparkSession, NEWS) if news is None else news
        )
        .groupBy("ticker")
        .agg(
            *exprs(
                "count(*) AS n_headlines",
                "coalesce(min_by(title, rank), '') AS newest_title",
                "max(published_utc) AS newest_published_utc",
            )
        )
    )
    metrics_row = None if metrics is None else metrics.first()
    quality = {
        name: metrics_row[name] if metrics_row else None for name in QUALITY_METRICS
    }
    return (
        issuers.join(score_summary, "ticker", "left")
        .join(headline_summary, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(n_scores, 0) AS n_scores",
            "min_score",
            "max_score",
            "last_date",
            "last_score",
            f"{feature_at('place')} AS top_feature",
            f"element_at({contributions}, place) AS top_contribution",
            "coalesce(n_headlines, 0) AS n_headlines",
            "newest_title",
            "newest_published_utc",
            *(
                f"{'double(NULL)' if value is None else literal(value)} AS {name}"
                for name, value in quality.items()
            ),
        )
    )
