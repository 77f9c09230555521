"""Backtests of model scores and news signals against realized returns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import month_start
from brinkwatch.functions.numbers import pct_change, nine_places
from brinkwatch.functions.sql import TICKER_WINDOW, array, exprs, literal, struct
from brinkwatch.learning.model import Model
from brinkwatch.operators.metrics import classification_metrics
from brinkwatch.operators.ranking import number_within
from brinkwatch.runtime import checkpointed
from brinkwatch.settings import DEFAULTS

OUTCOME_KNOWN = "fwd_ret_30d IS NOT NULL"

# A 0.001-wide bucket holds at most a million distinct nine-decimal scores, regardless of row count. NaN sorts last.
_LEVEL_BUCKET = "floor(nanvl(level, 2e9) / 1e6)"


def _evaluate_model_batch(
    labeled: DataFrame, models: Mapping[str, Model], cutoff: float
) -> DataFrame:
    scores = array(
        *(
            struct(model_name=literal(name), score=model.score())
            for name, model in models.items()
        )
    )
    scored = labeled.where(OUTCOME_KNOWN).selectExpr(
        f"{month_start('date')} AS month", "distress", f"inline({scores})"
    )
    metrics = classification_metrics(
        scored,
        ["model_name", "month"],
        cutoff=cutoff,
        rank_by=nine_places("score"),
        range_by=_LEVEL_BUCKET,
    )
    return metrics.selectExpr(
        "model_name", "month", "n_rows", "n_distress", "n_flagged", "auc", "brier"
    )


def compute_monthly_metrics(
    labeled: DataFrame,
    model_batches: Iterable[Mapping[str, Model]],
    cutoff: float = DEFAULTS.cutoff,
) -> DataFrame:
    """Compute AUC and Brier score per model and month, over rows with a known outcome.

    Each batch of models is scored in a single pass. The input is checkpointed if there is more than one batch.
    """
    model_batches = iter(model_batches)
    if not (first_batch := next(model_batches, None)):
        raise LookupError("There are no stored models to compare")
    if next_batch := next(model_batches, None):
        labeled = checkpointed(labeled)
    metrics = _evaluate_model_batch(labeled, first_batch, cutoff)
    while next_batch:
        metrics = checkpointed(metrics).unionByName(
            _evaluate_model_batch(labeled, next_batch, cutoff)
        )
        next_batch = next(model_batches, None)
    return metrics


def decile_backtest(scored: DataFrame) -> DataFrame:
    """Aggregate issuer outcomes by year and daily score decile, from 1 (safest) to 10 (riskiest)."""
    known_outcomes = scored.where(OUTCOME_KNOWN).selectExpr(
        "date", "ticker", "score", "distress", "fwd_ret_30d"
    )
    return (
        number_within(
            known_outcomes, ["date"], [F.expr(nine_places("score")), "ticker"]
        )
        .groupBy(
            *exprs(
                "year(date) AS year",
                "int(10 * (rank - 1) DIV group_size + 1) AS decile",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(score) AS mean_score",
                "avg(distress) AS distress_rate",
                "avg(fwd_ret_30d) AS mean_fwd_ret",
            )
        )
    )


def find_distress_episodes(
    scored: DataFrame, lookback_rows: int = 30, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Find runs of consecutive distress rows, with the earliest flag at the start or up to ``lookback_rows`` before."""
    lookback_window = f"OVER ({TICKER_WINDOW} ROWS {lookback_rows} PRECEDING)"
    is_flagged = f"score >= {literal(cutoff)}"
    return (
        scored.selectExpr(
            "ticker", "date", "distress", "fwd_ret_30d", f"{is_flagged} AS is_flagged"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({TICKER_WINDOW}) AS row_no",
            f"sum(1 - distress) OVER ({TICKER_WINDOW} ROWS UNBOUNDED PRECEDING) AS episode",
        )
        .selectExpr(
            "*",
            f"min(IF(is_flagged, date, NULL)) {lookback_window} AS warned_date",
            f"row_no - min(IF(is_flagged, row_no, NULL)) {lookback_window} AS lead_rows",
        )
        .where("distress = 1")
        .groupBy("ticker", "episode")
        .agg(
            *exprs(
                "min(date) AS start_date",
                "max(date) AS end_date",
                "int(count(*)) AS n_rows",
                "min(fwd_ret_30d) AS worst_fwd_ret",
                "min_by(warned_date, date) AS warned_date",
                "min_by(lead_rows, date) AS lead_rows",
            )
        )
        .drop("episode")
    )


def compute_news_event_returns(
    features: DataFrame, rows_before: int = 7, rows_after: int = 30
) -> DataFrame:
    """Compare mean returns around days with mostly negative news to those around other news days."""
    price_path = array(
        *(
            f"lead(price, {offset}) OVER ({TICKER_WINDOW})"
            for offset in range(-rows_before, rows_after + 1)
        )
    )
    return (
        features.selectExpr("price", "news_sent_neg_rate", f"{price_path} AS path")
        .where("news_sent_neg_rate IS NOT NULL AND price > 0")
        .selectExpr(
            "price",
            "news_sent_neg_rate > 0.5 AS is_bad",
            "posexplode(path) AS (pos, other_price)",
        )
        .where("other_price IS NOT NULL")
        .selectExpr(
            "is_bad",
            f"pos - {rows_before} AS row_offset",
            f"{pct_change('other_price', 'price')} AS change",
        )
        .groupBy("is_bad", "row_offset")
        .agg(
            *exprs(
                "count(*) AS n_events",
                "avg(change) AS mean_return",
                "avg(int(change < 0)) AS share_down",
            )
        )
        .selectExpr("IF(is_bad, 'bad', 'other') AS tone", "* EXCEPT (is_bad)")
    )
