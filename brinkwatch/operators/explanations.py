"""Model scores and the feature contributions that explain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import nine_places
from brinkwatch.functions.sql import TICKER_WINDOW, array, literal, struct
from brinkwatch.learning.model import SCALE_EPSILON, Model
from brinkwatch.operators.ranking import get_latest_rows, number_rows
from brinkwatch.schemas import (
    CONTRIBUTIONS,
    FEATURES,
    MACRO_FEATURES,
    NEWS_FEATURES,
    PRICE_FEATURES,
)

# Argmax inputs use this order so that ties between features are broken alphabetically.
FEATURES_BY_NAME = tuple(sorted(FEATURES))

_FEATURES_BY_SOURCE = {
    "price": PRICE_FEATURES,
    "macro": MACRO_FEATURES,
    "news": NEWS_FEATURES,
}


def with_scores(features: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` and one ``contrib_<feature>`` column per feature, using a projection with no shuffle."""
    contributions = (
        f"{model.contribution(feature)} AS contrib_{feature}" for feature in FEATURES
    )
    return features.selectExpr("*", *contributions, f"{model.score()} AS score")


def argmax_position(values: Sequence[str]) -> str:
    """Return SQL for the one-based position of the first maximum, comparing values to nine decimal places."""
    rounded_values = array(*map(nine_places, values))
    return f"int(array_position({rounded_values}, array_max({rounded_values})))"


def feature_at(position: str) -> str:
    """Return SQL for the feature at a one-based position in ``FEATURES_BY_NAME``; a null position yields null."""
    return f"try_element_at({array(*map(literal, FEATURES_BY_NAME))}, {position})"


def top_contribution_position() -> str:
    """Return SQL for the position in ``FEATURES_BY_NAME`` of a scored row's largest absolute contribution."""
    return argmax_position([f"abs(contrib_{feature})" for feature in FEATURES_BY_NAME])


def latest_explanations(scores: DataFrame) -> DataFrame:
    """Return the latest date, price, score and contributions for each ticker."""
    return get_latest_rows(scores, ["ticker"], ["price", "score", *CONTRIBUTIONS])


def ranked_contributions(explanations: DataFrame) -> DataFrame:
    """Unpivot contributions to one row per feature, ranked by descending magnitude using a per-row array sort."""
    entries = (
        struct(
            key=f"-{nine_places(f'abs(contrib_{feature})')}",
            feature=literal(feature),
            value=f"contrib_{feature}",
        )
        for feature in FEATURES
    )
    ranked = explanations.selectExpr(
        "ticker", "date", f"posexplode(sort_array({array(*entries)})) AS (pos, entry)"
    )
    return ranked.selectExpr(
        "ticker",
        "date",
        "entry.feature",
        "entry.value AS contribution",
        "pos + 1 AS rank",
    )


def ranked_coefficients(models: DataFrame) -> DataFrame:
    """Return each model's coefficients on the original feature scale, ranked by descending magnitude."""
    rank_template = "row_number() OVER (PARTITION BY model_name ORDER BY {}, feature)"
    return (
        models.selectExpr(
            "model_name",
            "feature",
            f"weight / (feature_scale + {literal(SCALE_EPSILON)}) AS coef",
        )
        .selectExpr(
            "*",
            rank_template.format(f"{nine_places('abs(coef)')} DESC")
            + " AS magnitude_rank",
            rank_template.format(nine_places("coef")) + " AS signed_rank",
        )
        .sortWithinPartitions("model_name", "magnitude_rank")
    )


def summarize_feature_effects(scores: DataFrame) -> DataFrame:
    """Compute mean signed and absolute contributions and top-contributor counts per ``country``, year and feature."""
    effects = (
        struct(
            feature=literal(feature),
            n_rows="count(*)",
            mean_contribution=f"sum(contrib_{feature}) / count(*)",
            mean_abs_contribution=f"sum(abs(contrib_{feature})) / count(*)",
            n_leading=f"count_if(leader = {position})",
        )
        for position, feature in enumerate(FEATURES_BY_NAME, start=1)
    )
    return (
        scores.selectExpr(
            "country",
            "year(date) AS year",
            *CONTRIBUTIONS,
            f"{top_contribution_position()} AS leader",
        )
        .groupBy("country", "year")
        .agg(F.expr(f"{array(*effects)} AS effects"))
        .selectExpr("country", "year", "inline(effects)")
    )


def rank_score_changes(scores: DataFrame, lookback_rows: int = 30) -> DataFrame:
    """Rank tickers by score increase over their last ``lookback_rows`` rows, and break the change down by source.

    The price, macro and news components sum to the change in log-odds.
    """
    source_totals = (
        f"{' + '.join(f'contrib_{name}' for name in names)} AS {source}"
        for source, names in _FEATURES_BY_SOURCE.items()
    )
    lag_template = "lag({}, " + f"{lookback_rows}) OVER ({TICKER_WINDOW})"
    changes = (
        scores.selectExpr("ticker", "date", "score", *source_totals)
        .selectExpr(
            "ticker",
            "date",
            "score",
            f"{lag_template.format('date')} AS earlier_date",
            f"{lag_template.format('score')} AS earlier_score",
            *(
                f"{source} - {lag_template.format(source)} AS {source}_change"
                for source in _FEATURES_BY_SOURCE
            ),
            f"lead(date) OVER ({TICKER_WINDOW}) IS NULL AS is_latest",
        )
        .where("is_latest AND earlier_date IS NOT NULL")
        .drop("is_latest")
    )
    ranked = number_rows(
        changes, [F.expr(nine_places("score - earlier_score")).desc(), "ticker"], "rank"
    ).rows
    return ranked.selectExpr("ticker", "rank", "* EXCEPT (ticker, rank)")
