"""Historical stress tests: score current issuers under each past month's market, macro and news conditions."""

from pyspark.sql import DataFrame

from brinkwatch.functions.dates import month_start
from brinkwatch.functions.sql import exprs, literal, struct
from brinkwatch.learning.model import Model
from brinkwatch.operators.joins import lookup_join
from brinkwatch.operators.ranking import get_latest_rows
from brinkwatch.runtime import written
from brinkwatch.schemas import FEATURES
from brinkwatch.settings import DEFAULTS


def stressed_scores(features: DataFrame, issuers: DataFrame, model: Model) -> DataFrame:
    """Compute each issuer's ``base_score`` and a ``stressed_score`` for every ``month`` with data for its country.

    A scenario consists of a country's monthly feature means, with nulls treated as 0. Each issuer's latest row is
    shifted by the difference between the scenario's means and the means for that row's own month.

    The features are scanned once and pre-aggregated to one row per issuer and month. Both the scenarios and the
    latest rows are derived from that aggregate.
    """
    sum_exprs = (
        f"sum(coalesce(double({feature}), 0)) AS sum_{feature}" for feature in FEATURES
    )
    latest_exprs = (
        f"max_by(coalesce(double({feature}), 0), date) AS {feature}"
        for feature in FEATURES
    )
    by_month = features.groupBy(
        *exprs("ticker", "country", f"{month_start('date')} AS month")
    )
    monthly = written(
        by_month.agg(
            *exprs("count(*) AS n_rows", "max(date) AS date", *sum_exprs, *latest_exprs)
        )
    )

    means = struct(
        **{feature: f"sum(sum_{feature}) / sum(n_rows)" for feature in FEATURES}
    )
    scenarios = written(
        monthly.groupBy("country", "month").agg(*exprs(f"{means} AS conditions"))
    )
    baseline = get_latest_rows(monthly, ["ticker"], ["country", "month", *FEATURES])
    baseline = lookup_join(
        baseline.join(issuers.select("ticker", "sector"), "ticker"),
        scenarios,
        ["country", "month"],
    )
    baseline = baseline.selectExpr(
        "* EXCEPT (month, conditions)",
        "conditions AS own",
        f"{model.score()} AS base_score",
    )

    output_cols = ("ticker", "month", "country", "sector", "base_score")
    shifted_exprs = (
        f"{feature} + (conditions.{feature} - own.{feature}) AS {feature}"
        for feature in FEATURES
    )
    stressed = lookup_join(baseline, scenarios, ["country"]).selectExpr(
        *output_cols, *shifted_exprs
    )
    return stressed.selectExpr(*output_cols, f"{model.score()} AS stressed_score")


def stress_summary(stressed: DataFrame, cutoff: float = DEFAULTS.cutoff) -> DataFrame:
    """Count total, flagged and newly flagged issuers and compute mean scores per scenario and sector."""
    is_flagged = f"stressed_score >= {literal(cutoff)}"
    return stressed.groupBy("month", "country", "sector").agg(
        *exprs(
            "count(*) AS n_issuers",
            f"count_if({is_flagged}) AS n_flagged",
            f"count_if({is_flagged} AND base_score < {literal(cutoff)}) AS n_newly_flagged",
            "avg(base_score) AS mean_base_score",
            "avg(stressed_score) AS mean_stressed_score",
        )
    )
