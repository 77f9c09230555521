"""Champion/challenger comparison to decide whether to replace the serving model.

Rows from the same issuer are highly correlated, so AUC gains are tested with a leave-one-issuer-out jackknife. AUC is
not recomputed for each replicate. Dropping an issuer removes the pairs involving its distress rows and those involving
its calm rows, with within-issuer pairs counted in both. A single sort by score yields all three counts.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import nine_places
from brinkwatch.functions.sql import array, exprs, literal, struct
from brinkwatch.learning.model import Model, iter_model_batches
from brinkwatch.operators.joins import broadcast_if_small, salted_join
from brinkwatch.operators.ranking import partition_by_sorted_range
from brinkwatch.runtime import written

# A gain is significant if it exceeds this many standard errors (two-sided z-test at the 5% level).
Z_CRITICAL = 1.96

_CLASS_COUNT_AGGS = ("sum(n_distress) AS n_distress", "sum(n_calm) AS n_calm")


def _compute_placements(score_counts: DataFrame) -> DataFrame:
    """Count the calm rows below and the distress rows above each score, per model. Ties count as half."""
    partitioned = partition_by_sorted_range(
        score_counts.groupBy("model_name", "level").agg(*exprs(*_CLASS_COUNT_AGGS)),
        ["model_name", "level"],
    )
    range_offsets = partitioned.groupBy("model_name", "_range").agg(
        *exprs(*_CLASS_COUNT_AGGS)
    )
    range_offsets = range_offsets.selectExpr(
        "model_name",
        "_range",
        "sum(n_calm) OVER (PARTITION BY model_name ORDER BY _range) - n_calm AS calm_before",
        "sum(n_distress) OVER (PARTITION BY model_name ORDER BY _range DESC) AS distress_from",
    )
    running_window = (
        "OVER (PARTITION BY model_name, _range ORDER BY level ROWS UNBOUNDED PRECEDING)"
    )
    return partitioned.join(
        broadcast_if_small(range_offsets), ["model_name", "_range"]
    ).selectExpr(
        "model_name",
        "level",
        f"calm_before + sum(n_calm) {running_window} - n_calm / 2 AS calm_below",
        f"distress_from - sum(n_distress) {running_window} + n_distress / 2 AS distress_above",
    )


def _count_concordant_pairs_by_ticker(
    labeled: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Return class counts and concordant pair counts per model and ticker.

    ``won`` counts the pairs whose distress row belongs to the ticker; ``involved`` counts those where either row does.
    """
    score_structs = (
        struct(model_name=literal(name), level=nine_places(model.score()))
        for name, model in models.items()
    )
    score_counts = written(
        labeled.selectExpr("ticker", "distress", f"inline({array(*score_structs)})")
        .groupBy("model_name", "ticker", "level")
        .agg(
            *exprs(
                "count_if(distress = 1) AS n_distress",
                "count_if(distress = 0) AS n_calm",
            )
        )
    )
    ticker_calm_below_expr = "sum(n_calm) OVER (PARTITION BY model_name, ticker ORDER BY level) - n_calm / 2 AS own_calm_below"
    involved_expr = "sum(n_distress * (calm_below - own_calm_below) + n_calm * distress_above) AS involved"
    return written(
        salted_join(
            score_counts, _compute_placements(score_counts), ["model_name", "level"]
        )
        .selectExpr("*", ticker_calm_below_expr)
        .groupBy("model_name", "ticker")
        .agg(
            *exprs(
                *_CLASS_COUNT_AGGS, "sum(n_distress * calm_below) AS won", involved_expr
            )
        )
    )


def compare_models(
    labeled: DataFrame,
    models: DataFrame,
    incumbent: str,
    z_critical: float = Z_CRITICAL,
) -> DataFrame:
    """Return each model's ``auc``, ``gain`` over the ``incumbent``, standard error ``gain_se`` and ``serving`` flag.

    The model with the highest gain exceeding ``z_critical`` standard errors is promoted, with ties broken by name. If
    none qualifies, the incumbent keeps serving. AUC is null unless both classes are present, as is any standard error
    that depends on a null AUC.
    """
    pair_counts = reduce(
        DataFrame.unionByName,
        (
            _count_concordant_pairs_by_ticker(labeled, batch)
            for batch in iter_model_batches(models)
        ),
    )
    totals = pair_counts.groupBy("model_name").agg(
        *exprs(f"struct({', '.join(_CLASS_COUNT_AGGS)}, sum(won) AS won) AS whole")
    )
    remaining_pairs_expr = (
        "double(whole.n_distress - n_distress) * (whole.n_calm - n_calm)"
    )

    def build_gain_expr(auc_col: str) -> str:
        return f"{auc_col} - max(IF(model_name = {literal(incumbent)}, {auc_col}, NULL)) OVER (PARTITION BY ticker)"

    metrics = (
        pair_counts.join(broadcast_if_small(totals), "model_name")
        .selectExpr(
            "*",
            "try_divide(whole.won, double(whole.n_distress) * whole.n_calm) AS auc",
            f"try_divide(whole.won - involved, {remaining_pairs_expr}) AS auc_without",
        )
        .selectExpr(
            "*",
            f"{build_gain_expr('auc')} AS gain",
            f"{build_gain_expr('auc_without')} AS gain_without",
        )
        .groupBy("model_name")
        .agg(
            *exprs(
                "sum(n_distress + n_calm) AS n_rows",
                "count(*) AS n_tickers",
                "max(auc) AS auc",
                "max(gain) AS gain",
                "IF(count(gain_without) = count(*), sqrt(count(*) - 1) * stddev_pop(gain_without), NULL) AS gain_se",
            )
        )
    )
    model_names = models.select("model_name").distinct()
    comparison = written(
        model_names.join(metrics, "model_name", "left").fillna(
            0, ["n_rows", "n_tickers"]
        )
    )
    best = (
        comparison.where(f"gain > {literal(z_critical)} * gain_se")
        .orderBy(F.desc("gain"), "model_name")
        .first()
    )
    return comparison.selectExpr(
        "*",
        f"model_name = {literal(best.model_name if best else incumbent)} AS serving",
    )
