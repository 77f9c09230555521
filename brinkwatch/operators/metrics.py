"""Binary classification metrics for distress scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import ratio_or_zero
from brinkwatch.functions.sql import array, exprs, literal, struct
from brinkwatch.runtime import checkpointed
from brinkwatch.settings import DEFAULTS

_PRECISION = f"{ratio_or_zero('tp', 'tp + fp')} AS precision"
_RECALL = f"{ratio_or_zero('tp', 'tp + fn')} AS recall"
_F1 = f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1"


def _concordant_pairs(window_spec: str) -> str:
    """Build a SQL expression counting pairs of a score's positives with lower-scored negatives; ties count half."""
    return f"n_distress * (sum(n_calm) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - n_calm / 2)"


def classification_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "distress",
    cutoff: float = DEFAULTS.cutoff,
    rank_by: str = "score",
    span: str | None = None,
    range_by: str | None = None,
) -> DataFrame:
    """Compute counts, exact AUC, F1, precision, recall, accuracy and Brier score per group, or over all rows.

    The AUC is null unless both classes are present. It requires rows in score order, so distinct scores are
    range-partitioned to avoid sorting a whole group in one task. Concordant pairs are counted within each range,
    and cross-range pairs are derived from the per-range class counts.

    Args:
        scored: Rows with ``score`` and the 0/1 column ``label``.
        group_cols: The columns to group by.
        label: The column with the true class.
        cutoff: The score at or above which distress is predicted.
        rank_by: The expression used to rank rows for the AUC.
        span: A column whose minimum and maximum are reported as ``span_start`` and ``span_end``.
        range_by: An expression that buckets ``level``, the value of ``rank_by``, into ascending ranges with a bounded
            number of distinct values. It avoids sampling the scores for range boundaries and saves one shuffle.
    """
    is_flagged = f"score >= {literal(cutoff)}"
    additive_aggs = {
        "n_distress": f"count_if({label} = 1)",
        "n_calm": f"count_if({label} = 0)",
        "tp": f"count_if({label} = 1 AND {is_flagged})",
        "fp": f"count_if({label} = 0 AND {is_flagged})",
        "squared_error": f"sum(pow(score - {label}, 2))",
    }
    span_aggs = {"span_start": "min", "span_end": "max"} if span else {}
    partial_aggs = [f"{agg_expr} AS {name}" for name, agg_expr in additive_aggs.items()]
    partial_aggs += [
        f"{agg_func}({span}) AS {name}" for name, agg_func in span_aggs.items()
    ]
    merge_aggs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in [*additive_aggs, "won"]
    ]
    merge_aggs += [
        f"{agg_func}({name}) AS {name}" for name, agg_func in span_aggs.items()
    ]

    range_window = f"PARTITION BY {', '.join(['range_no', *group_cols])} ORDER BY level"
    cross_range_pairs = """aggregate(
        ranges,
        struct(0D AS calm_below, 0D AS won),
        (so_far, r) -> struct(so_far.calm_below + r.n_calm, so_far.won + r.n_distress * so_far.calm_below)
    ).won"""
    level_stats = scored.groupBy(*group_cols, F.expr(f"{rank_by} AS level")).agg(
        *exprs(*partial_aggs)
    )
    if range_by is None:
        level_stats = level_stats.repartitionByRange(*group_cols, "level")
        range_by = "spark_partition_id()"
    return (
        level_stats.selectExpr("*", f"{range_by} AS range_no")
        .selectExpr("*", f"{_concordant_pairs(range_window)} AS won")
        .groupBy(*group_cols, "range_no")
        .agg(*exprs(*merge_aggs))
        .groupBy(*group_cols)
        .agg(
            *exprs(
                *merge_aggs,
                "sort_array(collect_list(struct(range_no, n_distress, n_calm))) AS ranges",
            )
        )
        .selectExpr("*", "n_distress - tp AS fn", "n_distress + n_calm AS n_rows")
        .selectExpr(
            *group_cols,
            "n_rows",
            "n_distress",
            "tp + fp AS n_flagged",
            f"try_divide(won + {cross_range_pairs}, double(n_distress) * n_calm) AS auc",
            _F1,
            _PRECISION,
            _RECALL,
            f"{ratio_or_zero('tp + n_calm - fp', 'n_rows')} AS accuracy",
            "try_divide(squared_error, n_rows) AS brier",
            *span_aggs,
        )
    )


def threshold_sweep(holdout: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and rates at each of the 101 cutoffs from 0% to 100%.

    Rows are aggregated once by the highest cutoff they meet, and the full curve is derived from those counts.
    """
    rounded_pct = "int(rint(score * 100))"
    class_counts = holdout.groupBy(
        F.expr(f"{rounded_pct} - int(score < {rounded_pct} / 100) AS reached")
    ).agg(
        *exprs("count_if(y_true = 1) AS n_distress", "count_if(y_true = 0) AS n_calm")
    )
    zero_counts = holdout.sparkSession.sql(
        "SELECT 0 AS reached, 0L AS n_distress, 0L AS n_calm"
    )
    return (
        class_counts.unionByName(zero_counts)
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff_pct")
        .groupBy("cutoff_pct")
        .agg(
            *exprs(
                "sum(IF(reached >= cutoff_pct, n_distress, 0)) AS tp",
                "sum(IF(reached >= cutoff_pct, n_calm, 0)) AS fp",
                "sum(IF(reached < cutoff_pct, n_distress, 0)) AS fn",
                "sum(IF(reached < cutoff_pct, n_calm, 0)) AS tn",
            )
        )
        .selectExpr(
            "*",
            _PRECISION,
            _RECALL,
            f"{ratio_or_zero('fp', 'fp + tn')} AS false_alarm_rate",
            _F1,
        )
    )


def _expand_country_and_total(df: DataFrame) -> DataFrame:
    scopes = array(
        struct(scope="'country'", area="country"), struct(scope="'total'", area="'ALL'")
    )
    return df.selectExpr("* EXCEPT (country)", f"inline({scopes})")


def binned_country_auc(
    scored: DataFrame, n_bins: int = 4096, tolerance: float = 0.005
) -> DataFrame:
    """Approximate the AUC per ``country`` and overall from a score histogram, with error at most ``tolerance``.

    Only pairs within the same bin can be misordered, which bounds the error. Groups whose scores are so concentrated
    that the bound exceeds the tolerance fall back to the exact computation.
    """
    class_count_aggs = ("sum(n_distress) AS n_distress", "sum(n_calm) AS n_calm")
    bins = scored.groupBy("country", F.expr(f"floor(score * {n_bins}) AS bin")).agg(
        *exprs(
            "count_if(distress = 1) AS n_distress",
            "count_if(distress = 0) AS n_calm",
            "min(score) AS lowest",
            "max(score) AS highest",
        )
    )
    estimates = checkpointed(
        _expand_country_and_total(bins)
        .groupBy("scope", "area", "bin")
        .agg(*exprs(*class_count_aggs, "min(lowest) < max(highest) AS is_mixed"))
        .selectExpr(
            "*", f"{_concordant_pairs('PARTITION BY scope, area ORDER BY bin')} AS won"
        )
        .groupBy("scope", "area")
        .agg(
            *exprs(
                *class_count_aggs,
                "sum(won) AS won",
                "sum(IF(is_mixed, n_distress / 2 * n_calm, 0)) AS in_doubt",
            )
        )
        .selectExpr(
            "scope",
            "area",
            "n_distress + n_calm AS n_rows",
            "n_distress",
            "try_divide(won, double(n_distress) * n_calm) AS auc",
            f"in_doubt <= {literal(tolerance)} * n_distress * n_calm AS is_close",
        )
    )
    columns = ("scope AS level", "area AS country", "n_rows", "n_distress", "auc")
    in_tolerance = estimates.where("is_close").selectExpr(*columns)
    out_of_tolerance = estimates.where("NOT is_close")
    if out_of_tolerance.isEmpty():
        return in_tolerance
    fallback_rows = _expand_country_and_total(scored).join(
        out_of_tolerance, ["scope", "area"], "semi"
    )
    return in_tolerance.unionByName(
        classification_metrics(fallback_rows, ["scope", "area"]).selectExpr(*columns)
    )
