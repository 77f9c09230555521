"""Feature diagnostics: coverage, correlations, quantiles and drift."""

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import month_start
from brinkwatch.functions.numbers import nine_places
from brinkwatch.functions.sql import array, exprs, is_in, literal, struct
from brinkwatch.learning.moments import CONSTANT_FEATURE_THRESHOLD
from brinkwatch.operators.ranking import number_rows
from brinkwatch.operators.splits import Split, is_complete
from brinkwatch.runtime import empty_table
from brinkwatch.schemas import FEATURES

_DRIFT_SCHEMA = {
    "feature": "string",
    "month": "date",
    "n_rows": "bigint",
    "psi": "double",
}
_ROUNDED_VALUES = (
    f"posexplode({array(*map(nine_places, FEATURES))}) AS (feature_no, value)"
)


def feature_coverage(labeled: DataFrame) -> DataFrame:
    """Count the rows missing each source and the complete rows available for training, per ``country`` and month."""
    return labeled.groupBy(*exprs("country", f"{month_start('date')} AS month")).agg(
        *exprs(
            "count(*) AS n_rows",
            "count(DISTINCT ticker) AS n_tickers",
            "count_if(gdp_growth IS NULL) AS n_no_gdp",
            "count_if(inflation IS NULL) AS n_no_inflation",
            "count_if(news_sent_mean IS NULL) AS n_no_news",
            f"count_if({is_complete()}) AS n_complete",
            f"count_if({is_complete()} AND distress = 1) AS n_complete_distress",
            f"count_if({is_complete()} AND fwd_ret_30d IS NULL) AS n_complete_unknown",
        )
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str] = (*FEATURES, "fwd_ret_30d")
) -> DataFrame:
    """Compute each column pair's Pearson correlation over rows where both are non-null; null if either is constant."""
    names = sorted(columns)
    pairs = array(*(struct(i=i, j=j) for i, j in combinations(range(len(names)), 2)))
    null_row = df.sparkSession.sql(
        f"SELECT array_repeat(double(NULL), {len(names)}) AS values"
    )
    stddev_x = "sqrt(regr_sxx(y, x) / regr_count(y, x))"
    stddev_y = "sqrt(regr_syy(y, x) / regr_count(y, x))"
    correlation = f"""CASE
        WHEN regr_count(y, x) < 2 THEN NULL
        WHEN least({stddev_x}, {stddev_y}) < {literal(CONSTANT_FEATURE_THRESHOLD)} THEN NULL
        ELSE greatest(-1D, least(1D, covar_pop(x, y) / ({stddev_x} * {stddev_y}))) END"""
    names_array = array(*map(literal, names))
    return (
        df.selectExpr(f"CAST({array(*names)} AS array<double>) AS values")
        .unionByName(null_row)
        .selectExpr("values", f"inline({pairs})")
        .selectExpr("i", "j", "values[i] AS x", "values[j] AS y")
        .groupBy("i", "j")
        .agg(*exprs("regr_count(y, x) AS n_rows", f"{correlation} AS correlation"))
        .selectExpr(
            f"{names_array}[i] AS column_a",
            f"{names_array}[j] AS column_b",
            "n_rows",
            "correlation",
        )
    )


def yearly_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0004,
) -> DataFrame:
    """Estimate each feature's yearly quantiles from mergeable sketches, with relative error at most ``rank_error``."""
    probabilities = array(*(literal(percentile / 100) for percentile in percentiles))
    summaries = (
        struct(
            feature=literal(feature),
            n_values=f"count({feature})",
            estimates=f"percentile_approx(double({feature}), {probabilities}, {round(1 / rank_error)})",
        )
        for feature in FEATURES
    )
    return (
        features.groupBy(F.expr("year(date) AS year"))
        .agg(F.expr(f"{array(*summaries)} AS summaries"))
        .selectExpr("year", "inline(summaries)")
        .selectExpr(
            "feature", "year", "n_values", "posexplode(estimates) AS (pos, estimate)"
        )
        .selectExpr(
            "feature",
            "year",
            f"{array(*map(str, percentiles))}[pos] AS pct",
            "n_values",
            "estimate",
        )
    )


def _compute_bin_edges(split: Split, n_bins: int) -> list[list[float]]:
    """Compute each feature's exact training quantiles by rank, using a single distributed sort."""
    values = split.train.selectExpr("row_pos", _ROUNDED_VALUES)
    edge_ranks = [
        [
            feature_index * split.n_train - (-k * split.n_train // n_bins)
            for k in range(1, n_bins)
        ]
        for feature_index in range(len(FEATURES))
    ]
    ranked = number_rows(values, ["feature_no", "value", "row_pos"], "place").rows
    value_by_rank = dict(
        ranked.where(is_in("place", chain(*edge_ranks)))
        .selectExpr("place", "value")
        .collect()
    )
    return [
        [value_by_rank[rank] for rank in feature_ranks] for feature_ranks in edge_ranks
    ]


def feature_drift(split: Split, n_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) per feature and holdout month, relative to the training set.

    Bins default to the training deciles. A pseudocount of 0.5 is added to every bin to avoid log(0) for empty bins.
    """
    if not split.n_train:
        return empty_table(split.rows.sparkSession, _DRIFT_SCHEMA)
    edges = array(
        *(
            array(*map(literal, feature_edges))
            for feature_edges in _compute_bin_edges(split, n_bins)
        )
    )
    bin_index = " + ".join(f"int(edges[{k}] < value)" for k in range(n_bins - 1))
    proportions = array(
        *(
            f"(count_if(bin_no = {k}) + 0.5D) / (count(*) + {literal(n_bins / 2)})"
            for k in range(n_bins)
        )
    )
    psi = "aggregate(zip_with(shares, train_shares, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term)"
    return (
        split.rows.selectExpr(
            f"IF(split = 'test', {month_start('date')}, NULL) AS month", _ROUNDED_VALUES
        )
        .selectExpr("*", f"{edges}[feature_no] AS edges")
        .selectExpr("feature_no", "month", f"{bin_index} AS bin_no")
        .groupBy("feature_no", "month")
        .agg(*exprs("count(*) AS n_rows", f"{proportions} AS shares"))
        .selectExpr(
            "*",
            "first(shares) OVER (PARTITION BY feature_no ORDER BY month NULLS FIRST) AS train_shares",
        )
        .where("month IS NOT NULL")
        .selectExpr(
            f"{array(*map(literal, FEATURES))}[feature_no] AS feature",
            "month",
            "n_rows",
            f"{psi} AS psi",
        )
    )
