"""Filter URLs by explicit rules, falling back to the host link graph when no rule matches.

Trust is personalised PageRank from trusted hosts along links (Gyöngyi et al., 2004). Distrust propagates backwards
from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006). Only DataFrame operations are used.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.tables import write_bucketed
from brinkwatch.operators.joins import lookup_join, with_join_hint
from brinkwatch.runtime import written

# Words that mark a host name as gambling, pharmaceutical or adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "slots",
    "cialis",
    "pills",
    "viagra",
    "porn",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Comments and scripts are matched only to skip any anchors inside them.
_ANCHOR = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*+))"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*["']?[a-z ]*\b(?:nofollow|sponsored|ugc)\b"""

LINKS_PER_SALT = 100_000

_SCORE_KINDS = ["trust", "distrust"]
_PROPAGATION_KEY = ["kind", "host"]


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that checks whether the rule matches the ``host`` and ``path`` columns."""
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col(
            "path"
        ).startswith(self.path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _HOST_AND_PATH, group
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules win ties. A URL that is null or lacks ``://`` has an empty host and path.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    null_string = F.lit(None).cast("string")
    return pages.select(
        "page_id",
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).select(
        "*",
        F.coalesce(
            *(F.when(rule.fits(), rule.name) for rule in sorted_rules), null_string
        ).alias("rule"),
        F.coalesce(
            *(F.when(rule.fits(), rule.verdict) for rule in sorted_rules), null_string
        ).alias("verdict"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` links between hosts, excluding nofollow, sponsored and ugc links."""
    anchors = pages.select(
        _lower_ascii(_extract_url_part(1)).alias("source"),
        F.explode_outer(
            F.regexp_extract_all(F.col("html").cast("string"), F.lit(_ANCHOR))
        ).alias("anchor"),
    )
    return (
        anchors.where(
            F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_REL)
        )
        .select(
            "source",
            _lower_ascii(F.regexp_extract("anchor", _LINKED_HOST, 1)).alias("target"),
        )
        .where("source != target AND source != '' AND target != ''")
        .distinct()
    )


def build_seed_hosts(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each ``host`` with the fractions of its pages that rules allow (``trust``) and block (``distrust``).

    A host with one of the ``spam_words`` in its name gets a trust of 0 and a distrust of 1.
    """
    spam_pattern = "|".join(map(re.escape, spam_words))
    is_spam = (
        F.col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])")
        if spam_words
        else F.lit(False)
    )
    allowed_fraction, blocked_fraction = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in ("allow", "block")
    )
    return rule_results.groupBy("host").agg(
        F.when(is_spam, 0.0).otherwise(allowed_fraction).alias("trust"),
        F.when(is_spam, 1.0).otherwise(blocked_fraction).alias("distrust"),
    )


def _salted_key(salt_expr: str) -> str:
    return f"concat_ws(' ', kind, {salt_expr}, host) AS lane"


def _materialize_graph(
    links: DataFrame, links_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Materialise each host's ``degree`` and salt count (``n_lanes``), and its edges to ``next``, bucketed by ``lane``.

    ``lane`` is a salted join key that spreads the edges of a high-degree host over many buckets to avoid skew.
    """
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)"
    edges = written(links).selectExpr(bidirectional_expr)
    edge_counts = edges.groupBy(*_PROPAGATION_KEY).agg(F.count("*").alias("degree"))
    degrees = written(
        edge_counts.selectExpr("*", f"ceil(degree / {links_per_salt}) AS n_lanes")
    )
    salted_edges = lookup_join(edges, degrees, _PROPAGATION_KEY).selectExpr(
        _salted_key("pmod(xxhash64(next), n_lanes)"), "kind", "next"
    )
    return degrees, write_bucketed(salted_edges.repartition("lane"), "lane")


def _sum_by_kind_and_host(hosts: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both DataFrames, sum all value columns by kind and host, and materialise the result."""
    combined_df = hosts.unionByName(updates, allowMissingColumns=True)
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name not in _PROPAGATION_KEY
    )
    return written(combined_df.groupBy(*_PROPAGATION_KEY).agg(*sums))


def _propagate_step(hosts: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Send each host's score delta (``wave``) along its edges, without shuffling the bucketed edge table."""
    messages = (
        hosts.where("wave > 0 AND degree > 0")
        .selectExpr("*", "explode(sequence(0, n_lanes - 1)) AS number")
        .selectExpr(_salted_key("number"), f"wave * {damping} / degree AS wave")
    )
    return edges.join(with_join_hint(messages), "lane").selectExpr(
        "kind", "next AS host", "wave", "wave AS score"
    )


def _rate_for_kind(rates: Mapping[str, float]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, rate) for kind, rate in rates.items()),
        F.lit(0.0),
    )


def _extrapolation_error(rate: Column) -> Column:
    """Estimate the error of assuming decay at ``rate``: the larger of the global and worst per-host relative errors."""
    residual = F.abs(F.col("wave") - rate * F.col("last_wave")) / (1 - rate)
    global_error = F.try_divide(F.sum(residual), F.sum("seed"))
    return F.greatest(global_error, F.max(residual / F.greatest("score", F.lit(1.0))))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    links_per_salt: int = LINKS_PER_SALT,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Each host adds the incoming delta to its score and splits ``damping`` times that delta evenly among its neighbours.
    The deltas sum to the personalised PageRank. Iteration stops when they are negligible, or when they decay at a
    constant rate, in which case the remainder is extrapolated as a geometric series. Convergence must hold within
    ``tolerance`` both globally and per host, so that unrelated seeds never end propagation along a chain early. Scores
    are not normalised by the number of seeds: 1 equals the weight of one seed on a graph of any size.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("The damping must lie in [0, 1) and the tolerance above 0")
    degrees, edges = _materialize_graph(links, links_per_salt)
    seed_scores = seeds.unpivot("host", _SCORE_KINDS, "kind", "seed").where("seed > 0")
    hosts, rates = (
        _sum_by_kind_and_host(
            degrees, seed_scores.selectExpr("*", "seed AS wave", "seed AS score")
        ),
        {},
    )
    while True:
        contributions = _propagate_step(hosts, edges, damping)
        hosts = _sum_by_kind_and_host(
            hosts.drop("last_wave").withColumnRenamed("wave", "last_wave"),
            contributions,
        )
        convergence_stats = (
            hosts.groupBy("kind")
            .agg(
                _extrapolation_error(_rate_for_kind({})).alias("if_over"),
                _extrapolation_error(_rate_for_kind(rates)).alias("if_steady"),
                F.expr("coalesce(try_divide(sum(wave), sum(last_wave)), 0) AS rate"),
            )
            .collect()
        )
        if all(
            min(row.if_over, row.if_steady) <= tolerance for row in convergence_stats
        ):
            break
        rates = {row.kind: row.rate for row in convergence_stats}
    rate = _rate_for_kind(
        {
            row.kind: rates[row.kind]
            for row in convergence_stats
            if row.if_over > tolerance
        }
    )
    score = F.col("score") + F.col("wave") * rate / (1 - rate)
    totals = (
        F.sum(F.when(F.col("kind") == kind, score).otherwise(0.0)).alias(kind)
        for kind in _SCORE_KINDS
    )
    return hosts.where("score > 0").groupBy("host").agg(*totals)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    min_distrust: float = 0.25,
    trust_weight: float = 2.0,
) -> DataFrame:
    """Return the ``apply_rules`` columns for each page, with a non-null ``verdict`` and its host's trust and distrust.

    If no rule matches, a host is blocked when its distrust is at least ``min_distrust`` and exceeds ``trust_weight``
    times its trust; ties, unknown hosts and missing URLs are allowed. For a host with a fractional distrust seed, only
    propagated distrust counts, so a rule on one path does not block its other paths. ``seeds`` overrides the output of
    ``build_seed_hosts``. Null ``html`` has no links, and pages are scanned without truncation. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    rule_results = apply_rules(pages, rules)
    seeds = written(build_seed_hosts(rule_results) if seeds is None else seeds)
    partial_seeds = (
        seeds.groupBy("host")
        .agg(F.sum("distrust").alias("own"))
        .where("own > 0 AND own < 1")
    )
    scores = written(
        propagate_trust(extract_host_links(pages), seeds, damping, tolerance).join(
            partial_seeds, "host", "left"
        )
    )
    effective_distrust = "distrust - coalesce(own, 0)"
    block_condition = f"{effective_distrust} >= {min_distrust} AND {effective_distrust} > {trust_weight} * trust"
    return (
        lookup_join(rule_results, scores, ["host"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            f"coalesce(verdict, IF({block_condition}, 'block', 'allow')) AS verdict",
            "trust",
            "distrust",
        )
    )
