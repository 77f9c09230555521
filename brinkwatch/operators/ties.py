"""Issuer co-mention graph. Two issuers are connected by an edge if they share at least two stories.

Narrow stories, which mention few tickers, are exploded into pairs at a bounded cost per mention. Wide stories, such as
market wraps that mention most tickers, are never exploded. Instead, tickers with the same set of wide stories form a
block, and edges between blocks are aggregated within tasks. Together, the two representations give the exact graph.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.operators.components import find_component_roots
from brinkwatch.operators.joins import SaltedRows, lookup_join, salted_join
from brinkwatch.operators.overlaps import BLOCKS_PER_BAND, BlockOverlaps
from brinkwatch.operators.ranking import number_rows
from brinkwatch.runtime import checkpointed, written

MIN_SHARED_STORIES = 2
MAX_NARROW_STORY_TICKERS = 64

_PAIRS_PER_TASK = 10_000
_STEPS_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class CoMentionGraph:
    """Undirected graph of tickers, with each edge stored in both directions.

    Attributes:
        pairs: ``(ticker, other, weight, is_new)``. ``weight`` counts the shared stories not covered by a block edge,
            and ``is_new`` is 0 if a block edge also connects the pair.
        members: ``(ticker, block, n_stories)`` for tickers with enough wide stories to form an edge, if any.
        leaders: ``(block, leader)``, where ``leader`` is the block's minimum ticker.
        overlaps: Edges between blocks. Each connects every member of one block to every member of the other.
    """

    pairs: DataFrame
    members: SaltedRows | None = None
    leaders: DataFrame | None = None
    overlaps: BlockOverlaps | None = None

    def groups(self) -> DataFrame:
        """Return ``(ticker, group_ticker)``, mapping each non-root ticker to the root of its connected component."""
        edges = self.pairs.where("ticker < other").selectExpr("ticker", "other")
        if self.members is not None:
            roots = (
                find_component_roots(self.overlaps.links())
                .toDF("block", "root")
                .join(self.leaders, "block")
            )
            block_edges = lookup_join(
                roots, self.leaders.toDF("root", "other"), ["root"]
            ).select("leader", "other")
            edges = edges.union(
                self.members.join(self.leaders).select("ticker", "leader")
            ).union(block_edges)
        return find_component_roots(edges).toDF("ticker", "group_ticker")

    def degrees(self) -> DataFrame:
        """Return the degree (``n_ties``) and weighted degree (``total_weight``) of each non-isolated ticker."""
        partials = self.pairs.selectExpr("ticker", "bigint(is_new) AS n_ties", "weight")
        if self.members is not None:
            block_degrees = self.block_sums(
                self.members.rows.selectExpr("ticker", "1L AS value")
            )
            partials = partials.union(
                block_degrees.selectExpr("ticker", "bigint(plain)", "bigint(weighted)")
            )
        totals = partials.groupBy("ticker").agg(
            *exprs("sum(n_ties) AS n_ties", "sum(weight) AS total_weight")
        )
        return totals.where("n_ties > 0")

    def block_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over each member's block-edge neighbours, both unweighted (``plain``) and ``weighted``."""
        totals = (
            self.members.rows.join(values, "ticker")
            .groupBy("block")
            .agg(F.expr("sum(value) AS value"))
        )
        member_sums = self.members.join(self.overlaps.sums(totals)).join(
            values, "ticker"
        )
        return member_sums.selectExpr(
            "ticker",
            "plain - value AS plain",
            "weighted - n_stories * value AS weighted",
        )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, a, b, b, a) AS (ticker, other)", "* EXCEPT (a, b)"
    )


def _count_shared_narrow_stories(mentions: DataFrame) -> DataFrame:
    """Count shared stories per pair as ``(a, b, n_narrow)``. The number of tickers per story must be bounded."""
    return (
        mentions.groupBy("link")
        .agg(F.expr("sort_array(collect_list(ticker)) AS tickers"))
        .where("size(tickers) > 1")
        .selectExpr("tickers", "posexplode(tickers) AS (pos, b)")
        .selectExpr("explode(slice(tickers, 1, pos)) AS a", "b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS n_narrow"))
    )


def _count_shared_wide_stories(
    pairs: DataFrame, mentions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return ``(a, b, n_wide)`` for pairs that share a wide story, joining from the ticker with fewer stories."""
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            profiles.selectExpr(f"ticker AS {side}", f"n_stories AS n_{side}"),
            [side],
        )
    ordered_pairs = pairs.selectExpr(
        "a", "b", "IF(n_a <= n_b, a, b) AS ticker", "IF(n_a <= n_b, b, a) AS busier"
    )
    return (
        salted_join(ordered_pairs, mentions, ["ticker"], rows_per_task=_PAIRS_PER_TASK)
        .join(
            mentions.selectExpr("ticker AS busier", "link"), ["busier", "link"], "semi"
        )
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS n_wide"))
    )


def story_ties(
    headlines: DataFrame,
    widest_narrow: int = MAX_NARROW_STORY_TICKERS,
    blocks_per_band: int = BLOCKS_PER_BAND,
) -> CoMentionGraph:
    """Build the co-mention graph of the tickers in ``headlines``. Each distinct non-empty link is one story."""
    mentions = checkpointed(
        headlines.where("link != ''").selectExpr("link", "ticker").distinct()
    )
    story_widths = mentions.groupBy("link").agg(F.expr("count(*) AS width"))
    wide_stories = checkpointed(story_widths.where(f"width > {widest_narrow}"))
    if wide_stories.isEmpty():
        edges = _count_shared_narrow_stories(mentions).where(
            f"n_narrow >= {MIN_SHARED_STORIES}"
        )
        return CoMentionGraph(
            checkpointed(
                _symmetrize_pairs(
                    edges.selectExpr("a", "b", "n_narrow AS weight", "1 AS is_new")
                )
            )
        )

    narrow_pairs = checkpointed(
        _count_shared_narrow_stories(
            lookup_join(mentions, wide_stories, ["link"], "anti")
        )
    )
    wide_mentions = checkpointed(lookup_join(mentions, wide_stories, ["link"]))
    # Hash each ticker's set of wide stories to a 128-bit fingerprint, as the set could be too large to collect.
    profiles = checkpointed(
        wide_mentions.groupBy("ticker").agg(
            *exprs(
                "struct(bit_xor(xxhash64(link)), bit_xor(xxhash64(width, link))) AS fingerprint",
                "count(*) AS n_stories",
                "max(struct(width, link)).link AS widest",
            )
        )
    )
    edges = (
        narrow_pairs.join(
            _count_shared_wide_stories(narrow_pairs, wide_mentions, profiles),
            ["a", "b"],
            "left",
        )
        .fillna(0, ["n_wide"])
        .where(f"n_narrow + n_wide >= {MIN_SHARED_STORIES}")
        .selectExpr("*", f"int(n_wide < {MIN_SHARED_STORIES}) AS is_new")
        .selectExpr("a", "b", "n_narrow + is_new * n_wide AS weight", "is_new")
    )
    pairs = checkpointed(_symmetrize_pairs(edges))
    eligible = profiles.where(f"n_stories >= {MIN_SHARED_STORIES}")
    if eligible.isEmpty():
        return CoMentionGraph(pairs)

    # Assign consecutive IDs to blocks with the same widest story, so that each story spans few bands.
    blocks = eligible.groupBy("fingerprint", "widest").agg(
        F.expr("min(ticker) AS leader")
    )
    blocks = number_rows(blocks, ["widest", "leader"], "block").rows
    members = checkpointed(
        salted_join(eligible, blocks, ["fingerprint"]).select(
            "ticker", "block", "n_stories"
        )
    )
    block_stories = lookup_join(
        wide_mentions, blocks.selectExpr("leader AS ticker", "block"), ["ticker"]
    ).select("block", "link")
    overlaps = BlockOverlaps(block_stories, MIN_SHARED_STORIES, blocks_per_band)
    return CoMentionGraph(
        pairs,
        SaltedRows(members, ["block"]),
        blocks.select("block", "leader"),
        overlaps,
    )


def find_co_mention_components(
    headlines: DataFrame, widest_narrow: int = MAX_NARROW_STORY_TICKERS
) -> DataFrame:
    """Return each ticker's connected component (identified by its minimum ticker), component size and degree."""
    graph = story_ties(headlines, widest_narrow)
    components = graph.groups()
    component_sizes = components.groupBy("group_ticker").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    return (
        headlines.select("ticker")
        .distinct()
        .join(components, "ticker", "left")
        .join(graph.degrees(), "ticker", "left")
        .withColumn("group_ticker", F.expr("coalesce(group_ticker, ticker)"))
        .transform(lookup_join, checkpointed(component_sizes), ["group_ticker"], "left")
        .selectExpr(
            "ticker",
            "group_ticker",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(n_ties, 0) AS n_ties",
        )
    )


def propagate_scores(
    scores: DataFrame,
    headlines: DataFrame,
    damping_factor: float = 0.5,
    tolerance: float = 5e-8,
    widest_narrow: int = MAX_NARROW_STORY_TICKERS,
) -> DataFrame:
    """Iteratively blend each ticker's ``score`` with the weighted mean of its neighbours' propagated scores.

    ``damping_factor`` is the weight given to the neighbours. Each iteration shrinks the maximum error by that factor,
    so the iteration count depends on the tolerance rather than the graph structure.
    """
    scores = checkpointed(scores.selectExpr("ticker", "score"))
    graph = story_ties(
        lookup_join(headlines, scores, ["ticker"], "semi"), widest_narrow
    )
    nodes = checkpointed(scores.join(graph.degrees(), "ticker"))
    scale = f"{literal(damping_factor)} / total_weight"
    weights = lookup_join(graph.pairs, nodes, ["ticker"]).selectExpr(
        "ticker", "other", f"weight * {scale} AS share"
    )
    edges = SaltedRows(checkpointed(weights), ["other"])
    self_contribs = nodes.selectExpr(
        "ticker", f"{literal(1 - damping_factor)} * score AS value"
    )

    initial_error = damping_factor * (
        nodes.selectExpr("max(score) - min(score)").first()[0] or 0
    )
    n_steps = (
        ceil(log(tolerance / initial_error, damping_factor))
        if initial_error > tolerance
        else 0
    )
    values = nodes.selectExpr("ticker", "score AS value")
    for step in range(1, n_steps + 1):
        contribs = self_contribs.union(
            edges.join(values.toDF("other", "value")).selectExpr(
                "ticker", "share * value"
            )
        )
        if graph.members is not None:
            block_contribs = graph.block_sums(values).join(nodes, "ticker")
            contribs = contribs.union(
                block_contribs.selectExpr("ticker", f"weighted * {scale}")
            )
        values = contribs.groupBy("ticker").agg(F.expr("sum(value) AS value"))
        if graph.members is not None or step % _STEPS_PER_CHECKPOINT == 0:
            values = written(values)
    return (
        scores.join(nodes.drop("score"), "ticker", "left")
        .join(values, "ticker", "left")
        .selectExpr(
            "ticker",
            "score",
            "coalesce(n_ties, 0) AS n_ties",
            "coalesce(value, score) AS spread_score",
        )
    )
