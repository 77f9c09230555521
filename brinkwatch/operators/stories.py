"""Deduplicate overlapping feed pulls into one row per ticker and story link."""

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import exprs

STORY_KEY = ["ticker", "link"]

_CONTENT_STRUCT = "struct(title, published_utc, sentiment)"


def aggregate_batch_stories(news: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate a batch of news rows with links into one row per story. A response must not span batches."""
    return (
        news.groupBy(*STORY_KEY, "response_id", "pulled_at")
        .agg(*exprs(f"min_by({_CONTENT_STRUCT}, entry_pos) AS wording"))
        .groupBy(*STORY_KEY)
        .agg(
            *exprs(
                "max(struct(pulled_at, response_id, wording)) AS last",
                "min(pulled_at) AS first_seen",
                "count(*) AS n_responses",
            )
        )
        .selectExpr(
            *STORY_KEY,
            "last.wording.*",
            "first_seen",
            "last.pulled_at AS last_seen",
            "n_responses",
            "last.response_id AS last_response_id",
            f"array(struct({batch_id}L AS batch, n_responses)) AS batches",
        )
    )


def merge_stories(stories: DataFrame) -> DataFrame:
    """Merge rows by story key, keeping the latest pull's content and summing response counts over distinct batches.

    Each row tracks its per-batch counts, so the merge is idempotent and independent of batch order.
    """
    return (
        stories.groupBy(*STORY_KEY)
        .agg(
            *exprs(
                f"max(struct(last_seen, last_response_id, {_CONTENT_STRUCT} AS wording)) AS last",
                "min(first_seen) AS first_seen",
                "sort_array(array_distinct(flatten(collect_list(batches)))) AS batches",
            )
        )
        .selectExpr(
            *STORY_KEY,
            "last.wording.*",
            "first_seen",
            "last.last_seen",
            "aggregate(batches, 0L, (total, seen) -> total + seen.n_responses) AS n_responses",
            "last.last_response_id",
            "batches",
        )
    )
