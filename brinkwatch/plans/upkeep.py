"""Jobs that incrementally update persistent tables by merging in new pulls."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions.dates import utc_date
from brinkwatch.functions.sql import exprs, literal
from brinkwatch.operators.features import build_feature_rows, build_features_from_daily
from brinkwatch.operators.joins import (
    ROWS_PER_TASK,
    find_hot_keys_in_rows,
    filter_by_keys,
    estimate_task_count,
)
from brinkwatch.operators.news import (
    daily_partial_aggregates,
    news_from_feeds,
    sentiment_from_aggregates,
)
from brinkwatch.operators.prices import (
    normalize_quotes,
    daily_prices,
    filter_to_universe,
    get_latest_pulls,
    prices_since,
)
from brinkwatch.operators.refresh import (
    find_affected_tickers,
    compute_feature_changes,
    refresh_calendar,
)
from brinkwatch.operators.stories import (
    STORY_KEY,
    aggregate_batch_stories,
    merge_stories,
)
from brinkwatch.operators.versions import PRICE_KEY, price_versions
from brinkwatch.plans.market import Market
from brinkwatch.runtime import checkpointed, written
from brinkwatch.schemas import PULLS
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.keyed import KeyedTable
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace

LAST_REFRESH = datetime(2021, 3, 1, tzinfo=UTC)


def _yearly_batches(df: DataFrame, replay_last: bool) -> list[tuple[int, DataFrame]]:
    """Batch rows by UTC year of ``pulled_at``, oldest first, optionally repeating the last to simulate a retry."""
    years = df.selectExpr(
        f"sort_array(collect_set(year({utc_date('pulled_at')})))"
    ).first()[0]
    year_starts = {year: literal(datetime(year, 1, 1, tzinfo=UTC)) for year in years}
    end_filters = {
        year: f"pulled_at < {year_starts[next_year]}"
        for year, next_year in zip(years, years[1:])
    }
    batches = [
        (
            year,
            df.where(
                f"pulled_at >= {year_starts[year]} AND {end_filters.get(year, 'true')}"
            ),
        )
        for year in years
    ]
    return batches + batches[-1:] if replay_last else batches


def _filter_unapplied_pulls(
    incoming_pulls: DataFrame, applied_pulls: DataFrame
) -> DataFrame:
    """Return incoming pulls not yet applied, comparing only against applied pulls in the same time range."""
    min_micros, max_micros = incoming_pulls.selectExpr(
        "unix_micros(min(pulled_at))", "unix_micros(max(pulled_at))"
    ).first()
    if min_micros is None:
        return incoming_pulls
    overlap = applied_pulls.where(
        f"pulled_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
    )
    if not overlap.count():
        return incoming_pulls
    combined = incoming_pulls.selectExpr("*", "true AS is_new").union(
        overlap.selectExpr("*", "false")
    )
    return written(
        combined.groupBy(*PULLS)
        .agg(*exprs("every(is_new) AS is_new"))
        .where("is_new")
        .select(*PULLS)
    )


def _get_pulls_for_affected_days(
    new_pulls: DataFrame, applied_pulls: DataFrame
) -> DataFrame:
    """Return the previously applied pulls for each (ticker, date) key that has a new pull."""
    late_pulls = new_pulls.where(
        F.col("date") <= applied_pulls.selectExpr("max(date)").scalar()
    )
    return written(
        filter_by_keys(
            applied_pulls, checkpointed(late_pulls.select(*PRICE_KEY).distinct())
        )
    )


def apply_quotes(
    workspace: Workspace, quotes: DataFrame, pulls_per_task: int = ROWS_PER_TASK
) -> None:
    """Upsert a batch of quotes into the price version table. Batches may arrive out of order, overlap or be replayed.

    Each day with a new pull is rebuilt from all of its pulls, so its version count never decreases.
    Pulls are marked as applied in the final step, so an interrupted batch can safely be retried.
    """
    new_pulls = normalize_quotes(quotes).select(*PULLS)
    applied_pulls = (
        workspace.applied_pulls.inserted() if workspace.applied_pulls.exists() else None
    )
    if applied_pulls is not None:
        new_pulls = _filter_unapplied_pulls(new_pulls, applied_pulls)
    if not (n_new := new_pulls.count()):
        return
    prior_pulls = (
        new_pulls.limit(0)
        if applied_pulls is None
        else _get_pulls_for_affected_days(new_pulls, applied_pulls)
    )
    pulls = new_pulls.unionByName(prior_pulls)
    n_pulls = n_new + prior_pulls.count()
    hot_keys = (
        find_hot_keys_in_rows(pulls, PRICE_KEY, pulls_per_task)
        if n_pulls > pulls_per_task
        else None
    )
    n_tasks = estimate_task_count(workspace.spark, n_pulls)
    workspace.price_versions.upsert(
        price_versions(pulls, n_tasks, hot_keys), tidy=False, grouped=True
    )
    # A hot key may consist of duplicates of one pull. Deduplicate before range partitioning to avoid skew.
    partitioned = (
        new_pulls if hot_keys is None else new_pulls.distinct()
    ).repartitionByRange(n_tasks, "date", "ticker", "pulled_at")
    workspace.applied_pulls.insert(partitioned.distinct(), grouped=True)


def apply_news(table: KeyedTable, news: DataFrame, batch_id: int) -> None:
    """Upsert a batch of news rows that have links into the story table."""
    incoming_stories = aggregate_batch_stories(news, batch_id)
    table.upsert(
        merge_stories(
            table.matching(incoming_stories.select(*STORY_KEY)).unionByName(
                incoming_stories
            )
        )
    )


def upsert_price_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replay_last: bool = True,
) -> DataFrame:
    """Load quotes in yearly batches into a price version history with validity intervals (SCD Type 2)."""
    workspace = Workspace(spark, out_dir)
    for _, batch in _yearly_batches(
        LandingZone(spark, data_dir).read("daily_quotes"), replay_last
    ):
        apply_quotes(workspace, batch)
    workspace.price_versions.tidy()
    return workspace.price_versions.read_or_empty()


def merge_news_pulls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    replay_last: bool = True,
) -> DataFrame:
    """Load overlapping feed pulls in yearly batches, deduplicated by story. Store unlinked headlines separately."""
    landing_zone = LandingZone(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    responses = landing_zone.read("feed_responses")
    lexicon = landing_zone.read("lexicon")
    news = checkpointed(
        news_from_feeds(responses, lexicon, settings.lookback_days, settings.feed_limit)
    )
    workspace.unlinked_news.upsert(news.where("link = ''"))
    for year, batch in _yearly_batches(news.where("link != ''"), replay_last):
        apply_news(workspace.stories, batch, year)
    return workspace.stories.read_or_empty().drop("last_response_id", "batches")


def merge_pulls(table: KeyedTable, pulls: DataFrame) -> None:
    """Upsert pulls into a latest-price table. The merge takes a maximum, so it is idempotent and order-independent."""
    existing_pulls = table.matching(pulls.select(*PRICE_KEY).distinct())
    # Keep pulls on the left of the union so the merge uses their SparkSession, and thus their stream's task sizes.
    table.upsert(get_latest_pulls(pulls.unionByName(existing_pulls)))


def merge_latest(table: KeyedTable, latest_pulls: DataFrame) -> None:
    """Upsert the output of ``get_latest_pulls``, or write it directly if the table does not exist yet."""
    if table.exists():
        merge_pulls(table, latest_pulls)
    else:
        table.write(latest_pulls)


def _merge_increment(
    workspace: Workspace, market: Market, since: datetime | None
) -> DataFrame:
    """Merge pulls at or after ``since`` (all if ``None``) into the stored prices, trading calendar and news aggregates.

    Returns the updated (ticker, date) keys, each with an upper bound on its latest pull timestamp.
    """
    quotes = market.landed.read("daily_quotes")
    headlines = market.headlines
    if since:
        quotes = quotes.where(f"pulled_at >= {literal(since)}")
    pulls = checkpointed(
        filter_to_universe(
            get_latest_pulls(normalize_quotes(quotes)),
            market.issuers,
            market.settings.start_date,
        )
    )
    trading_days = workspace.calendar_history.read_or_empty().unionByName(
        pulls.select("date", "first_pulled_at")
    )
    workspace.calendar_history.write(
        trading_days.groupBy("date").agg(
            *exprs("min(first_pulled_at) AS first_pulled_at")
        )
    )
    updated_keys = pulls.select(*PRICE_KEY, "pulled_at")
    if headlines is not None:
        if since:
            # Aggregates are replaced one full pull date at a time, so reprocessed headlines are not double-counted.
            midnight = datetime.combine(since.astimezone(UTC), time(tzinfo=UTC))
            headlines = headlines.where(f"pulled_at >= {literal(midnight)}")
        news_aggregates = checkpointed(
            daily_partial_aggregates(headlines, f"{utc_date('pulled_at')} AS pulled_on")
        )
        workspace.news_history.upsert(news_aggregates)
        end_of_day = "timestamp_seconds((unix_date(pulled_on) + 1) * 86400L)"
        updated_keys = updated_keys.union(
            news_aggregates.selectExpr(*PRICE_KEY, end_of_day)
        )
    merge_latest(workspace.price_history, pulls)
    return updated_keys


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Incrementally refresh the stored features with pulls at or after ``since``, and return the changed rows.

    The first run bootstraps the table from earlier pulls and also stores daily prices, the calendar and daily news.
    Later runs read only the new pulls and the stored daily history of the affected tickers.
    """
    market = Market(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    table = workspace.feature_history
    issuers = market.issuers
    macro = market.annual_macro
    before_watermark = f"pulled_at < {literal(since)}"
    if not table.exists():
        prices = daily_prices(
            market.landed.read("daily_quotes").where(before_watermark),
            issuers,
            settings.start_date,
        )
        headlines = (
            None
            if market.headlines is None
            else market.headlines.where(before_watermark)
        )
        table.write(
            build_feature_rows(
                prices, issuers, macro, headlines, settings, n_tasks=market.n_tasks
            ),
            grouped=True,
        )

    updated_keys = _merge_increment(
        workspace, market, since if workspace.price_history.exists() else None
    )
    calendar, new_date = refresh_calendar(workspace.calendar_history.read(), since)
    incremental_keys = updated_keys.where(f"NOT {before_watermark}").select(*PRICE_KEY)
    affected_tickers = checkpointed(
        find_affected_tickers(incremental_keys, issuers, calendar, new_date)
    )
    prices = prices_since(
        workspace.price_history.matching(affected_tickers), "needed_from"
    )
    news = (
        None
        if market.headlines is None
        else sentiment_from_aggregates(
            workspace.news_history.matching(affected_tickers)
        )
    )
    rebuilt_features = build_features_from_daily(
        prices, issuers, macro, news, settings, calendar.drop("reaches_to")
    )

    changes = checkpointed(
        compute_feature_changes(table.read(), rebuilt_features, affected_tickers)
    )
    table.upsert(
        changes.where("change != 'delete'"), removed=changes.where("change = 'delete'")
    )
    return changes
