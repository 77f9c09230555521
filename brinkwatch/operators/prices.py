"""Build forward-filled daily prices per issuer from quote pulls and compute price factors.

Pulls are deduplicated to one row per ticker and date with a partial aggregation before any grouping by ticker.
After that, the calendar size bounds the rows per ticker, and all window functions share a single shuffle by ticker.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import finite_or_null, pct_change
from brinkwatch.functions.sql import TICKER_WINDOW, array, exprs, literal
from brinkwatch.operators.rolling import with_rolling_stddev, with_rolling_max
from brinkwatch.settings import DEFAULTS

# Lags and window sizes for the price factors, in trading sessions.
SHORT_LAG = 7
LONG_LAG = 30
VOLATILITY_ROWS = 30
MIN_RETURNS = 5
PEAK_ROWS = 90

# Number of preceding rows that can affect a row's factors.
FACTOR_LOOKBACK_ROWS = max(LONG_LAG, SHORT_LAG + VOLATILITY_ROWS - 1, PEAK_ROWS - 1)


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Map raw quotes to the price table's column names and replace NaN and infinite prices with null."""
    return quotes.selectExpr(
        "ticker",
        "trade_date AS date",
        f"{finite_or_null('adj_close')} AS price",
        "volume",
        "pulled_at",
        "pulled_at AS first_pulled_at",
    )


def aggregate_per_day(
    df: DataFrame,
    aggregates: Mapping[str, str],
    extra_keys: Sequence[str] = (),
    n_days: int = 14,
    n_tasks: int | None = None,
    issuers: DataFrame | None = None,
) -> DataFrame:
    """Compute the named ``aggregates`` grouped by ticker, date and ``extra_keys``.

    Each bucket of ``n_days`` is aggregated into one row of arrays and exploded after the shuffle. The key is shuffled
    only once per bucket, and a ticker's dates stay adjacent, which improves compression in the next shuffle.
    If ``n_tasks`` is set, the buckets are first split into that many partitions by ticker, so no daily rows are shuffled.
    If ``issuers`` is set, only their tickers are kept. This shuffles no daily rows either, for any number of issuers.
    """
    array_exprs = (
        array(*(f"{aggregate} FILTER (WHERE _day = {day})" for day in range(n_days)))
        + f" AS {name}"
        for name, aggregate in aggregates.items()
    )
    element_exprs = (f"{name}[_day] AS {name}" for name in aggregates)
    buckets = (
        df.selectExpr("*", f"coalesce(pmod(unix_date(date), {n_days}), 0) AS _day")
        .groupBy("ticker", F.expr("date_sub(date, _day) AS _start"), *extra_keys)
        .agg(*exprs("bit_or(shiftleft(1L, _day)) AS _present", *array_exprs))
    )
    if n_tasks:
        buckets = buckets.repartition(n_tasks, "ticker")
    elif issuers is not None:
        buckets = buckets.join(issuers, "ticker", "semi")
    daily = (
        buckets.selectExpr("*", f"explode(sequence(0, {n_days - 1})) AS _day")
        .where("getbit(_present, _day) = 1")
        .selectExpr(
            "ticker", "date_add(_start, _day) AS date", *extra_keys, *element_exprs
        )
    )
    # Joining directly after the repartition would shuffle the buckets twice, because Spark pushes the join below it.
    return (
        daily.join(issuers, "ticker", "semi")
        if n_tasks and issuers is not None
        else daily
    )


def get_latest_pulls(pulls: DataFrame) -> DataFrame:
    """Return the latest pull per ticker and date, even if its price is null. Can be applied incrementally."""
    aggregates = {
        "price": "max_by(price, pulled_at)",
        "volume": "max_by(volume, pulled_at)",
        "pulled_at": "max(pulled_at)",
        "first_pulled_at": "min(first_pulled_at)",
    }
    return aggregate_per_day(pulls, aggregates, n_days=7)


def get_latest_prices(
    pulls: DataFrame, n_tasks: int | None = None, issuers: DataFrame | None = None
) -> DataFrame:
    """Return the latest pulled price per ticker and date. See ``aggregate_per_day`` for the other arguments."""
    return aggregate_per_day(
        pulls, {"price": "max_by(price, pulled_at)"}, n_tasks=n_tasks, issuers=issuers
    )


def filter_to_universe(
    df: DataFrame, issuers: DataFrame, start_date: date = DEFAULTS.start_date
) -> DataFrame:
    """Keep rows for the given issuers dated on or after ``start_date``."""
    return df.where(f"date >= {literal(start_date)}").join(issuers, "ticker", "semi")


def daily_prices(
    quotes: DataFrame,
    issuers: DataFrame,
    start_date: date = DEFAULTS.start_date,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build the ``(ticker, date, price)`` table from the latest pulls, without filling gaps.

    If ``n_tasks`` is set, the result has that many partitions by ticker, which the issuer join reuses at any size.
    """
    return get_latest_prices(
        normalize_quotes(quotes).where(f"date >= {literal(start_date)}"),
        n_tasks,
        issuers,
    )


def trading_calendar(prices: DataFrame, group_col: str | None = None) -> DataFrame:
    """Return each distinct ``date`` with its zero-based ``session`` number and the total ``n_sessions``.

    The calendar has at most one row per day regardless of ticker and pull counts, so it is always safe to broadcast.
    If ``group_col`` is set, a separate calendar is built for each value of that column.
    """
    group_cols = [group_col] if group_col else []
    dates = prices.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_set(date)) AS dates")
    )
    return dates.selectExpr(
        *group_cols, "posexplode(dates) AS (session, date)", "size(dates) AS n_sessions"
    )


def calendar_from_quotes(
    quotes: DataFrame, issuers: DataFrame, start_date: date, n_tasks: int
) -> DataFrame:
    """Build the ``trading_calendar`` of ``daily_prices``, shuffling each ticker's dates only as 64-bit bitmasks."""
    pulls = normalize_quotes(quotes).where(f"date >= {literal(start_date)}")
    return trading_calendar(
        aggregate_per_day(pulls, {}, n_days=64, n_tasks=n_tasks, issuers=issuers)
    )


def fill_prices(
    prices: DataFrame,
    calendar: DataFrame | None = None,
    facts: DataFrame | None = None,
    calendar_key: str | None = None,
    n_tasks: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Forward-fill each ticker's prices over every calendar date, starting at its first price.

    Adds ``session``, ``price_date`` (the date the price was quoted) and ``stale_rows`` (sessions since then).
    Each known price is exploded over the sessions up to the next one, avoiding a cross join of tickers and dates.

    Args:
        prices: One row per ticker and date.
        calendar: The dates to fill. Defaults to the dates in ``prices``.
        facts: Additional columns, one row per ticker and date, attached with left join semantics. They share the
            shuffle by ticker, which avoids shuffling the filled table for a join and again for the next window.
        calendar_key: The column of ``calendar`` that identifies each calendar when series use different ones.
            ``ticker`` must then be a struct with a field of that name, and broadcasting is left to the caller.
        n_tasks: Number of partitions by ticker. By default Spark decides.
        in_place: Whether ``prices`` already has ``n_tasks`` partitions by ticker, so that only the facts need to be
            shuffled. Affects shuffle volume only.
    """
    if calendar_key is None:
        calendar = F.broadcast(
            trading_calendar(prices) if calendar is None else calendar
        )

    def join_calendar(df: DataFrame, join_key: str) -> DataFrame:
        if calendar_key is None:
            return df.join(calendar, join_key)
        return df.selectExpr("*", f"ticker.{calendar_key}").join(
            calendar, [calendar_key, join_key]
        )

    events = prices.where("price IS NOT NULL").selectExpr("ticker", "date", "price")
    fact_cols = []
    if facts is not None:
        fact_cols = [
            column for column in facts.columns if column not in ("ticker", "date")
        ]
        if in_place:
            # A union of co-partitioned DataFrames preserves their partitioning.
            facts = facts.join(calendar, "date", "semi").repartition(n_tasks, "ticker")
        events = events.unionByName(facts, allowMissingColumns=True)
    if n_tasks and not in_place:
        events = events.repartition(n_tasks, "ticker")

    # A fact row sorts after the same day's price row, inherits its price and replaces it.
    window_spec = "PARTITION BY ticker ORDER BY session, price NULLS LAST"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    spans = join_calendar(events, "date").selectExpr(
        "ticker",
        f"last(price, true) {running_window} AS price",
        f"max(IF(price IS NULL, NULL, date)) {running_window} AS price_date",
        f"max(IF(price IS NULL, NULL, session)) {running_window} AS price_session",
        "session AS span_start",
        f"coalesce(lead(session) OVER ({window_spec}), n_sessions) - 1 AS span_end",
        *fact_cols,
    )
    return (
        spans.where("price IS NOT NULL AND span_start <= span_end")
        .selectExpr("*", "explode(sequence(span_start, span_end)) AS session")
        .transform(join_calendar, "session")
        .selectExpr(
            "ticker",
            "date",
            "price",
            "price_date",
            "session - price_session AS stale_rows",
            "session",
            *(
                f"IF(session = span_start, {column}, NULL) AS {column}"
                for column in fact_cols
            ),
        )
    )


def fill_gaps(
    prices: DataFrame, gaps: DataFrame, facts: DataFrame | None, n_tasks: int
) -> DataFrame:
    """Return the same prices and facts as ``fill_prices`` when there are too many calendars to broadcast.

    ``gaps`` lists each ticker's calendar dates without a price. These rows share the single shuffle by ticker, so no
    calendar join is needed. Range partitioning by ticker keeps similar series together.
    """
    events = prices.where("price IS NOT NULL").unionByName(
        gaps, allowMissingColumns=True
    )
    events = events.selectExpr("ticker", "date", "price", "true AS is_session")
    fact_cols = []
    if facts is not None:
        fact_cols = [
            column for column in facts.columns if column not in ("ticker", "date")
        ]
        events = events.unionByName(facts, allowMissingColumns=True)

    # A fact row sorts after the same day's session row, inherits its price and replaces it.
    window_spec = f"{TICKER_WINDOW}, is_session NULLS LAST"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    filled = events.repartitionByRange(n_tasks, "ticker").selectExpr(
        "ticker",
        "date",
        f"last(price, true) {running_window} AS price",
        f"max(IF(is_session, date, NULL)) {running_window} AS session_date",
        f"lead(date) OVER ({window_spec}) AS next_date",
        *fact_cols,
    )
    session_rows = filled.where(
        "price IS NOT NULL AND date = session_date AND NOT date <=> next_date"
    )
    return session_rows.drop("session_date", "next_date")


def prices_since(prices: DataFrame, start_date_expr: str) -> DataFrame:
    """Return prices from ``start_date_expr`` onward, carrying each ticker's last earlier price forward to that date.

    From that date onward, forward-filling the result gives the same prices as forward-filling the full history.
    """
    clamped = prices.where("price IS NOT NULL").selectExpr(
        "ticker",
        f"greatest(date, {start_date_expr}) AS date",
        "price",
        "date AS quoted",
    )
    return clamped.groupBy("ticker", "date").agg(
        F.expr("max_by(price, quoted) AS price")
    )


def price_factors(
    filled_prices: DataFrame,
    short_lag: int = SHORT_LAG,
    long_lag: int = LONG_LAG,
    volatility_rows: int = VOLATILITY_ROWS,
    min_returns: int = MIN_RETURNS,
    peak_rows: int = PEAK_ROWS,
) -> DataFrame:
    """Add the five price features and drop rows missing any of them, such as each ticker's first 30 rows.

    ``ret_7d`` and ``ret_30d`` are returns over 7 and 30 rows, and ``mom_30d`` equals ``ret_30d``. ``vol_30d`` is the
    sample standard deviation of the last 30 ``ret_7d`` values. ``mdd_90d`` is the current drawdown from the 90-row peak.
    Column names stay the same when other lags or window sizes are passed.
    """
    returns = filled_prices.selectExpr(
        "*",
        pct_change("price", f"lag(price, {short_lag}) OVER ({TICKER_WINDOW})")
        + " AS ret_7d",
        pct_change("price", f"lag(price, {long_lag}) OVER ({TICKER_WINDOW})")
        + " AS ret_30d",
    )
    return (
        with_rolling_stddev(
            with_rolling_max(returns, "price", peak_rows), "ret_7d", volatility_rows
        )
        .where(
            f"n_values >= {max(min_returns, 2)} AND ret_7d IS NOT NULL AND ret_30d IS NOT NULL AND peak != 0"
        )
        .selectExpr(
            *returns.columns,
            "deviation AS vol_30d",
            "ret_30d AS mom_30d",
            f"{pct_change('price', 'peak')} AS mdd_90d",
        )
    )


def find_stale_runs(filled_prices: DataFrame) -> DataFrame:
    """Return one row per run of forward-filled prices, with the next quoted price and the relative ``jump`` to it."""
    return (
        filled_prices.selectExpr(
            "*", f"lead(price) OVER ({TICKER_WINDOW}) AS next_price"
        )
        .where("stale_rows > 0")
        .groupBy("ticker", "price_date")
        .agg(
            *exprs(
                "min(date) AS start_date",
                "max(date) AS end_date",
                "max(stale_rows) AS n_rows",
                "max(price) AS price",
                "max_by(next_price, date) AS next_price",
            )
        )
        .selectExpr(
            "* EXCEPT (price_date)", f"{pct_change('next_price', 'price')} AS jump"
        )
    )
