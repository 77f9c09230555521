"""Annual GDP growth and inflation per country, and their joins to daily issuer data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import utc_date, year_start
from brinkwatch.functions.numbers import finite_or_null
from brinkwatch.functions.sql import exprs, literal
from brinkwatch.operators.ranking import number_rows
from brinkwatch.schemas import MACRO_FEATURES
from brinkwatch.sources.indicators import map_indicator_codes

REVISION_TOLERANCE = 1e-9

_LATEST_READINGS = "max_by(readings, struct(pulled_at, response_id)) AS readings"


def _aggregate_annual(readings: DataFrame) -> DataFrame:
    mean_exprs = (
        f"avg(IF(indicator = '{name}', value, NULL)) AS {name}"
        for name in MACRO_FEATURES
    )
    return readings.groupBy(*exprs("country", f"{year_start('year')} AS date")).agg(
        *exprs(*mean_exprs)
    )


def _mean_reading_for_year(year: str) -> str:
    """Build a SQL expression for the mean of a response's ``readings`` in ``year``, or null if there are none."""
    year_readings = f"filter(readings, r -> r.year = {year})"
    return f"try_divide(aggregate({year_readings}, 0D, (total, r) -> total + r.value), size({year_readings}))"


def annual_from_readings(readings: DataFrame) -> DataFrame:
    """Average each indicator's finite readings from a bulk release per country and year, dated 1 January."""
    mapped_readings = map_indicator_codes(readings).selectExpr(
        "country",
        "indicator",
        "obs_year AS year",
        f"{finite_or_null('obs_value')} AS value",
    )
    return _aggregate_annual(mapped_readings.where("value IS NOT NULL"))


def annual_from_responses(parsed: DataFrame) -> DataFrame:
    """Build the annual table from the latest valid response for each country and indicator."""
    latest = (
        parsed.where("outcome = 'ok'")
        .groupBy("country", "indicator")
        .agg(F.expr(_LATEST_READINGS))
    )
    return _aggregate_annual(
        latest.selectExpr("country", "indicator", "inline(readings)")
    )


def _with_validity_range(
    annual: DataFrame, lag_months: int, carry_years: int
) -> DataFrame:
    """Replace each annual row's date with an inclusive ``valid_from``/``valid_to`` range.

    A row is valid until the next takes effect. A country's last row is valid for its first day plus ``carry_years``.
    """
    next_valid_from = f"add_months(lead(date) OVER (PARTITION BY country ORDER BY date), {lag_months})"
    return annual.selectExpr(
        "country",
        f"add_months(date, {lag_months}) AS valid_from",
        f"coalesce(date_sub({next_valid_from}, 1), add_months(date, {lag_months + 12 * carry_years})) AS valid_to",
        *MACRO_FEATURES,
    )


def daily_macro(
    annual: DataFrame, lag_months: int = 0, carry_years: int = 0
) -> DataFrame:
    """Expand each annual row to one row per day in its validity range.

    Whole rows are forward-filled: a null value stays null, while a missing year uses the previous row.
    """
    date_expr = "explode(sequence(valid_from, valid_to)) AS date"
    return _with_validity_range(annual, lag_months, carry_years).selectExpr(
        "country", date_expr, *MACRO_FEATURES
    )


def with_macro(
    df: DataFrame, annual: DataFrame, lag_months: int = 0, carry_years: int = 0
) -> DataFrame:
    """Add the features that ``daily_macro`` returns for each row's ``country`` and ``date``.

    The lookup table is expanded by year rather than by day, and Spark broadcasts it based on its runtime size.
    """
    macro_by_year = _with_validity_range(annual, lag_months, carry_years).selectExpr(
        "* EXCEPT (country)",
        "country AS macro_country",
        "explode(sequence(year(valid_from), year(valid_to))) AS macro_year",
    )
    condition = F.expr(
        "country = macro_country AND year(date) = macro_year AND date BETWEEN valid_from AND valid_to"
    )
    return df.join(macro_by_year, condition, "left").drop(
        "macro_country", "macro_year", "valid_from", "valid_to"
    )


def get_point_in_time_values(
    parsed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return point-in-time indicator values per country and day.

    Each day uses the latest completed year in the most recent response pulled before that day. Responses are first
    deduplicated to the latest per day, so later steps scale with the number of days rather than responses.
    """
    next_known_from = (
        "lead(known_from) OVER (PARTITION BY country, indicator ORDER BY known_from)"
    )
    return (
        parsed.where("outcome = 'ok'")
        .groupBy(
            *exprs(
                "country",
                "indicator",
                f"date_add({utc_date('pulled_at')}, 1) AS known_from",
            )
        )
        .agg(F.expr(_LATEST_READINGS))
        .selectExpr(
            "*",
            f"greatest(known_from, {literal(start_date)}) AS valid_from",
            f"least(date_sub({next_known_from}, 1), {literal(end_date)}) AS valid_to",
        )
        .where("valid_from <= valid_to")
        .selectExpr(
            "country",
            "indicator",
            "readings",
            "explode(sequence(valid_from, valid_to)) AS date",
        )
        .selectExpr(
            "*", "array_max(filter(readings.year, y -> y < year(date))) AS figure_year"
        )
        .selectExpr("*", f"{_mean_reading_for_year('figure_year')} AS figure")
        .groupBy("country", "date")
        .agg(
            *exprs(
                "max(IF(indicator = 'gdp_growth', figure_year, NULL)) AS gdp_year",
                "max(IF(indicator = 'gdp_growth', figure, NULL)) AS gdp_growth",
                "max(IF(indicator = 'inflation', figure_year, NULL)) AS inflation_year",
                "max(IF(indicator = 'inflation', figure, NULL)) AS inflation",
            )
        )
    )


def find_revisions(parsed: DataFrame) -> DataFrame:
    """Return the initial value and every revision for each country, indicator and year.

    There are few series and they grow without bound, so a window partitioned by series would not scale. Rows are
    numbered with a distributed sort instead, then self-joined to get the previous value.
    """
    series_keys = ["country", "indicator", "year"]
    annual_values = (
        parsed.where("outcome = 'ok'")
        .dropDuplicates(["response_id"])
        .selectExpr("*", "explode(array_distinct(readings.year)) AS year")
        .selectExpr(
            *series_keys,
            "response_id",
            "pulled_at",
            f"{_mean_reading_for_year('year')} AS figure",
        )
    )
    numbered = number_rows(
        annual_values, [*series_keys, "pulled_at", "response_id"], "place"
    ).rows
    previous = numbered.selectExpr(
        *series_keys, "place + 1 AS place", "figure AS previous_figure"
    )
    return (
        numbered.join(previous.hint("merge"), [*series_keys, "place"], "left")
        .where(
            f"previous_figure IS NULL OR abs(figure - previous_figure) > {literal(REVISION_TOLERANCE)}"
        )
        .drop("place")
    )
