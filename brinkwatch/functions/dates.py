"""Date and feed timestamp expressions. Dates are always in UTC, regardless of the session time zone."""

_RFC_2822_PATTERN = r"^(?:[A-Za-z]+, )?(\d{1,2} [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d (?:GMT|UTC|[+-]\d{4}))\z"
_ISO_8601_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the timestamp's bucket index, counting buckets of width ``seconds`` from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {seconds}D)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, 86400)}))"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MONTH')"


def year_start(year: str) -> str:
    """Return 1 January of the given year."""
    return f"make_date({year}, 1, 1)"


def parse_iso_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid."""
    return rf"IF({text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"


def parse_rfc2822_timestamp(text: str) -> str:
    """Parse a timestamp like ``Fri, 06 Mar 2020 23:30:00 GMT``, or return null. The weekday is optional and ignored."""
    normalized = f"regexp_replace(regexp_extract({text}, r'{_RFC_2822_PATTERN}'), 'GMT|UTC', '+0000')"
    return f"IF({text} RLIKE r'{_RFC_2822_PATTERN}', try_to_timestamp({normalized}, 'd MMM yyyy HH:mm:ss xx'), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset, or return null. Fractional seconds are truncated."""
    normalized = rf"translate(regexp_replace({text}, r'\.\d+', ''), 'T', ' ')"
    return f"IF({text} RLIKE r'{_ISO_8601_PATTERN}', try_to_timestamp({normalized}, 'yyyy-MM-dd HH:mm:ssXXX'), NULL)"
