"""Numeric expressions that guard against division by zero and NaN."""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def pct_change(current: str, previous: str) -> str:
    """Return ``current / previous - 1``, or null if ``previous`` is zero.

    Floating-point rounding affects labels: with this order of operations, a drop from 100 to 90 is just above -0.10.
    """
    return f"(try_divide({current}, {previous}) - 1)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def nine_places(value: str) -> str:
    """Scale by 1e9 and round, giving a sort key that keeps floating-point noise from affecting ranks."""
    return f"rint(({value}) * 1e9)"
