"""Shared rounding and division helpers, so all features and metrics handle edge cases consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round a double to `decimals` places by scaling, rounding half to even and scaling back.

    `round` and `bround` use the decimal representation instead, which disagrees with NumPy on ties and
    allocates a BigDecimal for every value.
    """
    scale = 10.0**decimals
    return F.rint(as_column(col) * scale) / scale


def safe_divide(
    dividend: Column | str, divisor: Column | str, otherwise: float = 0.0
) -> Column:
    """Return the quotient, or `otherwise` if the divisor is 0 or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(otherwise))


def per_unit(amount: Column | str, units: Column | str) -> Column:
    """Divide `amount` by `units`, treating zero or null units as 1."""
    return F.coalesce(F.try_divide(amount, units), amount)


def clip(col: Column | str, lower: float, upper: float) -> Column:
    """Clip a non-null value to the range [lower, upper]."""
    return F.least(F.greatest(col, F.lit(lower)), F.lit(upper))


def trend_ratio(recent: Column | str, older: Column | str, cap: float) -> Column:
    """Return recent / older clipped to [0, cap]. An undefined ratio defaults to 1 (no change)."""
    return clip(safe_divide(recent, older, otherwise=1.0), 0.0, cap)


def null_as_zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))


def zero_as_null(count: Column | str) -> Column:
    """Replace 0 with null, for counts where zero means "not observed"."""
    count = as_column(count)
    return F.when(count != 0, count)


def seconds_to_minutes(seconds: Column | str) -> Column:
    """Convert seconds to minutes, rounded to two decimal places."""
    return round_half_even(as_column(seconds) / 60, 2)
