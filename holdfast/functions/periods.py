"""Compare dates and TIMESTAMP_NTZ values to a horizon. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import as_column
from holdfast.settings import Horizon


def is_recent(timestamp: Column | str, horizon: Horizon) -> Column:
    """Check whether a timestamp is on or after the start of the recent window, with no upper bound."""
    return as_column(timestamp).cast("date") >= _date_literal(horizon.recent_start)


def is_older(timestamp: Column | str, horizon: Horizon) -> Column:
    """Check whether a timestamp falls in the window preceding the recent window."""
    return (
        as_column(timestamp).cast("date") >= _date_literal(horizon.older_start)
    ) & ~is_recent(timestamp, horizon)


def period_label(timestamp: Column | str, horizon: Horizon) -> Column:
    """Label a timestamp as `recent`, `older` or `earlier`. Return null for null input."""
    return (
        F.when(is_recent(timestamp, horizon), "recent")
        .when(is_older(timestamp, horizon), "older")
        .when(as_column(timestamp).isNotNull(), "earlier")
    )


def days_since(date_col: Column | str, horizon: Horizon) -> Column:
    """Return the calendar days from a date to the as-of date, negative for later dates."""
    return F.datediff(_date_literal(horizon.as_of), date_col)


def whole_days_since(timestamp: Column | str, horizon: Horizon) -> Column:
    """Return the 24-hour days from a timestamp to midnight on the as-of date, rounded toward negative infinity."""
    timestamp = as_column(timestamp)
    date_col = timestamp.cast("date")
    return days_since(date_col, horizon) - (
        timestamp > date_col.cast("timestamp_ntz")
    ).cast("int")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(as_column(timestamp).cast("date"), "month")


def _date_literal(day: date) -> Column:
    return F.expr(f"DATE'{day.isoformat()}'")
