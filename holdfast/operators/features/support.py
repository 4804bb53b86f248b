"""Per-account support features derived from tickets."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import round_half_even, trend_ratio, zero_as_null
from holdfast.functions.periods import is_older, is_recent, whole_days_since
from holdfast.operators.reshape import alias_columns
from holdfast.schemas import ACCOUNT, SUPPORT_FEATURES
from holdfast.settings import Horizon

HIGH_PRIORITIES = ("high", "urgent")
TICKET_TREND_CAP = 10.0


def support_features(
    tickets: DataFrame,
    horizon: Horizon = Horizon(),
    features: Iterable[str] = SUPPORT_FEATURES,
) -> DataFrame:
    """Compute the requested support features for each account with a ticket, in a single shuffle."""
    recent = is_recent("submitted_at", horizon)
    resolution_hours, satisfaction, escalated = map(
        F.col, ("resolution_time_hours", "satisfaction_score", "escalation_flag")
    )
    ticket_count = F.count("*")
    recent_count = F.count_if(recent)
    older_count = F.count_if(is_older("submitted_at", horizon))
    unresolved_count = F.count_if(F.isnull("closed_at"))
    feature_exprs = {
        "ticket_count": ticket_count,
        "avg_resolution_hours": round_half_even(F.avg(resolution_hours), 2),
        "avg_first_response_mins": round_half_even(
            F.avg("first_response_time_minutes"), 2
        ),
        "avg_satisfaction": round_half_even(F.avg(satisfaction), 2),
        "escalation_count": F.count_if(escalated),
        "escalation_rate": round_half_even(F.count_if(escalated) / ticket_count, 4),
        "high_priority_ratio": round_half_even(
            F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)) / ticket_count, 4
        ),
        "unresolved_tickets": unresolved_count,
        "unresolved_ratio": round_half_even(unresolved_count / ticket_count, 4),
        "recent_ticket_count": recent_count,
        "recent_avg_resolution_hours": round_half_even(
            F.avg(F.when(recent, resolution_hours)), 2
        ),
        "recent_avg_satisfaction": round_half_even(
            F.avg(F.when(recent, satisfaction)), 2
        ),
        "recent_escalation_rate": round_half_even(
            F.try_divide(F.count_if(recent & escalated), recent_count), 4
        ),
        "days_since_last_ticket": whole_days_since(F.max("submitted_at"), horizon),
        "ticket_trend_ratio": trend_ratio(
            zero_as_null(recent_count), older_count, TICKET_TREND_CAP
        ),
    }
    return (
        tickets.filter(F.isnotnull(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(*alias_columns(feature_exprs, features))
    )
