"""Per-account billing features derived from subscriptions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import null_as_zero, trend_ratio
from holdfast.functions.encoding import flag, ordinal_encode
from holdfast.functions.periods import days_since, is_recent
from holdfast.operators.reshape import alias_columns
from holdfast.schemas import ACCOUNT, BILLING_FEATURES, PLAN_TIERS
from holdfast.settings import Horizon

REVENUE_TREND_CAP = 5.0


def billing_features(
    subscriptions: DataFrame,
    horizon: Horizon = Horizon(),
    features: Iterable[str] = BILLING_FEATURES,
) -> DataFrame:
    """Compute the requested billing features for each account with a subscription, in a single shuffle.

    A subscription is recent if it started in the latest window. The revenue trend compares recent
    subscriptions with all earlier ones, with no lookback limit.
    """
    recent = is_recent("start_date", horizon)
    revenue = F.col("mrr_amount")
    feature_exprs = {
        "total_subscriptions": F.count("*"),
        "active_subscriptions": F.count_if(F.isnull("end_date")),
        "avg_mrr": F.avg(revenue),
        "max_mrr": F.max(revenue),
        "total_arr": null_as_zero(F.sum("arr_amount")),
        "avg_seats_per_sub": F.avg("seats"),
        "has_upgrade": flag(F.max("upgrade_flag")),
        "has_downgrade": flag(F.max("downgrade_flag")),
        "trial_ratio": F.avg(F.col("is_trial").cast("int")),
        "auto_renew_ratio": F.avg(F.col("auto_renew_flag").cast("int")),
        "recent_has_upgrade": flag(F.max(recent & F.col("upgrade_flag"))),
        "recent_has_downgrade": flag(F.max(recent & F.col("downgrade_flag"))),
        "days_since_last_sub": days_since(F.max("start_date"), horizon),
        "latest_plan_tier": ordinal_encode(_latest_non_null("plan_tier"), PLAN_TIERS),
        "is_monthly_billing": flag(_latest_non_null("billing_frequency") == "monthly"),
        "mrr_change_ratio": trend_ratio(
            F.avg(F.when(recent, revenue)),
            F.avg(F.when(~recent, revenue)),
            REVENUE_TREND_CAP,
        ),
        "sub_velocity": F.count_if(recent) / F.count("*"),
    }
    return (
        subscriptions.filter(F.isnotnull(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(*alias_columns(feature_exprs, features))
    )


def _latest_non_null(column: str) -> Column:
    """Return the last non-null value, ordered by start date (nulls last) and then subscription ID."""
    sort_key = F.struct(F.isnull("start_date"), "start_date", "subscription_id", column)
    return F.max(F.when(F.isnotnull(column), sort_key))[column]
