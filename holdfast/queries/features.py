"""Queries for the full feature table and individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.periods import period_label
from holdfast.operators import features
from holdfast.operators.ranking import top_rows
from holdfast.operators.sketches import approximate_distinct_usage
from holdfast.operators.vocabulary import learned_flags
from holdfast.plans.features import UsageTotals, rebuild_features, snapshot_features
from holdfast.schemas import (
    ACCOUNT,
    BILLING_FEATURES,
    CATEGORY_PREFIXES,
    DELIVERY_ORDER,
    INTERACTION_FEATURES,
    SUPPORT_FEATURES,
    USAGE_FEATURES,
)
from holdfast.settings import Horizon
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import scratch_folder

TOP_ACCOUNTS = 20


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label and 68 features, with missing values filled with 0."""
    return features.feature_table(CustomerTables.delivered(spark, data_dir))


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and a versioned CSV snapshot, then read the snapshot back."""
    store = scratch_folder(spark, "store")
    rebuild_features(CustomerTables.delivered(spark, data_dir), store)
    return snapshot_features(store)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts by revenue risk score, which combines high revenue with declining usage."""
    tables = CustomerTables.delivered(spark, data_dir)
    feature_columns = ["avg_mrr", "usage_trend_ratio", "revenue_risk_score"]
    scored = features.feature_table(tables, columns=feature_columns)
    top_accounts = top_rows(
        scored, [-F.col("revenue_risk_score"), ACCOUNT], TOP_ACCOUNTS, "risk_rank"
    )
    enriched = tables.accounts.join(F.broadcast(top_accounts), ACCOUNT).select(
        "risk_rank", ACCOUNT, "account_name", *feature_columns
    )
    return enriched.orderBy("risk_rank").limit(TOP_ACCOUNTS)


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's tenure, encoded plan tier, and industry and referral flags."""
    return features.account_features(read_table(spark, data_dir, "accounts"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each account's industry and referral source using the categories found in the data."""
    return learned_flags(
        read_table(spark, data_dir, "accounts"), ACCOUNT, CATEGORY_PREFIXES
    )


def subscription_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all billing features for accounts with a subscription, leaving missing values null."""
    return _build_billing_features(spark, data_dir, *BILLING_FEATURES)


def subscription_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's lifetime subscriptions, revenue, seats, plan changes, trials and renewals."""
    return _build_billing_features(
        spark,
        data_dir,
        "total_subscriptions",
        "active_subscriptions",
        "avg_mrr",
        "max_mrr",
        "total_arr",
        "avg_seats_per_sub",
        "has_upgrade",
        "has_downgrade",
        "trial_ratio",
        "auto_renew_ratio",
    )


def subscription_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's plan changes, MRR change and subscription velocity in the recent period."""
    return _build_billing_features(
        spark,
        data_dir,
        "recent_has_upgrade",
        "recent_has_downgrade",
        "mrr_change_ratio",
        "sub_velocity",
    )


def latest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age in days, plan tier and monthly billing flag of each account's latest subscription."""
    return _build_billing_features(
        spark, data_dir, "days_since_last_sub", "latest_plan_tier", "is_monthly_billing"
    )


def usage_to_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage record that contributes to the features, with its account ID and period label."""
    usage, subscriptions = _read_usage_tables(spark, data_dir)
    account_usage = features.usage_with_accounts(
        usage, subscriptions, ["usage_id", "usage_date", "usage_duration_secs"]
    )
    usage_period = period_label("usage_date", Horizon()).alias("usage_period")
    return account_usage.select(
        "usage_id",
        "subscription_id",
        ACCOUNT,
        "usage_date",
        "usage_duration_secs",
        usage_period,
    )


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usage features for accounts with usage, leaving missing values null."""
    return _usage(spark, data_dir, *USAGE_FEATURES)


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's lifetime usage volume, feature diversity and errors."""
    return _usage(
        spark,
        data_dir,
        "total_usage_events",
        "avg_usage_count",
        "unique_features_used",
        "total_errors",
        "beta_feature_ratio",
        "total_usage_minutes",
        "error_rate",
        "avg_daily_usage_mins",
    )


def usage_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent-period usage features for accounts active in that period."""
    return _usage(
        spark,
        data_dir,
        *[name for name in USAGE_FEATURES if name.startswith("recent_")]
    )


def usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recent usage duration and feature diversity relative to the previous period."""
    return _usage(spark, data_dir, "usage_trend_ratio", "feature_diversity_trend")


def approx_usage_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct counts of features used and active days from sketches."""
    return approximate_distinct_usage(*_read_usage_tables(spark, data_dir))


def merge_usage_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usage totals for the first 90% of the `DELIVERY_ORDER` range, then incrementally merge the rest."""
    usage, subscriptions = _read_usage_tables(spark, data_dir)
    min_sequence, max_sequence = (
        usage.agg(F.min(DELIVERY_ORDER), F.max(DELIVERY_ORDER)).fillna(0).first()
    )
    is_initial_load = (
        F.col(DELIVERY_ORDER) <= min_sequence + 9 * (max_sequence - min_sequence) // 10
    )
    totals = UsageTotals(scratch_folder(spark, "store"))
    totals.merge(usage.filter(is_initial_load), subscriptions)
    totals.merge(usage.filter(~is_initial_load), subscriptions)
    return totals.read()


def support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all support features for accounts with a ticket, leaving missing values null."""
    return _build_support_features(spark, data_dir, *SUPPORT_FEATURES)


def support_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's lifetime ticket volume, handling times, satisfaction, escalations and backlog."""
    return _build_support_features(
        spark,
        data_dir,
        "ticket_count",
        "avg_resolution_hours",
        "avg_first_response_mins",
        "avg_satisfaction",
        "escalation_count",
        "escalation_rate",
        "high_priority_ratio",
        "unresolved_tickets",
        "unresolved_ratio",
    )


def support_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recent-period support features and ticket count relative to the previous period."""
    recent_features = [name for name in SUPPORT_FEATURES if name.startswith("recent_")]
    return _build_support_features(
        spark, data_dir, *recent_features, "ticket_trend_ratio"
    )


def activity_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each account's last usage and last ticket, or null where there is none."""
    return (
        read_table(spark, data_dir, "accounts")
        .select(ACCOUNT)
        .join(_usage(spark, data_dir, "days_since_last_usage"), ACCOUNT, "left")
        .join(
            _build_support_features(spark, data_dir, "days_since_last_ticket"),
            ACCOUNT,
            "left",
        )
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's frustration score, revenue risk score, ticket rate and usage per seat."""
    return features.feature_table(
        CustomerTables.delivered(spark, data_dir), columns=list(INTERACTION_FEATURES)
    )


def _build_billing_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return features.billing_features(
        read_table(spark, data_dir, "subscriptions"), features=names
    )


def _read_usage_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_usage"), read_table(
        spark, data_dir, "subscriptions"
    )


def _usage(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return features.usage_features(*_read_usage_tables(spark, data_dir), features=names)


def _build_support_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return features.support_features(
        read_table(spark, data_dir, "support_tickets"), features=names
    )
