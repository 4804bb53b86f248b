"""Schemas of all tables the library reads."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

ACCOUNT = "account_id"
LABEL = "churn_flag"
DELIVERY_ORDER = "load_seq"

# Categorical values encoded as features. A plan tier's index is its ordinal encoding.
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
INDUSTRIES = ("Cybersecurity", "DevTools", "EdTech", "FinTech", "HealthTech")
REFERRAL_SOURCES = ("ads", "event", "organic", "other", "partner")

# Maximum lengths of source string columns, in characters.
ID_LIMIT = 20
TEXT_LIMITS = {
    "country": 10,
    "plan_tier": 20,
    "billing_frequency": 20,
    "priority": 20,
    "industry": 50,
    "referral_source": 50,
    "feature_name": 50,
    "reason_code": 50,
    "account_name": 100,
}

# Columns where an unparseable value becomes null ("not known yet") instead of invalidating the record.
NULL_ON_ERROR_COLUMNS = ("end_date", "closed_at", "satisfaction_score")


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def text_limit(column: str) -> int | None:
    """Return a source column's maximum length in characters, or None if it has no limit."""
    return ID_LIMIT if column.endswith("_id") else TEXT_LIMITS.get(column)


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition. The first column is the primary key, which child tables use as a foreign key."""

    name: str
    columns: Columns
    parent: "SourceTable | None" = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))


ACCOUNTS = SourceTable(
    "accounts",
    {
        "account_id": "string",
        "account_name": "string",
        "industry": "string",
        "country": "string",
        "signup_date": "date",
        "referral_source": "string",
        "plan_tier": "string",
        "seats": "int",
        "is_trial": "boolean",
        "churn_flag": "boolean",
    },
)
SUBSCRIPTIONS = SourceTable(
    "subscriptions",
    {
        "subscription_id": "string",
        "account_id": "string",
        "start_date": "date",
        "end_date": "date",
        "plan_tier": "string",
        "seats": "int",
        "mrr_amount": "double",
        "arr_amount": "double",
        "is_trial": "boolean",
        "upgrade_flag": "boolean",
        "downgrade_flag": "boolean",
        "churn_flag": "boolean",
        "billing_frequency": "string",
        "auto_renew_flag": "boolean",
    },
    parent=ACCOUNTS,
)
USAGE = SourceTable(
    "feature_usage",
    {
        "usage_id": "string",
        "subscription_id": "string",
        "usage_date": "date",
        "feature_name": "string",
        "usage_count": "int",
        "usage_duration_secs": "int",
        "error_count": "int",
        "is_beta_feature": "boolean",
    },
    parent=SUBSCRIPTIONS,
)
TICKETS = SourceTable(
    "support_tickets",
    {
        "ticket_id": "string",
        "account_id": "string",
        "submitted_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "resolution_time_hours": "double",
        "priority": "string",
        "first_response_time_minutes": "int",
        "satisfaction_score": "double",
        "escalation_flag": "boolean",
    },
    parent=ACCOUNTS,
)
CHURN_EVENTS = SourceTable(
    "churn_events",
    {
        "churn_event_id": "string",
        "account_id": "string",
        "churn_date": "date",
        "reason_code": "string",
        "refund_amount_usd": "double",
        "preceding_upgrade_flag": "boolean",
        "preceding_downgrade_flag": "boolean",
        "is_reactivation": "boolean",
        "feedback_text": "string",
    },
    parent=ACCOUNTS,
)
SOURCE_TABLES = (ACCOUNTS, SUBSCRIPTIONS, USAGE, TICKETS, CHURN_EVENTS)

INDUSTRY_FLAGS = {f"industry_{value.lower()}": value for value in INDUSTRIES}
REFERRAL_FLAGS = {f"referral_{value}": value for value in REFERRAL_SOURCES}
# Maps each one-hot encoded account column to the prefix of its flag columns.
CATEGORY_PREFIXES = {"industry": "industry_", "referral_source": "referral_"}

ACCOUNT_FEATURES = {
    "seats": "int",
    "is_trial": "int",
    "tenure_days": "int",
    "is_new_customer": "int",
    "is_established": "int",
    "plan_tier_encoded": "int",
    **dict.fromkeys([*INDUSTRY_FLAGS, *REFERRAL_FLAGS], "int"),
}
BILLING_FEATURES = {
    "total_subscriptions": "bigint",
    "active_subscriptions": "bigint",
    "avg_mrr": "double",
    "max_mrr": "double",
    "total_arr": "double",
    "avg_seats_per_sub": "double",
    "has_upgrade": "int",
    "has_downgrade": "int",
    "trial_ratio": "double",
    "auto_renew_ratio": "double",
    "recent_has_upgrade": "int",
    "recent_has_downgrade": "int",
    "days_since_last_sub": "int",
    "latest_plan_tier": "int",
    "is_monthly_billing": "int",
    "mrr_change_ratio": "double",
    "sub_velocity": "double",
}
USAGE_FEATURES = {
    "total_usage_events": "bigint",
    "avg_usage_count": "double",
    "unique_features_used": "bigint",
    "total_errors": "bigint",
    "beta_feature_ratio": "double",
    "total_usage_minutes": "double",
    "error_rate": "double",
    "avg_daily_usage_mins": "double",
    "recent_usage_events": "bigint",
    "recent_features_used": "bigint",
    "recent_usage_minutes": "double",
    "recent_error_rate": "double",
    "recent_avg_daily_mins": "double",
    "days_since_last_usage": "int",
    "usage_trend_ratio": "double",
    "feature_diversity_trend": "double",
}
SUPPORT_FEATURES = {
    "ticket_count": "bigint",
    "avg_resolution_hours": "double",
    "avg_first_response_mins": "double",
    "avg_satisfaction": "double",
    "escalation_count": "bigint",
    "escalation_rate": "double",
    "high_priority_ratio": "double",
    "unresolved_tickets": "bigint",
    "unresolved_ratio": "double",
    "recent_ticket_count": "bigint",
    "recent_avg_resolution_hours": "double",
    "recent_avg_satisfaction": "double",
    "recent_escalation_rate": "double",
    "days_since_last_ticket": "int",
    "ticket_trend_ratio": "double",
}
INTERACTION_FEATURES = {
    "frustration_score": "double",
    "revenue_risk_score": "double",
    "tickets_per_tenure_day": "double",
    "usage_per_seat": "double",
}
FEATURE_TYPES = (
    ACCOUNT_FEATURES
    | BILLING_FEATURES
    | USAGE_FEATURES
    | SUPPORT_FEATURES
    | INTERACTION_FEATURES
)
FEATURES = tuple(FEATURE_TYPES)

# Encoded categorical features, for which drift tests compare category frequencies.
CATEGORICAL_FEATURES = (
    "is_trial",
    "has_upgrade",
    "has_downgrade",
    "plan_tier_encoded",
    *INDUSTRY_FLAGS,
    *REFERRAL_FLAGS,
)

# Period-over-period ratios. Their neutral value is 1; for all other features it is 0.
TREND_FEATURES = (
    "mrr_change_ratio",
    "usage_trend_ratio",
    "feature_diversity_trend",
    "ticket_trend_ratio",
)

TABLES: Mapping[str, Columns] = {
    "accounts": ACCOUNTS.columns,
    "subscriptions": SUBSCRIPTIONS.columns,
    "feature_usage": {**USAGE.columns, DELIVERY_ORDER: "bigint"},
    "support_tickets": TICKETS.columns,
    "churn_events": CHURN_EVENTS.columns,
    "account_history": {
        "change_id": "bigint",
        "account_id": "string",
        "valid_from": "date",
        "plan_tier": "string",
        "seats": "int",
        "is_trial": "boolean",
        "churn_flag": "boolean",
    },
    "csv_records": {
        "record_id": "bigint",
        "source_table": "string",
        "file_name": "string",
        "header_line": "string",
        "csv_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        "payload": "string",
    },
    "baseline_features": {
        ACCOUNT: "string",
        "seats": "int",
        "is_trial": "int",
        LABEL: "int",
    }
    | FEATURE_TYPES,
    "incoming_features": {"row_id": "bigint", "received_at": "timestamp_ntz"}
    | FEATURE_TYPES,
    "score_log": {
        "score_id": "bigint",
        "account_id": "string",
        "run_id": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
    },
    "model_runs": {
        "run_id": "string",
        "run_name": "string",
        "start_time": "timestamp_ntz",
        "model_type": "string",
        "drift_verdict": "string",
        "auc_roc": "double",
        "precision_score": "double",
        "recall_score": "double",
        "f1_score": "double",
        "registered": "boolean",
    },
    "model_registry": {
        "model_version": "bigint",
        "run_id": "string",
        "model_type": "string",
        "features": "array<string>",
        "intercept": "double",
        "terms": "array<struct<feature string, center double, spread double, weight double>>",
        "nodes": "array<struct<tree int, node int, feature string, threshold double, probability double>>",
    },
}
FEATURE_TABLE_SCHEMA = TABLES["baseline_features"]
