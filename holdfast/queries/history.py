"""Queries for month-end feature backfills and model backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.history import (
    PREDICTION_DAYS,
    SNAPSHOT_DATE,
    backfill_features,
    backtest,
)
from holdfast.queries.inputs import create_store_with_history
from holdfast.schemas import ACCOUNT, LABEL
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import scratch_folder

MONTH_ENDS = tuple(
    date(2024, month, day)
    for month, day in [(7, 31), (8, 31), (9, 30), (10, 31), (11, 30), (12, 31)]
)
OUTPUT_FEATURES = (
    "seats",
    "is_trial",
    "tenure_days",
    "plan_tier_encoded",
    "active_subscriptions",
    "mrr_change_ratio",
    "total_usage_minutes",
    "days_since_last_usage",
    "usage_trend_ratio",
    "ticket_count",
    "avg_satisfaction",
    "unresolved_tickets",
    "ticket_trend_ratio",
    "frustration_score",
    "revenue_risk_score",
)


def backfill_feature_snapshots(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Write a full point-in-time feature snapshot for each month end, and return the label and main features."""
    tables = CustomerTables.delivered(spark, data_dir)
    history = read_table(spark, data_dir, "account_history")
    snapshots = backfill_features(tables, history, scratch_folder(spark, "store"), days)
    return snapshots.select(SNAPSHOT_DATE, ACCOUNT, LABEL, *OUTPUT_FEATURES)


def backtest_churn_scores(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = MONTH_ENDS[:-1],
    prediction_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Backtest the model serving at each month end against churn in the next `prediction_days` days (default 30)."""
    store = create_store_with_history(spark, data_dir)
    history = read_table(spark, data_dir, "account_history")
    backfill_features(CustomerTables.delivered(spark, data_dir), history, store, days)
    return backtest(store, history, days, prediction_days)
