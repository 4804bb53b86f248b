"""Tests for feature engineering edge cases, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from holdfast.operators.features import (
    account_features,
    billing_features,
    feature_table,
    support_features,
    usage_features,
    with_interactions,
)
from holdfast.plans.features import UsageTotals, rebuild_features, snapshot_features
from holdfast.queries.sql import load_sql
from holdfast.schemas import ACCOUNT_FEATURES, FEATURE_TABLE_SCHEMA, FEATURES
from holdfast.settings import Horizon
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import small_table
from tests.compare import assert_same_table, collect_as_dict, connect_duckdb
from tests.tables import make_customer_tables, make_table, write_tables

RECENT = date(2024, 12, 1)
OLDER = date(2024, 8, 1)
SUBSCRIPTION_ROWS = [
    {"subscription_id": "S", "account_id": "A"},
    {"subscription_id": "T", "account_id": "B"},
]


def make_usage_row(
    usage_id, load_seq, day=RECENT, seconds=60, feature="board", subscription="S"
):
    return {
        "usage_id": usage_id,
        "load_seq": load_seq,
        "subscription_id": subscription,
        "usage_date": day,
        "usage_duration_secs": seconds,
        "feature_name": feature,
    }


def test_feature_table_has_one_row_per_account_without_nulls(spark, data_dir):
    tables = CustomerTables.delivered(spark, data_dir)
    features_df = feature_table(tables)
    assert len(FEATURES) == 68
    assert features_df.dtypes == list(FEATURE_TABLE_SCHEMA.items())
    assert_same_table(
        features_df.dropna().select("account_id"), tables.accounts.select("account_id")
    )


def test_tenure_flag_thresholds_are_inclusive(spark):
    signup_dates = [
        date.fromordinal(Horizon().as_of.toordinal() - days)
        for days in (90, 91, 364, 365)
    ]
    accounts_df = make_table(
        spark, "accounts", [{"signup_date": day} for day in [*signup_dates, None]]
    )
    flags = collect_as_dict(
        account_features(accounts_df),
        "tenure_days",
        "is_new_customer",
        "is_established",
    )
    assert flags == {90: (1, 0), 91: (0, 0), 364: (0, 0), 365: (0, 1), None: (0, 0)}


def test_inactive_account_has_neutral_trends_and_missing_history_defaults_to_zero(
    spark,
):
    tables = make_customer_tables(
        spark,
        accounts=[{"account_id": "A"}, {"account_id": "idle"}],
        subscriptions=SUBSCRIPTION_ROWS,
        feature_usage=[make_usage_row("u", 1, OLDER)],
        support_tickets=[{"account_id": "A", "submitted_at": datetime(2024, 8, 1)}],
    )
    inactive, no_history = feature_table(tables).orderBy("account_id").collect()
    assert (
        inactive.usage_trend_ratio,
        inactive.feature_diversity_trend,
        inactive.ticket_trend_ratio,
    ) == (1, 1, 1)
    assert {no_history[name] for name in FEATURES if name not in ACCOUNT_FEATURES} == {
        0
    }


def test_ticket_trend_is_capped_at_ten(spark):
    timestamps = [datetime(2024, 8, 1)] + [datetime(2024, 12, 1)] * 12
    tickets_df = make_table(
        spark,
        "support_tickets",
        [{"account_id": "A", "submitted_at": ts} for ts in timestamps],
    )
    assert support_features(tickets_df).first().ticket_trend_ratio == 10


def test_latest_plan_tier_uses_last_non_null_value(spark):
    rows = [
        ("null tier", "1", OLDER, "Pro"),
        ("null tier", "2", RECENT, None),
        ("unlisted", "3", OLDER, "Pro"),
        ("unlisted", "4", RECENT, "Starter"),
        ("tied", "10", RECENT, "Basic"),
        ("tied", "9", RECENT, "Enterprise"),
        ("undated", "5", None, "Basic"),
        ("undated", "6", RECENT, "Pro"),
    ]
    columns = ("account_id", "subscription_id", "start_date", "plan_tier")
    features_df = billing_features(
        make_table(spark, "subscriptions", [dict(zip(columns, row)) for row in rows])
    )
    tiers = collect_as_dict(features_df, "account_id", "latest_plan_tier")
    assert tiers == {"null tier": 1, "unlisted": None, "tied": 2, "undated": 0}


def test_distinct_counts_are_per_account_across_subscriptions(spark):
    subscriptions_df = make_table(
        spark,
        "subscriptions",
        [{"subscription_id": sub_id, "account_id": "A"} for sub_id in "ST"],
    )
    usage_rows = [
        make_usage_row("a", 1),
        make_usage_row("b", 2, subscription="T"),
        make_usage_row("c", 3, OLDER, feature="Board"),
        make_usage_row("d", 4, day=None, feature=None),
    ]
    row = usage_features(
        make_table(spark, "feature_usage", usage_rows), subscriptions_df
    ).first()
    assert (
        row.total_usage_events,
        row.unique_features_used,
        row.avg_daily_usage_mins,
    ) == (4, 2, 2)
    assert (
        row.recent_usage_events,
        row.recent_features_used,
        row.recent_avg_daily_mins,
    ) == (2, 1, 2)


def test_distinct_counts_are_exact_across_common_and_rare_features_and_days(
    spark, tmp_path
):
    """Use 70 features frequent enough for a bitmap position, and dates far beyond both ends of the day bitmap."""
    spark.range(300_000).selectExpr(
        "string(id) AS usage_id",
        "string(pmod(hash(id), if(id % 3 = 0, 1, 900))) AS subscription_id",
        "date_add(DATE'2021-01-01', pmod(hash(id, 1), 2000)) AS usage_date",
        "string(pmod(hash(id, 2), if(id % 20 = 0, 5000, 70))) AS feature_name",
        "int(id % 900) AS usage_duration_secs",
        "id AS load_seq",
    ).unionByName(make_table(spark, "feature_usage"), True).write.parquet(
        str(tmp_path / "feature_usage.parquet")
    )
    subscription_rows = [
        {"subscription_id": str(n), "account_id": str(n // 3)} for n in range(900)
    ]
    input_dir = write_tables(tmp_path, {"subscriptions": subscription_rows})
    actual = usage_features(
        read_table(spark, input_dir, "feature_usage"),
        read_table(spark, input_dir, "subscriptions"),
    )
    assert_same_table(
        actual,
        connect_duckdb(input_dir).sql(load_sql("usage_features")).to_arrow_table(),
    )


def test_deduplication_keeps_first_usage_record_even_without_matching_account(spark):
    usage_df = make_table(
        spark,
        "feature_usage",
        [make_usage_row("u", 1, subscription="unknown"), make_usage_row("u", 2)],
    )
    assert usage_features(
        usage_df, make_table(spark, "subscriptions", SUBSCRIPTION_ROWS)
    ).isEmpty()


def test_custom_horizon_shifts_period_boundaries(spark):
    usage_df = make_table(
        spark,
        "feature_usage",
        [
            make_usage_row("a", 1, date(2020, 1, 25), 180),
            make_usage_row("b", 2, date(2020, 1, 15), 120),
        ],
    )
    row = usage_features(
        usage_df,
        make_table(spark, "subscriptions", SUBSCRIPTION_ROWS),
        Horizon(date(2020, 1, 31), 10),
    ).first()
    assert (row.usage_trend_ratio, row.days_since_last_usage) == (1.5, 6)


def test_interactions_are_skipped_when_input_columns_are_missing(spark):
    df = small_table(
        spark,
        [(99.0, 0), (0.0, 3)],
        {"total_usage_minutes": "double", "ticket_count": "bigint"},
    )
    assert sorted(with_interactions(df).collect()) == [(0, 3, 0.75), (99, 0, 0)]


def test_rebuild_preserves_existing_snapshots(spark, store):
    rebuild_features(
        make_customer_tables(spark, accounts=[{"account_id": "old"}]), store
    )
    first_df = snapshot_features(store, "first")
    rebuild_features(
        make_customer_tables(spark, accounts=[{"account_id": "new"}]), store
    )
    assert (
        snapshot_features(store, "second").first().account_id,
        first_df.first().account_id,
    ) == ("new", "old")


def test_usage_merge_is_idempotent_on_replay_and_after_interruption(
    spark, store, monkeypatch
):
    subscriptions_df = make_table(spark, "subscriptions", SUBSCRIPTION_ROWS)
    totals = UsageTotals(store)
    totals.merge(
        make_table(spark, "feature_usage", [make_usage_row("a", 1, seconds=20)]),
        subscriptions_df,
    )
    batch = [
        make_usage_row("a", 2, seconds=999),
        make_usage_row("b", 3, OLDER, 20),
        make_usage_row("c", 4, subscription="T"),
    ]
    batch = make_table(spark, "feature_usage", batch)

    original_upsert = MergedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedTable, "upsert", upsert_then_fail)
        totals.merge(batch, subscriptions_df)

    totals.merge(batch, subscriptions_df)
    merged_df = totals.read()
    assert collect_as_dict(merged_df) == {
        "A": (2, 0, 0.67, RECENT, "updated"),
        "B": (1, 0, 1, RECENT, "inserted"),
    }
    totals.merge(batch, subscriptions_df)
    assert_same_table(
        totals.read().drop("merge_action"), merged_df.drop("merge_action")
    )
