"""Test point-in-time features and backtests against the current SQL run on tables filtered by date in Python."""

import re
from datetime import date, datetime, timedelta

import pytest
from holdfast.operators import skew
from holdfast.operators.features import usage as usage_operators
from holdfast.plans.history import backfill_features, read_features_as_of
from holdfast.queries.history import (
    MONTH_ENDS,
    backfill_feature_snapshots,
    backtest_churn_scores,
)
from holdfast.queries.sql import load_sql
from holdfast.settings import Horizon
from holdfast.sources.tables import CustomerTables, read_table
from tests.brute_force import pairwise_auc, metrics_at_threshold
from tests.compare import assert_same_table, connect_duckdb
from tests.tables import make_customer_tables, read_rows, make_table, write_tables


def reference_versions_as_of(input_dir, as_of):
    versions = [
        row
        for row in read_rows(input_dir, "account_history")
        if row["valid_from"] and row["valid_from"] <= as_of
    ]
    return {
        row["account_id"]: row
        for row in sorted(
            versions, key=lambda row: (row["valid_from"], row["change_id"])
        )
    }


def run_sql_as_of(query_name, input_dir, as_of, tmp_dir):
    """Return a DuckDB connection to the point-in-time tables and the query's SQL with dates shifted to `as_of`."""

    def is_after_cutoff(value):
        return (
            value is not None
            and (value.date() if isinstance(value, datetime) else value) > as_of
        )

    versions = reference_versions_as_of(input_dir, as_of)
    newest_first = sorted(
        read_rows(input_dir, "feature_usage"), key=lambda row: -row["load_seq"]
    )
    deduplicated_usage = {row["usage_id"]: row for row in newest_first}
    null_resolution = dict.fromkeys(
        ["closed_at", "resolution_time_hours", "satisfaction_score"]
    )
    tickets = [
        row | null_resolution if is_after_cutoff(row["closed_at"]) else row
        for row in read_rows(input_dir, "support_tickets")
    ]
    accounts = [
        row for row in read_rows(input_dir, "accounts") if row["account_id"] in versions
    ]
    tables = {
        "accounts": [row | versions[row["account_id"]] for row in accounts],
        "subscriptions": [
            row
            for row in read_rows(input_dir, "subscriptions")
            if not is_after_cutoff(row["start_date"])
        ],
        "feature_usage": [
            row
            for row in deduplicated_usage.values()
            if not is_after_cutoff(row["usage_date"])
        ],
        "support_tickets": [
            row for row in tickets if not is_after_cutoff(row["submitted_at"])
        ],
        "model_registry": read_rows(input_dir, "model_registry"),
    }
    offset = as_of - Horizon().as_of
    sql = re.sub(
        r"2024-\d\d-\d\d",
        lambda match: str(date.fromisoformat(match[0]) + offset),
        load_sql(query_name),
    )
    return connect_duckdb(write_tables(tmp_dir / str(as_of), tables)), sql


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_backfill_matches_point_in_time_sql_and_overwrites_only_requested_dates(
    spark, request, store, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    days = [date(2024, 7, 3), date(2024, 10, 2)]
    sources = CustomerTables.delivered(spark, input_dir)
    history_df = read_table(spark, input_dir, "account_history")
    backfill_features(sources, history_df, store, days)
    for day in days:
        connection, sql = run_sql_as_of("build_feature_table", input_dir, day, tmp_path)
        assert_same_table(
            read_features_as_of(store, day), connection.sql(sql).to_arrow_table()
        )
    backfill_features(sources, history_df.limit(0), store, days[:1])
    assert [read_features_as_of(store, day).isEmpty() for day in days] == [True, False]


@pytest.fixture
def usage_joins(monkeypatch):
    """Record each `salted_join` call that joins usage to subscriptions."""
    calls = []
    original_join = usage_operators.salted_join
    monkeypatch.setattr(
        usage_operators,
        "salted_join",
        lambda *args: calls.append(args) or original_join(*args),
    )
    return calls


def test_backfill_joins_usage_once_and_excludes_it_until_subscription_starts(
    spark, store, usage_joins
):
    early, late = date(2024, 7, 31), date(2024, 8, 31)
    start_dates = {"old": early, "new": late, "undated": None}
    events = [
        ("a", "old", late),
        ("a", "old", early),
        ("b", "new", early),
        ("c", "undated", None),
        ("d", "", early),
    ]
    sources = make_customer_tables(
        spark,
        accounts=[{"account_id": "A"}],
        subscriptions=[
            {"subscription_id": sub_id, "account_id": "A", "start_date": day}
            for sub_id, day in start_dates.items()
        ],
        feature_usage=[
            {
                "usage_id": usage_id,
                "subscription_id": sub_id,
                "usage_date": day,
                "load_seq": n,
                "error_count": 10**n,
            }
            for n, (usage_id, sub_id, day) in enumerate(events)
        ],
    )
    history_df = make_table(
        spark,
        "account_history",
        [{"change_id": 1, "account_id": "A", "valid_from": early}],
    )
    snapshots_df = backfill_features(sources, history_df, store, [early, late])
    assert dict(snapshots_df.select("snapshot_date", "total_errors").collect()) == {
        early: 1000,
        late: 1101,
    }
    assert len(usage_joins) == 1
    backfill_features(sources, history_df, store / "alone", [early])
    assert_same_table(
        read_features_as_of(store / "alone", early), read_features_as_of(store, early)
    )


def test_backfill_covers_all_month_ends(spark, tiny_dir):
    account_ids = {row["account_id"] for row in read_rows(tiny_dir, "accounts")}
    expected = [
        (day, account_id)
        for day in MONTH_ENDS
        for account_id in sorted(
            account_ids & set(reference_versions_as_of(tiny_dir, day))
        )
    ]
    assert (
        sorted(row[:2] for row in backfill_feature_snapshots(spark, tiny_dir).collect())
        == expected
    )


@pytest.mark.parametrize(
    "tables, days",
    [
        ("data_dir", MONTH_ENDS[::4]),
        ("awkward_dir", [date(2024, 1, 1), date(2024, 1, 2), date(2024, 9, 2)]),
    ],
)
def test_backtest_evaluates_point_in_time_model_against_future_labels(
    spark, request, tmp_path, tables, days
):
    input_dir = request.getfixturevalue(tables)
    actual = {
        row.snapshot_date: row
        for row in backtest_churn_scores(spark, input_dir, days).collect()
    }
    run_dates = {
        row["run_id"]: row["start_time"].date()
        for row in read_rows(input_dir, "model_runs")
    }
    for day in days:
        model_versions = [
            row["model_version"]
            for row in read_rows(input_dir, "model_registry")
            if run_dates[row["run_id"]] <= day
        ]
        assert (day in actual) == bool(model_versions)
        if model_versions:
            connection, sql = run_sql_as_of(
                "account_predictions", input_dir, day, tmp_path
            )
            sql = sql.replace(
                "FROM model_registry",
                f"FROM model_registry WHERE model_version = {max(model_versions)}",
            )
            snapshot_accounts, future_accounts = (
                reference_versions_as_of(input_dir, day + timedelta(days=offset))
                for offset in (0, 30)
            )
            labeled_scores = [
                (p, int(future_accounts[account_id]["churn_flag"] is True))
                for account_id, p in connection.sql(sql)
                .select("account_id, p")
                .fetchall()
                if not snapshot_accounts[account_id]["churn_flag"]
            ]
            churned_count = sum(label for _, label in labeled_scores)
            assert actual[day][1:4] == (
                max(model_versions),
                len(labeled_scores),
                churned_count,
            )
            expected_auc = (
                round(
                    pairwise_auc(
                        [(round(p * 1e4), label) for p, label in labeled_scores]
                    ),
                    4,
                )
                if churned_count
                else None
            )
            assert actual[day].auc_roc == expected_auc
            if churned_count:
                assert actual[day].f1_score == round(
                    float(metrics_at_threshold(labeled_scores, 0.5)["f1_score"]), 4
                )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_sorts_only_duplicate_usage_ids(
    spark, monkeypatch, broadcast_rows
):
    ranked_dfs = []
    original_keep_first = usage_operators.keep_first
    monkeypatch.setattr(
        usage_operators,
        "keep_first",
        lambda df, *args: ranked_dfs.append(df) or original_keep_first(df, *args),
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    events = [
        {
            "usage_id": str(n % 990),
            "subscription_id": "S",
            "load_seq": -n,
            "usage_count": n,
        }
        for n in range(1000)
    ]
    subscriptions_df = make_table(
        spark, "subscriptions", [{"subscription_id": "S", "account_id": "A"}]
    )
    joined_df = usage_operators.join_usage_to_accounts(
        make_table(spark, "feature_usage", events), subscriptions_df
    )
    assert sorted(row.usage_count for row in joined_df.collect()) == list(
        range(10, 1000)
    )
    assert [df.count() for df in ranked_dfs] == [20]


def test_backtest_returns_no_rows_for_empty_tables(spark, empty_dir):
    assert backtest_churn_scores(spark, empty_dir, MONTH_ENDS[:1]).isEmpty()
