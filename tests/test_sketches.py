"""Check that each approximation is within its stated error bound of the exact result."""

from collections import defaultdict

import numpy as np
import pytest

from holdfast.operators.evaluation import score_quality
from holdfast.operators.sketches import (
    approximate_auc,
    approximate_distinct_usage,
    approximate_ks_distance,
)
from holdfast.queries.drift import NUMERIC_FEATURES, approx_ks_drift
from holdfast.queries.evaluation import approx_roc_auc
from holdfast.queries.features import approx_usage_breadth
from holdfast.queries.sql import load_sql
from holdfast.queries.training import approx_feature_quartiles
from holdfast.schemas import FEATURES
from tests.brute_force import ks_distance, pairwise_auc
from tests.compare import collect_as_dict, connect_duckdb
from tests.tables import read_rows


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_ks_matches_exact_for_every_numeric_feature(spark, folder):
    baseline = read_rows(folder, "baseline_features")
    incoming = {
        row["row_id"]: row for row in read_rows(folder, "incoming_features")
    }.values()
    expected = {}
    for name in NUMERIC_FEATURES:
        a, b = (
            [row[name] for row in rows if row[name] is not None]
            for rows in (baseline, incoming)
        )
        expected[name] = (
            len(a),
            len(b),
            pytest.approx(float(ks_distance(a, b)), abs=0.003),
        )
    assert collect_as_dict(approx_ks_drift(spark, folder)) == expected


def test_approx_ks_handles_long_tails_and_ties_across_many_partitions(spark):
    baseline_df, incoming_df = (
        spark.range(0, 60_000, numPartitions=40).selectExpr(
            f"if(id % 3 = 0, 0, exp(id / {scale})) AS x"
        )
        for scale in (2000, 2200)
    )
    exact = ks_distance(
        *[df.toArrow()["x"].to_pylist() for df in (baseline_df, incoming_df)]
    )
    assert approximate_ks_distance(
        baseline_df, incoming_df, ["x"]
    ).first().statistic == pytest.approx(float(exact), abs=0.003)


def test_approx_auc_matches_exact_per_run_and_month(spark, folder):
    labels = {
        row["account_id"]: row["churn_flag"] for row in read_rows(folder, "accounts")
    }
    groups = defaultdict(list)
    for row in {
        row["score_id"]: row for row in read_rows(folder, "score_log")
    }.values():
        churn_flag = labels.get(row["account_id"])
        if row["score"] is not None and churn_flag is not None:
            groups[row["run_id"], row["scored_at"].date().replace(day=1)].append(
                (row["score"], churn_flag)
            )
    expected = {}
    for key, scored in groups.items():
        positives = sum(label for _, label in scored)
        expected[key] = (
            positives,
            len(scored) - positives,
            pytest.approx(pairwise_auc(scored), abs=0.003),
        )
    assert {
        row[:2]: row[2:] for row in approx_roc_auc(spark, folder).collect()
    } == expected


def test_approx_auc_handles_narrow_score_range(spark):
    scored_df = spark.range(0, 100_000, numPartitions=20).selectExpr(
        "0 AS run",
        "0.5 + id * 1e-12 AS score",
        "pmod(hash(id), 100000) < id AS churn_flag",
    )
    exact = score_quality(scored_df, ["run"]).first().auc_roc
    assert approximate_auc(scored_df, ["run"]).first().auc_roc == pytest.approx(
        exact, abs=0.003
    )


def test_approx_quartiles_are_observed_values_within_rank_error(spark, folder):
    baseline = read_rows(folder, "baseline_features")
    summaries = collect_as_dict(approx_feature_quartiles(spark, folder))
    assert set(summaries) == set(FEATURES)
    for name, (count, minimum, maximum, *quartiles) in summaries.items():
        values = np.array([row[name] for row in baseline])
        assert (count, minimum, maximum) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (estimate in values) if count else (estimate is None)
            assert np.sum(values < estimate) <= (quantile + 0.001) * count + 1
            assert np.sum(values <= estimate) >= (quantile - 0.001) * count - 1


def test_approx_distinct_usage_matches_exact_per_account(spark, folder):
    exact_sql = f"""
        SELECT account_id, count(*), count(DISTINCT feature_name), count(DISTINCT usage_date),
               count(DISTINCT feature_name) FILTER (usage_period = 'recent'),
               count(DISTINCT usage_date) FILTER (usage_period = 'recent')
        FROM ({load_sql("account_usage")}) GROUP BY account_id
    """
    expected = {
        account_id: (
            event_count,
            *[pytest.approx(count, rel=0.02) for count in distinct_counts],
        )
        for account_id, event_count, *distinct_counts in connect_duckdb(folder)
        .sql(exact_sql)
        .fetchall()
    }
    assert collect_as_dict(approx_usage_breadth(spark, folder)) == expected


def test_approx_distinct_usage_handles_high_cardinality(spark):
    usage_df = spark.range(100_000).selectExpr(
        "string(id % 7) AS subscription_id",
        "string(id % 40000) AS feature_name",
        "DATE'2024-01-01' AS usage_date",
    )
    subscriptions_df = spark.range(7).selectExpr(
        "string(id) AS subscription_id", "'A' AS account_id"
    )
    usage_counts = collect_as_dict(
        approximate_distinct_usage(usage_df, subscriptions_df)
    )
    assert usage_counts == {"A": (100_000, pytest.approx(40_000, rel=0.03), 1, 0, 0)}
