"""Tests for physical query plans, using a session that plans small tables as if they were large."""

import re

import pytest

from holdfast.queries import drift, evaluation, features, portfolio, scoring, training
from tests.compare import get_final_plan, explain_plan


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plan of every collect and checkpoint so that intermediate actions are counted with the final query."""
    dataframe_cls = type(spark.range(0))
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(df):
            result = action(df)
            captured_plans.append(explain_plan(df))
            return result

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    return captured_plans


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (features.account_features, 1, 0),
        (features.one_hot_encode, 2, 1),
        (features.subscription_features, 1, 1),
        (features.support_features, 1, 1),
        (features.usage_to_account, 3, 5),
        (features.usage_features, 3, 7),
        (features.approx_usage_breadth, 2, 4),
        (training.class_weights, 2, 1),
        (training.feature_correlations, 1, 1),
        (scoring.align_features, 1, 0),
        (scoring.score_logistic_version, 1, 1),
        (evaluation.roc_auc, 2, 7),
        (evaluation.compare_registered_models, 3, 5),
        (portfolio.account_profiles, 1, 0),
        (portfolio.risk_by_industry, 2, 3),
        (drift.ks_drift, 2, 8),
        (drift.usage_duration_drift, 1, 8),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_has_no_redundant_scans_or_shuffles(
    shuffling_spark, tiny_dir, plans, query, scans, shuffles
):
    query(shuffling_spark, tiny_dir).collect()
    plan = "".join(plans)
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (scans, shuffles)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plans[-1]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(shuffling_spark, tiny_dir):
    plan = get_final_plan(features.activity_recency(shuffling_spark, tiny_dir))
    scanned_columns = {
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }
    assert scanned_columns == {
        "account_id",
        "subscription_id,account_id",
        "usage_id,subscription_id,usage_date,load_seq",
        "account_id,submitted_at",
    }
    assert "PushedFilters: [IsNotNull(account_id)" in plan


def test_duplicates_are_dropped_before_the_shuffle(shuffling_spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(scoring.risk_bands(shuffling_spark, tiny_dir)),
    )
