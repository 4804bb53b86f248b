import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.operators.drift import (
    TEST_RESULT,
    drift_verdict,
    feature_drift,
    period_drift,
)
from holdfast.plans.retraining import check_drift, read_latest_drift_report
from holdfast.queries.drift import usage_duration_drift
from holdfast.queries.inputs import baseline_rows, incoming_rows
from holdfast.schemas import FEATURES
from holdfast.settings import DriftSettings
from holdfast.storage import small_table
from tests.brute_force import exact_ks_p_value, ks_distance, limiting_ks_p_value
from tests.compare import assert_same_table, collect_as_dict
from tests.tables import read_rows


def run_drift_test(spark, feature, baseline, new, **options):
    samples = (
        small_table(spark, zip(values), {feature: "double"})
        for values in (baseline, new)
    )
    return feature_drift(*samples, **options).select(*TEST_RESULT).collect()


@pytest.mark.parametrize(
    "feature, baseline, new, expected",
    [
        ("seats", [1, 2, 3, 4, 5], [6, 7, 8, 9, 10, None, "NaN"], (1.0, 0.0079, True)),
        ("is_trial", [0] * 30 + [1] * 10, [0] * 20 + [1] * 20, (4.32, 0.0377, True)),
        ("is_trial", [0, 1, 1], [0, 1], (0, 1, False)),
        (
            "plan_tier_encoded",
            [0] * 10 + [1] * 20 + [2] * 30,
            [0] * 30 + [1] * 20 + [2] * 10,
            (20, 0, True),
        ),
        ("seats", [1, 2], [None], (0, 1, False)),
        ("is_trial", [], [0, 1], (0, 1, False)),
        ("is_trial", [1, 1], [1], (0, 1, False)),
        ("seats", [0.0], [-0.0], (0, 1, False)),
    ],
)
def test_small_sample_drift_matches_hand_computed_values(
    spark, feature, baseline, new, expected
):
    assert run_drift_test(spark, feature, baseline, new) == [expected]


@pytest.mark.parametrize(
    "zeros, distance", [(1, 0.0062), (3, 0.0188), (23, 0.1438), (49, 0.3062)]
)
def test_ks_statistic_rounds_half_to_even(spark, zeros, distance):
    assert (
        run_drift_test(spark, "seats", [0] * zeros + [1] * (160 - zeros), [1] * 7)[
            0
        ].statistic
        == distance
    )


def test_significance_level_and_categorical_features_are_configurable(spark):
    samples = [0] * 30 + [1] * 10, [0] * 20 + [1] * 20
    settings = DriftSettings(significance=0.01)
    assert run_drift_test(
        spark, "seats", *samples, categorical=["seats"], settings=settings
    ) == [(4.32, 0.0377, False)]


@pytest.mark.parametrize("limit, p_value", [(5, 0.0079), (4, 0.0135)])
def test_feature_drift_p_value_is_exact_up_to_sample_limit(spark, limit, p_value):
    settings = DriftSettings(exact_sample_limit=limit)
    assert run_drift_test(
        spark, "seats", range(5), range(5, 10), settings=settings
    ) == [(1.0, p_value, True)]


def test_feature_drift_is_symmetric(spark, tiny_dir):
    a = baseline_rows(spark, tiny_dir)
    b = incoming_rows(spark, tiny_dir)
    assert_same_table(
        *[
            feature_drift(*pair).select("feature", *TEST_RESULT)
            for pair in [(a, b), (b, a)]
        ]
    )


def test_verdict_escalates_when_10_and_30_percent_of_features_drift(spark, tiny_dir):
    baseline_df = baseline_rows(spark, tiny_dir).withColumn(
        "shifted", F.explode(F.lit([0, 6, 7, 20, 21]))
    )
    shift_exprs = [
        f"{name} + if({index} < shifted, 1e9, 0) AS {name}"
        for index, name in enumerate(FEATURES)
    ]
    drift_df = feature_drift(
        baseline_df, baseline_df.selectExpr("shifted", *shift_exprs), by=["shifted"]
    )
    assert collect_as_dict(
        drift_verdict(drift_df, ["shifted"]), "shifted", "verdict", "drifted_features"
    ) == {
        0: ("no_drift", []),
        6: ("no_drift", list(FEATURES[:6])),
        7: ("moderate_drift", list(FEATURES[:7])),
        20: ("moderate_drift", list(FEATURES[:20])),
        21: ("significant_drift", list(FEATURES[:21])),
    }


def test_check_drift_overwrites_single_json_report(spark, store, tiny_dir):
    assert read_latest_drift_report(store).isEmpty()
    baseline_df = baseline_rows(spark, tiny_dir)
    check_drift(baseline_df, baseline_df, store)
    check_drift(
        baseline_df,
        baseline_df.selectExpr("account_id", "is_trial", "seats + 1000 AS seats"),
        store,
    )

    [report_path] = Path(store.path).rglob("*.json")
    report = json.loads(report_path.read_text())
    assert report["timestamp"]
    assert (
        report["total_features_tested"],
        report["drift_ratio"],
        report["drifted_features"],
    ) == (2, 0.5, ["seats"])
    assert report["feature_details"] == {
        "seats": {
            "test": "kolmogorov_smirnov",
            "statistic": 1,
            "p_value": 0,
            "drift_detected": True,
        },
        "is_trial": {
            "test": "chi_squared",
            "statistic": 0,
            "p_value": 1,
            "drift_detected": False,
        },
    }


def test_reports_no_drift_without_shared_features(spark):
    verdict = drift_verdict(feature_drift(spark.range(3), spark.range(3))).first()
    assert (verdict.total_features_tested, verdict.drift_ratio, verdict.verdict) == (
        0,
        0,
        "no_drift",
    )


@pytest.mark.parametrize(
    "exact_limit, p_value", [(5, exact_ks_p_value), (4, limiting_ks_p_value)]
)
def test_period_drift_p_value_is_exact_up_to_sample_limit(spark, exact_limit, p_value):
    rows = [("x", n, "2024-08-01" if n <= 5 else "2024-12-01") for n in range(1, 10)]
    rows = small_table(spark, rows, {"name": "string", "value": "int", "day": "date"})
    settings = DriftSettings(exact_sample_limit=exact_limit)
    result = period_drift(rows, ["name"], "value", "day", settings=settings).first()
    assert result.p_value == round(p_value(5, 4, 1), 4)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_usage_duration_drift_matches_reference_implementation(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    usage_rows = sorted(
        read_rows(input_dir, "feature_usage"), key=lambda row: -row["load_seq"]
    )
    samples = defaultdict(lambda: ([], []))
    for row in {row["usage_id"]: row for row in usage_rows}.values():
        day = row["usage_date"] or date.min
        seconds = row["usage_duration_secs"]
        feature_samples = samples[row["feature_name"]]
        if seconds is not None and day >= date(2024, 7, 4):
            feature_samples[day >= date(2024, 10, 2)].append(seconds)
    samples.pop(None, None)

    expected = {}
    for name, (older, recent) in samples.items():
        distance = ks_distance(older, recent)
        p_value = exact_ks_p_value(len(older), len(recent), distance)
        expected[name] = (
            len(older),
            len(recent),
            float(round(distance, 4)),
            round(p_value, 4),
            p_value < 0.05,
        )
    assert collect_as_dict(usage_duration_drift(spark, input_dir)) == expected
