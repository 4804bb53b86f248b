"""Queries that detect drift between new data and the model's training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.drift import (
    SAMPLE_SIZES,
    TEST_RESULT,
    VERDICT_COLUMNS,
    drift_verdict,
    feature_drift,
    period_drift,
    ranked_details,
)
from holdfast.operators.features import feature_table, first_deliveries
from holdfast.operators.sketches import approximate_ks_distance
from holdfast.plans.retraining import check_drift
from holdfast.queries.inputs import baseline_rows, incoming_rows
from holdfast.schemas import CATEGORICAL_FEATURES, FEATURES
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import scratch_folder

NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all incoming features against the baseline, save the JSON report, and return its summary."""
    return _run_drift_check(spark, data_dir).select(
        *VERDICT_COLUMNS, "drifted_features"
    )


def drift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in the saved drift report from strongest to weakest evidence of drift."""
    return ranked_details(_run_drift_check(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each numeric feature, comparing incoming rows with the baseline."""
    return feature_drift(*_read_samples(spark, data_dir), NUMERIC_FEATURES).select(
        "feature", *SAMPLE_SIZES, *TEST_RESULT
    )


def chi2_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test on each categorical feature, comparing incoming rows with the baseline."""
    test_results = feature_drift(*_read_samples(spark, data_dir), CATEGORICAL_FEATURES)
    return test_results.select("feature", "category_count", *SAMPLE_SIZES, *TEST_RESULT)


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's KS distance from sketches, for tables so large that any shift is significant."""
    return approximate_ks_distance(*_read_samples(spark, data_dir), NUMERIC_FEATURES)


def drift_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a drift verdict per plan tier to identify which tiers have drifted."""
    group_columns = ["plan_tier_encoded"]
    baseline, incoming = (
        df.dropna(subset=group_columns) for df in _read_samples(spark, data_dir)
    )
    verdicts = drift_verdict(
        feature_drift(baseline, incoming, by=group_columns), group_columns
    )
    return verdicts.select(
        *group_columns, "baseline_rows", "new_rows", *VERDICT_COLUMNS
    )


def current_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature of the current customer base for drift against the baseline."""
    current_features = feature_table(CustomerTables.delivered(spark, data_dir))
    test_results = feature_drift(
        baseline_rows(spark, data_dir), current_features, places=8
    )
    return test_results.select("feature", "test_name", *SAMPLE_SIZES, *TEST_RESULT)


def usage_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product feature's session durations for drift between the last two periods.

    Rarely used features have small samples, so exact p-values are computed for them.
    """
    usage = first_deliveries(read_table(spark, data_dir, "feature_usage")).filter(
        F.isnotnull("feature_name")
    )
    return period_drift(usage, ["feature_name"], "usage_duration_secs", "usage_date")


def _read_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return baseline_rows(spark, data_dir), incoming_rows(spark, data_dir)


def _run_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_drift(*_read_samples(spark, data_dir), scratch_folder(spark, "store"))
