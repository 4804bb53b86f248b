"""Feature drift detection using two-sample tests against a baseline.

Both samples are aggregated to counts per distinct value. A single query plan over those counts then computes the
Kolmogorov-Smirnov (KS) distance of every numeric feature and the chi-squared statistic of every categorical one.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import null_as_zero, safe_divide, round_half_even
from holdfast.functions.periods import is_older, is_recent
from holdfast.functions.significance import (
    chi_squared_tail,
    exact_kolmogorov_tail,
    kolmogorov_tail,
)
from holdfast.operators.ranking import running_totals, with_ordered_buckets
from holdfast.operators.reshape import (
    feature_name,
    unpivot_features,
    pad_missing_features,
)
from holdfast.schemas import CATEGORICAL_FEATURES, FEATURES
from holdfast.settings import DriftSettings, Horizon

# Minimum fractions of drifted features for a moderate and a significant drift verdict.
MODERATE_SHARE = 0.1
SIGNIFICANT_SHARE = 0.3
VERDICTS = NO_DRIFT, MODERATE_DRIFT, SIGNIFICANT_DRIFT = (
    "no_drift",
    "moderate_drift",
    "significant_drift",
)

SAMPLE_SIZES = ("baseline_count", "new_count")
TEST_RESULT = ("statistic", "p_value", "drift_detected")
VERDICT_COLUMNS = (
    "total_features_tested",
    "features_with_drift",
    "drift_ratio",
    "verdict",
)

# At or above this scaled KS distance, the exact and asymptotic p-values are both below 1e-13.
_NEGLIGIBLE_Z = 4.0


def feature_drift(
    baseline: DataFrame,
    new: DataFrame,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    settings: DriftSettings = DriftSettings(),
    categorical: Collection[str] = CATEGORICAL_FEATURES,
    places: int | None = None,
) -> DataFrame:
    """Run one drift test per feature, or per `by` group and feature, as described in `drift_from_counts`.

    By default, all features present in both DataFrames are tested. Set `places` to round the values first
    when their floating-point error depends on summation order.
    """
    if features is None:
        features = [
            name
            for name in baseline.columns
            if name in FEATURES and name in new.columns
        ]
    value = F.col("value") if places is None else round_half_even("value", places)
    long_df = unpivot_features(
        baseline, features, [*by, F.lit(False).alias("is_new")]
    ).union(unpivot_features(new, features, [*by, F.lit(True)]))
    if not by:
        long_df = pad_missing_features(long_df, features)
    counts = _count_by_sample(long_df, [*by, "feature_index"], value, F.col("is_new"))
    return drift_from_counts(counts, features, by, settings, categorical)


def drift_from_counts(
    counts: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    settings: DriftSettings = DriftSettings(),
    categorical: Collection[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Test features for drift using their `baseline` and `new` counts per `feature_index` and distinct `value`.

    Nulls are counted in `baseline_rows` and `new_rows` but excluded from the samples. A feature with an empty
    sample is still reported, with statistic 0 and p-value 1. Yates' correction applies when there are two
    categories. Drift is determined from the unrounded p-value, with no multiple-testing correction.
    """
    is_categorical = F.col("feature").isin(*categorical)
    results = _with_ks_p_value(
        _compute_test_statistics(counts, [*by, "feature_index"]), settings
    )
    results = results.withColumn("feature", feature_name(features))
    p_value = F.when(
        is_categorical,
        chi_squared_tail(F.col("chi_squared"), F.col("category_count") - 1),
    )
    return results.withColumn("p", p_value.otherwise(F.col("p"))).select(
        *by,
        "feature_index",
        "feature",
        F.when(is_categorical, "chi_squared")
        .otherwise("kolmogorov_smirnov")
        .alias("test_name"),
        "baseline_rows",
        "new_rows",
        "category_count",
        *SAMPLE_SIZES,
        *_test_result_columns(
            F.when(is_categorical, round_half_even("chi_squared", 4)).otherwise(
                F.col("distance")
            ),
            settings,
        ),
    )


def period_drift(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    time_col: str,
    horizon: Horizon = Horizon(),
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per group, comparing the recent period's values with the older period's."""
    is_new = F.when(is_recent(time_col, horizon), True).when(
        is_older(time_col, horizon), False
    )
    counts = _count_by_sample(
        df, by, F.when(is_new.isNotNull(), F.col(value_col).cast("double")), is_new
    )
    results = _with_ks_p_value(_compute_test_statistics(counts, by), settings)
    return results.select(
        *by, *SAMPLE_SIZES, *_test_result_columns(F.col("distance"), settings)
    )


def drift_verdict(details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the drift ratio, verdict, drifted feature names and per-feature test results.

    The collected list has one entry per feature.
    """
    drift_ratio = safe_divide(F.count_if("drift_detected"), F.count("*"))
    verdict = F.when(drift_ratio >= SIGNIFICANT_SHARE, SIGNIFICANT_DRIFT).when(
        drift_ratio >= MODERATE_SHARE, MODERATE_DRIFT
    )
    result = F.struct(F.col("test_name").alias("test"), *TEST_RESULT).alias("result")
    tests = F.sort_array(F.collect_list(F.struct("feature_index", "feature", result)))
    return details.groupBy(*by).agg(
        F.max("baseline_rows").alias("baseline_rows"),
        F.max("new_rows").alias("new_rows"),
        F.count("*").alias("total_features_tested"),
        F.count_if("drift_detected").alias("features_with_drift"),
        round_half_even(drift_ratio, 4).alias("drift_ratio"),
        verdict.otherwise(NO_DRIFT).alias("verdict"),
        F.filter(tests, lambda test: test["result"]["drift_detected"])["feature"].alias(
            "drifted_features"
        ),
        F.map_from_arrays(tests["feature"], tests["result"]).alias("feature_details"),
    )


def ranked_details(report: DataFrame) -> DataFrame:
    """Rank a drift report's features by ascending p-value, breaking ties by name."""
    tests = F.transform(
        F.map_entries("feature_details"),
        lambda test: F.struct(
            test["value"]["p_value"],
            test["key"].alias("feature"),
            test["value"].alias("result"),
        ),
    )
    return report.select(
        F.posexplode(F.sort_array(tests)).alias("position", "entry")
    ).selectExpr(
        "position + 1 AS drift_rank",
        "entry.feature",
        "entry.result.test AS test_name",
        *[f"entry.result.{name}" for name in TEST_RESULT],
    )


def _count_by_sample(
    df: DataFrame, by: Sequence[str], value: Column, is_new: Column
) -> DataFrame:
    return df.groupBy(*by, value.alias("value")).agg(
        F.count_if(~is_new).alias("baseline"), F.count_if(is_new).alias("new")
    )


def _compute_test_statistics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the sample sizes, KS distance and chi-squared statistic for each group.

    `gap` is the KS distance multiplied by both sample sizes. It is integer-valued, so exact ties round half to
    even at four decimal places. In a two-row contingency table, both cells of a category deviate equally from
    their expected counts, so they share one squared difference.
    """
    is_valid = F.isnotnull("value") & ~F.isnan("value")
    sample_counts = {
        "a": F.when(is_valid, F.col("baseline")),
        "b": F.when(is_valid, F.col("new")),
    }
    samples = with_ordered_buckets(counts, [*by, "value"]).withColumns(sample_counts)
    cumulative_counts = running_totals(
        samples, by, F.col("bucket"), ["value"], ["a", "b"]
    ).selectExpr(
        "*",
        "abs(running_a * double(total_b) - running_b * double(total_a)) AS gap",
        "try_divide(abs(a * double(total_b) - b * double(total_a)), total_a + total_b) AS off_expected",
        "try_divide(pow(total_a + total_b, 2), double(a + b) * total_a * total_b) AS inverse_expected",
    )
    chi_squared = F.expr(
        "if(count(a) = 2, sum(pow(greatest(off_expected - 0.5D, 0D), 2) * inverse_expected),"
        " sum(pow(off_expected, 2) * inverse_expected))"
    )
    n, m = map(F.col, SAMPLE_SIZES)
    n_pairs = n.cast("double") * m
    return (
        cumulative_counts.groupBy(*by)
        .agg(
            F.sum("baseline").alias("baseline_rows"),
            F.sum("new").alias("new_rows"),
            null_as_zero(F.sum("a")).alias("baseline_count"),
            null_as_zero(F.sum("b")).alias("new_count"),
            F.count("a").alias("category_count"),
            null_as_zero(F.max("gap")).alias("gap"),
            null_as_zero(chi_squared).alias("chi_squared"),
        )
        .withColumns(
            {
                "distance": F.rint(safe_divide(F.col("gap") * 1e4, n_pairs)) / 1e4,
                "z": safe_divide("gap", F.sqrt(n_pairs * (n + m))),
            }
        )
    )


def _with_ks_p_value(stats_df: DataFrame, settings: DriftSettings) -> DataFrame:
    asymptotic_p = kolmogorov_tail(F.col("z"))
    if not settings.exact_sample_limit:
        return stats_df.withColumn("p", asymptotic_p)
    n, m = map(F.col, SAMPLE_SIZES)
    use_exact = (
        (F.greatest(n, m) <= settings.exact_sample_limit)
        & (F.col("gap") > 0)
        & (F.col("z") < _NEGLIGIBLE_Z)
    )
    exact_p = exact_kolmogorov_tail(
        n, m, F.when(use_exact, F.col("gap").cast("bigint"))
    )
    # The rows are few but expensive to process, and adaptive query execution would coalesce them into a single task.
    repartitioned_df = stats_df.repartition(
        stats_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("p", F.coalesce(exact_p, asymptotic_p))


def _test_result_columns(statistic: Column, settings: DriftSettings) -> list[Column]:
    return [
        statistic.alias("statistic"),
        round_half_even("p", 4).alias("p_value"),
        (F.col("p") < settings.significance).alias("drift_detected"),
    ]
