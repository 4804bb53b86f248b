"""Approximate statistics from mergeable sketches, for tables where exact results need too costly a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.periods import is_recent
from holdfast.operators.features.usage import first_deliveries, subscription_accounts
from holdfast.operators.reshape import (
    feature_name,
    unpivot_features,
    pad_missing_features,
)
from holdfast.schemas import ACCOUNT, LABEL
from holdfast.settings import Horizon

# A KLL sketch of this size has a rank error below 0.0007 at 99% confidence. Each sample is summarized by
# NUM_QUANTILE_POINTS evenly spaced quantiles, so the approximate CDF is within 0.0012 of the empirical CDF.
SKETCH_SIZE = 4096
NUM_QUANTILE_POINTS = 1000

_PARTITIONS_PER_MERGE = 512

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts up to about 1,500.
_REGISTER_BITS = 14


def approximate_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each feature's exact count and range, and an approximate quantile for each named probability.

    Every estimate is a value that occurs in the feature.
    """
    long_df = pad_missing_features(unpivot_features(df, features), features)
    return _sketch_quantiles(
        long_df, ["feature_index"], "value", probabilities.values()
    ).select(
        feature_name(features).alias("feature"),
        "value_count",
        "min_value",
        "max_value",
        *[
            F.col("quantiles")[position].alias(name)
            for position, name in enumerate(probabilities)
        ],
    )


def approximate_ks_distance(
    baseline_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov distance to within 0.003. It is 0 if either sample is empty."""
    long_df = unpivot_features(
        baseline_df, features, [F.lit(True).alias("is_baseline")]
    ).union(unpivot_features(new_df, features, [F.lit(False)]))
    cdfs = _approximate_cdfs(
        pad_missing_features(long_df, features),
        ["feature_index"],
        "value",
        F.col("is_baseline"),
    )
    distance = (
        F.expr("max(if(least(size_a, size_b) > 0, abs(up_to_a - up_to_b), 0))")
        / NUM_QUANTILE_POINTS
    )
    return (
        cdfs.groupBy("feature_index", "size_a", "size_b")
        .agg(distance.alias("statistic"))
        .select(feature_name(features), "size_a", "size_b", "statistic")
        .toDF("feature", "baseline_count", "new_count", "statistic")
    )


def approximate_auc(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Return each group's exact class counts and its ROC AUC to within 0.003."""
    cdfs = _approximate_cdfs(scored_df, by, score_col, F.col(LABEL).cast("boolean"))
    auc = F.try_divide(
        F.sum(F.col("a") * (F.col("up_to_b") - F.col("b") / 2)), F.sum("a") * F.sum("b")
    )
    return (
        cdfs.groupBy(*by, "size_a", "size_b")
        .agg(auc)
        .toDF(*by, "positives", "negatives", "auc_roc")
    )


def approximate_distinct_usage(
    usage: DataFrame, subscriptions: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Count each account's usage events and estimate its distinct features and active days, all-time and recent.

    Sketches are built per subscription and merged per account, so the join input has one row per subscription.
    """
    in_recent_window = is_recent("usage_date", horizon)
    day = F.unix_date("usage_date")
    # Hash the name because the HLL sketch ignores empty strings.
    feature_hash = F.when(F.isnotnull("feature_name"), F.xxhash64("feature_name"))
    sketch_inputs = {
        "unique_features_used": feature_hash,
        "active_days": day,
        "recent_features_used": F.when(in_recent_window, feature_hash),
        "recent_active_days": F.when(in_recent_window, day),
    }
    sketches = [
        F.hll_sketch_agg(column, _REGISTER_BITS).alias(name)
        for name, column in sketch_inputs.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return (
        first_deliveries(usage)
        .groupBy("subscription_id")
        .agg(F.count("*").alias("events"), *sketches)
        .join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy(ACCOUNT)
        .agg(F.sum("events").alias("total_usage_events"), *estimates)
    )


def _sketch_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Iterable[float]
) -> DataFrame:
    """Return each group's count, range and approximate `quantiles` (null if the group has no values).

    Sketches are merged in two stages, so that no task receives one from every input partition.
    """
    partial_groups = df.withColumn(
        "_run", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    ).groupBy(*by, "_run")
    merged_sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.expr(f"array({', '.join(f'{q!r}D' for q in probabilities)})")
    )
    return (
        partial_groups.agg(
            F.count(value_col).alias("value_count"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            F.kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.when(F.sum("value_count") > 0, quantiles).alias("quantiles"),
        )
    )


def _approximate_cdfs(
    df: DataFrame, by: Sequence[str], value_col: str, is_sample_a: Column
) -> DataFrame:
    """Approximate the CDFs of two samples per group, as per-value and cumulative counts of quantile points.

    Each window partition has at most 2 * NUM_QUANTILE_POINTS rows.
    """
    quantiles_df = _sketch_quantiles(
        df.withColumn("is_a", is_sample_a),
        [*by, "is_a"],
        value_col,
        [(i + 0.5) / NUM_QUANTILE_POINTS for i in range(NUM_QUANTILE_POINTS)],
    )
    sample_filters = {"a": F.col("is_a"), "b": ~F.col("is_a")}
    group_window = Window.partitionBy(*by)
    sample_sizes = {
        f"size_{sample}": F.sum(
            F.when(in_sample, F.col("value_count")).otherwise(0)
        ).over(group_window)
        for sample, in_sample in sample_filters.items()
    }
    return (
        quantiles_df.withColumns(sample_sizes)
        .withColumn("point", F.explode_outer("quantiles"))
        .groupBy(*by, *sample_sizes, "point")
        .agg(
            *[
                F.count(F.when(in_sample, F.col("point"))).alias(sample)
                for sample, in_sample in sample_filters.items()
            ]
        )
        .withColumns(
            {
                f"up_to_{sample}": F.sum(sample).over(group_window.orderBy("point"))
                for sample in sample_filters
            }
        )
    )
