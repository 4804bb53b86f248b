"""Exact statistics of many columns, each computed in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.reshape import (
    feature_name,
    unpivot_features,
    pad_missing_features,
)

_MOMENTS_SCHEMA = "a int, b int, rows bigint, mean_a double, mean_b double, aa double, ab double, bb double"


def profile_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with counts, range, mean, sample variance and population standard deviation.

    Variance and standard deviation are exactly 0 for a constant column. Unselected statistics are not computed.
    """
    long_df = pad_missing_features(
        unpivot_features(df, features, [F.lit(True).alias("is_row")]), features
    )
    is_nonconstant = (F.max("value") > F.min("value")).cast("int")
    return (
        long_df.groupBy("feature_index")
        .agg(
            F.count("is_row").alias("row_count"),
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            (F.var_samp("value") * is_nonconstant).alias("sample_variance"),
            (F.stddev_pop("value") * is_nonconstant).alias("deviation"),
        )
        .withColumn("feature", feature_name(features))
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of columns, or null if either is constant.

    The columns must not contain nulls. `feature_a` is the one listed first. Each partition is reduced to a
    co-moment matrix and the matrices are merged element-wise, so the shuffle does not grow with partition size.
    """
    column_pairs = df.sparkSession.range(
        0, len(columns) - 1, numPartitions=1
    ).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {len(columns) - 1})) AS b"
    )
    moments = df.select(*columns).mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
    pair_window = Window.partitionBy("a", "b")
    # Subtract the minimum partition mean so that a constant column's offsets are exactly 0.
    offsets = {
        f"off_{side}": F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }

    def merge_comoments(x: str, y: str) -> Column:
        """Return the co-moment over all rows: the sum of the within-partition and between-partition terms."""
        between_partitions = f"sum(rows * off_{x} * off_{y}) - sum(rows * off_{x}) * sum(rows * off_{y}) / sum(rows)"
        return F.sum(x + y) + F.expr(between_partitions)

    correlation = F.try_divide(
        merge_comoments("a", "b"),
        F.sqrt(merge_comoments("a", "a")) * F.sqrt(merge_comoments("b", "b")),
    )
    return (
        moments.unionByName(column_pairs, allowMissingColumns=True)
        .withColumns(offsets)
        .groupBy("a", "b")
        .agg(correlation.alias("correlation"))
        .select(
            *[feature_name(columns, side).alias(f"feature_{side}") for side in "ab"],
            "correlation",
        )
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's row count, means and co-moments.

    Values are shifted by the first batch's median for numerical stability.
    """
    row_count = 0
    shift = None
    sums = 0.0
    cross_products = 0.0
    for batch in filter(len, batches):
        values = np.column_stack(
            [column.to_numpy().astype(np.float64) for column in batch.columns]
        )
        if shift is None:
            shift = np.median(values, axis=0)
        values -= shift
        row_count = row_count + len(values)
        sums = sums + values.sum(axis=0)
        cross_products = cross_products + values.T @ values
    if row_count:
        means = shift + sums / row_count
        comoments = cross_products - np.outer(sums, sums) / row_count
        a, b = np.int32(np.triu_indices(len(means), k=1))
        yield pa.record_batch(
            [
                a,
                b,
                np.full(len(a), row_count),
                means[a],
                means[b],
                comoments[a, a],
                comoments[a, b],
                comoments[b, b],
            ],
            names=["a", "b", "rows", "mean_a", "mean_b", "aa", "ab", "bb"],
        )
