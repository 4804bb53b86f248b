"""Top-N selection, ranking and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.storage import materialize

Keys = Sequence[Column | str]

# Number of bits `monotonically_increasing_id` uses for a row's position within its partition.
POSITION_BITS = 33
_BUCKETS_PER_DOUBLING = 8


def top_per_group(
    rows: DataFrame, by: Keys, order: Keys, n: int, rank_column: str
) -> DataFrame:
    """Return the first n rows of each group, with a 1-based row number in `rank_column`.

    For n up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit before the
    shuffle too, so even the largest group shuffles at most n rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def top_rows(rows: DataFrame, sort_keys: Keys, n: int, rank_column: str) -> DataFrame:
    """Return the first n rows in ascending `sort_keys` order, with a 1-based row number in `rank_column`."""
    entry = F.struct(F.struct(*sort_keys), F.struct(*rows.columns).alias("row"))
    top_entries_df = (
        rows.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries_df.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_column)
    )


def keep_first(rows: DataFrame, by: Keys, order: Keys) -> DataFrame:
    """Return the first row of each group, without filling its nulls from later rows."""
    return top_per_group(rows, by, order, 1, "_position").drop("_position")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Assumes that rows with the same key are identical."""
    return keep_first(rows, [key], [key])


def with_ordered_buckets(rows: DataFrame, order: Keys) -> DataFrame:
    """Materialize the rows with a `bucket` column that is non-decreasing in `order`.

    Rows are range-partitioned and then bucketed by position, so each bucket holds at most a twelfth of its
    partition regardless of skew.
    """
    position = F.monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1)
    log_position = F.spark_partition_id() * POSITION_BITS + F.log2(position + 1)
    return materialize(
        rows.orderBy(*order).withColumn(
            "bucket", F.floor(log_position * _BUCKETS_PER_DOUBLING)
        )
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Keys,
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    inclusive: bool = True,
) -> DataFrame:
    """Add `running_<column>` (including the current row by default) and the group's `total_<column>`.

    `bucket` must be non-decreasing in `order`. Each bucket is aggregated, a carry row with the total of all
    preceding buckets is prepended to it, and the window runs within the bucket. Bucketing only affects
    how the work is distributed. `agg_func` may be any associative aggregate.
    """
    rows = rows.withColumns({"_bucket": bucket, "_carry": F.lit(False)})
    bucket_window = Window.partitionBy(*by).orderBy("_bucket")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        rows.groupBy(*by, "_bucket")
        .agg(*[agg_func(column).alias(column) for column in value_columns])
        .select(
            *by,
            "_bucket",
            F.lit(True).alias("_carry"),
            *[
                agg_func(column).over(preceding_window).alias(column)
                for column in value_columns
            ],
            *[
                agg_func(column).over(unbounded_window).alias(f"total_{column}")
                for column in value_columns
            ],
        )
    )
    running_window = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(F.desc("_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    running_exprs = {
        f"running_{column}": agg_func(column).over(running_window)
        for column in value_columns
    }
    total_exprs = {
        f"total_{column}": F.first(f"total_{column}").over(running_window)
        for column in value_columns
    }
    return (
        rows.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(running_exprs | total_exprs)
        .filter(~F.col("_carry"))
        .drop("_bucket", "_carry")
    )


def rank_all(rows: DataFrame, order: Keys, rank_column: str) -> DataFrame:
    """Assign global 1-based row numbers. `order` must define a total ordering.

    Rows are range-partitioned on all sort keys, so ties on the first key do not cause skew.
    Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), first_rank in zip(
        partition_stats, accumulate((size for *_, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_rank - first_id
    offset = typed_literal(offsets, "array<bigint>")[F.col("_part")]
    return sorted_df.withColumn(rank_column, F.col("_id") + offset).drop("_part", "_id")
