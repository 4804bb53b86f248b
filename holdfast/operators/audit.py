"""Table-level data quality reports for constraints that a database would enforce on insert."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from holdfast.functions.encoding import quote_identifier
from holdfast.operators.skew import salted_join
from holdfast.operators.statistics import profile_columns
from holdfast.schemas import (
    DELIVERY_ORDER,
    FEATURES,
    LABEL,
    SOURCE_TABLES,
    SourceTable,
    text_limit,
)
from holdfast.session import run_concurrently

# Constraints a feature table must satisfy before it is used for training or scoring.
REQUIRED_FEATURES = (
    "tenure_days",
    "avg_mrr",
    "ticket_count",
    "total_usage_minutes",
    "avg_satisfaction",
)
NON_NEGATIVE_FEATURES = ("total_usage_minutes",)
PLAUSIBLE_CHURN_RATE = (0.18, 0.26)


def find_duplicate_keys(
    df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their total, surplus and distinct row counts. Columns in `ignore` are not compared."""
    variants = df.groupBy(*[name for name in df.columns if name not in ignore]).count()
    return (
        variants.groupBy(key)
        .agg(
            F.sum("count").alias("copies"),
            (F.sum("count") - 1).alias("surplus_rows"),
            F.count("*").alias("variants"),
        )
        .filter("copies > 1")
    )


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of the source tables, given by name, whose foreign key is set but has no parent."""

    def check_foreign_key(child: SourceTable) -> DataFrame:
        foreign_key = child.parent.key
        # Include the delivery order, if present, so that even duplicate rows can get different salt values.
        columns = [
            name
            for name in tables[child.name].columns
            if name in (child.key, foreign_key, DELIVERY_ORDER)
        ]
        child_df = tables[child.name].select(columns).filter(F.isnotnull(foreign_key))
        return salted_join(
            child_df,
            tables[child.parent.name].select(foreign_key),
            foreign_key,
            "left_anti",
        ).select(
            F.lit(child.name).alias("child_table"),
            F.col(child.key).alias("child_id"),
            F.col(foreign_key).alias("missing_key"),
        )

    spark = next(iter(tables.values())).sparkSession
    checks = [
        partial(check_foreign_key, table) for table in SOURCE_TABLES if table.parent
    ]
    return reduce(DataFrame.union, run_concurrently(spark, checks)).distinct()


def count_column_violations(df: DataFrame) -> DataFrame:
    """Count nulls, negative numbers and over-length strings per column in one pass. Inapplicable counts are null."""

    def count_violations(field: StructField) -> Column:
        column = quote_identifier(field.name)
        max_length = text_limit(field.name)
        not_applicable = "bigint(NULL)"
        negative_count = (
            f"count_if({column} < 0)"
            if isinstance(field.dataType, NumericType)
            else not_applicable
        )
        too_long_count = (
            f"count_if(length({column}) > {max_length})"
            if max_length
            else not_applicable
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({column} IS NULL) AS null_count"),
            F.expr(f"{negative_count} AS negative_count"),
            F.expr(f"{too_long_count} AS too_long_count"),
        )

    return df.agg(F.array(*map(count_violations, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def feature_checks(
    df: DataFrame, churn_rate_range: tuple[float, float] = PLAUSIBLE_CHURN_RATE
) -> DataFrame:
    """Return the null count, range, mean and validation result for each feature, and for the label if present."""
    name = F.col("feature")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    mean = F.col("mean_value")
    null_count = F.col("row_count") - F.col("value_count")
    failed = (
        (name.isin(*REQUIRED_FEATURES) & (null_count > 0))
        | (name.isin(*NON_NEGATIVE_FEATURES) & (min_value < 0))
        | (
            (name == LABEL)
            & ((min_value < 0) | (max_value > 1) | ~mean.between(*churn_rate_range))
        )
    )
    return profile_columns(
        df, [column for column in (*FEATURES, LABEL) if column in df.columns]
    ).select(
        name.alias("column_name"),
        "row_count",
        null_count.alias("null_count"),
        min_value,
        max_value,
        mean,
        (~failed.eqNullSafe(True)).alias("passed"),
    )
