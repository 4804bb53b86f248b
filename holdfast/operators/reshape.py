"""Changes of shape that need no shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal, to_double_array


def unpivot_features(
    rows: DataFrame, features: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """One row per row and feature, with `feature_index` and `value`, nulls included.

    All features then go through one small aggregate, and shuffles carry a number in place of a name.
    """
    return rows.select(
        *keep, F.posexplode(to_double_array(features)).alias("feature_index", "value")
    )


def pad_missing_features(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add one otherwise null row per `feature_index`, so that grouping an empty table still lists them all."""
    indexes = values.sparkSession.range(0, len(features), numPartitions=1).selectExpr(
        "int(id) AS feature_index"
    )
    return values.unionByName(indexes, allowMissingColumns=True)


def feature_name(features: Sequence[str], index: str = "feature_index") -> Column:
    return typed_literal(list(features), "array<string>")[F.col(index)]


def alias_columns(
    columns: Mapping[str, Column], names: Iterable[str] | None = None
) -> list[Column]:
    """Expressions aliased by their keys: all of them, or those in `names` in that order."""
    return [columns[name].alias(name) for name in (columns if names is None else names)]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """A generator that turns each mapping of expressions into an output row."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def with_columns_no_inline(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add costly columns through a generator, which keeps later filters from inlining and repeating them."""
    return rows.select("*", explode_records([columns]))
