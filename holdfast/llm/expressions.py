"""Shared column expressions for the operators built on Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the integers from 0 to `stop` (exclusive), or an empty array if `stop` is not positive."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def array_slice(values: Column, start: Column, length: Column | int) -> Column:
    """Return up to `length` values from 0-based `start`. Inside a lambda, `slice` would copy the whole array first."""
    return F.transform(
        index_range(F.least(F.lit(length), F.size(values) - start)),
        lambda i: values[start + i],
    )


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, so comparisons ignore case, punctuation and whitespace."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def explode_structs(df: DataFrame, structs: Column, **parent_cols: Column) -> DataFrame:
    """Explode an array of structs into one row per struct, alongside the `parent_cols` of its input row.

    `parent_cols` are evaluated first. If they were selected with the generator, Spark would copy their inputs, such as
    the full text, into every output row.
    """
    return df.select(
        F.inline(F.array(named_struct(**parent_cols, structs=structs)))
    ).select(*parent_cols, F.inline("structs"))
