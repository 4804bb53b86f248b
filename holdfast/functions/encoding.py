"""Encode boolean and categorical columns as numeric model features."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import as_column


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(as_column(condition), 1).otherwise(0)


def ordinal_encode(col: Column | str, categories: Sequence[str]) -> Column:
    """Encode a value as its zero-based index in `categories`, or null if it is not listed."""
    col = as_column(col)
    return F.coalesce(
        *[F.when(col == category, index) for index, category in enumerate(categories)]
    )


def one_hot(col: Column | str, category_by_column: Mapping[str, str]) -> list[Column]:
    """Return one 0/1 indicator column per entry in a mapping of output column names to categories."""
    col = as_column(col)
    return [
        flag(col == category).alias(name)
        for name, category in category_by_column.items()
    ]


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into one array of doubles."""
    return F.expr(
        f"CAST(array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS array<double>)"
    )


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a single typed literal from a list or dict; `lit` would make one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
