"""Operators on the vocabulary (distinct values) of a column of any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal, flag
from holdfast.operators.ranking import rank_all
from holdfast.operators.skew import salted_join

PAGE_SIZE = 2000
MAX_MODEL_FLAGS = 5000


def cross_join_vocabulary(
    df: DataFrame, vocabulary: DataFrame, index_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Cross join `df` with a vocabulary, adding each entry's columns and its sort position as `index_col`.

    A vocabulary that fits in one page is inlined as a literal to avoid a shuffle. A larger one stays
    distributed and is split into pages, which are joined by page number.
    """
    first_page = vocabulary.orderBy(*vocabulary.columns).limit(page_size + 1).collect()
    if len(first_page) <= page_size:
        indexed_entries = [
            {index_col: position, **entry.asDict()}
            for position, entry in enumerate(first_page)
        ]
        entry_type = vocabulary.select(
            F.lit(0).alias(index_col), "*"
        ).schema.simpleString()
        return df.select(
            "*", F.inline(typed_literal(indexed_entries, f"array<{entry_type}>"))
        )

    indexed_df = rank_all(vocabulary, vocabulary.columns, index_col).withColumn(
        index_col, (F.col(index_col) - 1).cast("int")
    )
    pages = indexed_df.groupBy(
        (F.col(index_col) / page_size).cast("int").alias("_page")
    ).agg(F.collect_list(F.struct(index_col, *vocabulary.columns)).alias("_entries"))
    last_page = (indexed_df.count() - 1) // page_size
    exploded_df = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(last_page)))
    )
    return salted_join(exploded_df, pages, "_page", "inner").select(
        *df.columns, F.inline("_entries")
    )


def learned_flags(df: DataFrame, key: str, prefixes: Mapping[str, str]) -> DataFrame:
    """One-hot encode the columns in `prefixes` in long format, with one 0/1 flag per row and distinct value.

    Flags are named by prefix and value, and indexed by column, then by value in code point order.
    """
    values = F.array(*prefixes)
    vocabulary = (
        df.select(F.posexplode(values).alias("_column", "_value"))
        .filter(F.isnotnull("_value"))
        .distinct()
    )
    column_index = F.col("_column")
    return cross_join_vocabulary(
        df.select(key, *prefixes), vocabulary, "flag_index"
    ).select(
        key,
        F.concat(F.lit(list(prefixes.values()))[column_index], "_value").alias(
            "flag_name"
        ),
        "flag_index",
        flag(values[column_index] == F.col("_value")).alias("flag"),
    )


def collect_distinct_values(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_MODEL_FLAGS
) -> list[tuple[str, str]]:
    """Collect the distinct (column, value) pairs, in the same order as `learned_flags`.

    Raises `ValueError` if there are more than `limit`, the maximum number of flags a model supports.
    """
    distinct_values = (
        df.select(F.posexplode(F.array(*columns)))
        .dropna()
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(distinct_values) > limit:
        raise ValueError(
            f"{' and '.join(columns)} have more than {limit} values. Group them before training."
        )
    return [(columns[position], value) for position, value in sorted(distinct_values)]
