"""Parse raw CSV records into typed, validated rows.

Records use the schema of the `csv_records` table, which `holdfast.sources.csv_export` also produces from files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import normalize_header, parse_csv_fields, parse_as_type
from holdfast.operators.ranking import keep_first
from holdfast.operators.reshape import with_columns_no_inline
from holdfast.schemas import (
    NULL_ON_ERROR_COLUMNS,
    SOURCE_TABLES,
    SourceTable,
    text_limit,
)


def filter_by_source_table(records: DataFrame, table: SourceTable) -> DataFrame:
    return records.filter(F.col("source_table") == table.name)


def cast_records(records: DataFrame, table: SourceTable) -> DataFrame:
    """Cast a table's records to its schema and add a rejection `reason`, which is null for valid records."""
    cast_exprs = {
        name: parse_as_type(_raw_column_name(name), data_type)
        for name, data_type in table.columns.items()
    }
    return with_columns_no_inline(
        _extract_fields_by_header(records, table), cast_exprs
    ).select(
        *records.drop("header_line", "source_table").columns,
        *table.columns,
        _rejection_reason(table).alias("reason"),
    )


def deduplicate_valid_records(typed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the typed columns and `record_id` of the earliest valid record for each key."""
    valid_df = typed_df.filter(F.isnull("reason")).select(*table.columns, "record_id")
    return keep_first(valid_df, [table.key], ["record_id"])


def count_cast_results(
    records: DataFrame, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Count empty, parseable and unparseable values per non-string column, over well-formed records only."""

    def build_column_counts(name: str, data_type: str) -> Column:
        non_empty_count = F.count(_raw_column_name(name))
        parsed_count = F.count(parse_as_type(_raw_column_name(name), data_type))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - non_empty_count).alias("empty_count"),
            parsed_count.alias("readable_count"),
            (non_empty_count - parsed_count).alias("unreadable_count"),
            F.lit(name in NULL_ON_ERROR_COLUMNS).alias("lenient"),
        )

    def build_table_counts(table: SourceTable) -> DataFrame:
        column_counts = F.array(
            *[
                build_column_counts(name, data_type)
                for name, data_type in table.columns.items()
                if data_type != "string"
            ]
        )
        counts_df = (
            _extract_fields_by_header(records, table)
            .filter("_well_formed")
            .agg(column_counts.alias("columns"))
        )
        return counts_df.select(
            F.lit(table.name).alias("source_table"), F.inline("columns")
        )

    return reduce(DataFrame.union, map(build_table_counts, tables))


def _raw_column_name(column: str) -> str:
    return f"_text_{column}"


def _extract_fields_by_header(records: DataFrame, table: SourceTable) -> DataFrame:
    """Extract each column's raw text by header name, or null if the field is empty or missing from the header."""
    csv_exprs = {
        "header": normalize_header("header_line"),
        "fields": parse_csv_fields("csv_text"),
    }
    raw_columns = {
        _raw_column_name(name): F.expr(
            f"get(fields, find_in_set('{name}', header) - 1)"
        )
        for name in table.columns
    }
    header_size = "octet_length(header) - octet_length(replace(header, ',')) + 1"
    is_well_formed = F.expr(f"(array_size(fields) = {header_size}) IS TRUE")
    extracted_df = with_columns_no_inline(
        with_columns_no_inline(filter_by_source_table(records, table), csv_exprs),
        {"_well_formed": is_well_formed, **raw_columns},
    )
    return extracted_df.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in raw_columns}
    )


def _rejection_reason(table: SourceTable) -> Column:
    rejection_rules = {
        "not valid CSV for its header": "NOT _well_formed",
        f"{table.key} is missing": f"{table.key} IS NULL",
    }
    for name, data_type in table.columns.items():
        if data_type != "string" and name not in NULL_ON_ERROR_COLUMNS:
            rejection_rules[f"{name} is unreadable"] = (
                f"{name} IS NULL AND {_raw_column_name(name)} IS NOT NULL"
            )
        elif max_length := text_limit(name):
            rejection_rules[f"{name} is longer than {max_length} characters"] = (
                f"length({name}) > {max_length}"
            )
    return F.coalesce(
        *[
            F.when(F.expr(condition), reason)
            for reason, condition in rejection_rules.items()
        ]
    )
