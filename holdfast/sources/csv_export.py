"""CSV I/O: read exports as raw records for validation, and round-trip tables losslessly."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.encoding import flag
from holdfast.functions.text import (
    ends_inside_quotes,
    is_valid_record,
    strip_line_ending,
)
from holdfast.operators.ranking import POSITION_BITS, rank_all, running_totals
from holdfast.operators.skew import broadcast_if_small, lookup_join
from holdfast.schemas import SOURCE_TABLES, TABLES, Columns, to_ddl
from holdfast.storage import Folder, materialize, stage_parquet_zstd

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTE_ORDER_MARK = "\ufeff"


def read_export(export_folder: Folder) -> DataFrame:
    """Read an export's records from `csv_records.parquet` if it exists, and from CSV files otherwise.

    Each table is read from `<table>.csv` or the files in the `<table>` folder. Each file starts with a header line,
    and column order may vary between files. Lines are LF-terminated, and files of any size and content are read
    in parallel blocks. Records keep their raw text, so they are validated exactly as they appear in the file.
    """
    if (export_folder / "csv_records.parquet").exists():
        return (export_folder / "csv_records.parquet").read(TABLES["csv_records"])
    sources = [
        (table, export_folder / name)
        for table in SOURCE_TABLES
        for name in (table.name, f"{table.name}.csv")
    ]
    line_dfs = [
        _read_lines(source).withColumn("source_table", F.lit(table.name))
        for table, source in sources
        if source.exists()
    ]
    if not line_dfs:
        raise FileNotFoundError(
            f"{export_folder.path} holds neither CSV files of a source table nor csv_records.parquet."
        )
    return _assemble_records(reduce(DataFrame.union, line_dfs))


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Overwrite `folder` with CSV files. Nulls are written as empty fields and empty strings as a pair of quotes."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, lineSep="\n").csv(folder.path)


def read_csv(folder: Folder, schema: Columns) -> DataFrame:
    """Read files written by `write_csv`, matching columns to `schema` by position."""
    # Use a null marker that matches no field, so only unquoted empty fields are read as null.
    options = {
        **CSV_OPTIONS,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return folder.spark.read.schema(to_ddl(schema)).options(**options).csv(folder.path)


def _read_lines(source: Folder) -> DataFrame:
    """Read each line's `text`, its `block` (file path and offset) and its consecutive `position` within the block."""
    return source.spark.read.text(source.path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.concat_ws("@", "_metadata.file_path", "_metadata.file_block_start").alias(
            "block"
        ),
        F.monotonically_increasing_id()
        .bitwiseAND(2**POSITION_BITS - 1)
        .alias("position"),
        F.col("value").alias("text"),
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Combine lines into records, assign IDs ordered by file name and position, and attach each file's header.

    The lines are staged because positions are not deterministic across scans. A header that is not valid CSV is
    also emitted as a record, so it is explicitly rejected along with any data it absorbed.
    """
    lines_df = stage_parquet_zstd(lines_df, "export-lines")
    blocks_df = _build_block_metadata(lines_df)
    numbered_df = lookup_join(lines_df, blocks_df, "block").withColumn(
        "line", F.col("position") + F.col("line_shift")
    )
    record_id = (F.shiftleft("block_number", POSITION_BITS) + F.col("position")).alias(
        "record_id"
    )
    body_df = numbered_df.filter(
        (F.col("line") > 0) | ~is_valid_record("header_line")
    ).select("*", record_id)
    file_cols = ["source_table", "file_name", "header_line"]
    records_df = body_df.select("record_id", *file_cols, "text")

    if table_names := [
        row.table_name
        for row in blocks_df.filter("open_quote")
        .select("table_name")
        .distinct()
        .collect()
    ]:
        # Filter on literal table names so predicate pushdown can skip the other tables' lines.
        open_quote_df = body_df.filter(
            F.col("open_quote") & F.col("source_table").isin(table_names)
        )
        line_mapping_df = broadcast_if_small(_find_multiline_records(open_quote_df))
        sorted_lines = F.array_sort(F.collect_list(F.struct("line", "text")))
        multiline_df = (
            open_quote_df.join(line_mapping_df, ["file", "line"])
            .groupBy("file", "first_line", *file_cols)
            .agg(
                F.min("record_id").alias("record_id"),
                F.array_join(sorted_lines["text"], "\n").alias("text"),
            )
        )
        single_line_df = open_quote_df.join(
            line_mapping_df, ["file", "line"], "left_anti"
        )
        records_df = reduce(
            DataFrame.union,
            [
                df.select(*records_df.columns)
                for df in (
                    body_df.filter("NOT open_quote"),
                    single_line_df,
                    multiline_df,
                )
            ],
        )
    return records_df.select(
        "record_id", *file_cols, strip_line_ending("text").alias("csv_text")
    ).filter("csv_text != ''")


def _build_block_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each block's number and the `line_shift` that converts its positions to line numbers.

    Each row also has file-level metadata: table name, file number, header line, and whether any line
    in the file ends inside quotes (`open_quote`).
    """
    file_window = Window.partitionBy("file_name")
    blocks_df = rank_all(
        lines_df.groupBy(
            "block", "file_name", "offset", F.col("source_table").alias("table_name")
        ).agg(
            F.min("position").alias("first_position"),
            F.count("*").alias("size"),
            F.bool_or(ends_inside_quotes("text")).alias("open_quote"),
        ),
        ["file_name", "offset"],
        "block_number",
    )
    headers_df = (
        lookup_join(
            lines_df.filter("offset = 0"),
            blocks_df.filter("offset = 0").select("block", "first_position"),
            "block",
        )
        .filter("position = first_position")
        .select(
            "file_name",
            F.ltrim(strip_line_ending("text"), F.lit(_BYTE_ORDER_MARK)).alias(
                "header_line"
            ),
        )
    )
    preceding_line_count = F.sum("size").over(file_window.orderBy("offset")) - F.col(
        "size"
    )
    return materialize(
        blocks_df.join(headers_df, "file_name").select(
            "block",
            "block_number",
            "table_name",
            (preceding_line_count - F.col("first_position")).alias("line_shift"),
            F.min("block_number").over(file_window).alias("file"),
            "header_line",
            F.bool_or("open_quote").over(file_window).alias("open_quote"),
        )
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each `file` and `line` in a multiline record to that record's `first_line`.

    Outside quotes, a line may open a quoted field. Inside quotes, it continues the record, closes it, or is not
    a valid continuation and is parsed as a new record. Only closed records are returned, so an unterminated
    quote invalidates only its own line.

    Each line therefore preserves the quote state, toggles it or resets it to a known value. The state at any line
    follows from the last reset and the toggles since, which are running aggregates computed in parallel across blocks.
    """

    def with_preceding_agg(df: DataFrame, name: str, expr, agg_func) -> DataFrame:
        df = materialize(df.withColumn(name, expr))
        return running_totals(
            df,
            ["file"],
            F.col("block_number"),
            ["line"],
            [name],
            agg_func,
            inclusive=False,
        )

    quote_prefixed_text = F.concat(F.lit('"'), "text")
    state_df = lines_df.filter(F.col("text").contains('"')).select(
        "file",
        "block_number",
        "line",
        ends_inside_quotes("text").alias("opens"),
        ends_inside_quotes(quote_prefixed_text).alias("continues"),
        is_valid_record(strip_line_ending(quote_prefixed_text)).alias("closes"),
    )
    opens, continues, closes = map(F.col, ("opens", "continues", "closes"))
    toggle_count = F.coalesce("running_flip", F.lit(0))
    is_reset = opens == (continues | (opens & ~closes))
    reset_state = F.when(
        is_reset, F.struct("line", (flag(opens) + toggle_count).alias("state"))
    )
    in_quotes = (F.coalesce("running_settled.state", F.lit(0)) + toggle_count) % 2 == 1

    state_df = with_preceding_agg(state_df, "flip", flag(opens & closes), F.sum)
    state_df = with_preceding_agg(state_df, "settled", reset_state, F.max)
    state_df = with_preceding_agg(
        state_df,
        "start",
        F.when(opens & ~(in_quotes & (continues | closes)), F.col("line")),
        F.max,
    )
    return state_df.filter(in_quotes & closes).selectExpr(
        "file",
        "running_start AS first_line",
        "explode(sequence(running_start, line)) AS line",
    )
