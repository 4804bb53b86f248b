"""Loading the five source tables into a store, from a CSV export or from typed tables."""

import logging
from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.features import first_deliveries
from holdfast.operators.records import (
    deduplicate_valid_records,
    filter_by_source_table,
    cast_records,
)
from holdfast.operators.skew import SparseLookup
from holdfast.schemas import ACCOUNTS, SOURCE_TABLES, USAGE, SourceTable
from holdfast.session import run_concurrently
from holdfast.sources.csv_export import read_export
from holdfast.sources.tables import loaded_table_folder, read_table
from holdfast.storage import Folder, small_table, stage_parquet_zstd

log = logging.getLogger(__name__)

REJECTION_OUTCOMES = ("malformed", "repeated", "orphaned")
QUARANTINE_SCHEMA = {
    "record_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
    "outcome": "string",
    "reason": "string",
}
INGEST_REPORT_SCHEMA = {
    "source_table": "string",
    **dict.fromkeys(["record_count", *REJECTION_OUTCOMES, "loaded"], "bigint"),
    "verified": "boolean",
}
REFRESH_REPORT_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(["source_rows", "expected_rows", "actual_rows"], "bigint"),
    "passed": "boolean",
}


class RowCountError(RuntimeError):
    """Raised when a written table's row count does not match the expected count."""


def quarantine_folder(store: Folder, table: SourceTable) -> Folder:
    """Return the folder that holds a table's rejected records."""
    return store / "set_aside" / table.name


def load_records(records: DataFrame, table: SourceTable, store: Folder) -> DataFrame:
    """Overwrite a table with the first valid record per key and return it. Foreign keys are not checked.

    The table's remaining records are quarantined with a rejection reason.
    """
    typed = _parse_records(records, table)
    rejected_ids = _find_duplicates_and_orphans(
        typed, table, store, check_parents=False
    )
    writers = (_write_table, partial(_write_quarantine, records))
    return run_concurrently(
        store.spark,
        [partial(writer, typed, rejected_ids, table, store) for writer in writers],
    )[0]


def ingest_export(export: Folder, store: Folder) -> DataFrame:
    """Overwrite the store's five tables from an export, validating types, limits and keys.

    Returns a report of record counts by table and outcome. A table is `verified` if its written row count
    equals the number of records that were not quarantined.
    """
    spark, records = store.spark, read_export(export)
    typed_by_table = dict(
        zip(
            SOURCE_TABLES,
            run_concurrently(
                spark,
                [partial(_parse_records, records, table) for table in SOURCE_TABLES],
            ),
        )
    )

    def load_table(table: SourceTable) -> Callable[[], tuple]:
        rejected_ids = _find_duplicates_and_orphans(
            typed_by_table[table], table, store, check_parents=table.parent is not None
        )
        _write_table(typed_by_table[table], rejected_ids, table, store)
        return partial(
            _quarantine_and_report,
            records,
            typed_by_table[table],
            rejected_ids,
            table,
            store,
        )

    audit_jobs = _run_in_dependency_order(spark, load_table)
    return (store / "reports" / "ingest").replace(
        small_table(spark, run_concurrently(spark, audit_jobs), INGEST_REPORT_SCHEMA)
    )


def refresh_store(source_folder: Folder, store: Folder) -> DataFrame:
    """Overwrite the store's five tables from typed tables, keeping only the first record per usage ID.

    Returns an audit report that checks each table's written row count against its source's distinct key count.
    """

    def refresh_table(table: SourceTable) -> tuple:
        source_df = read_table(store.spark, source_folder.path, table.name)
        (source_count, expected_count), actual_count = run_concurrently(
            store.spark,
            [
                source_df.agg(F.count("*"), F.count_distinct(table.key)).first,
                lambda: loaded_table_folder(store, table)
                .replace(first_deliveries(source_df))
                .count(),
            ],
        )
        return (
            table.name,
            source_count,
            expected_count,
            actual_count,
            actual_count == expected_count,
        )

    return (store / "reports" / "refresh").replace(
        small_table(
            store.spark,
            _run_in_dependency_order(store.spark, refresh_table),
            REFRESH_REPORT_SCHEMA,
        )
    )


def validate_row_counts(report: DataFrame) -> DataFrame:
    """Return an `ingest_export` or `refresh_store` report unchanged, or raise `RowCountError` on a count mismatch."""
    failed_tables = [table for table, *_, passed in report.collect() if not passed]
    if failed_tables:
        raise RowCountError(
            f"These tables did not read back with the rows that were loaded: {', '.join(failed_tables)}"
        )
    return report


def write_deduplicated_usage(usage: DataFrame, store: Folder) -> tuple[DataFrame, int]:
    """Write the first record per usage ID. Returns the written table and the number of duplicates removed."""
    deduplicated_df = loaded_table_folder(store, USAGE).replace(first_deliveries(usage))
    duplicate_count = usage.count() - deduplicated_df.count()
    log.info("Removed %d repeated usage rows", duplicate_count)
    return deduplicated_df, duplicate_count


def _parse_records(records: DataFrame, table: SourceTable) -> DataFrame:
    """Parse a table's records once and stage them as Parquet, so later steps read only the columns they need.

    Raw text is kept only for malformed records, as it would double the size of the others.
    """
    typed = cast_records(records, table).withColumn(
        "csv_text", F.when(F.isnotnull("reason"), F.col("csv_text"))
    )
    return stage_parquet_zstd(typed, f"typed-{table.name}")


def _find_duplicates_and_orphans(
    typed: DataFrame, table: SourceTable, store: Folder, check_parents: bool
) -> SparseLookup:
    """Return the `record_id` and `outcome` of well-formed records that are rejected as duplicates or orphans.

    Only key hashes and distinct foreign keys are shuffled, followed by the candidate records they identify.
    A record that is both a duplicate and an orphan is reported as a duplicate.
    """
    valid_df = typed.filter(F.isnull("reason")).withColumn(
        "key_hash", F.xxhash64(table.key)
    )
    duplicate_candidates = SparseLookup.of_repeats(valid_df, "key_hash").matched(
        valid_df
    )
    retained_ids = deduplicate_valid_records(duplicate_candidates, table).select(
        "record_id"
    )
    rejected_df = duplicate_candidates.join(
        retained_ids, "record_id", "left_anti"
    ).select("record_id", F.lit(True).alias("repeated"))
    if check_parents:
        foreign_key = table.parent.key
        children = valid_df.select("record_id", foreign_key).filter(
            F.isnotnull(foreign_key)
        )
        parents = loaded_table_folder(store, table.parent).read({foreign_key: "string"})
        missing_keys = SparseLookup(
            children.select(foreign_key)
            .distinct()
            .join(parents, foreign_key, "left_anti"),
            foreign_key,
        )
        orphans = missing_keys.matched(children).select("record_id", F.lit(False))
        rejected_df = (
            rejected_df.union(orphans)
            .groupBy("record_id")
            .agg(F.bool_or("repeated").alias("repeated"))
        )
    return SparseLookup(
        rejected_df.selectExpr(
            "record_id", "if(repeated, 'repeated', 'orphaned') AS outcome"
        ),
        "record_id",
    )


def _write_table(
    typed: DataFrame, losers: SparseLookup, table: SourceTable, store: Folder
) -> DataFrame:
    accepted_df = losers.unmatched(typed.filter(F.isnull("reason")))
    return loaded_table_folder(store, table).replace(accepted_df.select(*table.columns))


def _write_quarantine(
    records: DataFrame,
    typed: DataFrame,
    losers: SparseLookup,
    table: SourceTable,
    store: Folder,
) -> DataFrame:
    malformed_df = typed.filter(F.isnotnull("reason")).withColumn(
        "outcome", F.lit("malformed")
    )
    reason = F.expr(
        f"if(outcome = 'orphaned', 'its parent was not loaded', '{table.key} was seen before')"
    )
    duplicates_and_orphans = losers.matched(
        filter_by_source_table(records, table), unique=True
    ).withColumn("reason", reason)
    return quarantine_folder(store, table).replace(
        malformed_df.select(*QUARANTINE_SCHEMA).union(
            duplicates_and_orphans.select(*QUARANTINE_SCHEMA)
        )
    )


def _quarantine_and_report(
    records: DataFrame,
    typed: DataFrame,
    losers: SparseLookup,
    table: SourceTable,
    store: Folder,
) -> tuple:
    """Quarantine a loaded table's rejected records and return its row of the ingest report."""
    outcomes = (
        _write_quarantine(records, typed, losers, table, store)
        .select("outcome")
        .union(typed.select(F.lit("read")))
        .union(
            loaded_table_folder(store, table)
            .read(table.columns)
            .select(F.lit("stored"))
        )
    )
    counts = Counter(dict(outcomes.groupBy("outcome").count().collect()))
    rejected_counts = [counts[outcome] for outcome in REJECTION_OUTCOMES]
    loaded_count = counts["read"] - sum(rejected_counts)
    log.info("%s: loaded %d of %d records", table.name, loaded_count, counts["read"])
    return (
        table.name,
        counts["read"],
        *rejected_counts,
        loaded_count,
        counts["stored"] == loaded_count,
    )


def _run_in_dependency_order(
    spark: SparkSession,
    job: Callable[[SourceTable], object],
    table: SourceTable = ACCOUNTS,
) -> list:
    """Run `job` for a table, then recurse into its child tables concurrently."""
    parent_result = job(table)
    subtree_jobs = [
        partial(_run_in_dependency_order, spark, job, child)
        for child in SOURCE_TABLES
        if child.parent is table
    ]
    return [
        parent_result,
        *[
            result
            for subtree_results in run_concurrently(spark, subtree_jobs)
            for result in subtree_results
        ],
    ]
