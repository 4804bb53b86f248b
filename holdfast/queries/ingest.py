"""Loading and auditing the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.audit import (
    count_column_violations,
    feature_checks,
    find_orphan_rows,
    find_duplicate_keys,
)
from holdfast.operators.records import count_cast_results
from holdfast.plans.ingestion import (
    ingest_export,
    load_records,
    refresh_store,
    write_deduplicated_usage,
)
from holdfast.queries.inputs import baseline_rows, incoming_rows
from holdfast.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    DELIVERY_ORDER,
    SOURCE_TABLES,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    SourceTable,
)
from holdfast.sources.csv_export import read_export
from holdfast.sources.tables import read_table
from holdfast.storage import Folder, scratch_folder


def ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a full CSV export, validate its keys, and reconcile record counts."""
    return ingest_export(Folder(spark, data_dir), scratch_folder(spark, "store"))


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and deduplicate the exported accounts."""
    return _ingest_table(spark, data_dir, ACCOUNTS)


def ingest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and deduplicate the exported subscriptions. Unparseable end dates become null."""
    return _ingest_table(spark, data_dir, SUBSCRIPTIONS)


def ingest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and cast the exported usage, keeping the first record per ID in file order."""
    return _ingest_table(spark, data_dir, USAGE)


def ingest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and deduplicate the exported tickets. Unparseable close times and ratings become null."""
    return _ingest_table(spark, data_dir, TICKETS)


def ingest_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and deduplicate the exported churn events, preserving their feedback text."""
    return _ingest_table(spark, data_dir, CHURN_EVENTS)


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an export's casts, counting the empty, valid and unparseable values in each typed column."""
    return count_cast_results(read_export(Folder(spark, data_dir)))


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the typed source tables into a store, and compare stored with expected row counts."""
    return refresh_store(Folder(spark, data_dir), scratch_folder(spark, "store"))


def dedup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usage by ID, keeping the first row to arrive, and log the number of rows removed."""
    return write_deduplicated_usage(
        read_table(spark, data_dir, USAGE.name), scratch_folder(spark, "store")
    )[0]


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usage IDs. One variant means harmless exact duplicates; more means conflicting rows."""
    return find_duplicate_keys(
        read_table(spark, data_dir, USAGE.name), USAGE.key, ignore=[DELIVERY_ORDER]
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose foreign key references a missing account or subscription."""
    return find_orphan_rows(_read_source_tables(spark, data_dir))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, negative values and string length violations in every source column."""
    return _union_table_reports(
        {
            name: count_column_violations(df)
            for name, df in _read_source_tables(spark, data_dir).items()
        }
    )


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each column of the baseline and incoming feature tables is a valid model input."""
    readers = {"baseline_features": baseline_rows, "incoming_features": incoming_rows}
    return _union_table_reports(
        {name: feature_checks(read(spark, data_dir)) for name, read in readers.items()}
    )


def _ingest_table(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return load_records(
        read_export(Folder(spark, data_dir)), table, scratch_folder(spark, "store")
    )


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.name: read_table(spark, data_dir, table.name) for table in SOURCE_TABLES
    }


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_reports = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.union, tagged_reports)
