"""Readers for the input tables, each stored in the data folder as a `<table>.parquet` file or folder of files."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import (
    ACCOUNTS,
    SUBSCRIPTIONS,
    TABLES,
    TICKETS,
    USAGE,
    SourceTable,
    to_ddl,
)
from holdfast.storage import Folder

BATCH_BYTES = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (Folder(spark, data_dir) / f"{name}.parquet").read(TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files as they arrive. Any backlog is read in full, in micro-batches of about `batch_bytes`."""
    # A glob pattern lets the path refer to a single file, which the streaming file source otherwise rejects.
    path_glob = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(TABLES[name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )


def loaded_table_folder(store: Folder, table: SourceTable) -> Folder:
    """Return the folder in `store` that holds the cleaned copy of a source table."""
    return store / "tables" / f"{table.name}.parquet"


@dataclass(frozen=True)
class CustomerTables:
    """Source tables for feature engineering. Churn events are excluded to prevent label leakage."""

    accounts: DataFrame
    subscriptions: DataFrame
    usage: DataFrame
    tickets: DataFrame

    @classmethod
    def delivered(cls, spark: SparkSession, data_dir: str) -> "CustomerTables":
        """Read the raw input tables, which may contain duplicate usage IDs."""
        return cls(
            *[
                read_table(spark, data_dir, table.name)
                for table in (ACCOUNTS, SUBSCRIPTIONS, USAGE, TICKETS)
            ]
        )

    @classmethod
    def loaded(cls, store: Folder) -> "CustomerTables":
        """Read the ingested tables from `store`. Their primary keys are unique."""
        return cls(
            *[
                loaded_table_folder(store, table).read(table.columns)
                for table in (ACCOUNTS, SUBSCRIPTIONS, USAGE, TICKETS)
            ]
        )

    def fingerprint(self) -> int:
        """Hash the input files' paths, sizes and modification times to detect changes without reading file contents."""
        paths = [unquote(uri) for df in vars(self).values() for uri in df.inputFiles()]
        files_df = self.accounts.sparkSession.read.format("binaryFile").load(paths)
        return (
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )
