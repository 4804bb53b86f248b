"""Helpers for building small input tables from dicts. Columns missing from a row default to null."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.churn_model import NODE_TYPE, TERM_TYPE
from holdfast.schemas import TABLES
from holdfast.sources.tables import CustomerTables

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TABLES["model_registry"]["terms"]: pa.list_(TERM_TYPE),
    TABLES["model_registry"]["nodes"]: pa.list_(NODE_TYPE),
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[spark_type] for column, spark_type in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def make_customer_tables(
    spark: SparkSession, **rows_by_table: Iterable[Mapping]
) -> CustomerTables:
    table_names = ("accounts", "subscriptions", "feature_usage", "support_tickets")
    return CustomerTables(
        *[make_table(spark, name, rows_by_table.get(name, ())) for name in table_names]
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
