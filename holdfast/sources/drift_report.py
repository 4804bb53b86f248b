"""Read and write JSON drift reports containing a summary, drifted feature names and per-feature test results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schemas import Columns, to_ddl
from holdfast.storage import Folder, empty_table

DRIFT_REPORT_SCHEMA = {
    "timestamp": "timestamp",
    "baseline_rows": "bigint",
    "new_rows": "bigint",
    "total_features_tested": "bigint",
    "features_with_drift": "bigint",
    "drift_ratio": "double",
    "verdict": "string",
    "drifted_features": "array<string>",
    "feature_details": "map<string, struct<test string, statistic double, p_value double, drift_detected boolean>>",
}


def write_reports(
    verdicts_df: DataFrame, folder: Folder, by: Sequence[str] = ()
) -> None:
    """Overwrite the report. With `by`, write one per partition and overwrite only the partitions in `verdicts_df`."""
    reports_df = verdicts_df.withColumn("timestamp", F.current_timestamp()).select(
        *DRIFT_REPORT_SCHEMA, *by
    )
    reports_df.write.partitionBy(list(by)).option(
        "partitionOverwriteMode", "dynamic"
    ).json(folder.path, mode="overwrite")


def read_reports(folder: Folder, by: Columns | None = None) -> DataFrame:
    """Read the saved report, or one per partition of the `by` columns. Return an empty DataFrame if none exists."""
    schema = DRIFT_REPORT_SCHEMA | dict(by or {})
    if not folder.exists():
        return empty_table(folder.spark, schema)
    return folder.spark.read.schema(to_ddl(schema)).json(folder.path, mode="FAILFAST")
