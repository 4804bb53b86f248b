"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.churn_model import ChurnModel
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.plans.reporting import Portfolio
from holdfast.session import run_concurrently
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import Folder, scratch_folder


def baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baseline_features")


def incoming_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature rows submitted for scoring, deduplicated by `row_id`."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "incoming_features"), "row_id"
    )


def build_current_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    return Portfolio.built(CustomerTables.delivered(spark, data_dir))


def load_latest_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    return ChurnModel.newest(read_table(spark, data_dir, "model_registry"))


def create_store_with_history(spark: SparkSession, data_dir: str) -> Folder:
    """Create a store seeded with a copy of the run history and model registry in `data_dir`."""
    model_store = ModelStore(scratch_folder(spark, "store"))
    copy_tasks = [
        lambda: model_store.append_runs(read_table(spark, data_dir, "model_runs")),
        lambda: model_store.append_versions(
            read_table(spark, data_dir, "model_registry")
        ),
    ]
    run_concurrently(spark, copy_tasks)
    return model_store.folder
