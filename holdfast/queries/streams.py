"""Queries that run the streaming jobs until all available input has been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.drift import VERDICT_COLUMNS
from holdfast.operators.runs import with_outcome
from holdfast.operators.skew import lookup_join
from holdfast.queries.inputs import (
    baseline_rows,
    load_latest_model,
    create_store_with_history,
)
from holdfast.schemas import ACCOUNT
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables, read_table, stream_table
from holdfast.storage import scratch_folder
from holdfast.streaming.drift import MONTH, ContinuousRetraining, MonthlyDrift
from holdfast.streaming.job import StreamJob
from holdfast.streaming.scoring import CurrentRisk, RequestCounts, RowScoring
from holdfast.streaming.usage import UsageFeatures, UsageIngest


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction from the serving model for each incoming feature row."""
    job = RowScoring(
        scratch_folder(spark, "stream"), load_latest_model(spark, data_dir)
    )
    return _process_backlog(job, data_dir)


def stream_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incoming requests, rejections, customers and high-risk customers."""
    job = RequestCounts(
        scratch_folder(spark, "stream"), load_latest_model(spark, data_dir)
    )
    return _process_backlog(job, data_dir)


def stream_current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current score and risk level, handling late, duplicate and out-of-order scores."""
    job = CurrentRisk(
        scratch_folder(spark, "stream"), read_table(spark, data_dir, "accounts")
    )
    return _process_backlog(job, data_dir)


def stream_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV records into a typed usage table, deduplicated by ID."""
    return _process_backlog(UsageIngest(scratch_folder(spark, "stream")), data_dir)


def stream_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's main usage features, updated incrementally from incoming usage rows."""
    job = UsageFeatures(
        scratch_folder(spark, "stream"), read_table(spark, data_dir, "subscriptions")
    )
    features_df = _process_backlog(job, data_dir).fillna(
        0, ["recent_usage_events", "recent_usage_minutes"]
    )
    return features_df.select(
        ACCOUNT,
        "total_usage_events",
        "total_usage_minutes",
        "unique_features_used",
        "recent_usage_events",
        "recent_usage_minutes",
        "days_since_last_usage",
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a drift verdict for each month of incoming feature rows."""
    job = MonthlyDrift(scratch_folder(spark, "stream"), baseline_rows(spark, data_dir))
    return _process_backlog(job, data_dir).select(MONTH, "new_rows", *VERDICT_COLUMNS)


def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming row with its month's serving model, adding the month's drift verdict and retraining outcome.

    `fit_reused` is true if the challenger was already fitted for an earlier month on the same source files.
    """
    read_tables = partial(CustomerTables.delivered, spark, data_dir)
    job = ContinuousRetraining(
        create_store_with_history(spark, data_dir),
        baseline_rows(spark, data_dir),
        read_tables,
    )
    scored_df = _process_backlog(job, data_dir)
    fit_reused = F.isnotnull("params.reused_fit").alias("fit_reused")
    return lookup_join(
        scored_df,
        with_outcome(ModelStore(job.store).runs()).select(
            "run_id", "outcome", fit_reused
        ),
        "run_id",
    )


def _process_backlog(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.folder.spark, data_dir, job.reads))
