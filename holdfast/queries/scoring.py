"""Queries that score accounts, feature rows and requests with registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import (
    bulk_risk_level,
    churn_prediction,
    prediction_columns,
    risk_level,
)
from holdfast.models.churn_model import LOGISTIC_REGRESSION, ChurnModel, NoModelError
from holdfast.models.serving import PREDICTIONS_SCHEMA, predictions, with_defaults
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.operators.requests import BATCH_ENDPOINT, parse_requests
from holdfast.plans.reporting import answer_requests, score_portfolio, score_requests
from holdfast.queries.inputs import (
    baseline_rows,
    build_current_portfolio,
    incoming_rows,
    load_latest_model,
)
from holdfast.schemas import ACCOUNT
from holdfast.sources.tables import read_table
from holdfast.storage import empty_table, scratch_folder


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's churn probability, predicted class and risk level from the serving model."""
    scored_df = score_portfolio(
        build_current_portfolio(spark, data_dir), load_latest_model(spark, data_dir)
    )
    return scored_df.select(
        ACCOUNT, "model_version", *prediction_columns("score", bulk=True)
    )


def score_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for each customer in each valid JSON request. Rejected requests are excluded."""
    requests_df = read_table(spark, data_dir, "score_requests")
    scored_df = score_requests(
        requests_df, load_latest_model(spark, data_dir), scratch_folder(spark, "store")
    )
    return scored_df.filter(F.isnotnull("customer_index")).select(
        "request_id", "customer_index", *prediction_columns()
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid scoring requests with their rejection reasons."""
    requests_df = deduplicate_by_key(
        read_table(spark, data_dir, "score_requests"), "request_id"
    )
    return (
        parse_requests(requests_df).filter(F.isnotnull("rejection")).drop("customers")
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered churn probabilities, customer count and high-risk count for each batch request."""
    requests_df = read_table(spark, data_dir, "score_requests").filter(
        F.col("endpoint") == BATCH_ENDPOINT
    )
    responses_df = answer_requests(
        requests_df, load_latest_model(spark, data_dir), scratch_folder(spark, "store")
    )
    is_accepted = F.isnull("rejection")
    return responses_df.select(
        "request_id",
        is_accepted.alias("accepted"),
        F.when(is_accepted, F.col("total_customers")).alias("total_customers"),
        F.when(is_accepted, F.col("high_risk_count")).alias("high_risk_count"),
        F.when(is_accepted, F.col("predictions.churn_probability")).alias(
            "churn_probabilities"
        ),
    )


def scoring_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in the incoming rows: 1 for trend features and 0 for all others."""
    return with_defaults(incoming_rows(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the training rows to the serving model's input vectors, using 0 for retired features."""
    baseline_df = baseline_rows(spark, data_dir)
    model = load_latest_model(spark, data_dir)
    version_col = F.lit(model.version).cast("bigint").alias("model_version")
    return baseline_df.select(
        ACCOUNT, version_col, model.inputs(baseline_df.columns).alias("model_inputs")
    )


def score_logistic_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming rows with the latest logistic model and its saved scaling. Empty if no such model exists."""
    registry_df = read_table(spark, data_dir, "model_registry")
    try:
        model = ChurnModel.newest(
            registry_df.filter(F.col("model_type") == LOGISTIC_REGRESSION)
        )
    except NoModelError:
        return empty_table(spark, PREDICTIONS_SCHEMA).drop("received_at")
    return deduplicate_by_key(
        predictions(read_table(spark, data_dir, "incoming_features"), model), "row_id"
    ).drop("received_at")


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score's predicted class and its single-prediction and portfolio risk levels."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "score_log"), "score_id"
    ).select(
        "score_id",
        ACCOUNT,
        "score",
        churn_prediction("score").alias("churn_prediction"),
        risk_level("score").alias("risk_level"),
        bulk_risk_level("score").alias("bulk_risk_level"),
    )
