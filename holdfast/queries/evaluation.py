"""Queries for model evaluation metrics and run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.periods import month_start
from holdfast.models.comparison import compare_versions
from holdfast.operators import evaluation, runs
from holdfast.operators.evaluation import CONFUSION_COUNTS, RATES, round_metrics
from holdfast.operators.portfolio import known_outcomes, labelled_scores
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.operators.sketches import approximate_auc
from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.operators.statistics import profile_columns
from holdfast.queries.inputs import baseline_rows, incoming_rows, load_latest_model
from holdfast.schemas import ACCOUNT, FEATURES
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import read_table
from holdfast.storage import scratch_folder, small_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC from its logged scores."""
    metrics = evaluation.score_quality(
        _read_labelled_scores(spark, data_dir), ["run_id"]
    )
    return metrics.select("run_id", "positives", "negatives", *round_metrics("auc_roc"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's monthly AUC over all its scores to monitor model degradation."""
    score_log = read_table(spark, data_dir, "score_log").filter(F.isnotnull("score"))
    labels = known_outcomes(read_table(spark, data_dir, "accounts"))
    scored = salted_join(
        deduplicate_by_key(score_log, "score_id"),
        labels,
        ACCOUNT,
        "inner",
        find_hot_keys(score_log, ACCOUNT),
    )
    return approximate_auc(
        scored.withColumn("month_start", month_start("scored_at")),
        ["run_id", "month_start"],
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at every distinct score threshold."""
    curve = evaluation.threshold_curve(
        _read_labelled_scores(spark, data_dir), ["run_id"]
    )
    return curve.select(
        "run_id", "threshold", "true_positives", "false_positives", *RATES
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each run."""
    best_thresholds = evaluation.best_threshold(
        _read_labelled_scores(spark, data_dir), ["run_id"]
    )
    return best_thresholds.select(
        "run_id", "threshold", "f1_score", "precision_score", "recall_score"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and classification metrics at the serving threshold."""
    metrics = evaluation.confusion_metrics(
        _read_labelled_scores(spark, data_dir), ["run_id"]
    )
    return metrics.select(
        "run_id", *CONFUSION_COUNTS, *round_metrics(*RATES, "accuracy")
    )


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version on the same labelled rows."""
    return compare_versions(
        baseline_rows(spark, data_dir), read_table(spark, data_dir, "model_registry")
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger with its champion on the accounts scored by both."""
    return runs.head_to_head(
        runs.challenges(read_table(spark, data_dir, "model_runs")),
        _read_labelled_scores(spark, data_dir),
    )


def champion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion run and the metrics that the next challenger must beat."""
    return runs.champion(read_table(spark, data_dir, "model_runs"))


def serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the serving model's input features with their index, retired flag and missing rate in incoming rows."""
    model = load_latest_model(spark, data_dir)
    feature_rows = [
        (model.version, model.model_type, *entry) for entry in enumerate(model.features)
    ]
    schema = {
        "model_version": "bigint",
        "model_type": "string",
        "input_index": "int",
        "feature": "string",
    }
    missing_rate = F.try_divide(F.col("row_count") - F.col("value_count"), "row_count")
    column_stats = profile_columns(
        incoming_rows(spark, data_dir),
        [name for name in FEATURES if name in model.features],
    )
    return (
        small_table(spark, feature_rows, schema)
        .join(F.broadcast(column_stats), "feature", "left")
        .select(
            *schema,
            F.isnull("row_count").alias("retired"),
            missing_rate.alias("omitted_share")
        )
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run history twice to simulate a retry, and return each run with the run serving after it."""
    model_store = ModelStore(scratch_folder(spark, "store"))
    for _ in range(2):
        model_store.append_runs(read_table(spark, data_dir, "model_runs"))
    history = model_store.runs().select(
        "run_id", "run_name", "start_time", "auc_roc", "registered"
    )
    return runs.with_serving_run(runs.with_outcome(history))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "accounts"),
    )
