"""Queries for training data preparation and model training."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import round_half_even
from holdfast.functions.risk import churn_prediction
from holdfast.models.churn_model import (
    BOOSTED_TREES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from holdfast.models.comparison import cross_validate
from holdfast.models.fitting import SingleClassError, fit
from holdfast.operators.evaluation import RATES
from holdfast.operators.features import feature_table
from holdfast.operators.reshape import feature_name
from holdfast.operators.runs import with_outcome
from holdfast.operators.sampling import class_sizes, with_folds, with_split
from holdfast.operators.scaling import learn_scales, z_scores
from holdfast.operators.selection import feature_status, variances
from holdfast.operators.sketches import approximate_quantiles
from holdfast.operators.statistics import compute_correlations
from holdfast.plans.end_to_end import run_pipeline
from holdfast.plans.retraining import (
    get_challenger_inputs,
    fit_challenger,
    retrain_if_drifted,
)
from holdfast.plans.training import (
    fit_and_save,
    split_once,
    train_best,
    train_with_categories,
)
from holdfast.queries.inputs import (
    baseline_rows,
    incoming_rows,
    create_store_with_history,
)
from holdfast.schemas import ACCOUNT, CATEGORY_PREFIXES, FEATURES, LABEL
from holdfast.session import run_concurrently
from holdfast.settings import TrainingSettings
from holdfast.sources.model_store import ModelStore, new_run_id
from holdfast.sources.tables import CustomerTables, read_table
from holdfast.storage import Folder, empty_table, scratch_folder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to a deterministic, stratified 80/20 train/test split."""
    return with_split(baseline_rows(spark, data_dir).select(ACCOUNT, LABEL))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled account to one of five deterministic, stratified folds."""
    return with_folds(baseline_rows(spark, data_dir).select(ACCOUNT, LABEL))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's balanced and boosting weights, which both correct for class imbalance."""
    labels_df = baseline_rows(spark, data_dir).select(ACCOUNT, LABEL)
    counts = class_sizes(labels_df)
    return labels_df.withColumns(
        {
            "balanced_weight": counts.balanced_weight(),
            "boosting_weight": counts.boosting_weight(),
        }
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance on the training data and flag low-variance features."""
    return variances(baseline_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise absolute correlations across all features and the label."""
    corr_df = compute_correlations(baseline_rows(spark, data_dir), [*FEATURES, LABEL])
    return corr_df.select(
        "feature_a",
        "feature_b",
        round_half_even(F.abs("correlation"), 8).alias("abs_correlation"),
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feature is selected, or dropped for low variance or correlation with a stronger feature."""
    return feature_status(baseline_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming feature values to z-scores using statistics from the training data."""
    scales = learn_scales(baseline_rows(spark, data_dir), FEATURES)
    return (
        incoming_rows(spark, data_dir)
        .select("row_id", F.posexplode(z_scores(scales)).alias("feature_index", "z"))
        .select(
            "row_id",
            feature_name(FEATURES).alias("feature"),
            round_half_even("z", 8).alias("z_score"),
        )
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's range and approximate quartiles, for recalibrating the profile bands."""
    return approximate_quantiles(
        baseline_rows(spark, data_dir), FEATURES, {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )


def train_forest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit and save a class-balanced random forest, then score the training and held-out accounts."""
    return _train_and_score(spark, data_dir, RANDOM_FOREST, settings)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit and save gradient-boosted trees, then score the training and held-out accounts."""
    return _train_and_score(spark, data_dir, BOOSTED_TREES, settings)


def train_logistic(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit and save a logistic regression on all labelled rows and score them. Empty if a class is missing."""
    baseline_df = baseline_rows(spark, data_dir)
    model_store = ModelStore(scratch_folder(spark, "store"))
    run_id = new_run_id()
    try:
        model_store.save(
            run_id, fit(LOGISTIC_REGRESSION, baseline_df, settings=settings).model
        )
    except SingleClassError:
        return empty_table(
            spark, {ACCOUNT: "string", LABEL: "int", "probability": "double"}
        )
    return (
        model_store.load(run_id)
        .score(baseline_df)
        .select(ACCOUNT, LABEL, "probability")
    )


def train_with_learned_categories(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit a random forest with all observed industries and referral sources one-hot encoded.

    Return each account's active flags and score.
    """
    tables = CustomerTables.delivered(spark, data_dir)
    trained = train_with_categories(
        tables, ModelStore(scratch_folder(spark, "store")), settings=settings
    )
    flag_names = [
        F.concat(F.lit(prefix), column) for column, prefix in CATEGORY_PREFIXES.items()
    ]
    return trained.scored.join(
        tables.accounts.select(ACCOUNT, *CATEGORY_PREFIXES), ACCOUNT
    ).select(
        ACCOUNT,
        LABEL,
        "split",
        F.lit(len(trained.fit.model.features)).alias("num_features"),
        F.array_compact(F.array(*flag_names)).alias("active_flags"),
        "probability",
        churn_prediction("probability").alias("churn_prediction"),
    )


def compare_models(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Cross-validate boosted trees, a random forest and a logistic regression, and flag the best model."""
    return cross_validate(baseline_rows(spark, data_dir), settings=settings)


def top_features(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the 20 most important features for a random forest and for a logistic regression."""
    baseline_df = baseline_rows(spark, data_dir)
    fit_jobs = [
        partial(fit, model_type, baseline_df, settings=settings)
        for model_type in (RANDOM_FOREST, LOGISTIC_REGRESSION)
    ]
    forest_fit, logistic_fit = run_concurrently(spark, fit_jobs)
    return forest_fit.top_features(spark).union(logistic_fit.top_features(spark))


def train_and_register(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and register the best model. Return each account's score with the new version's evaluation metrics."""
    result = train_best(
        baseline_rows(spark, data_dir),
        ModelStore(create_store_with_history(spark, data_dir)),
        settings,
    )
    return result.trained.scored.select(
        "*",
        F.lit(result.run.model_type).alias("model_type"),
        F.lit(result.version).cast("bigint").alias("model_version"),
        *_metric_columns(
            result.run.metrics, "threshold", "auc_roc", *RATES, "accuracy"
        ),
    )


def train_challenger(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit a random forest on current data with the serving model's features. Return its scores and holdout metrics."""
    input_cols, _ = get_challenger_inputs(read_table(spark, data_dir, "model_registry"))
    features_df = feature_table(
        CustomerTables.delivered(spark, data_dir), columns=[LABEL, *input_cols]
    )
    trained = fit_challenger(
        features_df, input_cols, ModelStore(scratch_folder(spark, "store")), settings
    )
    return trained.scored.select(
        "*",
        F.lit(len(input_cols)).alias("num_features"),
        *_metric_columns(trained.metrics(), "auc_roc", *RATES),
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger if drift is detected, and return the logged decision."""
    store = create_store_with_history(spark, data_dir)
    tables = CustomerTables.delivered(spark, data_dir)
    run = retrain_if_drifted(
        baseline_rows(spark, data_dir), incoming_rows(spark, data_dir), tables, store
    )
    model_store = ModelStore(store)
    return with_outcome(
        model_store.runs().filter(F.col("run_id") == run.run_id)
    ).select(
        F.col("drift_verdict").alias("verdict"),
        "outcome",
        "run_name",
        F.col("params.num_features").cast("int").alias("num_features"),
        "metrics.champion_auc",
        F.col("metrics.auc_roc").alias("challenger_auc"),
        "metrics.improvement",
        F.lit(model_store.serving_version()).cast("bigint").alias("serving_version"),
    )


def csv_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a raw CSV export, build features, train a random forest and score each account's churn risk."""
    return run_pipeline(
        Folder(spark, data_dir), scratch_folder(spark, "store"), new_run_id()
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, model_type: str, settings: TrainingSettings
) -> DataFrame:
    split = split_once(baseline_rows(spark, data_dir), FEATURES, settings)
    trained = fit_and_save(
        model_type, split, ModelStore(scratch_folder(spark, "store")), settings=settings
    )
    return trained.scored.withColumn(
        "churn_prediction", churn_prediction("probability")
    )


def _metric_columns(metrics: Mapping[str, float | None], *names: str) -> list[Column]:
    return [F.lit(metrics[name]).cast("double").alias(name) for name in names]
