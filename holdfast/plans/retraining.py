"""Drift-triggered retraining: promote a challenger model only if it outperforms the champion."""

import hashlib
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.churn_model import RANDOM_FOREST
from holdfast.operators.drift import (
    MODERATE_DRIFT,
    VERDICTS,
    drift_verdict,
    feature_drift,
)
from holdfast.operators.runs import RETRAINING_RUN_NAMES, champion
from holdfast.plans.features import feature_editions_folder, rebuild_features
from holdfast.plans.training import Trained, fit_and_save, split_once
from holdfast.schemas import FEATURES
from holdfast.settings import DriftSettings, Horizon, TrainingSettings
from holdfast.sources.drift_report import read_reports, write_reports
from holdfast.sources.model_store import ModelStore, Run, new_run_id
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining trigger, training settings and promotion criteria.

    By default the reference AUC comes from the latest training run among the recent runs. Earlier promotions
    therefore do not raise it, and after many drift checks there is no reference run left to compare against.
    Set `beat_serving_model` to use the serving model's AUC instead.
    """

    minimum_verdict: str = MODERATE_DRIFT
    beat_serving_model: bool = False
    drift: DriftSettings = DriftSettings()
    horizon: Horizon = Horizon()
    training: TrainingSettings = TrainingSettings()

    def calls_for_retraining(self, verdict: str) -> bool:
        return VERDICTS.index(verdict) >= VERDICTS.index(self.minimum_verdict)


def check_drift(
    baseline: DataFrame,
    incoming: DataFrame,
    store: Folder,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Test every shared feature for drift, overwrite the store's JSON drift report, and return the saved report."""
    write_reports(
        drift_verdict(feature_drift(baseline, incoming, settings=settings)),
        store / "reports" / "drift",
    )
    return read_latest_drift_report(store)


def read_latest_drift_report(store: Folder) -> DataFrame:
    """Return the saved drift report, or an empty DataFrame if no drift check has run."""
    return read_reports(store / "reports" / "drift")


def get_challenger_inputs(registry: DataFrame) -> tuple[list[str], list[str]]:
    """Return the serving model's available features (or all features if none remain) and its retired features."""
    serving_features = (
        registry.agg(F.max_by("features", "model_version")).first()[0] or []
    )
    retired_features = [name for name in serving_features if name not in FEATURES]
    if retired_features:
        log.warning(
            "The serving model's inputs %s no longer exist and are left out",
            retired_features,
        )
    return [name for name in serving_features if name in FEATURES] or list(
        FEATURES
    ), retired_features


def fit_challenger(
    features: DataFrame,
    input_features: list[str],
    model_store: ModelStore,
    settings: TrainingSettings,
    run_id: str | None = None,
) -> Trained:
    """Train and save a random forest on the champion's input features, so that only the training data differs."""
    return fit_and_save(
        RANDOM_FOREST,
        split_once(features, input_features, settings),
        model_store,
        input_features,
        settings,
        run_id,
    )


def handle_drift_result(
    verdict: str,
    tables: CustomerTables,
    store: Folder,
    policy: RetrainingPolicy = RetrainingPolicy(),
    run_id: str | None = None,
    data_version: object = None,
) -> Run:
    """Skip retraining, or rebuild the features and promote or reject a challenger. Logs exactly one run.

    If `run_id` is already logged, this only completes its registration. `data_version` is any value that changes
    when the tables do. If an earlier challenger had the same data version, input features and settings, its model is
    reused without refitting and compared with the current champion. Its run ID is logged in the `reused_fit` parameter.
    """
    model_store = ModelStore(store)
    run = model_store.find_run(run_id) if run_id else None
    if run is None:
        run_id = run_id or new_run_id()
        if policy.calls_for_retraining(verdict):
            run = _train_and_evaluate_challenger(
                run_id, verdict, tables, store, policy, data_version
            )
        else:
            run = Run(
                run_id,
                RETRAINING_RUN_NAMES["skipped"],
                drift_verdict=verdict,
                params={"skipped": True},
            )
    model_store.record(run)
    log.info("Verdict %s: logged run %s as %s", verdict, run.run_id, run.run_name)
    return run


def retrain_if_drifted(
    baseline: DataFrame,
    incoming: DataFrame,
    tables: CustomerTables,
    store: Folder,
    policy: RetrainingPolicy = RetrainingPolicy(),
    run_id: str | None = None,
) -> Run:
    """Check incoming rows for drift against the baseline and retrain if the policy requires it."""
    verdict = (
        check_drift(baseline, incoming, store, policy.drift)
        .select("verdict")
        .first()
        .verdict
    )
    return handle_drift_result(verdict, tables, store, policy, run_id)


def deterministic_id(*parts: object) -> str:
    """Hash `parts` into a deterministic ID with the same format as a run ID."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def _train_and_evaluate_challenger(
    run_id: str,
    verdict: str,
    tables: CustomerTables,
    store: Folder,
    policy: RetrainingPolicy,
    data_version: object,
) -> Run:
    model_store = ModelStore(store)
    input_features, retired_features = get_challenger_inputs(model_store.registry())
    cache_key = deterministic_id(
        run_id if data_version is None else data_version,
        input_features,
        policy.horizon,
        policy.training,
    )
    cached_run = (
        model_store.runs()
        .filter((F.col("params.recipe") == cache_key) & F.isnull("params.reused_fit"))
        .first()
    )
    if cached_run:
        model_store.save(run_id, model_store.load(cached_run.run_id))
        metrics = cached_run.metrics
        lineage_params = {
            "feature_edition": cached_run.params["feature_edition"],
            "reused_fit": cached_run.run_id,
        }
    else:
        features = rebuild_features(tables, store, policy.horizon)
        metrics = fit_challenger(
            features, input_features, model_store, policy.training, run_id
        ).metrics()
        lineage_params = {
            "feature_edition": feature_editions_folder(store).newest_edition()
        }
    input_params = {
        "num_features": len(input_features),
        "retired_features": ",".join(retired_features),
        "recipe": cache_key,
    }
    auc = metrics["auc_roc"]
    reference_auc = _get_reference_auc(model_store, policy)
    promoted = auc is not None and auc > reference_auc
    return Run(
        run_id,
        RETRAINING_RUN_NAMES["promoted" if promoted else "rejected"],
        RANDOM_FOREST,
        verdict,
        registered=promoted,
        params=asdict(policy.training) | input_params | lineage_params,
        metrics=metrics
        | {
            "champion_auc": reference_auc,
            "improvement": None if auc is None else round(auc - reference_auc, 4),
        },
    )


def _get_reference_auc(model_store: ModelStore, policy: RetrainingPolicy) -> float:
    if policy.beat_serving_model:
        registered_runs = model_store.runs().join(
            model_store.registry().select("run_id", "model_version"), "run_id"
        )
        return (
            registered_runs.agg(F.max_by("auc_roc", "model_version")).first()[0] or 0.0
        )
    return champion(model_store.runs()).first().auc_roc
