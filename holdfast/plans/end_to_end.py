"""End-to-end pipeline, from a raw export to a risk score per account."""

import logging

from pyspark.sql import DataFrame

from holdfast.functions.risk import bulk_risk_level
from holdfast.models.churn_model import RANDOM_FOREST
from holdfast.operators.sampling import with_split
from holdfast.plans.features import rebuild_features, read_feature_table
from holdfast.plans.ingestion import ingest_export, validate_row_counts
from holdfast.plans.reporting import KEY_FEATURES
from holdfast.plans.training import train_one
from holdfast.schemas import ACCOUNT, FEATURE_TABLE_SCHEMA, LABEL
from holdfast.settings import Horizon, TrainingSettings
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder

log = logging.getLogger(__name__)

RISK_SCORES_SCHEMA = {
    **{name: FEATURE_TABLE_SCHEMA[name] for name in (ACCOUNT, LABEL, *KEY_FEATURES)},
    "split": "string",
    "probability": "double",
    "risk_level": "string",
}


def run_pipeline(
    export: Folder,
    store: Folder,
    run_id: str,
    horizon: Horizon = Horizon(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Ingest an export, build features, train and register a random forest, and score every loaded account.

    Each phase reads the previous phase's persisted output. Rerunning with the same `run_id` resumes from the
    first incomplete phase; a new ID starts from scratch.
    """
    model_store = ModelStore(store)

    def score_accounts() -> None:
        scored_df = (
            model_store.load(run_id)
            .score(read_feature_table(store))
            .select(ACCOUNT, LABEL, *KEY_FEATURES, "probability")
        )
        risk_scores = with_split(scored_df, settings).withColumn(
            "risk_level", bulk_risk_level("probability")
        )
        (store / "risk_scores.parquet").replace(risk_scores.select(*RISK_SCORES_SCHEMA))

    phases = {
        "ingest": lambda: validate_row_counts(ingest_export(export, store)),
        "features": lambda: rebuild_features(
            CustomerTables.loaded(store), store, horizon
        ),
        "training": lambda: train_one(
            RANDOM_FOREST, read_feature_table(store), model_store, settings, run_id
        ),
        "scoring": score_accounts,
    }
    for name, run_phase in phases.items():
        progress_folder = store / "progress" / run_id / name
        if progress_folder.is_finished():
            log.info("Skipping the finished %s phase", name)
            continue
        log.info("Run %s: starting the %s phase", run_id, name)
        run_phase()
        progress_folder.mark_finished()
    return (store / "risk_scores.parquet").read(RISK_SCORES_SCHEMA)
