"""Command-line interface with one subcommand per job, all operating on a shared store."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import CHURN_THRESHOLD, LEVELS, prediction_columns
from holdfast.models.churn_model import MODEL_TYPES, ChurnModel, NoModelError
from holdfast.models.fitting import SingleClassError
from holdfast.operators.audit import feature_checks
from holdfast.operators.drift import MODERATE_DRIFT, VERDICT_COLUMNS, VERDICTS
from holdfast.operators.portfolio import CustomerFilter
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.operators.scenarios import SCENARIO_COLUMNS
from holdfast.plans import history, reporting
from holdfast.plans.end_to_end import run_pipeline
from holdfast.plans.features import (
    FEATURE_VERSION,
    UsageTotals,
    read_snapshot,
    rebuild_features,
    snapshot_features,
    read_feature_table,
)
from holdfast.plans.ingestion import (
    RowCountError,
    ingest_export,
    refresh_store,
    validate_row_counts,
)
from holdfast.plans.reporting import Portfolio
from holdfast.plans.retraining import RetrainingPolicy, check_drift, retrain_if_drifted
from holdfast.plans.training import train_best
from holdfast.queries.catalog import QUERIES
from holdfast.schemas import ACCOUNT
from holdfast.session import start_session
from holdfast.settings import DriftSettings, Horizon, TrainingSettings
from holdfast.sources.model_store import ModelStore, Run, new_run_id
from holdfast.sources.tables import (
    BATCH_BYTES,
    CustomerTables,
    read_table,
    stream_table,
)
from holdfast.storage import Folder, small_table
from holdfast.streaming.drift import ContinuousRetraining, MonthlyDrift
from holdfast.streaming.scoring import CurrentRisk, RequestCounts, RowScoring
from holdfast.streaming.usage import UsageFeatures, UsageIngest

Args = argparse.Namespace


def ingest(store: Folder, args: Args) -> DataFrame:
    """Load a CSV export into the store's five tables."""
    return validate_row_counts(ingest_export(Folder(store.spark, args.input), store))


def refresh(store: Folder, args: Args) -> DataFrame:
    """Load typed Parquet tables into the store's five tables."""
    return validate_row_counts(refresh_store(Folder(store.spark, args.input), store))


def features(store: Folder, args: Args) -> DataFrame:
    """Rebuild the feature table, write a CSV snapshot, and run data quality checks on its columns."""
    features_df = rebuild_features(
        CustomerTables.loaded(store), store, _settings(Horizon, args)
    )
    snapshot_features(store, args.version)
    return feature_checks(features_df).orderBy("passed", "column_name")


def merge_usage(store: Folder, args: Args) -> DataFrame:
    """Merge a usage batch from the input folder into the stored per-account totals."""
    totals = UsageTotals(store)
    totals.merge(
        read_table(store.spark, args.input, "feature_usage"),
        CustomerTables.loaded(store).subscriptions,
    )
    return totals.read().groupBy("merge_action").count()


def train(store: Folder, args: Args) -> DataFrame:
    """Select features, compare the candidate models, and register the best."""
    result = train_best(
        read_feature_table(store),
        ModelStore(store),
        _settings(TrainingSettings, args),
        args.candidates,
    )
    return _get_logged_run(store, result.run)


def score(store: Folder, args: Args) -> DataFrame:
    """Score every account with the serving model."""
    scored_df = reporting.score_portfolio(*_load_portfolio_and_model(store, args))
    predictions_df = scored_df.select(
        "*", *prediction_columns("score", bulk=True, threshold=args.threshold)
    ).drop("score")
    return (store / "predictions.parquet").replace(predictions_df)


def answer(store: Folder, args: Args) -> DataFrame:
    """Process the scoring requests in the input folder and write JSON responses."""
    requests_df = read_table(store.spark, args.input, "score_requests")
    return (
        reporting.answer_requests(requests_df, ModelStore(store).serving_model(), store)
        .groupBy("rejection")
        .count()
    )


def overview(store: Folder, args: Args) -> DataFrame:
    """Write the summary metrics, risk distribution, histogram and risk by industry."""
    return reporting.write_overview(*_load_portfolio_and_model(store, args), store)


def export(store: Folder, args: Args) -> DataFrame:
    """Export the filtered customers and their churn risk as CSV."""
    customer_filter = CustomerFilter(args.risk, args.industry, args.plan)
    return reporting.export_customers(
        *_load_portfolio_and_model(store, args), store, customer_filter
    )


def lookup(store: Folder, args: Args) -> DataFrame:
    """Look up accounts by id in the stored feature table and show their churn risk."""
    return reporting.look_up_accounts(
        store, small_table(store.spark, zip(args.ids), {ACCOUNT: "string"})
    )


def scenario(store: Folder, args: Args) -> DataFrame:
    """Show the three highest-risk accounts matching a plan, industry, usage band and ticket band."""
    profile_df = small_table(
        store.spark, [args.profile], dict.fromkeys(SCENARIO_COLUMNS, "string")
    )
    return reporting.compare_matches(
        *_load_portfolio_and_model(store, args), profile_df
    ).orderBy("match_rank")


def backfill(store: Folder, args: Args) -> DataFrame:
    """Backfill point-in-time feature snapshots from the account history in the input folder."""
    history_df = read_table(store.spark, args.input, "account_history")
    snapshots_df = history.backfill_features(
        CustomerTables.loaded(store), history_df, store, args.days
    )
    return (
        snapshots_df.groupBy(history.SNAPSHOT_DATE)
        .count()
        .orderBy(history.SNAPSHOT_DATE)
    )


def backtest(store: Folder, args: Args) -> DataFrame:
    """Evaluate the model that was serving on each backfilled date against actual churn."""
    history_df = read_table(store.spark, args.input, "account_history")
    return (store / "reports" / "backtest").replace(
        history.backtest(store, history_df, args.days, args.prediction_days)
    )


def drift(store: Folder, args: Args) -> DataFrame:
    """Check incoming features in the input folder for drift against the feature table or a snapshot."""
    report_df = check_drift(
        _load_baseline_features(store, args),
        _load_incoming_features(store, args),
        store,
        _settings(DriftSettings, args),
    )
    return report_df.select(*VERDICT_COLUMNS, "drifted_features")


def retrain(store: Folder, args: Args) -> DataFrame:
    """Retrain if drift reaches the threshold, then promote or reject the challenger model."""
    samples = _load_baseline_features(store, args), _load_incoming_features(store, args)
    run = retrain_if_drifted(
        *samples,
        CustomerTables.loaded(store),
        store,
        _build_retraining_policy(args),
        args.run_id,
    )
    return _get_logged_run(store, run)


def run_all(store: Folder, args: Args) -> DataFrame:
    """Ingest, build features, train a random forest and score, resuming any earlier run with the same id."""
    horizon = _settings(Horizon, args)
    training_settings = _settings(TrainingSettings, args)
    return run_pipeline(
        Folder(store.spark, args.input),
        store,
        args.run_id or new_run_id(),
        horizon,
        training_settings,
    )


def query(store: Folder, args: Args) -> DataFrame:
    """Run a predefined query on the tables in the input folder and write the result."""
    return (store / "queries" / f"{args.name}.parquet").replace(
        QUERIES[args.name](store.spark, args.input)
    )


def stream(store: Folder, args: Args) -> DataFrame:
    """Run a streaming job on the files that arrive in the input folder."""
    job_dir = store / "streams" / args.job
    load_model = ModelStore(store).serving_model
    load_tables = partial(CustomerTables.loaded, store)
    match args.job:
        case "scoring":
            job = RowScoring(job_dir, load_model())
        case "requests":
            job = RequestCounts(job_dir, load_model())
        case "risk":
            job = CurrentRisk(job_dir, load_tables().accounts)
        case "usage-ingest":
            job = UsageIngest(job_dir)
        case "usage-features":
            job = UsageFeatures(
                job_dir, load_tables().subscriptions, _settings(Horizon, args)
            )
        case "drift":
            job = MonthlyDrift(
                job_dir,
                _load_baseline_features(store, args),
                _settings(DriftSettings, args),
            )
        case _:
            job = ContinuousRetraining(
                store,
                _load_baseline_features(store, args),
                load_tables,
                _build_retraining_policy(args),
            )
    job.start(
        stream_table(store.spark, args.input, job.reads, args.batch_bytes), args.every
    ).awaitTermination()
    return job.result()


STREAM_JOBS = (
    "scoring",
    "requests",
    "risk",
    "usage-ingest",
    "usage-features",
    "drift",
    "retraining",
)

OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "job": {"choices": STREAM_JOBS},
    "ids": {"nargs": "+", "help": "the account ids"},
    "profile": {
        "nargs": 4,
        "help": "the plan, the industry, and the usage and ticket bands: low, medium or high",
    },
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "dates such as 2024-07-31",
    },
    "--prediction-days": {
        "type": int,
        "default": history.PREDICTION_DAYS,
        "help": "how far ahead churn counts",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "build features afresh, as another --as-of also does",
    },
    "--input": {"required": True, "help": "the folder of input files"},
    "--version": {"default": FEATURE_VERSION, "help": "the snapshot's name"},
    "--candidates": {
        "nargs": "+",
        "choices": MODEL_TYPES,
        "default": MODEL_TYPES,
        "help": "the models to compare",
    },
    "--threshold": {
        "type": float,
        "default": CHURN_THRESHOLD,
        "help": "the probability that predicts churn",
    },
    "--risk": {"nargs": "+", "choices": LEVELS, "help": "the risk levels to keep"},
    "--industry": {"nargs": "+", "help": "the industries to keep"},
    "--plan": {"nargs": "+", "help": "the plans to keep"},
    "--baseline": {
        "help": "the snapshot to test against, in place of the current feature table"
    },
    "--minimum-verdict": {
        "choices": VERDICTS,
        "default": MODERATE_DRIFT,
        "help": "the least drift to retrain on",
    },
    "--beat-serving-model": {
        "action": "store_true",
        "help": "hold a challenger to the serving model's AUC",
    },
    "--run-id": {"help": "a name for the run; give it again to resume after a stop"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input to take in one batch",
    },
}
_POLICY = (
    "--baseline",
    "--minimum-verdict",
    "--beat-serving-model",
    DriftSettings,
    Horizon,
    TrainingSettings,
)
COMMANDS = {
    ingest: ("--input",),
    refresh: ("--input",),
    features: ("--version", Horizon),
    merge_usage: ("--input",),
    train: ("--candidates", TrainingSettings),
    score: ("--threshold", "--rebuild", Horizon),
    answer: ("--input",),
    overview: ("--rebuild", Horizon),
    export: ("--risk", "--industry", "--plan", "--rebuild", Horizon),
    lookup: ("ids",),
    scenario: ("profile", "--rebuild", Horizon),
    backfill: ("days", "--input"),
    backtest: ("days", "--input", "--prediction-days"),
    drift: ("--input", "--baseline", DriftSettings),
    retrain: ("--input", "--run-id", *_POLICY),
    run_all: ("--input", "--run-id", Horizon, TrainingSettings),
    query: ("name", "--input"),
    stream: ("job", "--input", "--every", "--batch-bytes", *_POLICY),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--store",
            required=True,
            help="the folder that holds tables, models and reports",
        )
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
            else:
                _add_settings(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        args.command(Folder(start_session(), args.store), args).show(truncate=120)
    except (
        AnalysisException,
        FileNotFoundError,
        NoModelError,
        RowCountError,
        SingleClassError,
    ) as error:
        raise SystemExit(f"holdfast: {error}") from error


def _add_settings(parser: argparse.ArgumentParser, settings: type) -> None:
    for field in fields(settings):
        parser.add_argument(
            "--" + field.name.replace("_", "-"),
            type=date.fromisoformat if field.type is date else field.type,
            default=field.default,
            help="default: %(default)s",
        )


def _settings(settings: type, args: Args):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def _load_portfolio_and_model(
    store: Folder, args: Args
) -> tuple[Portfolio, ChurnModel]:
    model = ModelStore(store).serving_model()
    horizon = _settings(Horizon, args)
    if args.rebuild or horizon != Horizon():
        return Portfolio.built(CustomerTables.loaded(store), horizon), model
    return Portfolio.stored(store), model


def _build_retraining_policy(args: Args) -> RetrainingPolicy:
    settings = [
        _settings(settings_cls, args)
        for settings_cls in (DriftSettings, Horizon, TrainingSettings)
    ]
    return RetrainingPolicy(args.minimum_verdict, args.beat_serving_model, *settings)


def _load_baseline_features(store: Folder, args: Args) -> DataFrame:
    return (
        read_snapshot(store, args.baseline)
        if args.baseline
        else read_feature_table(store)
    )


def _load_incoming_features(store: Folder, args: Args) -> DataFrame:
    return deduplicate_by_key(
        read_table(store.spark, args.input, "incoming_features"), "row_id"
    )


def _get_logged_run(store: Folder, run: Run) -> DataFrame:
    return (
        ModelStore(store)
        .runs()
        .filter(F.col("run_id") == run.run_id)
        .drop("params", "metrics")
    )
