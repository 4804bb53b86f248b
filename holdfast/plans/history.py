"""Point-in-time feature backfills and churn model backtesting."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import flag
from holdfast.models.churn_model import ChurnModel
from holdfast.models.comparison import MODELS_PER_PASS, published_quality
from holdfast.operators.features import feature_table
from holdfast.operators.history import (
    materialize_by_account,
    tables_as_of,
    versions_as_of,
)
from holdfast.schemas import ACCOUNT, FEATURE_TABLE_SCHEMA, LABEL
from holdfast.session import run_concurrently
from holdfast.settings import Horizon
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder, empty_table, small_table

SNAPSHOT_DATE = "snapshot_date"
PREDICTION_DAYS = 30


def backfill_features(
    tables: CustomerTables,
    history: DataFrame,
    store: Folder,
    snapshot_dates: Iterable[date],
    window_days: int = Horizon.window_days,
) -> DataFrame:
    """Publish the labelled feature table as of each date and return their union. Other dates are unaffected.

    Activity data is shuffled once for all dates, so each additional date shuffles only a few rows per account.
    """
    spark, snapshot_dates = store.spark, sorted(set(snapshot_dates))
    if len(snapshot_dates) > 1:
        tables = materialize_by_account(tables)

    def backfill_day(day: date) -> DataFrame:
        features = feature_table(
            tables_as_of(tables, history, day), Horizon(day, window_days)
        )
        return (
            _daily_editions_folder(store, day).publish(features).select(F.lit(day), "*")
        )

    empty_df = empty_table(spark, {SNAPSHOT_DATE: "date", **FEATURE_TABLE_SCHEMA})
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(backfill_day, day) for day in snapshot_dates]),
        empty_df,
    )


def read_features_as_of(store: Folder, day: date) -> DataFrame:
    """Read the latest feature table that `backfill_features` published for `day`."""
    editions = _daily_editions_folder(store, day)
    return (editions / editions.newest_edition()).read(FEATURE_TABLE_SCHEMA)


def backtest(
    store: Folder,
    history: DataFrame,
    snapshot_dates: Iterable[date],
    prediction_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Evaluate the model that was serving on each backfilled date, skipping dates before the first model.

    The model scores the accounts that had not churned by that date, and is evaluated against their churn labels
    `prediction_days` later. Up to `MODELS_PER_PASS` dates are scored per job to avoid idle cores between dates.
    """
    model_store = ModelStore(store)
    registered_runs = model_store.registry().join(
        model_store.runs().select("run_id", "start_time"), "run_id"
    )

    def get_serving_version(day: date) -> int | None:
        return (
            registered_runs.filter(F.col("start_time").cast("date") <= day)
            .agg(F.max("model_version"))
            .first()[0]
        )

    def score_snapshot(day: date, version: int) -> DataFrame:
        model = ChurnModel.newest(
            model_store.registry().filter(F.col("model_version") == version)
        )
        scored_df = model.score(
            read_features_as_of(store, day).filter(F.col(LABEL) == 0)
        ).select(ACCOUNT, "probability")
        outcomes = scored_df.join(
            versions_as_of(history, day + timedelta(days=prediction_days)),
            ACCOUNT,
            "left",
        )
        return outcomes.select(F.lit(day), flag(LABEL), "probability").toDF(
            SNAPSHOT_DATE, LABEL, "score"
        )

    serving_versions = [
        (day, version)
        for day in sorted(set(snapshot_dates))
        if (version := get_serving_version(day)) is not None
    ]
    versions_df = small_table(
        store.spark,
        serving_versions,
        {SNAPSHOT_DATE: "date", "model_version": "bigint"},
    )
    batches = [
        serving_versions[start : start + MODELS_PER_PASS]
        for start in range(0, len(serving_versions), MODELS_PER_PASS)
    ]
    return published_quality(
        versions_df,
        SNAPSHOT_DATE,
        (reduce(DataFrame.union, starmap(score_snapshot, batch)) for batch in batches),
    )


def _daily_editions_folder(store: Folder, day: date) -> Folder:
    return store / "feature_history" / day.isoformat()
