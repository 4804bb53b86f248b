"""Streaming jobs for monthly drift monitoring and drift-triggered retraining."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.periods import month_start
from holdfast.models.serving import PREDICTIONS_SCHEMA, predictions
from holdfast.operators.drift import drift_from_counts, drift_verdict
from holdfast.operators.reshape import unpivot_features
from holdfast.plans.features import read_feature_table
from holdfast.plans.retraining import (
    RetrainingPolicy,
    deterministic_id,
    handle_drift_result,
)
from holdfast.schemas import FEATURES, to_ddl
from holdfast.settings import DriftSettings
from holdfast.sources.drift_report import read_reports, write_reports
from holdfast.sources.merged_table import MergedTable, sum_by_key
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder, empty_table, materialize
from holdfast.streaming.job import StreamJob, deduplicate_stream

MONTH = "month_start"


class MonthlyDrift(StreamJob):
    """Maintains one drift report per calendar month, overwritten whenever new rows arrive for that month.

    Stores value counts instead of raw rows. Baseline counts are computed once per job start.
    """

    reads = "incoming_features"
    KEY = {MONTH: "date", "feature_index": "int", "value": "double"}
    BASELINE = {"feature_index": "int", "value": "double", "baseline": "bigint"}

    def __init__(
        self,
        folder: Folder,
        baseline: DataFrame,
        settings: DriftSettings = DriftSettings(),
    ):
        super().__init__(folder)
        self.baseline, self.settings = baseline, settings
        self._counts = MergedTable(
            folder / "value_counts",
            {**self.KEY, "new": "bigint"},
            sum_by_key(*self.KEY),
        )
        self._baselines = folder / "baselines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(stream_df, "row_id").writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if months := self.count_in(batch_df, batch_id):
            self.report_on(months)

    def count_in(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Merge the batch into the stored value counts and return the affected months in order."""
        values_df = unpivot_features(
            batch_df, FEATURES, [month_start("received_at").alias(MONTH)]
        )
        batch_counts_df = materialize(
            values_df.groupBy(*self.KEY).agg(F.count("*").alias("new"))
        )
        self._counts.upsert(batch_id, batch_counts_df)
        return sorted(
            row[MONTH] for row in batch_counts_df.select(MONTH).distinct().collect()
        )

    def report_on(self, months: list[date]) -> None:
        """Test each month's accumulated counts against the current baseline and overwrite its report."""
        versions = self._baselines.finished_children()
        baseline = (
            (self._baselines / versions[-1]).read(self.BASELINE)
            if versions
            else self._first_baseline
        )
        new_counts_df = self._counts.read().filter(F.col(MONTH).isin(months))
        combined_df = baseline.withColumn(MONTH, F.explode(F.lit(months))).unionByName(
            new_counts_df, allowMissingColumns=True
        )
        counts_df = sum_by_key(*self.KEY)(combined_df.fillna(0, ["baseline", "new"]))
        drift_df = drift_from_counts(counts_df, FEATURES, [MONTH], self.settings)
        write_reports(
            drift_verdict(drift_df, [MONTH]), self.folder / "reports", [MONTH]
        )

    def move_baseline(self, step_id: str, baseline: DataFrame) -> None:
        """Persist a new baseline that survives restarts. Idempotent per step ID; IDs must sort chronologically."""
        if not (self._baselines / step_id).is_finished():
            (self._baselines / step_id).replace(self._value_counts(baseline))
            (self._baselines / step_id).mark_finished()

    @cached_property
    def _first_baseline(self) -> DataFrame:
        return materialize(self._value_counts(self.baseline))

    @staticmethod
    def _value_counts(baseline: DataFrame) -> DataFrame:
        return (
            unpivot_features(baseline, FEATURES)
            .groupBy("feature_index", "value")
            .agg(F.count("*").alias("baseline"))
        )

    def result(self) -> DataFrame:
        return read_reports(self.folder / "reports", {MONTH: "date"})


class ContinuousRetraining(StreamJob):
    """Scores incoming rows, checks for drift and retrains, so later rows are scored by the promoted model.

    Each batch is processed one month at a time, oldest first, so a backfill behaves like live processing.
    Each step logs one run with its own verdict and decision. After a promotion, the new model's training data
    becomes the baseline. `read_tables` is called for every batch to pick up new files; while the files are
    unchanged, the challenger trained on them is reused.

    A challenger must always beat the serving model here, because frequent drift check runs would soon push
    the last training run out of the lookback window and leave no champion.
    """

    reads = "incoming_features"
    COLUMNS = {
        **PREDICTIONS_SCHEMA,
        MONTH: "date",
        "verdict": "string",
        "run_id": "string",
    }

    def __init__(
        self,
        store: Folder,
        baseline: DataFrame,
        read_tables: Callable[[], CustomerTables],
        policy: RetrainingPolicy = RetrainingPolicy(),
    ):
        super().__init__(store / "streams" / "retraining")
        self.store, self.read_tables = store, read_tables
        self.policy = replace(policy, beat_serving_model=True)
        self.monitor = MonthlyDrift(self.folder / "drift", baseline, policy.drift)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(stream_df, "row_id").writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df).withColumn(MONTH, month_start("received_at"))
        tables = self.read_tables()
        model_store = ModelStore(self.store)
        fingerprint = tables.fingerprint()
        for month in self.monitor.count_in(batch_df, batch_id):
            step_id = f"{batch_id:010d}-{month}"
            output = self.folder / "predictions" / step_id
            run_id = deterministic_id("check", step_id)
            # On replay, do not rescore completed months, so they keep their original predictions and verdict.
            if not output.is_finished():
                self.monitor.report_on([month])
                verdict = (
                    self.monitor.result().filter(F.col(MONTH) == month).first().verdict
                )
                scored_df = predictions(
                    batch_df.filter(F.col(MONTH) == month), model_store.serving_model()
                )
                output.replace(
                    scored_df.select("*", *map(F.lit, (month, verdict, run_id))).toDF(
                        *self.COLUMNS
                    )
                )
                output.mark_finished()
            verdict = output.read(self.COLUMNS).first().verdict
            run = handle_drift_result(
                verdict,
                tables,
                self.store,
                self.policy,
                run_id,
                data_version=fingerprint,
            )
            if run.registered:
                self.monitor.move_baseline(
                    step_id,
                    read_feature_table(self.store, run.params["feature_edition"]),
                )

    def result(self) -> DataFrame:
        """Return each prediction with its model version, monthly drift verdict at scoring time and resulting run ID."""
        predictions_folder = self.folder / "predictions"
        paths = [
            (predictions_folder / name).path
            for name in predictions_folder.finished_children()
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(to_ddl(self.COLUMNS)).parquet(*paths)
            if paths
            else empty_table(spark, self.COLUMNS)
        )
