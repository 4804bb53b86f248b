"""Streaming ingestion of usage records and incremental updates of usage features."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.operators.features.usage import (
    SUM_EXPRESSIONS,
    DISTINCT_COUNTS,
    USAGE_INPUT_COLUMNS,
    features_from_totals,
    first_deliveries,
    usage_with_accounts,
    with_periods,
)
from holdfast.operators.ranking import keep_first, deduplicate_by_key
from holdfast.operators.records import deduplicate_valid_records, cast_records
from holdfast.schemas import ACCOUNT, DELIVERY_ORDER, USAGE, USAGE_FEATURES
from holdfast.session import run_concurrently
from holdfast.settings import Horizon
from holdfast.sources.merged_table import MergedTable, sum_by_key
from holdfast.storage import Folder, materialize
from holdfast.streaming.job import StreamJob


class UsageIngest(StreamJob):
    """Keeps the earliest valid CSV record per usage ID, even when records arrive out of order."""

    reads = "csv_records"
    REFUSED = {
        "record_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
        "reason": "string",
    }

    def __init__(self, folder: Folder):
        super().__init__(folder)
        keep_earliest = partial(keep_first, order=["record_id"])
        columns = {**USAGE.columns, "record_id": "bigint"}
        self._usage = MergedTable(
            folder / "usage", columns, partial(keep_earliest, by=[USAGE.key])
        )
        self._refused = MergedTable(
            folder / "refused", self.REFUSED, partial(keep_earliest, by=["record_id"])
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(
            F.col("source_table") == USAGE.name
        ).writeStream.foreachBatch(self.process)

    def process(self, csv_records_df: DataFrame, batch_id: int) -> None:
        typed_df = materialize(cast_records(csv_records_df, USAGE))
        self._refused.upsert(
            batch_id,
            deduplicate_by_key(typed_df.filter(F.isnotnull("reason")), "record_id"),
        )
        self._usage.upsert(batch_id, deduplicate_valid_records(typed_df, USAGE))

    def result(self) -> DataFrame:
        return self._usage.read()

    def refused(self) -> DataFrame:
        return self._refused.read()


class UsageFeatures(StreamJob):
    """Maintains usage features per account, recomputing only the accounts affected by each batch.

    Stores the deduplicated row for each usage ID, plus aggregates by (account, day) and (account, feature).
    If an earlier delivery of an ID arrives late, the stored row is retracted from the aggregates and the
    earlier one is added. Sets of days and features would not support retraction. Aggregates are specific to a
    horizon, so each horizon has its own folder and starts from the beginning of the stream.
    """

    reads = "feature_usage"
    COUNTED = {
        "usage_id": "string",
        DELIVERY_ORDER: "bigint",
        ACCOUNT: "string",
        **{name: USAGE.columns[name] for name in USAGE_INPUT_COLUMNS},
    }
    TALLY_KEY = {
        ACCOUNT: "string",
        "is_day": "boolean",
        "usage_date": "date",
        "feature_name": "string",
    }

    def __init__(
        self, folder: Folder, subscriptions: DataFrame, horizon: Horizon = Horizon()
    ):
        super().__init__(folder / f"{horizon.window_days}_days_to_{horizon.as_of}")
        self.subscriptions = subscriptions
        self.horizon = horizon
        self._counted = MergedTable(
            self.folder / "counted", self.COUNTED, first_deliveries
        )
        self._tallies = MergedTable(
            self.folder / "tallies",
            self.TALLY_KEY | dict.fromkeys(SUM_EXPRESSIONS, "bigint"),
            sum_by_key(*self.TALLY_KEY),
        )
        self._features = MergedTable(
            self.folder / "features",
            {ACCOUNT: "string", **USAGE_FEATURES, "batch_id": "bigint"},
            partial(keep_first, by=[ACCOUNT], order=[F.desc("batch_id")]),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, usage_df: DataFrame, batch_id: int) -> None:
        columns = ["usage_id", DELIVERY_ORDER, *USAGE_INPUT_COLUMNS]
        incoming_df = materialize(
            usage_with_accounts(usage_df, self.subscriptions, columns, "left").select(
                *self.COUNTED
            )
        )
        existing_df = materialize(
            self._counted.read(before=batch_id, matching=incoming_df.select("usage_id"))
        )
        upserts_df = incoming_df.join(
            existing_df.select("usage_id", F.struct("*").alias("displaced")),
            "usage_id",
            "left",
        ).filter(f"displaced IS NULL OR {DELIVERY_ORDER} < displaced.{DELIVERY_ORDER}")
        deltas_df = upserts_df.selectExpr(*self.COUNTED, "1L AS sign").union(
            upserts_df.selectExpr("displaced.*", "-1L")
        )
        writes = [
            (self._counted, upserts_df),
            (self._tallies, self._tally(deltas_df.filter(F.isnotnull(ACCOUNT)))),
        ]
        run_concurrently(
            self.folder.spark,
            [
                partial(table.upsert, batch_id, changes_df)
                for table, changes_df in writes
            ],
        )

        affected_accounts_df = (
            incoming_df.select(ACCOUNT).union(existing_df.select(ACCOUNT)).distinct()
        )
        features_df = features_from_totals(
            self._totals(self._tallies.read(matching=affected_accounts_df)),
            self.horizon,
        )
        self._features.upsert(
            batch_id, features_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self._features.read().filter("total_usage_events > 0").drop("batch_id")

    def _tally(self, deltas_df: DataFrame) -> DataFrame:
        groups = with_periods(deltas_df, self.horizon).groupingSets(
            [[ACCOUNT, "usage_date"], [ACCOUNT, "feature_name"]],
            ACCOUNT,
            "usage_date",
            "feature_name",
        )
        sums = [
            F.expr(f"sum(sign * {sql}) AS {name}")
            for name, sql in SUM_EXPRESSIONS.items()
        ]
        return groups.agg(F.expr("grouping(usage_date) = 0 AS is_day"), *sums)

    @staticmethod
    def _totals(aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy(ACCOUNT).agg(
            F.expr("max(usage_date) FILTER (WHERE events > 0) AS last_day"),
            *[
                F.expr(f"sum({name}) FILTER (WHERE is_day) AS {name}")
                for name in SUM_EXPRESSIONS
            ],
            *[F.expr(f"{sql} AS {name}") for name, sql in DISTINCT_COUNTS.items()],
        )
