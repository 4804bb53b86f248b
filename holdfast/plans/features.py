"""Feature table persistence, and incremental updates of usage totals between full rebuilds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import seconds_to_minutes, null_as_zero
from holdfast.operators.features import feature_table, first_deliveries
from holdfast.operators.features.usage import subscription_accounts
from holdfast.schemas import ACCOUNT, FEATURE_TABLE_SCHEMA
from holdfast.settings import Horizon
from holdfast.sources.csv_export import read_csv, write_csv
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder, materialize

FEATURE_VERSION = "v2"


def rebuild_features(
    tables: CustomerTables, store: Folder, horizon: Horizon = Horizon()
) -> DataFrame:
    """Publish and return a new edition of the feature table. An interrupted run leaves the previous one intact."""
    return feature_editions_folder(store).publish(feature_table(tables, horizon))


def read_feature_table(store: Folder, edition: str | None = None) -> DataFrame:
    """Read the given edition of the feature table, defaulting to the latest complete one."""
    editions = feature_editions_folder(store)
    return (editions / (edition or editions.newest_edition())).read(
        FEATURE_TABLE_SCHEMA
    )


def feature_editions_folder(store: Folder) -> Folder:
    return store / "churn_features"


def snapshot_features(store: Folder, version: str = FEATURE_VERSION) -> DataFrame:
    """Write a versioned CSV snapshot of the feature table and read it back. Other versions are unaffected."""
    write_csv(read_feature_table(store), _snapshot_folder(store, version))
    return read_snapshot(store, version)


def read_snapshot(store: Folder, version: str) -> DataFrame:
    return read_csv(_snapshot_folder(store, version), FEATURE_TABLE_SCHEMA)


def _snapshot_folder(store: Folder, version: str) -> Folder:
    return store / "snapshots" / f"churn_features_{version}"


class UsageTotals:
    """Per-account usage totals, updated incrementally by merging batches in arrival order."""

    COLUMNS = {
        ACCOUNT: "string",
        "events": "bigint",
        "errors": "bigint",
        "seconds": "bigint",
        "last_usage_date": "date",
        "first_delivery": "int",
        "last_delivery": "int",
    }

    def __init__(self, store: Folder):
        folder = store / "usage_totals"
        self._loaded_ids = MergedTable(
            folder / "loaded_ids", {"usage_id": "string"}, lambda ids: ids
        )
        self._totals = MergedTable(
            folder / "totals", self.COLUMNS, partial(self._add_up, key=ACCOUNT)
        )

    def merge(self, batch_df: DataFrame, subscriptions: DataFrame) -> None:
        """Upsert a batch into the totals, skipping usage IDs already loaded. Only affected accounts are written.

        IDs count as loaded only once the batch's totals are committed, so an interrupted merge is safe to retry.
        """
        batch_id = self._totals.next_batch_id()
        loaded_ids = self._loaded_ids.read(
            before=batch_id, matching=batch_df.select("usage_id").distinct()
        )
        new_usage = materialize(
            first_deliveries(batch_df)
            .join(loaded_ids, "usage_id", "left_anti")
            .select(
                "usage_id",
                "subscription_id",
                null_as_zero("error_count").alias("errors"),
                null_as_zero("usage_duration_secs").alias("seconds"),
                F.col("usage_date").alias("last_usage_date"),
            )
        )
        increments = new_usage.selectExpr(
            "*",
            "1 AS events",
            f"{batch_id} AS first_delivery",
            f"{batch_id} AS last_delivery",
        )
        subscription_totals = self._add_up(increments, "subscription_id").join(
            subscription_accounts(subscriptions), "subscription_id"
        )
        self._loaded_ids.upsert(batch_id, new_usage)
        self._totals.upsert(batch_id, self._add_up(subscription_totals, ACCOUNT))

    def read(self) -> DataFrame:
        """Return the totals, with the `merge_action` that the latest batch applied to each account."""
        last_batch_id = self._totals.next_batch_id() - 1
        merge_action = F.when(
            F.col("first_delivery") == last_batch_id, "inserted"
        ).when(F.col("last_delivery") == last_batch_id, "updated")
        return self._totals.read().select(
            ACCOUNT,
            F.col("events").alias("total_usage_events"),
            F.col("errors").alias("total_errors"),
            seconds_to_minutes("seconds").alias("total_usage_minutes"),
            "last_usage_date",
            merge_action.otherwise("unchanged").alias("merge_action"),
        )

    @staticmethod
    def _add_up(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            *[F.sum(name).alias(name) for name in ("events", "errors", "seconds")],
            F.max("last_usage_date").alias("last_usage_date"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
