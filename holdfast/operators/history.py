"""The source tables as they stood at the end of a past day."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.features import first_deliveries
from holdfast.operators.features.usage import OWNED_SINCE, join_usage_to_accounts
from holdfast.operators.ranking import keep_first
from holdfast.schemas import ACCOUNT, LABEL
from holdfast.session import run_concurrently
from holdfast.sources.tables import CustomerTables
from holdfast.storage import stage_parquet_zstd

VERSIONED_COLUMNS = ("plan_tier", "seats", "is_trial", LABEL)
TICKET_CLOSURE_COLUMNS = ("closed_at", "resolution_time_hours", "satisfaction_score")


def versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each account's latest version on or before `as_of_date`, breaking ties by highest `change_id`."""
    versions_df = history.filter(F.col("valid_from") <= as_of_date)
    return keep_first(
        versions_df, [ACCOUNT], [F.desc("valid_from"), F.desc("change_id")]
    ).select(ACCOUNT, *VERSIONED_COLUMNS)


def materialize_by_account(tables: CustomerTables) -> CustomerTables:
    """Materialize the date-independent shuffles for reuse when building features for multiple dates.

    Usage is deduplicated and joined to accounts, and each activity table is clustered by account. Partial aggregation
    then reduces an account to about one row during the scan. Heavily skewed accounts still span many files.
    """

    def stage_by_account(df: DataFrame) -> DataFrame:
        return stage_parquet_zstd(
            df.hint("rebalance", F.col(ACCOUNT)).sortWithinPartitions(ACCOUNT),
            "activity",
        )

    activity_dfs = (
        tables.subscriptions,
        join_usage_to_accounts(tables.usage, tables.subscriptions),
        tables.tickets,
    )
    staged_dfs = run_concurrently(
        tables.accounts.sparkSession,
        [partial(stage_by_account, df) for df in activity_dfs],
    )
    return CustomerTables(tables.accounts, *staged_dfs)


def tables_as_of(
    tables: CustomerTables, history: DataFrame, as_of_date: date
) -> CustomerTables:
    """Return a snapshot as of `as_of_date`, excluding later activity and accounts that had no version yet.

    Rows with null dates are kept. Tickets closed later appear open. End dates are kept because they are agreed in advance.
    """

    def is_null_or_within_cutoff(column: str) -> Column:
        return F.isnull(column) | (F.col(column).cast("date") <= as_of_date)

    closure_exprs = {
        name: F.when(is_null_or_within_cutoff("closed_at"), F.col(name))
        for name in TICKET_CLOSURE_COLUMNS
    }
    usage = first_deliveries(tables.usage).filter(
        is_null_or_within_cutoff("usage_date")
    )
    return CustomerTables(
        tables.accounts.drop(*VERSIONED_COLUMNS).join(
            versions_as_of(history, as_of_date), ACCOUNT
        ),
        tables.subscriptions.filter(is_null_or_within_cutoff("start_date")),
        (
            usage.filter(is_null_or_within_cutoff(OWNED_SINCE))
            if OWNED_SINCE in usage.columns
            else usage
        ),
        tables.tickets.filter(is_null_or_within_cutoff("submitted_at")).withColumns(
            closure_exprs
        ),
    )
