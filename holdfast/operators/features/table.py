"""The feature table: one row per account, without nulls."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import clip, per_unit, safe_divide, round_half_even
from holdfast.operators.features.accounts import account_features
from holdfast.operators.features.billing import billing_features
from holdfast.operators.features.support import support_features
from holdfast.operators.features.usage import usage_features
from holdfast.schemas import (
    ACCOUNT,
    BILLING_FEATURES,
    FEATURE_TABLE_SCHEMA,
    SUPPORT_FEATURES,
    USAGE_FEATURES,
)
from holdfast.settings import Horizon
from holdfast.sources.tables import CustomerTables
from holdfast.storage import stage_parquet

INTERACTION_INPUTS = {
    "frustration_score": {"total_usage_minutes", "ticket_count"},
    "revenue_risk_score": {"avg_mrr", "usage_trend_ratio"},
    "tickets_per_tenure_day": {"ticket_count", "tenure_days"},
    "usage_per_seat": {"total_usage_minutes", "seats"},
}


def feature_table(
    tables: CustomerTables,
    horizon: Horizon = Horizon(),
    columns: Sequence[str] = tuple(FEATURE_TABLE_SCHEMA)[1:],
) -> DataFrame:
    """Build one row per account with the requested columns (by default, the label and all 68 features).

    Nulls are filled with 0, meaning "no activity" for a feature and "not churned" for the label.
    Source tables and aggregates that the requested columns do not need are skipped.
    """
    interactions = [name for name in columns if name in INTERACTION_INPUTS]
    required_columns = set(columns).union(
        *[INTERACTION_INPUTS[name] for name in interactions]
    )
    feature_groups = [
        (BILLING_FEATURES, partial(billing_features, tables.subscriptions)),
        (USAGE_FEATURES, partial(usage_features, tables.usage, tables.subscriptions)),
        (SUPPORT_FEATURES, partial(support_features, tables.tickets)),
    ]
    df = account_features(tables.accounts, horizon)
    for group_features, build_features in feature_groups:
        if selected_features := [
            name for name in group_features if name in required_columns
        ]:
            df = df.join(build_features(horizon, selected_features), ACCOUNT, "left")
    df = df.selectExpr(
        ACCOUNT,
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in df.columns
            if name in required_columns
        ],
    )
    return with_interactions(df, interactions).select(ACCOUNT, *columns)


def with_interactions(
    df: DataFrame, names: Collection[str] = tuple(INTERACTION_INPUTS)
) -> DataFrame:
    """Add interaction features across usage, support and billing, skipping any with missing input columns.

    Two of them are scaled by table-wide maximums, so call this before filtering accounts.
    The input is staged to Parquet because it is read for those maximums and again for the result.
    """
    names = [name for name in names if INTERACTION_INPUTS[name].issubset(df.columns)]
    if not names:
        return df
    df = stage_parquet(df, "features")

    def scale_by_max(column: str) -> Column:
        return safe_divide(column, df.select(F.max(column)).scalar() + 1)

    expr_builders = {
        "frustration_score": lambda: round_half_even(
            (1 - scale_by_max("total_usage_minutes")) * scale_by_max("ticket_count"), 4
        ),
        "revenue_risk_score": lambda: round_half_even(
            scale_by_max("avg_mrr") * (1 - clip("usage_trend_ratio", 0.0, 1.0)), 4
        ),
        "tickets_per_tenure_day": lambda: round_half_even(
            per_unit("ticket_count", "tenure_days"), 6
        ),
        "usage_per_seat": lambda: round_half_even(
            per_unit("total_usage_minutes", "seats"), 2
        ),
    }
    return df.withColumns({name: expr_builders[name]() for name in names})
