"""Per-account features derived from product usage, the largest and most skewed table.

Rows are first aggregated to per-account totals: the sums of `SUM_EXPRESSIONS`, `last_day`, and five distinct
counts. Features are computed from those totals with expressions shared by the batch and streaming jobs.
"""

from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import (
    seconds_to_minutes,
    safe_divide,
    round_half_even,
    trend_ratio,
    zero_as_null,
)
from holdfast.functions.encoding import typed_literal
from holdfast.functions.periods import days_since, is_older, is_recent
from holdfast.operators.ranking import keep_first
from holdfast.operators.reshape import alias_columns
from holdfast.operators.skew import (
    SparseLookup,
    estimate_frequent_values,
    find_hot_keys,
    salted_join,
)
from holdfast.schemas import ACCOUNT, DELIVERY_ORDER, USAGE_FEATURES
from holdfast.settings import Horizon

USAGE_TREND_CAP = 5.0

# Usage columns that the features depend on.
USAGE_INPUT_COLUMNS = (
    "usage_date",
    "feature_name",
    "usage_count",
    "usage_duration_secs",
    "error_count",
    "is_beta_feature",
)

# Subscription start date column, present only in the output of `join_usage_to_accounts`.
OWNED_SINCE = "owned_since"

# Row-level SQL expressions summed per account. Requires the period flags added by `with_periods`.
SUM_EXPRESSIONS = {
    "events": "1",
    "seconds": "coalesce(usage_duration_secs, 0)",
    "errors": "coalesce(error_count, 0)",
    "uses": "coalesce(usage_count, 0)",
    "rows_with_uses": "if(usage_count IS NULL, 0, 1)",
    "beta_rows": "if(is_beta_feature, 1, 0)",
    "rows_with_beta_flag": "if(is_beta_feature IS NULL, 0, 1)",
    "recent_events": "if(is_recent, 1, 0)",
    "recent_seconds": "if(is_recent, coalesce(usage_duration_secs, 0), 0)",
    "recent_errors": "if(is_recent, coalesce(error_count, 0), 0)",
    "older_events": "if(is_older, 1, 0)",
    "older_seconds": "if(is_older, coalesce(usage_duration_secs, 0), 0)",
}

# Distinct counts over rows pre-aggregated by either (account, day) or (account, feature).
DISTINCT_COUNTS = {
    "days": "count(usage_date) FILTER (WHERE events > 0)",
    "recent_days": "count(usage_date) FILTER (WHERE recent_events > 0)",
    "features": "count(feature_name) FILTER (WHERE events > 0)",
    "recent_features": "count(feature_name) FILTER (WHERE recent_events > 0)",
    "older_features": "count(feature_name) FILTER (WHERE older_events > 0)",
}
_DISTINCT_COUNT_FEATURES = {
    "unique_features_used",
    "avg_daily_usage_mins",
    "recent_features_used",
    "recent_avg_daily_mins",
    "feature_diversity_trend",
}

# Bitmaps index common features by 1-based `feature_rank`, and days around the horizon by `day_offset`
# from the start of the recent period. Values outside the bitmaps are treated as rare.
_COMMON_FEATURES = 64
_DAY_BLOCKS = range(-12, 3)
_FEATURE_BIT = "if(feature_rank > 0, 1L << int(feature_rank - 1), 0)"
_DAY_BITS = {
    block: f"if(day_offset >> 6 = {block}, 1L << (day_offset & 63), 0)"
    for block in _DAY_BLOCKS
}
_RARE_FEATURE = "if(feature_rank = 0, feature_name, NULL)"
_RARE_DAY = f"if(day_offset >> 6 BETWEEN {_DAY_BLOCKS[0]} AND {_DAY_BLOCKS[-1]}, NULL, usage_date)"

# Row-level expressions for the 64-bit words that make up each distinct count's bitmap.
_BITMAP_WORDS = {
    "days": list(_DAY_BITS.values()),
    "recent_days": [bit for block, bit in _DAY_BITS.items() if block >= 0],
    "features": [_FEATURE_BIT],
    "recent_features": [f"if(is_recent, {_FEATURE_BIT}, 0)"],
    "older_features": [f"if(is_older, {_FEATURE_BIT}, 0)"],
}


def first_deliveries(usage: DataFrame) -> DataFrame:
    """Deduplicate by usage ID, keeping the first delivery. Input without a delivery order is assumed unique."""
    if DELIVERY_ORDER not in usage.columns:
        return usage
    # IDs share a prefix, so sorting by their hash first is much cheaper.
    return keep_first(usage, [F.xxhash64("usage_id"), "usage_id"], [DELIVERY_ORDER])


def subscription_accounts(subscriptions: DataFrame, *extra_columns: str) -> DataFrame:
    return subscriptions.select("subscription_id", ACCOUNT, *extra_columns).filter(
        F.isnotnull(ACCOUNT)
    )


def usage_with_accounts(
    usage: DataFrame,
    subscriptions: DataFrame,
    columns: Collection[str],
    how: str = "inner",
    shares: dict | None = None,
    subscription_columns: Collection[str] = (),
) -> DataFrame:
    """Return deduplicated usage `columns` with subscription and account IDs, dropping unmatched rows by default.

    Pass `shares` to reuse subscription frequencies already computed by `estimate_frequent_values`.
    """
    # Keep `usage_id` until the join so that events with identical measures are spread across salt buckets.
    deduplicated_df = first_deliveries(usage).select(
        *dict.fromkeys(["subscription_id", "usage_id", *columns])
    )
    hot_keys = find_hot_keys(usage, "subscription_id", shares)
    joined_df = salted_join(
        deduplicated_df,
        subscription_accounts(subscriptions, *subscription_columns),
        "subscription_id",
        how,
        hot_keys,
    )
    return joined_df.select("subscription_id", *columns, ACCOUNT, *subscription_columns)


def join_usage_to_accounts(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Pre-join usage to accounts so that `usage_features` can skip the join at any horizon.

    Duplicate IDs are rare, so deduplication only sorts rows whose ID hash occurs more than once.
    """
    [frequent_subscriptions] = estimate_frequent_values(usage, ["subscription_id"])
    if DELIVERY_ORDER in usage.columns:
        hashed_df = usage.withColumn("id_hash", F.xxhash64("usage_id"))
        duplicate_lookup = SparseLookup.of_repeats(hashed_df, "id_hash")
        usage = (
            duplicate_lookup.unmatched(hashed_df)
            .unionByName(first_deliveries(duplicate_lookup.matched(hashed_df)))
            .drop(DELIVERY_ORDER)
        )
    joined_df = usage_with_accounts(
        usage,
        subscriptions,
        USAGE_INPUT_COLUMNS,
        shares=frequent_subscriptions,
        subscription_columns=["start_date"],
    )
    return joined_df.select(
        ACCOUNT, F.col("start_date").alias(OWNED_SINCE), *USAGE_INPUT_COLUMNS
    )


def with_periods(df: DataFrame, horizon: Horizon) -> DataFrame:
    usage_date = F.col("usage_date")
    return df.withColumns(
        {
            "is_recent": is_recent(usage_date, horizon),
            "is_older": is_older(usage_date, horizon),
        }
    )


def usage_features(
    usage: DataFrame,
    subscriptions: DataFrame,
    horizon: Horizon = Horizon(),
    features: Collection[str] = USAGE_FEATURES,
) -> DataFrame:
    """Compute the requested features for each account with usage. Recent features are null without recent usage.

    If only recent features are requested, only recent rows are joined and only their accounts are returned.
    """
    scope = (
        is_recent("usage_date", horizon)
        if all(name.startswith("recent_") for name in features)
        else F.lit(True)
    )
    can_preaggregate = (
        OWNED_SINCE not in usage.columns
        and _DISTINCT_COUNT_FEATURES.isdisjoint(features)
    )
    aggregate_totals = (
        _aggregate_sums if can_preaggregate else _aggregate_sums_and_distinct_counts
    )
    return features_from_totals(
        aggregate_totals(usage, subscriptions, horizon, scope), horizon, features
    )


def features_from_totals(
    totals: DataFrame, horizon: Horizon, features: Collection[str] = USAGE_FEATURES
) -> DataFrame:
    has_recent_usage = F.col("recent_events") > 0
    total_minutes = seconds_to_minutes("seconds")
    recent_minutes = F.when(has_recent_usage, seconds_to_minutes("recent_seconds"))
    recent_feature_count = F.when(has_recent_usage, F.col("recent_features"))
    feature_exprs = {
        "total_usage_events": F.col("events"),
        "avg_usage_count": F.try_divide("uses", "rows_with_uses"),
        "unique_features_used": F.col("features"),
        "total_errors": F.col("errors"),
        "beta_feature_ratio": F.try_divide("beta_rows", "rows_with_beta_flag"),
        "total_usage_minutes": total_minutes,
        "error_rate": round_half_even(F.try_divide("errors", "events"), 4),
        "avg_daily_usage_mins": round_half_even(safe_divide(total_minutes, "days"), 2),
        "recent_usage_events": zero_as_null("recent_events"),
        "recent_features_used": recent_feature_count,
        "recent_usage_minutes": recent_minutes,
        "recent_error_rate": round_half_even(
            F.try_divide("recent_errors", "recent_events"), 4
        ),
        "recent_avg_daily_mins": round_half_even(
            F.try_divide(recent_minutes, "recent_days"), 2
        ),
        "days_since_last_usage": days_since("last_day", horizon),
        "usage_trend_ratio": trend_ratio(
            recent_minutes, F.col("older_seconds") / 60, USAGE_TREND_CAP
        ),
        "feature_diversity_trend": trend_ratio(
            recent_feature_count, "older_features", USAGE_TREND_CAP
        ),
    }
    return totals.select(ACCOUNT, *alias_columns(feature_exprs, features))


def _aggregate_sums(
    usage: DataFrame, subscriptions: DataFrame, horizon: Horizon, scope: Column
) -> DataFrame:
    """Sum usage per account, pre-aggregating by subscription to avoid skew and an extra shuffle in the join."""
    return (
        with_periods(first_deliveries(usage).filter(scope), horizon)
        .groupBy("subscription_id")
        .agg(
            F.expr("max(usage_date) AS last_day"),
            *[F.expr(f"sum({sql}) AS {name}") for name, sql in SUM_EXPRESSIONS.items()],
        )
        .join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy(ACCOUNT)
        .agg(
            F.expr("max(last_day) AS last_day"),
            *[F.expr(f"sum({name}) AS {name}") for name in SUM_EXPRESSIONS],
        )
    )


def _aggregate_sums_and_distinct_counts(
    usage: DataFrame, subscriptions: DataFrame, horizon: Horizon, scope: Column
) -> DataFrame:
    """Compute per-account sums and exact distinct counts at about the cost of sums, without in-memory sets.

    Sums and bitmaps let partial aggregation reduce an account to one small row before the shuffle. Rows with a
    rare feature or day are also replicated into one group per value, and those groups add to the bitmap counts.
    """
    if OWNED_SINCE in usage.columns:
        joined_df, [frequent_features] = usage, estimate_frequent_values(
            usage, ["feature_name"]
        )
    else:
        frequent_subscriptions, frequent_features = estimate_frequent_values(
            usage, ["subscription_id", "feature_name"]
        )
        joined_df = usage_with_accounts(
            usage, subscriptions, USAGE_INPUT_COLUMNS, shares=frequent_subscriptions
        )
    bitmap_features = typed_literal(
        list(frequent_features)[:_COMMON_FEATURES], "array<string>"
    )
    exploded_df = (
        with_periods(joined_df.filter(scope), horizon)
        .withColumn(
            "feature_rank", F.array_position(bitmap_features, F.col("feature_name"))
        )
        .withColumn(
            "day_offset", horizon.window_days - days_since("usage_date", horizon)
        )
        .withColumn(
            "is_rare", F.expr(f"{_RARE_FEATURE} IS NOT NULL OR {_RARE_DAY} IS NOT NULL")
        )
        .withColumn("copy", F.expr("explode(if(is_rare, array(0, 1, 2), array(0)))"))
    )
    word_columns = {
        word: f"word_{index}"
        for index, word in enumerate(chain(*_BITMAP_WORDS.values()))
    }
    grouped_df = exploded_df.groupBy(
        ACCOUNT,
        "copy",
        F.expr(f"if(copy = 1, {_RARE_FEATURE}, NULL) AS feature_name"),
        F.expr(f"if(copy = 2, {_RARE_DAY}, NULL) AS usage_date"),
    ).agg(
        F.expr("max(usage_date) AS last_day"),
        *[F.expr(f"sum({sql}) AS {name}") for name, sql in SUM_EXPRESSIONS.items()],
        *[
            F.expr(f"bit_or({word}) AS {column}")
            for word, column in word_columns.items()
        ],
    )
    bit_count_sql = {
        name: " + ".join(
            f"bit_count(bit_or({word_columns[word]}))" for word in _BITMAP_WORDS[name]
        )
        for name in _BITMAP_WORDS
    }
    return grouped_df.groupBy(ACCOUNT).agg(
        F.expr("max(last_day) AS last_day"),
        *[
            F.expr(f"sum({name}) FILTER (WHERE copy = 0) AS {name}")
            for name in SUM_EXPRESSIONS
        ],
        *[
            F.expr(f"{bit_count_sql[name]} + {rare_count_sql} AS {name}")
            for name, rare_count_sql in DISTINCT_COUNTS.items()
        ],
    )
