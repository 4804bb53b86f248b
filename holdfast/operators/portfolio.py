"""Churn risk views across the customer base, built from accounts with a logged or newly computed `score`."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal, quote_identifier
from holdfast.functions.risk import LEVELS, bulk_risk_level
from holdfast.operators.ranking import keep_first, rank_all
from holdfast.schemas import ACCOUNT, FEATURES, LABEL

HISTOGRAM_BINS = 20


@dataclass(frozen=True)
class CustomerFilter:
    """Filter by risk level, industry and plan. None allows any non-null value; nulls are always excluded."""

    risk_levels: Collection[str] | None = None
    industries: Collection[str] | None = None
    plans: Collection[str] | None = None

    def apply(self, customers: DataFrame) -> DataFrame:
        filters = {
            "risk_level": self.risk_levels,
            "industry": self.industries,
            "plan_tier": self.plans,
        }
        for column, allowed_values in filters.items():
            customers = customers.filter(
                F.isnotnull(column)
                if allowed_values is None
                else F.col(column).isin(*allowed_values)
            )
        return customers


def latest_scores(score_log: DataFrame, by: Sequence[str] = (ACCOUNT,)) -> DataFrame:
    """Return the latest non-null score per `by` group (account by default), breaking ties by highest `score_id`."""
    valid_df = score_log.filter(F.isnotnull("score") & F.isnotnull(ACCOUNT))
    return keep_first(valid_df, by, [F.desc("scored_at"), F.desc("score_id")])


def with_latest_score(
    accounts: DataFrame, score_log: DataFrame, how: str = "inner"
) -> DataFrame:
    return accounts.join(
        latest_scores(score_log).select(ACCOUNT, "score"), ACCOUNT, how
    )


def known_outcomes(accounts: DataFrame) -> DataFrame:
    return accounts.select(ACCOUNT, LABEL).filter(F.isnotnull(LABEL))


def labelled_scores(score_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join the latest score per account and run to the account's label, excluding unlabelled accounts."""
    latest_df = latest_scores(score_log, [ACCOUNT, "run_id"]).select(
        "run_id", ACCOUNT, "score"
    )
    return latest_df.join(known_outcomes(accounts), ACCOUNT)


def summary_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the total, high-risk and medium-risk customer counts and the actual churn rate."""
    return scored_df.agg(
        F.count("*").alias("total_customers"),
        _count_risk_level("high").alias("high_risk"),
        _count_risk_level("medium").alias("medium_risk"),
        F.avg(F.col(LABEL).cast("int")).alias("actual_churn_rate"),
    )


def level_counts(scored_df: DataFrame, segment_column: str) -> DataFrame:
    """Count accounts per non-null segment and risk level, including zero counts."""
    counts_df = (
        scored_df.filter(F.isnotnull(segment_column))
        .groupBy(segment_column)
        .agg(*map(_count_risk_level, LEVELS))
    )
    return counts_df.unpivot(
        segment_column, list(LEVELS), "risk_level", "account_count"
    )


def ranked_levels(scored_df: DataFrame) -> DataFrame:
    """Rank the three risk levels by descending account count, with the lower level first on ties."""
    level_structs = [
        F.struct(
            F.col(level).alias("account_count"),
            F.lit(-position),
            F.lit(level).alias("risk_level"),
        )
        for position, level in enumerate(LEVELS)
    ]
    return (
        scored_df.agg(*map(_count_risk_level, LEVELS))
        .select(
            F.posexplode(F.sort_array(F.array(*level_structs), asc=False)).alias(
                "position", "level"
            )
        )
        .selectExpr(
            "level.risk_level", "level.account_count", "position + 1 AS size_rank"
        )
    )


def score_histogram(scored_df: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count accounts in equal-width bins over [0, 1], including empty bins.

    Each bin includes its lower edge, and the last bin also includes 1.
    """
    score = F.col("score")
    # Compare against the nearest edge so that floating-point error in the product cannot put a score in the wrong bin.
    nearest_edge = F.rint(score * num_bins).cast("int")
    bin_index = F.least(
        nearest_edge - (score < nearest_edge / num_bins).cast("int"),
        F.lit(num_bins - 1),
    )
    all_bins_df = scored_df.sparkSession.range(0, num_bins, numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    return (
        scored_df.select(bin_index.alias("bin_index"), score)
        .union(all_bins_df)
        .groupBy("bin_index")
        .agg(
            (F.col("bin_index") / num_bins).alias("lower_edge"),
            ((F.col("bin_index") + 1) / num_bins).alias("upper_edge"),
            F.count(score).alias("account_count"),
        )
    )


def outreach_list(
    scored_df: DataFrame, customer_filter: CustomerFilter = CustomerFilter()
) -> DataFrame:
    """Return all matching customers with their `risk_level` and a 1-based `risk_rank` by descending score."""
    customers = customer_filter.apply(
        scored_df.withColumn("risk_level", bulk_risk_level("score"))
    )
    return rank_all(customers, [F.desc("score"), ACCOUNT], "risk_rank").select(
        "risk_rank", *customers.columns
    )


def segments(accounts: DataFrame, min_accounts: int) -> DataFrame:
    """Count accounts per plan and industry, flagging segments with at least `min_accounts` as comparable.

    Industries are indexed by name within each plan.
    """
    counts_df = (
        accounts.dropna(subset=["plan_tier", "industry"])
        .groupBy("plan_tier", "industry")
        .count()
    )
    return counts_df.select(
        "plan_tier",
        "industry",
        (
            F.row_number().over(Window.partitionBy("plan_tier").orderBy("industry")) - 1
        ).alias("industry_index"),
        F.col("count").alias("account_count"),
        (F.col("count") >= min_accounts).alias("enough_matches"),
    )


def largest_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rank each account's non-zero features by descending value and then name, using a per-row array sort."""
    names = sorted(features)
    # Zeros become null and come last in the descending sort. Negating the index breaks ties by ascending name.
    entries = (
        f"struct(nullif(double({quote_identifier(name)}), 0D) AS value, {-index} AS negated)"
        for index, name in enumerate(names)
    )
    sorted_entries = F.sort_array(F.expr(f"array({', '.join(entries)})"), asc=False)
    ranked_df = df.select(
        ACCOUNT, F.posexplode(sorted_entries).alias("position", "entry")
    )
    return ranked_df.filter("entry.value IS NOT NULL").select(
        ACCOUNT,
        typed_literal(names, "array<string>")[-F.col("entry.negated")].alias("feature"),
        F.col("entry.value").alias("feature_value"),
        (F.col("position") + 1).alias("value_rank"),
    )


def _count_risk_level(level: str) -> Column:
    return F.count_if(bulk_risk_level("score") == level).alias(level)
