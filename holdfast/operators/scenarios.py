"""What-if scenarios: the highest-risk existing accounts for each plan, industry, usage band and ticket band."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import round_half_even
from holdfast.functions.risk import HIGH_RISK, LEVELS, bucket_level
from holdfast.operators.ranking import top_per_group
from holdfast.operators.vocabulary import cross_join_vocabulary
from holdfast.schemas import ACCOUNT, LABEL

NUM_MATCHES = 3

# Bin edges of the low, medium and high bands, for usage minutes and ticket counts.
USAGE_EDGES = (0, 1922, 3118, 999_999)
TICKET_EDGES = (0, 4, 6, 1000)

# Minimum mean scores for a scenario to be rated moderate or high risk.
MODERATE_RISK_THRESHOLD = 0.35
HIGH_RISK_THRESHOLD = 0.6

# Maps each scenario column to the account column it is matched against.
SCENARIO_COLUMNS = {
    "scenario_plan": "plan_tier",
    "scenario_industry": "industry",
    "scenario_usage": "usage_band",
    "scenario_tickets": "ticket_band",
}

# Match keys of each candidate pool, from the strictest to all accounts. Segment keys are dropped before band keys.
_POOL_KEYS = [
    band_keys + segment_keys
    for band_keys, segment_keys in product(
        [("usage_band", "ticket_band"), ("usage_band",), ()],
        [("plan_tier", "industry"), ("plan_tier",), ()],
    )
]


def with_bands(
    features: DataFrame,
    usage_edges: Sequence[float] = USAGE_EDGES,
    ticket_edges: Sequence[float] = TICKET_EDGES,
) -> DataFrame:
    return features.withColumns(
        {
            "usage_band": bucket_level("total_usage_minutes", usage_edges),
            "ticket_band": bucket_level("ticket_count", ticket_edges),
        }
    )


def build_scenarios(accounts: DataFrame) -> DataFrame:
    """Return the Cartesian product of the plans and industries in `accounts` with all usage and ticket bands."""
    plans, industries = (
        accounts.select(column).dropna().distinct()
        for column in ("plan_tier", "industry")
    )
    return (
        cross_join_vocabulary(plans, industries, "_index")
        .withColumn("usage_band", F.explode(F.lit(list(LEVELS))))
        .withColumn("ticket_band", F.explode(F.lit(list(LEVELS))))
        .select(
            *[F.col(column).alias(name) for name, column in SCENARIO_COLUMNS.items()]
        )
    )


def find_top_matches(
    scenarios: DataFrame, candidates: DataFrame, n: int = NUM_MATCHES
) -> DataFrame:
    """Return each scenario's top n candidates by score, from the strictest pool that has at least n.

    Falls back to all candidates if no pool is large enough. A pool is a union of groups keyed by all four
    columns, so its top n are among the top n of those groups. After one pass over the candidates, the cost
    depends only on the number of groups.
    """
    order_by = [F.desc("score"), ACCOUNT]
    top_candidates = top_per_group(
        candidates, list(SCENARIO_COLUMNS.values()), order_by, n, "match_rank"
    )
    pools = (
        top_per_group(
            _explode_pools(top_candidates), ["pool"], order_by, n, "match_rank"
        )
        .groupBy("pool")
        .agg(
            F.collect_list(F.struct("match_rank", *candidates.columns)).alias("matches")
        )
        .filter(
            (F.size("matches") == n) | (F.col("pool.relaxed") == len(_POOL_KEYS) - 1)
        )
    )
    return (
        _explode_pools(
            scenarios.withColumns(
                {column: F.col(name) for name, column in SCENARIO_COLUMNS.items()}
            )
        )
        .join(pools, "pool")
        .groupBy(*SCENARIO_COLUMNS)
        .agg(F.min_by("matches", "pool.relaxed").alias("matches"))
        .select(*SCENARIO_COLUMNS, F.inline("matches"))
    )


def summarize_scenario_risk(matches: DataFrame) -> DataFrame:
    """Aggregate each scenario's matches and derive its `profile_risk` from their mean score."""
    mean_score = round_half_even(F.avg("score"), 10)
    risk_level = (
        F.when(mean_score >= HIGH_RISK_THRESHOLD, "high")
        .when(mean_score >= MODERATE_RISK_THRESHOLD, "moderate")
        .otherwise("low")
    )
    return matches.groupBy(*SCENARIO_COLUMNS).agg(
        F.count("*").alias("match_count"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") >= HIGH_RISK).alias("high_risk_count"),
        F.count_if(F.col(LABEL).cast("boolean")).alias("churned_count"),
        risk_level.alias("profile_risk"),
    )


def _explode_pools(df: DataFrame) -> DataFrame:
    """Explode each row into its nine pools. `pool` holds the fallback level (`relaxed`) and key values (`shared`)."""
    pool_exprs = [
        f"struct({level} AS relaxed, CAST(array({', '.join(columns)}) AS array<string>) AS shared)"
        for level, columns in enumerate(_POOL_KEYS)
    ]
    return df.selectExpr("*", f"explode(array({', '.join(pool_exprs)})) AS pool")
