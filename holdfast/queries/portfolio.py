"""Queries for portfolio churn risk: overviews, customer lists and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import prediction_columns
from holdfast.operators import portfolio, scenarios
from holdfast.operators.features import feature_table
from holdfast.operators.portfolio import CustomerFilter
from holdfast.plans import reporting
from holdfast.plans.features import rebuild_features
from holdfast.plans.reporting import KEY_FEATURES
from holdfast.queries.inputs import (
    baseline_rows,
    build_current_portfolio,
    load_latest_model,
    create_store_with_history,
)
from holdfast.schemas import ACCOUNT, ACCOUNTS, INDUSTRIES, LABEL, PLAN_TIERS
from holdfast.sources.tables import CustomerTables, loaded_table_folder, read_table
from holdfast.storage import scratch_folder

OUTREACH_FILTER = CustomerFilter(
    risk_levels=("high", "medium"), industries=INDUSTRIES, plans=PLAN_TIERS
)


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accounts with the serving model, write the overview tables, and return the summary metrics."""
    customers = build_current_portfolio(spark, data_dir)
    return reporting.write_overview(
        customers, load_latest_model(spark, data_dir), scratch_folder(spark, "store")
    )


def export_customer_risk(
    spark: SparkSession, data_dir: str, chosen: CustomerFilter = CustomerFilter()
) -> DataFrame:
    """Score customers, export their predictions and four key features to CSV, and read the export back."""
    customers = build_current_portfolio(spark, data_dir)
    return reporting.export_customers(
        customers,
        load_latest_model(spark, data_dir),
        scratch_folder(spark, "store"),
        chosen,
    )


def customer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lookup details: unique display name, profile, key features, prediction and churn label."""
    customers = build_current_portfolio(spark, data_dir)
    scored = reporting.score_portfolio(
        customers, load_latest_model(spark, data_dir), keep=KEY_FEATURES
    )
    display_name = F.concat_ws(
        " ", "account_name", F.format_string("(%s)", ACCOUNT)
    ).alias("customer_label")
    return customers.accounts.join(scored, ACCOUNT).select(
        ACCOUNT,
        display_name,
        "plan_tier",
        "industry",
        "country",
        "seats",
        *KEY_FEATURES,
        *prediction_columns("score"),
        LABEL
    )


def lookup_stored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table once, then use it to look up and score customers with an open ticket."""
    store = create_store_with_history(spark, data_dir)
    tables = CustomerTables.delivered(spark, data_dir)
    loaded_table_folder(store, ACCOUNTS).replace(tables.accounts)
    rebuild_features(tables, store)
    return reporting.look_up_accounts(
        store, tables.tickets.filter(F.isnull("closed_at"))
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by risk level, using each account's latest logged score."""
    return portfolio.ranked_levels(_read_scored_accounts(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the accounts' latest logged scores with 20 equal-width bins."""
    return portfolio.score_histogram(_read_scored_accounts(spark, data_dir))


def risk_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by industry and risk level, using each account's latest logged score."""
    return portfolio.level_counts(
        _read_scored_accounts(spark, data_dir, "left"), "industry"
    )


def rank_customers(
    spark: SparkSession, data_dir: str, chosen: CustomerFilter = OUTREACH_FILTER
) -> DataFrame:
    """Build the outreach list by ranking the filtered customers by their latest logged score."""
    scored = _read_scored_accounts(spark, data_dir).select(
        ACCOUNT, "account_name", "industry", "plan_tier", "score"
    )
    return portfolio.outreach_list(scored, chosen)


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plan and industry segments, flagging those with enough customers for a full set of scenario matches."""
    return portfolio.segments(
        read_table(spark, data_dir, "accounts"), scenarios.NUM_MATCHES
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled account's non-zero features, largest first."""
    return portfolio.largest_features(baseline_rows(spark, data_dir))


def profile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's usage minutes and ticket count, each binned into a low, medium or high band."""
    tables = CustomerTables.delivered(spark, data_dir)
    return scenarios.with_bands(
        feature_table(tables, columns=["total_usage_minutes", "ticket_count"])
    )


def scenario_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's top three accounts by logged score, relaxing the criteria if too few match."""
    return _find_scenario_matches(spark, data_dir).select(
        *scenarios.SCENARIO_COLUMNS, "match_rank", ACCOUNT, "account_name", "score"
    )


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's risk rating, based on its top matching accounts."""
    return scenarios.summarize_scenario_risk(_find_scenario_matches(spark, data_dir))


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features of each scenario's three highest-risk matches, as scored by the serving model."""
    customers = build_current_portfolio(spark, data_dir)
    all_scenarios = scenarios.build_scenarios(customers.accounts)
    return reporting.compare_matches(
        customers, load_latest_model(spark, data_dir), all_scenarios
    )


def _read_scored_accounts(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    accounts, score_log = (
        read_table(spark, data_dir, name) for name in ("accounts", "score_log")
    )
    return portfolio.with_latest_score(accounts, score_log, how)


def _find_scenario_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _read_scored_accounts(spark, data_dir).select(
        ACCOUNT, "account_name", "plan_tier", "industry", LABEL, "score"
    )
    candidates = scored.join(
        profile_bands(spark, data_dir).select(ACCOUNT, "usage_band", "ticket_band"),
        ACCOUNT,
    )
    return scenarios.find_top_matches(
        scenarios.build_scenarios(read_table(spark, data_dir, "accounts")), candidates
    )
