"""Batch scoring of accounts and prediction requests, and the reports written from the results."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import prediction_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.operators.features import feature_table
from holdfast.operators.portfolio import (
    CustomerFilter,
    summary_metrics,
    level_counts,
    ranked_levels,
    score_histogram,
)
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.operators.requests import parse_requests, build_responses, score_customers
from holdfast.operators.scenarios import SCENARIO_COLUMNS, find_top_matches, with_bands
from holdfast.operators.skew import broadcast_if_small
from holdfast.plans.features import read_feature_table
from holdfast.schemas import ACCOUNT, ACCOUNTS, FEATURES, LABEL
from holdfast.session import run_concurrently
from holdfast.settings import Horizon
from holdfast.sources.csv_export import read_csv, write_csv
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import CustomerTables, loaded_table_folder
from holdfast.storage import Folder, materialize

PROFILE_COLUMNS = ("account_name", "industry", "plan_tier", "seats", "country")
KEY_FEATURES = ("tenure_days", "avg_mrr", "ticket_count", "total_usage_minutes")

# Maps each exported column to its CSV header.
EXPORT_HEADERS = {
    "account_id": "ID",
    "account_name": "Name",
    "industry": "Industry",
    "plan_tier": "Plan",
    "churn_probability": "Churn Prob",
    "risk_level": "Risk",
    "churn_flag": "Churned",
    "tenure_days": "Tenure",
    "avg_mrr": "Avg MRR",
    "ticket_count": "Tickets",
    "total_usage_minutes": "Usage Mins",
}


@dataclass(frozen=True)
class Portfolio:
    """An accounts DataFrame and a function that returns the requested feature and label columns."""

    accounts: DataFrame
    features: Callable[[list[str]], DataFrame]

    @classmethod
    def built(cls, tables: CustomerTables, horizon: Horizon = Horizon()) -> "Portfolio":
        """Features are built from the source tables when they are asked for, and only those."""
        return cls(tables.accounts, partial(feature_table, tables, horizon))

    @classmethod
    def stored(cls, store: Folder) -> "Portfolio":
        """Create a portfolio that reads the stored feature table without scanning the activity tables."""
        return cls(
            loaded_table_folder(store, ACCOUNTS).read(ACCOUNTS.columns),
            lambda _: read_feature_table(store),
        )

    def only(self, account_ids: DataFrame) -> "Portfolio":
        """Filter the portfolio to the given distinct account IDs without changing their feature values."""
        return Portfolio(
            self.accounts.join(account_ids, ACCOUNT, "left_semi"),
            lambda columns: self.features(columns).join(
                account_ids, ACCOUNT, "left_semi"
            ),
        )


def score_portfolio(
    portfolio: Portfolio, model: ChurnModel, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return each account's `model_version`, unrounded `score` and the feature table columns listed in `keep`."""
    features = portfolio.features(
        [name for name in FEATURES if name in model.features and name not in keep]
        + [*keep]
    )
    if model.vocabularies:
        features = features.join(
            portfolio.accounts.select(ACCOUNT, *model.vocabularies), ACCOUNT, "left"
        )
    return model.score(features).select(
        ACCOUNT, "model_version", F.col("probability").alias("score"), *keep
    )


def score_customers_with_profile(
    portfolio: Portfolio, model: ChurnModel, keep: tuple[str, ...] = KEY_FEATURES
) -> DataFrame:
    """Join the output of `score_portfolio` to each account's name, industry, plan tier and churn label."""
    profiles = portfolio.accounts.select(
        ACCOUNT, "account_name", "industry", "plan_tier", LABEL
    )
    return profiles.join(score_portfolio(portfolio, model, keep), ACCOUNT)


def look_up_accounts(store: Folder, account_ids: DataFrame) -> DataFrame:
    """Return the profile, key features and serving model prediction for each distinct ID in `account_ids`.

    Reads only the stored feature and accounts tables, and scores only the requested accounts. IDs missing
    from the feature table are returned with `found` set to false and nulls in the other columns.
    """
    account_ids = broadcast_if_small(account_ids.select(ACCOUNT).dropna().distinct())
    portfolio = Portfolio.stored(store).only(account_ids)
    scored = score_portfolio(
        portfolio, ModelStore(store).serving_model(), keep=(LABEL, *KEY_FEATURES)
    )
    matched = scored.join(
        portfolio.accounts.select(ACCOUNT, *PROFILE_COLUMNS), ACCOUNT, "left"
    ).select(
        ACCOUNT,
        F.lit(True).alias("found"),
        *PROFILE_COLUMNS,
        LABEL,
        *KEY_FEATURES,
        "model_version",
        *prediction_columns("score"),
    )
    return matched.unionByName(
        account_ids.join(portfolio.features([]), ACCOUNT, "left_anti").withColumn(
            "found", F.lit(False)
        ),
        allowMissingColumns=True,
    )


def compare_matches(
    portfolio: Portfolio, model: ChurnModel, scenarios: DataFrame
) -> DataFrame:
    """Return the three highest-risk matches and their features for each scenario, keyed by `SCENARIO_COLUMNS`."""
    feature_columns = (*KEY_FEATURES, "avg_satisfaction", "escalation_rate")
    output_columns = [
        ACCOUNT,
        "account_name",
        "plan_tier",
        "industry",
        "churn_probability",
        "risk_level",
        *feature_columns,
        LABEL,
    ]
    customers = score_customers_with_profile(portfolio, model, keep=feature_columns)
    predictions = customers.select("*", *prediction_columns("score")).withColumn(
        "score", F.col("churn_probability")
    )
    return find_top_matches(
        scenarios, with_bands(predictions.select(*output_columns, "score"))
    ).select(*SCENARIO_COLUMNS, "match_rank", *output_columns)


def write_overview(portfolio: Portfolio, model: ChurnModel, store: Folder) -> DataFrame:
    """Score all accounts once, write the four overview tables from those scores, and return the summary row."""
    scored = materialize(
        score_customers_with_profile(portfolio, model, keep=()).select(
            "industry", LABEL, "score"
        )
    )
    overview_tables = {
        "headline": summary_metrics(scored),
        "risk_distribution": ranked_levels(scored),
        "probability_histogram": score_histogram(scored),
        "risk_by_industry": level_counts(scored, "industry"),
    }
    write_tasks = [
        partial((store / "overview" / name).replace, df)
        for name, df in overview_tables.items()
    ]
    return run_concurrently(store.spark, write_tasks)[0]


def export_customers(
    portfolio: Portfolio,
    model: ChurnModel,
    store: Folder,
    customer_filter: CustomerFilter = CustomerFilter(),
) -> DataFrame:
    """Write the filtered customers to CSV, sorted by descending risk across part files, and read them back."""
    customers = score_customers_with_profile(portfolio, model).select(
        "*", *prediction_columns("score", bulk=True)
    )
    # Materialize first; otherwise both the filter and the sort's sampling pass would rescore every account.
    filtered = customer_filter.apply(materialize(customers.select(*EXPORT_HEADERS)))
    output_folder = store / "exports" / "customer_risk"
    write_csv(
        filtered.orderBy(F.desc("churn_probability"), ACCOUNT).toDF(
            *EXPORT_HEADERS.values()
        ),
        output_folder,
    )
    return read_csv(output_folder, dict(filtered.dtypes))


def score_requests(requests: DataFrame, model: ChurnModel, store: Folder) -> DataFrame:
    """Deduplicate requests, score them with `score_customers`, and write rejected requests with their reason."""
    scored = materialize(
        score_customers(
            parse_requests(deduplicate_by_key(requests, "request_id")), model
        )
    )
    rejected = scored.filter(F.isnotnull("rejection")).drop(
        "customer_index", "probability"
    )
    (store / "requests" / "rejected").replace(rejected)
    return scored


def answer_requests(requests: DataFrame, model: ChurnModel, store: Folder) -> DataFrame:
    """Write one JSON response per accepted request and return one row per request, including rejected ones."""
    responses = materialize(
        build_responses(
            score_customers(
                parse_requests(deduplicate_by_key(requests, "request_id")), model
            )
        )
    )
    accepted = responses.filter(F.isnull("rejection")).select(
        "request_id", "predictions", "total_customers", "high_risk_count"
    )
    accepted.write.json((store / "requests" / "responses").path, mode="overwrite")
    return responses
