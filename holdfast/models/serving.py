"""Scoring for caller-supplied rows, in which any feature may be missing."""

from pyspark.sql import DataFrame

from holdfast.functions.encoding import quote_identifier
from holdfast.functions.risk import prediction_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.schemas import FEATURES, TREND_FEATURES

PREDICTIONS_SCHEMA = {
    "row_id": "bigint",
    "received_at": "timestamp_ntz",
    "model_version": "bigint",
    "churn_probability": "double",
    "churn_prediction": "int",
    "risk_level": "string",
}


def default_value(feature: str) -> int:
    """Return the default for a missing feature: 1 (no change) for trends, otherwise 0 (no activity)."""
    return 1 if feature in TREND_FEATURES else 0


def with_defaults(df: DataFrame) -> DataFrame:
    """Return the DataFrame with all 68 features, filling null or missing ones with their defaults."""
    input_cols = {name: quote_identifier(name) for name in df.columns}
    feature_exprs = [
        f"coalesce({input_cols.pop(name, 'NULL')}, {default_value(name)}) AS {name}"
        for name in FEATURES
    ]
    return df.selectExpr(*input_cols.values(), *feature_exprs)


def predictions(df: DataFrame, model: ChurnModel) -> DataFrame:
    """Score a batch or streaming DataFrame of features and return the published prediction columns."""
    return model.score(with_defaults(df)).select(
        "row_id", "received_at", "model_version", *prediction_columns()
    )
