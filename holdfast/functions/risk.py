"""Map churn probabilities and activity metrics to predictions and low/medium/high levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import as_column, round_half_even

LEVELS = ("low", "medium", "high")

# Probability thresholds for the churn prediction and the risk levels.
CHURN_THRESHOLD = 0.5
MEDIUM_RISK = 0.4
HIGH_RISK = 0.7


def churn_prediction(
    probability: Column | str, threshold: float = CHURN_THRESHOLD
) -> Column:
    return (as_column(probability) >= threshold).cast("int")


def risk_level(probability: Column | str) -> Column:
    """Return the risk level for single-customer scoring: exactly 0.4 is medium and exactly 0.7 is high."""
    p = as_column(probability)
    return (
        F.when(p >= HIGH_RISK, "high")
        .when(p >= MEDIUM_RISK, "medium")
        .when(p.isNotNull(), "low")
    )


def bulk_risk_level(probability: Column | str) -> Column:
    """Return the risk level for portfolio views: exactly 0.4 is low and exactly 0.7 is medium."""
    p = as_column(probability)
    return (
        F.when(p > HIGH_RISK, "high")
        .when(p > MEDIUM_RISK, "medium")
        .when(p.isNotNull(), "low")
    )


def prediction_columns(
    probability: Column | str = "probability",
    bulk: bool = False,
    threshold: float = CHURN_THRESHOLD,
) -> list[Column]:
    """Build the prediction output columns. The class and risk level use the unrounded probability."""
    return [
        round_half_even(probability, 4).alias("churn_probability"),
        churn_prediction(probability, threshold).alias("churn_prediction"),
        (bulk_risk_level if bulk else risk_level)(probability).alias("risk_level"),
    ]


def bucket_level(col: Column | str, edges: Sequence[float]) -> Column:
    """Bucket a value as low, medium or high using four ascending edges (left-inclusive); null if out of range."""
    col = as_column(col)
    buckets = zip(LEVELS, edges[:-1], edges[1:], strict=True)
    return F.coalesce(
        *[
            F.when((col >= lower) & (col < upper), level)
            for level, lower, upper in buckets
        ]
    )
