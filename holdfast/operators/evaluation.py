"""Exact classification metrics for scores against the churn label, computed for many groups at once.

All metrics are derived from class counts per distinct score, so tied scores add no cost and accounts are
never compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import null_as_zero, safe_divide, round_half_even
from holdfast.functions.risk import CHURN_THRESHOLD
from holdfast.operators.ranking import running_totals, with_ordered_buckets
from holdfast.schemas import LABEL

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
RATES = ("precision_score", "recall_score", "f1_score")


def threshold_curve(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute confusion matrix counts and unrounded rates using each distinct score as the `threshold`."""
    counts = _class_counts_by_threshold(scored_df, by, F.col(score_col))
    descending_order = -F.col("bucket"), [F.desc("threshold")]
    curve = running_totals(
        counts, by, *descending_order, ["positives", "negatives"]
    ).select(
        *by,
        "threshold",
        F.col("total_positives").alias("positives"),
        F.col("total_negatives").alias("negatives"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
    )
    return _with_rates(curve)


def best_threshold(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Return each group's `threshold_curve` row with the highest F1, breaking ties by lowest threshold."""
    curve = threshold_curve(scored_df, by, score_col)
    # Unlike doubles, 26 decimal places distinguish any two fractions with denominators below one trillion.
    half_f1 = F.expr(
        "CAST(true_positives AS decimal(38, 26)) / CAST(true_positives + false_positives + positives AS decimal(13))"
    )
    point = F.struct(*[name for name in curve.columns if name not in by])
    best_point = F.max_by(point, F.struct(half_f1, -F.col("threshold")))
    return curve.groupBy(*by).agg(best_point.alias("best")).select(*by, "best.*")


def confusion_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrix counts and unrounded rates, predicting churn for scores at or above `threshold`."""
    counts = _count_classes() + _count_predicted(F.col(score_col) >= threshold)
    return _with_rates(scored_df.groupBy(*by).agg(*counts))


def score_quality(
    scored_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    threshold: float = CHURN_THRESHOLD,
    ranking_decimals: int | None = None,
) -> DataFrame:
    """Compute `confusion_metrics` plus the unrounded `auc_roc`, which counts ties as half and is null if a class is missing.

    Each retained account is outranked by higher-scoring churned accounts in its own score bucket and by all
    churned accounts in higher buckets, so concordant pairs are counted within buckets and then across them. If
    `ranking_decimals` is set, scores are rounded to that many decimal places for ranking.
    """
    ranking_score = (
        F.col(score_col)
        if ranking_decimals is None
        else round_half_even(score_col, ranking_decimals)
    )
    counts = _class_counts_by_threshold(
        scored_df, by, ranking_score, *_count_predicted(F.col(score_col) >= threshold)
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "true_positives", "false_positives")
    ]
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")

    def count_concordant_pairs(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return negatives * null_as_zero(F.sum(positives).over(window))

    totals = (
        counts.withColumn(
            "won",
            count_concordant_pairs([*by, "bucket"], "threshold")
            + positives * negatives / 2,
        )
        .groupBy(*by, "bucket")
        .agg(F.sum("won").alias("won"), *sums)
        .withColumn("won", count_concordant_pairs(by, "bucket") + F.col("won"))
        .groupBy(*by)
        .agg(
            F.try_divide(F.sum("won"), F.sum(positives) * F.sum(negatives)).alias(
                "auc_roc"
            ),
            *sums,
        )
    )
    return _with_rates(totals)


def round_metrics(*metrics: str) -> list[Column]:
    """Round metrics to four decimal places, the precision used for logging and comparison."""
    return [round_half_even(metric, 4).alias(metric) for metric in metrics]


def _count_classes() -> list[Column]:
    churned = F.col(LABEL).cast("boolean")
    return [
        F.count_if(churned).alias("positives"),
        F.count_if(~churned).alias("negatives"),
    ]


def _count_predicted(predicted: Column) -> list[Column]:
    churned = F.col(LABEL).cast("boolean")
    return [
        F.count_if(predicted & churned).alias("true_positives"),
        F.count_if(predicted & ~churned).alias("false_positives"),
    ]


def _class_counts_by_threshold(
    scored_df: DataFrame, by: Sequence[str], score: Column, *extra_aggs: Column
) -> DataFrame:
    counts = scored_df.groupBy(*by, score.alias("threshold")).agg(
        *_count_classes(), *extra_aggs
    )
    return with_ordered_buckets(counts, [*by, "threshold"])


def _with_rates(counts: DataFrame) -> DataFrame:
    positives, negatives, tp, fp = map(
        F.col, ("positives", "negatives", "true_positives", "false_positives")
    )
    return counts.withColumns(
        {
            "false_negatives": positives - tp,
            "true_negatives": negatives - fp,
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, positives),
            "f1_score": safe_divide(2 * tp, tp + fp + positives),
            "accuracy": safe_divide(tp + negatives - fp, positives + negatives),
        }
    )
