"""Tests for model evaluation metrics and threshold selection."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from holdfast.operators.evaluation import (
    RATES,
    best_threshold,
    confusion_metrics,
    round_metrics,
    score_quality,
)
from holdfast.sources.tables import read_table
from holdfast.storage import small_table
from tests.brute_force import best_f1_threshold, pairwise_auc, metrics_at_threshold
from tests.compare import collect_as_dict
from tests.tables import make_table

SCORES = st.one_of(st.sampled_from([0.0, 0.5, 0.5000001, 1.0]), st.floats(0, 1))


def scored(spark, *groups):
    rows = [
        (run_index, *pair) for run_index, pairs in enumerate(groups) for pair in pairs
    ]
    return small_table(
        spark, rows, {"run": "int", "score": "double", "churn_flag": "int"}
    )


def run(run_id, name, day, auc=0.7, registered=False):
    start_time = datetime(2024, 1, day)
    return {
        "run_id": run_id,
        "run_name": name,
        "start_time": start_time,
        "auc_roc": auc,
        "registered": registered,
    }


def test_auc_and_best_threshold_match_hand_computed_values(spark):
    scores_df = scored(spark, [(0.2, 0), (0.3, 1), (0.6, 0), (0.9, 1)])
    assert score_quality(scores_df, ["run"]).first().auc_roc == 0.75
    assert (
        score_quality(scores_df.withColumn("score", F.log("score") * 1e6), ["run"])
        .first()
        .auc_roc
        == 0.75
    )
    assert best_threshold(scores_df, ["run"]).select(
        "threshold", "f1_score"
    ).first() == (0.3, 0.8)


def test_confusion_metrics_match_hand_computed_values(spark):
    scores_df = scored(
        spark,
        [(0.5, 1)] * 9 + [(0.5, 0)] * 9 + [(0.1, 1)] * 13 + [(0.1, 0)] * 69,
        [(0.1, 0)],
    )
    metrics = collect_as_dict(
        confusion_metrics(scores_df, ["run"]).select(
            "run", *round_metrics(*RATES, "accuracy")
        )
    )
    assert metrics == {0: (0.5, 0.4091, 0.45, 0.78), 1: (0, 0, 0, 1)}


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(SCORES, st.integers(0, 1)), min_size=1, max_size=15),
        min_size=15,
        max_size=20,
    )
)
def test_metrics_match_reference_implementations(spark, groups):
    scores_df = scored(spark, *groups)
    for row in score_quality(scores_df, ["run"]).collect():
        assert row.auc_roc == pairwise_auc(groups[row.run])
        assert all(
            row[name] == float(value)
            for name, value in metrics_at_threshold(groups[row.run], 0.5).items()
        )
    assert collect_as_dict(
        best_threshold(scores_df, ["run"]), "run", "threshold"
    ) == dict(enumerate(map(best_f1_threshold, groups)))
