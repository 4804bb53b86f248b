"""Tests for model training, persistence and comparison. Tests of the surrounding logic use small tree ensembles."""

from dataclasses import replace
from functools import partial
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from holdfast.models.churn_model import LOGISTIC_REGRESSION, MODEL_TYPES, RANDOM_FOREST
from holdfast.models.serving import with_defaults
from holdfast.plans.reporting import score_portfolio
from holdfast.queries import training
from holdfast.schemas import CATEGORY_PREFIXES, FEATURES
from holdfast.session import run_concurrently
from holdfast.settings import TrainingSettings
from holdfast.storage import small_table
from tests.brute_force import best_f1_threshold, pairwise_auc, metrics_at_threshold
from tests.compare import collect_as_dict
from tests.tables import read_rows, write_tables

FEW_TREES = TrainingSettings(trees=5, max_depth=3)


def collect_scores(scored_df):
    return collect_as_dict(scored_df, "account_id", "probability")


def held_out(rows):
    return [(row.probability, row.churn_flag) for row in rows if row.split == "test"]


def fit_reference_logistic(rows):
    """Fit L2-regularized, class-balanced logistic regression by Newton's method; return coefficients and probabilities."""
    x = np.array([[row[name] for name in FEATURES] for row in rows], float)
    y = np.array([row["churn_flag"] for row in rows])
    z = np.c_[
        np.ones(len(y)),
        (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1),
    ]
    weight = 0.5 * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    beta = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ beta))
        beta -= np.linalg.solve(
            z.T * (weight * p * (1 - p)) @ z + penalty,
            z.T @ (weight * (p - y)) + penalty @ beta,
        )
    return dict(zip(FEATURES, beta[1:])), dict(
        zip([row["account_id"] for row in rows], p)
    )


def test_default_random_forest_meets_minimum_holdout_auc(spark, data_dir):
    rows = training.train_forest(spark, data_dir).collect()
    assert pairwise_auc(held_out(rows)) > 0.65
    assert {row.churn_prediction for row in rows} == {0, 1}
    assert all(
        0 <= row.probability <= 1 and row.churn_prediction == (row.probability >= 0.5)
        for row in rows
    )


def test_production_hyperparameters_are_passed_to_gbt_classifier(
    spark, tiny_dir, monkeypatch
):
    def raise_with_params(estimator, _):
        raise InterruptedError(
            {param.name: value for param, value in estimator.extractParamMap().items()}
        )

    monkeypatch.setattr(GBTClassifier, "fit", raise_with_params)
    with pytest.raises(InterruptedError) as exc_info:
        training.train_boosted_trees(spark, tiny_dir)
    expected = {
        "maxIter": 300,
        "maxDepth": 5,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
    }
    assert (
        expected | {"seed": 42, "weightCol": "weight"}
    ).items() <= exc_info.value.args[0].items()


def test_model_is_independent_of_cluster_size(spark, data_root, monkeypatch):
    def train_and_score(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", cores)
        return collect_scores(
            training.train_forest(session, str(data_root / "sf0.1"), FEW_TREES)
        )

    assert train_and_score(2) == pytest.approx(train_and_score(4), abs=1e-12)


def test_every_observed_category_becomes_a_feature(spark, data_dir):
    rows = training.train_with_learned_categories(spark, data_dir).collect()
    expected_flags = {
        row["account_id"]: [
            prefix + row[column]
            for column, prefix in CATEGORY_PREFIXES.items()
            if row[column] is not None
        ]
        for row in read_rows(data_dir, "accounts")
    }
    assert {row.account_id: row.active_flags for row in rows} == expected_flags
    assert {row.num_features for row in rows} == {
        58 + len(set().union(*expected_flags.values()))
    }
    assert pairwise_auc(held_out(rows)) > 0.6


def test_boosted_trees_meet_minimum_holdout_auc(spark, data_dir):
    rows = training.train_boosted_trees(
        spark, data_dir, TrainingSettings(trees=20)
    ).collect()
    assert pairwise_auc(held_out(rows)) > 0.6
    assert {row.churn_prediction for row in rows} == {0, 1}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "tiny_dir"])
def test_logistic_regression_converges_to_reference_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, expected = fit_reference_logistic(read_rows(folder, "baseline_features"))
    assert collect_scores(training.train_logistic(spark, folder)) == pytest.approx(
        expected, abs=1e-6
    )


def test_logistic_fits_run_concurrently_with_fewer_rows_than_features(
    spark, tiny_dir, tmp_path
):
    sample_rows = read_rows(tiny_dir, "baseline_features")[:24]
    train = partial(
        training.train_logistic,
        spark,
        write_tables(tmp_path, {"baseline_features": sample_rows}),
    )
    for scored_df in run_concurrently(spark, [train] * 2):
        assert collect_scores(scored_df) == pytest.approx(
            fit_reference_logistic(sample_rows)[1], abs=1e-6
        )


@pytest.mark.parametrize("query", [training.train_forest, training.train_boosted_trees])
def test_tree_models_learn_injected_signal_in_edge_case_data(
    spark, awkward_dir, tmp_path, query
):
    input_rows = [
        row
        | {
            "account_id": f"{row['account_id']}-{copy_index}",
            "ticket_count": 100 * row["churn_flag"],
        }
        for row in read_rows(awkward_dir, "baseline_features")
        for copy_index in range(2)
    ]
    rows = query(
        spark,
        write_tables(tmp_path, {"baseline_features": input_rows}),
        TrainingSettings(trees=10),
    ).collect()
    assert pairwise_auc(held_out(rows)) > 0.9
    assert (
        len({(row.account_id[:-2], row.probability) for row in rows})
        == len(input_rows) / 2
    )


def test_top_features_are_ranked_by_importance(spark, data_dir):
    rows = (
        training.top_features(spark, data_dir, TrainingSettings(trees=20))
        .orderBy("importance_rank")
        .collect()
    )
    weights, _ = fit_reference_logistic(read_rows(data_dir, "baseline_features"))
    for model_type in (RANDOM_FOREST, LOGISTIC_REGRESSION):
        model_rows = [row for row in rows if row.model_type == model_type]
        assert [row.importance_rank for row in model_rows] == list(range(1, 21))
        assert model_rows == sorted(
            model_rows, key=lambda row: (-row.importance, row.feature)
        )
        assert len({row.feature for row in model_rows} & set(FEATURES)) == 20
    assert [row.importance for row in model_rows] == pytest.approx(
        [abs(weights[row.feature]) for row in model_rows], abs=1e-4
    )
    assert [row.importance for row in model_rows] == pytest.approx(
        sorted(map(abs, weights.values()))[:-21:-1], abs=1e-4
    )


def test_cross_validation_aggregates_fold_metrics(spark, data_dir):
    rows = training.compare_models(spark, data_dir, FEW_TREES).collect()
    mean_aucs = {}
    for model_type in MODEL_TYPES:
        model_rows = [row for row in rows if row.model_type == model_type]
        aucs = [row.fold_auc for row in model_rows]
        mean_aucs[model_type] = round(fmean(aucs), 4)
        assert sorted(row.fold for row in model_rows) == [0, 1, 2, 3, 4]
        assert sum(row.fold_rows for row in model_rows) == len(
            read_rows(data_dir, "baseline_features")
        )
        assert {(row.cv_auc_mean, row.cv_auc_std) for row in model_rows} == {
            (mean_aucs[model_type], round(pstdev(aucs), 4))
        }
    assert min(mean_aucs.values()) > 0.6
    assert {row.model_type for row in rows if row.is_best} == {
        max(mean_aucs, key=mean_aucs.get)
    }


def test_training_run_metrics_match_holdout_scores(spark, data_dir):
    rows = training.train_and_register(
        spark, data_dir, replace(FEW_TREES, folds=2)
    ).collect()
    holdout, summary = held_out(rows), rows[0]
    assert len({row[4:] for row in rows}) == 1
    assert (
        summary.model_version
        == max(row["model_version"] for row in read_rows(data_dir, "model_registry"))
        + 1
    )
    assert summary.threshold == best_f1_threshold(holdout)
    assert summary.auc_roc == round(pairwise_auc(holdout), 4) > 0.6
    assert all(
        summary[name] == round(float(value), 4)
        for name, value in metrics_at_threshold(holdout, summary.threshold).items()
    )


def test_missing_features_are_filled_with_defaults(spark):
    row = with_defaults(
        small_table(spark, [(7, None)], {"seats": "int", "usage_trend_ratio": "double"})
    ).first()
    assert {name: value for name, value in row.asDict().items() if value != 0} == {
        "seats": 7,
        "mrr_change_ratio": 1,
        "usage_trend_ratio": 1,
        "feature_diversity_trend": 1,
        "ticket_trend_ratio": 1,
    }
