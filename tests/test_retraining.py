"""Tests for drift-triggered retraining, model promotion and resuming pipeline runs."""

from dataclasses import replace

import pytest

from holdfast.models.churn_model import LOGISTIC_REGRESSION, ChurnModel
from holdfast.plans import end_to_end
from holdfast.plans.end_to_end import run_pipeline
from holdfast.plans.ingestion import RowCountError
from holdfast.plans.retraining import get_challenger_inputs
from holdfast.queries import training
from holdfast.queries.sql import load_sql
from holdfast.schemas import FEATURES
from holdfast.sources.tables import CustomerTables
from holdfast.storage import small_table
from tests.brute_force import pairwise_auc, metrics_at_threshold
from tests.compare import connect_duckdb
from tests.stores import POLICY
from tests.tables import read_rows


@pytest.fixture
def tables(spark, data_dir):
    return CustomerTables.delivered(spark, data_dir)


def raise_interrupted(*_):
    raise InterruptedError


def test_challenger_falls_back_to_all_features_when_every_input_is_retired(spark):
    registry_df = ChurnModel(LOGISTIC_REGRESSION, ("gone",), version=1).as_registry_row(
        spark, "run"
    )
    assert get_challenger_inputs(registry_df) == (list(FEATURES), ["gone"])


def test_challenger_scores_every_edge_case_account_without_label_leakage(
    spark, awkward_dir
):
    rows = training.train_challenger(spark, awkward_dir, POLICY.training).collect()
    holdout = [(row.probability, row.churn_flag) for row in rows if row.split == "test"]
    assert (
        len({row.account_id for row in rows})
        == len(rows)
        == len(read_rows(awkward_dir, "accounts"))
    )
    assert {(row.num_features, row.auc_roc) for row in rows} == {
        (4, round(pairwise_auc(holdout), 4))
    }


def test_challenger_metrics_match_holdout_scores_and_determine_promotion(
    spark, data_dir
):
    rows = training.train_challenger(spark, data_dir).collect()
    holdout = [(row.probability, row.churn_flag) for row in rows if row.split == "test"]
    challenger = rows[0]
    labels = [
        (row["account_id"], bool(row["churn_flag"]))
        for row in read_rows(data_dir, "accounts")
    ]
    assert sorted(row[:2] for row in rows) == sorted(labels)
    assert challenger.auc_roc == round(pairwise_auc(holdout), 4) > 0.6
    assert challenger.f1_score == round(
        float(metrics_at_threshold(holdout, 0.5)["f1_score"]), 4
    )

    def get_sql_value(name, column):
        return (
            connect_duckdb(data_dir)
            .sql(load_sql(name))
            .to_arrow_table()[column][0]
            .as_py()
        )

    champion_auc = get_sql_value("champion_run", "auc_roc")
    version = get_sql_value("serving_inputs", "model_version")
    promoted = challenger.auc_roc > champion_auc
    assert training.retrain_on_drift(spark, data_dir).collect() == [
        (
            get_sql_value("detect_drift", "verdict"),
            *(
                ("promoted", "retrain_challenger")
                if promoted
                else ("rejected", "retrain_rejected")
            ),
            *(
                challenger.num_features,
                champion_auc,
                challenger.auc_roc,
                round(challenger.auc_roc - champion_auc, 4),
                version + promoted,
            ),
        )
    ]


def test_retraining_is_skipped_without_incoming_rows(spark, empty_dir):
    expected = ("no_drift", "skipped", "no_drift_skipped", None, None, None, None, 10)
    assert training.retrain_on_drift(spark, empty_dir).collect() == [expected]


def test_csv_to_risk_scores_meets_minimum_holdout_auc(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = training.csv_to_risk_scores(spark, folder).collect()
    loaded_ids = (
        connect_duckdb(folder)
        .sql(load_sql("ingest_accounts"))
        .to_arrow_table()["account_id"]
        .to_pylist()
    )
    assert sorted(row.account_id for row in rows) == sorted(loaded_ids)
    assert (
        pairwise_auc(
            [(row.probability, row.churn_flag) for row in rows if row.split == "test"]
        )
        > 0.6
    )


def test_failed_row_count_validation_stops_downstream_stages(spark, store, monkeypatch):
    report = small_table(
        spark, [("accounts", False)], {"source_table": "string", "verified": "boolean"}
    )
    monkeypatch.setattr(end_to_end, "ingest_export", lambda *_: report)
    with pytest.raises(RowCountError, match="accounts"):
        run_pipeline(store, store, "run")
    assert not store.exists()
