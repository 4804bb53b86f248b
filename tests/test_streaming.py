"""Check that streaming results match batch results with out-of-order rows, multiple batches, restarts and replays."""

import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.operators.features import usage_features
from holdfast.queries.inputs import baseline_rows, load_latest_model
from holdfast.queries.sql import load_sql
from holdfast.queries.streams import continuous_retraining
from holdfast.schemas import TABLES
from holdfast.settings import Horizon
from holdfast.sources.tables import CustomerTables, read_table, stream_table
from holdfast.streaming.drift import MonthlyDrift
from holdfast.streaming.job import STATE_SETTINGS
from holdfast.streaming.scoring import CurrentRisk, RequestCounts, RowScoring
from holdfast.streaming.usage import UsageFeatures, UsageIngest
from tests.compare import assert_same_table, collect_as_dict, connect_duckdb
from tests.tables import arrow_table, read_rows, make_table, write_tables

JOBS = {
    "stream_scoring": lambda output, data_dir: RowScoring(
        output, load_latest_model(output.spark, data_dir)
    ),
    "stream_request_summary": lambda output, data_dir: RequestCounts(
        output, load_latest_model(output.spark, data_dir)
    ),
    "stream_current_risk": lambda output, data_dir: CurrentRisk(
        output, read_table(output.spark, data_dir, "accounts")
    ),
    "stream_usage_ingest": lambda output, data_dir: UsageIngest(output),
    "usage_features": lambda output, data_dir: UsageFeatures(
        output, read_table(output.spark, data_dir, "subscriptions")
    ),
    "stream_drift": lambda output, data_dir: MonthlyDrift(
        output, baseline_rows(output.spark, data_dir)
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any given rows to a new source file and runs a job on all available input."""

    def write_and_run(job, rows=None):
        source_dir = tmp_path / "inbox" / f"{job.reads}.parquet"
        source_dir.mkdir(parents=True, exist_ok=True)
        if rows is not None:
            pq.write_table(
                arrow_table(job.reads, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return job.catch_up(stream_table(spark, str(source_dir.parent), job.reads))

    return write_and_run


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after its output was written."""
    for file in Path(job.folder.path, "progress", "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    store, awkward_dir, deliver, name
):
    create_job = partial(JOBS[name], store, awkward_dir)
    job = create_job()
    rows = read_rows(awkward_dir, job.reads)
    random.Random(3).shuffle(rows)

    deliver(job, rows[0::3])
    deliver(create_job(), rows[1::3])
    delete_checkpoint_commit(job, 1)
    result_df = deliver(create_job(), rows[2::3] + rows[:20])

    expected = connect_duckdb(awkward_dir).sql(load_sql(name)).to_arrow_table()
    assert_same_table(result_df.select(*expected.column_names), expected)


def test_late_duplicate_with_lower_load_seq_reassigns_usage(spark, store, deliver):
    subscriptions_df = make_table(
        spark,
        "subscriptions",
        [{"subscription_id": key.lower(), "account_id": key} for key in "AB"],
    )
    job = UsageFeatures(store, subscriptions_df)
    initial_df = deliver(
        job, [{"usage_id": "u", "load_seq": 2, "subscription_id": "a"}]
    )
    assert collect_as_dict(initial_df, "account_id", "total_usage_events") == {"A": 1}
    updated_df = deliver(
        job, [{"usage_id": "u", "load_seq": 1, "subscription_id": "b"}]
    )
    assert collect_as_dict(updated_df, "account_id", "total_usage_events") == {"B": 1}


def test_state_is_isolated_per_horizon(spark, store, deliver):
    subscriptions_df = make_table(
        spark, "subscriptions", [{"subscription_id": "s", "account_id": "A"}]
    )
    rows = [
        {
            "usage_id": str(i),
            "load_seq": i,
            "subscription_id": "s",
            "usage_date": date(2024, 12, 1),
        }
        for i in range(3)
    ]
    default_horizon = Horizon()
    later_horizon = Horizon(date(2025, 6, 30))
    delivered_rows = []
    for horizon, new_rows in [
        (default_horizon, rows[:1]),
        (default_horizon, rows[1:2]),
        (later_horizon, None),
        (default_horizon, rows[2:]),
    ]:
        delivered_rows += new_rows or []
        expected_df = usage_features(
            make_table(spark, "feature_usage", delivered_rows),
            subscriptions_df,
            horizon,
        )
        assert_same_table(
            deliver(UsageFeatures(store, subscriptions_df, horizon), new_rows),
            expected_df,
        )


def test_backlog_is_processed_in_micro_batches(spark, store, awkward_dir, tmp_path):
    for row_id in range(3):
        row = {"row_id": row_id, "received_at": datetime(2024, 1, 1)}
        pq.write_to_dataset(
            arrow_table("incoming_features", [row]),
            tmp_path / "incoming_features.parquet",
        )
    job = RowScoring(store, load_latest_model(spark, awkward_dir))
    assert (
        job.catch_up(
            stream_table(spark, str(tmp_path), job.reads, batch_bytes=1)
        ).count()
        == 3
    )
    assert len(list(Path(store.path, "progress", "commits").glob("[0-9]"))) == 3


def test_deduplication_state_is_stored_on_disk_without_changing_session_config(
    spark, store, awkward_dir, deliver
):
    row = {"row_id": 1, "received_at": datetime(2024, 1, 1)}
    assert (
        deliver(
            RowScoring(store, load_latest_model(spark, awkward_dir)), [row] * 30_000
        ).count()
        == 1
    )
    assert any(Path(store.path, "progress", "state").rglob("*.changelog"))
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None, None]


def test_rejected_records_are_deduplicated(store, deliver):
    record = {
        "record_id": 1,
        "source_table": "feature_usage",
        "header_line": "usage_id,usage_count",
        "csv_text": "u,x",
    }
    job = UsageIngest(store)
    for _ in range(2):
        assert deliver(job, [record]).isEmpty()
    assert collect_as_dict(job.refused(), "record_id", "reason") == {
        1: "usage_count is unreadable"
    }


def test_rewriting_source_file_changes_training_data_fingerprint(spark, tmp_path):
    folder = write_tables(tmp_path / "source tables", dict.fromkeys(TABLES, []))
    original_fingerprint = CustomerTables.delivered(spark, folder).fingerprint()
    assert CustomerTables.delivered(spark, folder).fingerprint() == original_fingerprint
    write_tables(Path(folder), {"accounts": [{"account_id": "A"}]})
    assert CustomerTables.delivered(spark, folder).fingerprint() != original_fingerprint


def test_continuous_retraining_scores_each_row_once_and_reports_monthly_drift(
    spark, awkward_dir
):
    result_df = continuous_retraining(spark, awkward_dir)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(load_sql("stream_drift"))
        .select("month_start, verdict, new_rows")
    )
    assert sorted(
        result_df.groupBy("month_start", "verdict").count().collect()
    ) == sorted(expected.fetchall())
    assert all(
        (row.outcome == "skipped") == (row.verdict == "no_drift")
        for row in result_df.collect()
    )
    assert all(
        0 <= p <= 1
        for p in collect_as_dict(result_df, "row_id", "churn_probability").values()
    )
