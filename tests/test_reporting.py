"""Tests for the outputs that scoring jobs write to storage. The invalid payloads are synthetic."""

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.operators.portfolio import CustomerFilter
from holdfast.operators.requests import parse_requests
from holdfast.operators.scenarios import SCENARIO_COLUMNS, find_top_matches
from holdfast.plans.features import rebuild_features, read_feature_table
from holdfast.plans.ingestion import refresh_store
from holdfast.plans.reporting import (
    Portfolio,
    answer_requests,
    export_customers,
    look_up_accounts,
    score_portfolio,
    score_requests,
    write_overview,
)
from holdfast.queries.inputs import (
    build_current_portfolio,
    load_latest_model,
    create_store_with_history,
)
from holdfast.sources.tables import CustomerTables
from holdfast.storage import Folder, small_table
from tests.compare import assert_same_table, collect_as_dict, get_final_plan
from tests.tables import make_table


def make_requests(spark, endpoint, *payloads):
    rows = [
        {"request_id": i, "endpoint": endpoint, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return make_table(spark, "score_requests", rows)


def test_overview_tables_have_consistent_counts(spark, store, tiny_dir):
    portfolio = build_current_portfolio(spark, tiny_dir)
    summary = write_overview(
        portfolio, load_latest_model(spark, tiny_dir), store
    ).first()
    risk_levels, histogram, industries = (
        spark.read.parquet((store / "overview" / name).path).collect()
        for name in ("risk_distribution", "probability_histogram", "risk_by_industry")
    )
    counts = {row.risk_level: row.account_count for row in risk_levels}
    assert (sum(counts.values()), counts["high"], counts["medium"]) == summary[:3]
    assert (len(histogram), sum(row.account_count for row in histogram)) == (
        20,
        portfolio.accounts.count(),
    )
    assert (
        sum(row.account_count for row in industries)
        == portfolio.accounts.dropna(subset="industry").count()
    )


def test_export_has_headers_and_is_filtered_and_sorted_across_files(
    shuffling_spark, tmp_path, data_dir
):
    portfolio = build_current_portfolio(shuffling_spark, data_dir)
    model = load_latest_model(shuffling_spark, data_dir)
    customer_filter = CustomerFilter(risk_levels=["low", "medium"], plans=["Pro"])
    export_customers(
        portfolio, model, Folder(shuffling_spark, str(tmp_path)), customer_filter
    )
    files = sorted(tmp_path.rglob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]

    assert len(files) > 1
    assert (
        ",".join(rows[0])
        == "ID,Name,Industry,Plan,Churn Prob,Risk,Churned,Tenure,Avg MRR,Tickets,Usage Mins"
    )
    assert {(row["Plan"], row["Risk"]) for row in rows} == {
        ("Pro", "low"),
        ("Pro", "medium"),
    }
    assert rows == sorted(rows, key=lambda row: -float(row["Churn Prob"]))


def test_responses_and_rejections_are_written(spark, store, tiny_dir):
    requests_df = make_requests(
        spark,
        "/predict/batch",
        '{"customers": [{"avg_mrr": "800"}, {}]}',
        '{"customers": []}',
        "{}",
    )
    model = load_latest_model(spark, tiny_dir)
    answer_requests(requests_df.union(requests_df), model, store)
    score_requests(requests_df.union(requests_df), model, store)

    lines = [
        line
        for file in Path(store.path).rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    batch_response, empty_response = sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    )
    assert empty_response == {
        "request_id": 1,
        "predictions": [],
        "total_customers": 0,
        "high_risk_count": 0,
    }
    assert (
        list(map(list, batch_response["predictions"]))
        == [["churn_probability", "churn_prediction", "risk_level"]] * 2
    )
    rejected_df = spark.read.parquet((store / "requests" / "rejected").path)
    assert collect_as_dict(rejected_df, "request_id", "rejection") == {
        2: "wrong shape for the endpoint"
    }


def test_only_strict_json_is_accepted(spark):
    payloads = [
        '{"seats": NaN}',
        '{"seats": 1,}',
        '{"seats": +1}',
        "{seats: 1}",
        "{} // note",
        "{}{}",
        '{}, "x"]',
    ]
    rejections = (
        parse_requests(make_requests(spark, "/predict", *payloads))
        .select("rejection")
        .collect()
    )
    assert rejections == [("not valid JSON",)] * len(payloads)


def test_ignored_fields_do_not_cause_rejection(spark):
    ignored = [
        '"note":"a","note":"b"',
        '"meta":{"k":1,"k":2}',
        '"n":' + "7" * 1500,
        '"s":"' + "x" * 21_000_000 + '"',
    ]
    customers = [f'{{"seats":1,{fields}}}' for fields in ignored] + [
        '{"seats":null,"seats":"1"}'
    ]
    batch_df = make_requests(
        spark, "/predict/batch", f'{{"customers":[{customers[0]}]}}'
    )
    parsed_df = parse_requests(
        make_requests(spark, "/predict", *customers).union(batch_df)
    )
    assert (
        parsed_df.select("rejection", "customers").collect()
        == [(None, [{"seats": 1}])] * 6
    )


def test_duplicate_json_keys_do_not_mask_validation_errors(spark):
    payloads = [
        '{"k":1,"k":2,"seats":true}',
        '{"k":1,"k":NaN}',
        '[{"k":1,"k":2}]',
        '{"k":1,"k":2} x',
    ]
    assert collect_as_dict(
        parse_requests(make_requests(spark, "/predict", *payloads)),
        "request_id",
        "rejection",
    ) == {
        0: "seats is not a number",
        1: "not valid JSON",
        2: "wrong shape for the endpoint",
        3: "not valid JSON",
    }


def test_stored_features_give_same_scores_without_scanning_activity_tables(
    spark, tiny_dir
):
    store = create_store_with_history(spark, tiny_dir)
    model = load_latest_model(spark, tiny_dir)
    refresh_store(Folder(spark, tiny_dir), store)
    known_id = rebuild_features(CustomerTables.loaded(store), store).first().account_id
    scored_df = score_portfolio(Portfolio.stored(store), model)
    assert_same_table(
        scored_df, score_portfolio(build_current_portfolio(spark, tiny_dir), model)
    )

    lookup_df = look_up_accounts(
        store,
        small_table(
            spark, zip([known_id, known_id, "nobody", None]), {"account_id": "string"}
        ),
    )
    actual = collect_as_dict(lookup_df, "account_id", "found", "model_version")
    assert actual == {known_id: (True, model.version), "nobody": (False, None)}
    assert not re.search(
        "usage_id|subscription_id|submitted_at",
        get_final_plan(scored_df) + get_final_plan(lookup_df),
    )


def test_failed_rebuild_preserves_existing_feature_table(
    spark, store, tiny_dir, monkeypatch
):
    tables = CustomerTables.delivered(spark, tiny_dir)
    original_df = rebuild_features(tables, store)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_df = original_df.withColumn(
            "seats", F.raise_error("stopped").cast("int")
        )
        patch.setattr("holdfast.plans.features.feature_table", lambda *_: failing_df)
        rebuild_features(tables, store)
    assert_same_table(read_feature_table(store), original_df)
    assert_same_table(rebuild_features(tables, store), original_df)


def test_extreme_payloads_are_rejected_without_failing_the_job(spark):
    payloads = [
        "[" * 100_000 + "]" * 100_000,
        '{"seats": -1e999999999}',
        '{"seats": "' + "9" * 5000 + '"}',
    ]
    assert collect_as_dict(
        parse_requests(make_requests(spark, "/predict", *payloads)),
        "request_id",
        "rejection",
    ) == {
        0: "nested too deeply to read",
        1: "seats is not a number",
        2: "seats is not a number",
    }


CANDIDATES = [
    ("Pro", "EdTech", "low", "low"),
    ("Pro", "other", "low", "low"),
    ("other", "EdTech", "low", "low"),
    ("Pro", "EdTech", "low", None),
    ("Pro", None, "low", "high"),
    (None, "EdTech", "low", "high"),
    ("Pro", "EdTech", None, "low"),
    ("Pro", "other", "high", "low"),
    ("other", "other", "high", "high"),
]


@pytest.mark.parametrize("strictest", range(len(CANDIDATES)))
def test_matching_falls_back_when_stricter_tiers_are_empty(spark, strictest):
    """Looser matches have higher scores, so the first candidate is returned only if the strictest tier is used."""
    scenario_df = small_table(
        spark, CANDIDATES[:1], dict.fromkeys(SCENARIO_COLUMNS, "string")
    )
    rows = [(*profile, str(i), i / 10) for i, profile in enumerate(CANDIDATES)][
        strictest:
    ]
    schema = dict.fromkeys([*SCENARIO_COLUMNS.values(), "account_id"], "string") | {
        "score": "double"
    }
    candidates_df = small_table(spark, rows, schema)
    assert [
        row.account_id
        for row in find_top_matches(scenario_df, candidates_df, n=1).collect()
    ] == [str(strictest)]
