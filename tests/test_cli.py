"""End-to-end test that runs the CLI commands in typical workflow order against a single store."""

from pathlib import Path

import pytest

from holdfast import cli

SMALL_FOREST_ARGS = ["--trees", "5", "--folds", "2"]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    store = tmp_path_factory.mktemp("store")

    def run_command(*args) -> Path:
        cli.main([*args, "--store", str(store)])
        return store

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "start_session", lambda: spark)
        yield run_command


def test_cli_workflow_from_empty_store_to_retraining(run, tiny_dir, capsys):
    with pytest.raises(SystemExit, match="No model is registered"):
        run("overview")
    with pytest.raises(SystemExit, match="does not exist"):
        run("features")
    run("run-all", "--input", tiny_dir, *SMALL_FOREST_ARGS)
    run("refresh", "--input", tiny_dir)
    run("merge-usage", "--input", tiny_dir)
    run("query", "risk_distribution", "--input", tiny_dir)
    run("features", "--version", "june", "--as-of", "2024-06-30")
    run("train", "--candidates", "random_forest", *SMALL_FOREST_ARGS)
    run("score", "--threshold", "0.3")
    run("overview", "--rebuild")
    run("lookup", "nobody")
    run("scenario", "Pro", "FinTech", "low", "high")
    run("backfill", "2999-01-31", "--input", tiny_dir)
    run("backtest", "2999-01-31", "--input", tiny_dir)
    run("export", "--risk", "high", "medium")
    run("answer", "--input", tiny_dir)
    run("drift", "--input", tiny_dir, "--baseline", "june", "--significance", "0.01")
    run("stream", "scoring", "--input", tiny_dir, "--batch-bytes", "1000000")
    store = run(
        "retrain",
        "--input",
        tiny_dir,
        "--minimum-verdict",
        "no_drift",
        "--run-id",
        "weekly",
        *SMALL_FOREST_ARGS
    )

    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in (
            "v3_random_forest",
            "inserted",
            "nobody",
            "match_rank",
            "churned_count",
        )
    )
    expected_outputs = [
        "risk_scores.parquet",
        "snapshots/churn_features_june",
        "predictions.parquet",
        "overview/headline",
        "queries/risk_distribution.parquet",
        "exports/customer_risk",
        "requests/responses",
        "reports/drift",
        "reports/backtest",
        "streams/scoring/predictions",
        "models/weekly/model",
    ]
    assert [
        name for name in expected_outputs if not any((store / name).glob("part-*"))
    ] == []
