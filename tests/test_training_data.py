"""Tests for splits, folds, feature selection and scaling."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from holdfast.operators.statistics import compute_correlations
from holdfast.queries.training import stratified_folds, stratified_split
from tests.compare import collect_as_dict
from tests.tables import read_rows


def make_labelled_accounts(spark, num_retained, num_churned):
    ids_df = spark.range(num_retained + num_churned)
    return ids_df.selectExpr(
        "lpad(id, 6, '0') AS account_id", f"int(id < {num_churned}) AS churn_flag"
    )


@pytest.mark.parametrize("query", [stratified_split, stratified_folds])
def test_every_baseline_account_is_assigned(spark, data_dir, query):
    expected = {
        row["account_id"]: row["churn_flag"]
        for row in read_rows(data_dir, "baseline_features")
    }
    assert (
        collect_as_dict(query(spark, data_dir), "account_id", "churn_flag") == expected
    )


def test_correlations_are_accurate_for_sorted_partitions_and_extreme_scales(spark):
    rng = np.random.default_rng(0)
    x = np.sort(rng.integers(0, 1000, 30_000)).astype(float)
    y = x + rng.integers(0, 1000, len(x))
    df = spark.createDataFrame(
        pa.table({"far": x + 1e12, "tiny": y * 2.0**-70, "flat": np.full(len(x), 0.1)})
    )
    actual = {
        tuple(row[:2]): row[2]
        for row in compute_correlations(
            df.repartitionByRange(2, "far"), df.columns
        ).collect()
    }
    expected = pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)
    assert actual == {
        ("far", "tiny"): expected,
        ("far", "flat"): None,
        ("tiny", "flat"): None,
    }
