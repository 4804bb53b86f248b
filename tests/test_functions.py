import csv
import io
import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import per_unit, round_half_even, trend_ratio
from holdfast.functions.periods import period_label, whole_days_since
from holdfast.functions.risk import (
    bucket_level,
    bulk_risk_level,
    prediction_columns,
    risk_level,
)
from holdfast.functions.significance import (
    chi_squared_tail,
    exact_kolmogorov_tail,
    kolmogorov_tail,
)
from holdfast.functions.text import parse_csv_fields, ends_inside_quotes, parse_as_type
from holdfast.settings import Horizon
from holdfast.storage import small_table
from tests.brute_force import exact_ks_p_value


def evaluate(spark, expression, values, data_type="double"):
    """Evaluate the expression with `values` as column `x` and return the results as a list."""
    return [
        row[0]
        for row in small_table(spark, zip(values), {"x": data_type})
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("places", [2, 4])
def test_round_half_even_matches_numpy_on_ties(spark, places):
    scale = 10 ** (places + 1)
    actual = (
        spark.range(-50_000, 50_000)
        .select(round_half_even(F.col("id") / scale, places))
        .toArrow()[0]
    )
    assert np.array_equal(actual, np.round(np.arange(-50_000, 50_000) / scale, places))


def test_trend_ratio_defaults_to_one_and_is_clamped(spark):
    assert evaluate(
        spark, trend_ratio(F.lit(12.0), "x", 5.0), [None, 0, 1, 24, -3]
    ) == [1, 1, 5, 0.5, 0]
    assert evaluate(spark, trend_ratio("x", F.lit(4.0), 5.0), [None, 0]) == [1, 0]


def test_per_unit_treats_zero_divisor_as_one_and_preserves_negatives(spark):
    assert evaluate(spark, per_unit(F.lit(6), "x"), [0, 4, -2], "int") == [6, 1.5, -3]


def test_period_start_dates_are_inclusive(spark):
    days = ["2025-06-01", "2024-10-02", "2024-10-01", "2024-07-04", "2024-07-03", None]
    periods = evaluate(spark, period_label("x", Horizon()), days, "date")
    assert periods == ["recent", "recent", "older", "older", "earlier", None]


def test_whole_days_since_rounds_down(spark):
    timestamps = [
        "2024-12-30T00:00:00",
        "2024-12-30T18:00:00",
        "2024-12-31T00:00:00",
        "2024-12-31T00:00:00.001",
    ]
    assert evaluate(
        spark, whole_days_since("x", Horizon()), timestamps, "timestamp_ntz"
    ) == [1, 0, 0, -1]


def test_risk_level_and_bulk_risk_level_differ_only_at_boundaries(spark):
    scores = [0.39, 0.4, 0.41, 0.7, 0.71, None]
    assert evaluate(spark, risk_level("x"), scores) == [
        "low",
        "medium",
        "medium",
        "high",
        "high",
        None,
    ]
    assert evaluate(spark, bulk_risk_level("x"), scores) == [
        "low",
        "low",
        "medium",
        "medium",
        "high",
        None,
    ]


def test_predicted_class_and_risk_level_use_unrounded_probability(spark):
    predictions = evaluate(
        spark, F.struct(*prediction_columns("x")), [0.49999, 0.69999]
    )
    assert predictions == [(0.5, 0, "medium"), (0.7, 1, "medium")]


def test_bucket_lower_bounds_are_inclusive(spark):
    values = [-1, 0, 3, 4, 6, 999, 1000]
    assert evaluate(spark, bucket_level("x", (0, 4, 6, 1000)), values) == [
        None,
        "low",
        "low",
        "medium",
        "high",
        "high",
        None,
    ]


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "int",
            {"3.0": 3, "-007": -7, "-2147483648": -(2**31)},
            ["3.5", "3.", " 3", "3\n", "1e3", "2147483648", "٣"],
        ),
        (
            "double",
            {"-0.25": -0.25, "12": 12.0},
            ["NaN", "Infinity", "$12.00", "1,200.5", "1e3", "1d", "9" * 400],
        ),
        (
            "boolean",
            {"TRUE": True, "fAlse": False, "1": True, "0": False},
            ["yes", "t", "2", "1.0", "true "],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-09 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10": datetime(2024, 3, 10),
            },
            [
                "2024-03-10 24:00:00",
                "2024-03-10T02:30:00",
                "2024-03-10 02:30",
                "2024-02-30 00:00:00",
            ],
        ),
    ],
)
def test_parse_as_type_accepts_only_supported_formats(
    spark, kind, readable, unreadable
):
    actual = evaluate(
        spark, parse_as_type("x", kind), [*readable, *unreadable], "string"
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n\r\\ é😀', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue()[:-2]

    assert (
        evaluate(spark, parse_csv_fields("x"), map(to_csv_record, records), "string")
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(
            spark, parse_csv_fields("x"), ['a,"b', '"a"b,c', 'a"b,c', "a\nb"], "string"
        )
        == [None] * 4
    )


def test_ends_inside_quotes_detects_only_unclosed_quoted_fields(spark):
    lines = {
        'a,"b': True,
        '"a","b""': True,
        '"': True,
        'a,"b"': False,
        '5" disk,b': False,
        "a,b": False,
    }
    assert evaluate(spark, ends_inside_quotes("x"), lines, "string") == list(
        lines.values()
    )


def test_long_csv_field_is_not_truncated(spark):
    assert evaluate(
        spark, parse_csv_fields("x"), ['1,"' + 'ab""' * 100_000 + '"'], "string"
    ) == [["1", 'ab"' * 100_000]]


@pytest.mark.parametrize(
    "degrees, tail",
    [
        (1, lambda x: math.erfc(math.sqrt(x / 2))),
        (2, lambda x: math.exp(-x / 2)),
        (
            3,
            lambda x: math.erfc(math.sqrt(x / 2))
            + math.sqrt(2 * x / math.pi) * math.exp(-x / 2),
        ),
        (6, lambda x: math.exp(-x / 2) * (1 + x / 2 + x * x / 8)),
    ],
)
def test_chi_squared_tail_matches_closed_forms(spark, degrees, tail):
    statistics = [0, 1e-9, 0.3, 3.841459, 20, 90, 130, 1e12]
    actual = evaluate(spark, chi_squared_tail(F.col("x"), F.lit(degrees)), statistics)
    assert actual == pytest.approx([tail(x) for x in statistics], abs=1e-12)


def test_chi_squared_tail_does_not_underflow_with_many_categories(spark):
    expected = sum(
        math.exp(i * math.log(2050) - 2050 - math.lgamma(i + 1)) for i in range(2000)
    )
    assert evaluate(
        spark, chi_squared_tail(F.col("x"), F.lit(4000)), [4100]
    ) == pytest.approx([expected])


def test_kolmogorov_tail_at_critical_values(spark):
    actual = evaluate(spark, kolmogorov_tail(F.col("x")), [0, 0.2, 1.3581, 1.6276, 50])
    assert actual == pytest.approx([1, 1, 0.05, 0.01, 0], abs=1e-5)


def test_exact_kolmogorov_tail_matches_reference_implementation(spark):
    cases = [
        (n, m, gap)
        for n, m in [(1, 1), (1, 6), (5, 5), (7, 3), (4, 9)]
        for gap in range(1, n * m + 1)
    ]
    cases += [(150, 211, 4000), (300, 2, 450)]
    df = small_table(spark, cases, dict.fromkeys(["n", "m", "gap"], "bigint"))
    actual = (
        df.select(exact_kolmogorov_tail(df.n, df.m, df.gap)).toArrow()[0].to_pylist()
    )
    assert actual == pytest.approx(
        [exact_ks_p_value(n, m, Fraction(gap, n * m)) for n, m, gap in cases], abs=1e-12
    )


def test_exact_kolmogorov_tail_matches_reflection_formula_at_max_equal_sample_sizes(
    spark,
):
    n, steps = 10_000, [1, 100, 192, 400, 560]
    df = small_table(
        spark, [(n, n * step) for step in steps], {"n": "bigint", "gap": "bigint"}
    )
    actual = (
        df.select(exact_kolmogorov_tail(df.n, df.n, df.gap)).toArrow()[0].to_pylist()
    )
    path_counts = [
        sum((-1) ** (k - 1) * math.comb(2 * n, n - k * step) for k in range(1, 15))
        for step in steps[1:]
    ]
    assert actual == pytest.approx(
        [1, *[2 * count / math.comb(2 * n, n) for count in path_counts]], abs=1e-9
    )
