import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.ordinal import SparseRows, fit_ordinal
from holdfast.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    filter_by_quality,
)
from holdfast.llm.queries import quality_grades
from holdfast.llm.tables import labelled_sample, read_corpus_table
from holdfast.storage import small_table
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

RATING_SCHEMA = {"doc_id": "bigint", "grade": "int"}


def generate_graded_text(seed, grade):
    """Generate synthetic text, deliberately corrupting more words as the grade drops from 5 to 1."""
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}##" if 4 * rng.random() < 5 - grade else word
        for word in generate_text(seed, 150).split()
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    grades = 10 * np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [1.5, -0.7] + rng.logistic(size=len(features))
    )
    row_indices, column_indices = np.indices(features.shape).reshape(2, -1)
    model = fit_ordinal(
        SparseRows(row_indices, column_indices, features.ravel(), len(features)),
        grades,
        n_columns=3,
        penalty=1e-3,
    )
    assert model.weights == pytest.approx([1.5, -0.7, 0], abs=0.06)
    assert model.thresholds == pytest.approx(
        [-1.0, 0.5, 2.0], abs=0.06
    ) and model.grades.tolist() == [0, 10, 20, 30]


def test_predicts_five_grades_on_holdout_documents(spark):
    docs_df = make_documents(
        spark, [(i, generate_graded_text(i, 1 + i % 5)) for i in range(400)]
    )
    model = fit_grader(
        docs_df, small_table(spark, [(i, 1 + i % 5) for i in range(300)], RATING_SCHEMA)
    )
    predictions = grade_documents(
        docs_df.filter("doc_id >= 300"), model, min_grade=4
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - (1 + row.doc_id % 5)) for row in predictions])
        < 0.25
    )
    assert np.mean([row.kept == (row.doc_id % 5 >= 3) for row in predictions]) > 0.95


def test_predicts_holdout_quality_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_grader(
        docs_df,
        labels_df.filter("doc_id % 3 > 0").withColumnRenamed("quality", "grade"),
    )
    accuracy = F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
    assert (
        grade_documents(docs_df, model, 1)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .agg(accuracy)
        .first()[0]
        > 0.96
    )
    assert (
        quality_grades(spark, data_dir)
        .join(labels_df, "doc_id")
        .agg(accuracy)
        .first()[0]
        > 0.98
    )


def test_sample_respects_limit_and_contains_only_existing_labelled_documents(spark):
    ratings_df = small_table(
        spark,
        [(i, i % 2) for i in range(100)] + [(None, 1), (200, None)],
        RATING_SCHEMA,
    )
    docs_df = make_documents(
        spark, [(doc_id, "text") for doc_id in [*range(90, 300), *range(90, 95), None]]
    )
    sampled_ids = [
        row.doc_id for row in labelled_sample(docs_df, ratings_df, "grade", 8).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 8 and set(sampled_ids) < set(
        range(90, 100)
    )


@pytest.mark.parametrize(
    ("ratings", "all_kept"),
    [
        ([], True),
        ([(9005, 2)], True),
        ([(9001, 0), (9002, 0), (9005, 2), (9005, 1), (9006, 2), (None, 1)], False),
    ],
)
def test_grades_edge_case_rows_with_few_or_no_ratings(spark, ratings, all_kept):
    docs_df = with_colliding_columns(make_documents(spark, edge_case_rows()))
    model = fit_grader(docs_df, small_table(spark, ratings, RATING_SCHEMA))
    predictions = grade_documents(docs_df, model, 1).collect()
    filtered_df = filter_by_quality(docs_df, model, 1)
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row.tail_probability <= 1 for row in predictions
    )
    assert all(row.kept for row in predictions) == all_kept
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset([row.doc_id] for row in predictions if row.kept)
    assert filter_by_quality(make_documents(spark, []), model, 1).count() == 0
