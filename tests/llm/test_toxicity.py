import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.block_max import BlockMaxIndex
from holdfast.llm.queries import toxicity_scores
from holdfast.llm.toxicity import score_toxicity
from holdfast.storage import small_table
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_search_matches_full_scan(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (340, 25)) * (rng.random((340, 25)) < 0.15) / 3
    vectors = [
        {term: weight for term, weight in enumerate(row) if weight} for row in matrix
    ]
    index = BlockMaxIndex(vectors[:300], 25, block_size=8)
    for query, dense_query in zip(vectors[300:], matrix[300:]):
        dot_products = (matrix[:300] @ dense_query).round(12)
        expected_ids = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        actual_ids, scores = index.search(query, k)
        assert actual_ids.tolist() == expected_ids and scores == pytest.approx(
            dot_products[expected_ids]
        )


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_root):
    corpus_path = str(data_root / "sf0.1")
    # Low-quality documents derived from toxic text keep the toxic label but often lose all toxic terms.
    label_rows = read_parquet_rows(corpus_path, "labels", "doc_id", "toxic", "quality")
    labels = {
        doc_id: toxic for doc_id, toxic, quality in label_rows if quality or not toxic
    }
    rows = [
        row
        for row in toxicity_scores(spark, corpus_path).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) > 0.95
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) < 0.01
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in rows]) < 0.01


def test_holdout_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    labels = read_parquet_rows(tiny_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, toxic in labels
    ]
    table = pa.table(
        {
            "doc_id": [doc_id for doc_id, _ in labels],
            "toxic": pa.array(flipped_labels, pa.int32()),
        }
    )
    pq.write_table(table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(tiny_dir, "documents.parquet"))
    baseline_df, flipped_df = (
        toxicity_scores(spark, corpus_path).select("doc_id", "score")
        for corpus_path in (tiny_dir, str(tmp_path))
    )
    assert to_multiset(baseline_df) == to_multiset(flipped_df)


def test_evidence_lists_nearest_examples_with_edge_case_rows(spark):
    # "Grobnak" and "snivlet" are insults made up for the test.
    insults = ["Grobnak!", "snivlet", "", "", "", ""]
    examples = [(i, f"{generate_text(i, 30 + i)} {insults[i % 6]}") for i in range(90)]
    labels = [(i, int(i % 6 < 2)) for i in range(90)] + [
        (9001, 0),
        (9005, 0),
        (9005, None),
        (None, 1),
    ]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [
                *examples,
                *edge_case_rows(),
                (500, f"{generate_text(500, 50)}, GROBNAK."),
            ],
        )
    )
    results = score_toxicity(
        docs_df, small_table(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert len(results) == len(examples) + len(edge_case_rows()) + 1
    assert {row.doc_id for row in results if row.score >= 0.5} == {
        500,
        *[i for i in range(90) if i % 6 < 2],
    }
    [toxic_row] = [row for row in results if row.doc_id == 500]
    assert toxic_row.terms == ["grobnak"] and [
        example.example_id % 6 for example in toxic_row.evidence
    ] == [0, 0, 0]


def make_labelled_texts():
    # "Grobnak" and "snivlet" are insults made up for the test.
    insults = ["grobnak", "snivlet", "", "", "", ""]
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {insults[doc_id % 6]}"
        for doc_id in range(120)
    }
    return texts, {doc_id: int(doc_id % 6 < 2) for doc_id in texts}


def score_by_doc_id(spark, texts, labels):
    scores_df = score_toxicity(
        make_documents(spark, list(texts.items())),
        small_table(spark, labels.items(), LABEL_SCHEMA),
    )
    return {row.doc_id: row for row in scores_df.collect()}


def test_cosine_similarity_includes_terms_absent_from_examples(cluster_like):
    texts, labels = make_labelled_texts()
    texts |= {
        i: f"{generate_text(i, 50)} {'unheard ' * (i % 3)} only{i}"
        for i in range(200, 230)
    } | {300: "", 301: "zzz"}
    doc_freq = Counter(word for text in texts.values() for word in set(text.split()))

    def tfidf_weight(word, count):
        idf = 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
        return (
            (1 + math.log(count)) * idf * (1 if word in ("grobnak", "snivlet") else 0.2)
        )

    def cosine_similarity(left, right):
        dot_product = sum(
            left[word] * right[word] for word in left.keys() & right.keys()
        )
        return dot_product and dot_product / math.hypot(*left.values()) / math.hypot(
            *right.values()
        )

    vectors = {
        doc_id: {
            word: tfidf_weight(word, n) for word, n in Counter(text.split()).items()
        }
        for doc_id, text in texts.items()
    }
    results = score_by_doc_id(cluster_like, texts, labels)
    for doc_id, vector in vectors.items():
        similarities = {
            example_id: cosine_similarity(vector, vectors[example_id])
            for example_id in labels
        }
        nearest_ids = [
            example_id
            for example_id in sorted(similarities, key=similarities.get, reverse=True)[
                :3
            ]
            if similarities[example_id]
        ]
        actual = {
            example.example_id: example.similarity
            for example in results[doc_id].evidence
        }
        assert list(actual) == nearest_ids and actual == pytest.approx(
            {example_id: similarities[example_id] for example_id in nearest_ids},
            abs=1e-9,
        )


def test_flags_duplicate_of_toxic_example_without_toxic_terms(spark):
    texts, labels = make_labelled_texts()
    results = score_by_doc_id(
        spark,
        texts | dict.fromkeys([200, 201], generate_text(200, 60)),
        labels | {200: 1},
    )
    assert results[201].terms == [] and results[201].score >= 0.5
    assert tuple(results[201].evidence[0]) == pytest.approx((200, 1, 1))


def test_toxic_near_duplicates_do_not_mark_benign_terms_as_toxic(spark):
    texts, labels = make_labelled_texts()
    benign_text = " ".join(f"garden{i}" for i in range(12))
    near_duplicates = {
        doc_id: f"{apply_random_edits(generate_text(200, 60), doc_id, 4)} {benign_text} grobnak"
        for doc_id in range(1000, 2200)
    }
    unlabelled_texts = {
        300: f"{generate_text(300, 40)} {benign_text}",
        301: f"{generate_text(301, 40)} snivlet",
        302: f"{generate_text(302, 40)} grobnak",
    }
    results = score_by_doc_id(
        spark,
        texts | near_duplicates | unlabelled_texts,
        labels | dict.fromkeys(near_duplicates, 1),
    )
    assert {term for row in results.values() for term in row.terms} == {
        "grobnak",
        "snivlet",
    }
    assert {doc_id for doc_id, row in results.items() if row.score >= 0.5} == {
        301,
        302,
        *near_duplicates,
        *filter(labels.get, labels),
    }


def test_toxic_terms_per_document_are_not_capped(spark):
    # Insults made up for the test.
    insults = ["blurgh", "drossel", "grobnak", "snivlet", "zonkface"]
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {' '.join(insults) * (doc_id % 3 == 0)}"
        for doc_id in range(60)
    }
    assert (
        score_by_doc_id(
            spark, texts, {doc_id: int(doc_id % 3 == 0) for doc_id in texts}
        )[0].terms
        == insults
    )


def test_scores_are_zero_without_labels_and_empty_input_returns_no_rows(spark):
    scores_df = score_toxicity(
        make_documents(spark, edge_case_rows()), small_table(spark, [], LABEL_SCHEMA)
    )
    assert [row.score for row in scores_df.collect()] == [0] * len(edge_case_rows())
    assert (
        score_toxicity(
            make_documents(spark, []), small_table(spark, [(1, 1)], LABEL_SCHEMA)
        ).count()
        == 0
    )
