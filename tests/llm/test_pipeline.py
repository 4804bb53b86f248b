import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm.tables import read_corpus_table
from holdfast.storage import stage_parquet
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

PASSAGE = generate_text(1000, 60)
ITEM = generate_text(1001, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
    30: f"{generate_text(30, 80)}\n{PASSAGE}"
}
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "$$$ ")
    for doc_id in range(100, 110)
}
QUOTE, COPY, NEAR_COPY, LEAK = range(200, 204)
INJECTED_DOCS = {
    QUOTE: f"{PASSAGE}\n{generate_text(QUOTE, 80)}",
    COPY: CLEAN_DOCS[1],
    NEAR_COPY: apply_random_edits(CLEAN_DOCS[2], 1, 3),
    LEAK: f"{generate_text(LEAK, 80)} {ITEM}",
}
ROWS = [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), *edge_case_rows()]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*list(CLEAN_DOCS)[::2], *list(LOW_QUALITY_DOCS)[::2]]
    tables = {
        "documents": {
            "doc_id": [row[0] for row in ROWS],
            "text": [row[1] for row in ROWS],
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": pa.array(
                [int(doc_id in CLEAN_DOCS) for doc_id in labelled_ids], pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_path / f"{name}.parquet")
    return str(corpus_path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df, removed_by_stage = (
        with_colliding_columns(read_corpus_table(spark, corpus_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage_parquet(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in to_multiset(docs_df.select("doc_id"))
            - to_multiset(output_df.select("doc_id"))
        )
        docs_df = output_df
    duplicate_doc_id = 9005
    assert list(removed_by_stage.values()) == [
        list(LOW_QUALITY_DOCS),
        [COPY],
        [NEAR_COPY, duplicate_doc_id],
        [LEAK],
    ]
    quote_row = docs_df.filter(docs_df.doc_id == QUOTE).first()
    assert (quote_row.text, quote_row.n_chars) == (
        generate_text(QUOTE, 80),
        len(generate_text(QUOTE, 80)),
    )


def test_full_pipeline_packs_only_retained_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == {row[0] for row in ROWS} - {
        *LOW_QUALITY_DOCS,
        COPY,
        NEAR_COPY,
        LEAK,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert (
        stage(
            spark,
            read_corpus_table(spark, corpus_dir, "documents").filter("doc_id = -1"),
            corpus_dir,
        ).count()
        == 0
    )
