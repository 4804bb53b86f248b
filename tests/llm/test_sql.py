"""Check that corpus queries with a SQL equivalent return the same results as DuckDB."""

from pathlib import Path

import duckdb
import pytest

from holdfast.llm import queries, sql
from tests.compare import assert_same_table


@pytest.fixture(scope="module")
def corpus_with_nulls(data_dir, tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("corpus")
    connection = duckdb.connect()
    documents = connection.read_parquet(
        str(Path(data_dir, "documents.parquet"))
    ).select(
        "doc_id, if(doc_id % 61 = 0, NULL, text) AS text, if(doc_id % 47 = 0, NULL, source) AS source"
    )
    documents.create_view("documents")
    documents.write_parquet(str(corpus_path / "documents.parquet"))
    return str(corpus_path), connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_quality, sql.HOST_QUALITY),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, corpus_with_nulls, query, statement):
    corpus_path, connection = corpus_with_nulls
    assert_same_table(
        query(spark, corpus_path), connection.sql(statement).to_arrow_table()
    )
