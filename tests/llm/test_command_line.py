from holdfast.llm import __main__ as command_line
from tests.llm.corpora import to_multiset, read_parquet_rows


def test_writes_query_result_to_output_dir(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    command_line.main(
        ["secret_spans", "--input", tiny_dir, "--output", str(tmp_path / "spans")]
    )
    output_df = spark.read.parquet(str(tmp_path / "spans"))
    assert to_multiset(output_df.select("doc_id")) == to_multiset(
        read_parquet_rows(tiny_dir, "documents", "doc_id")
    )
