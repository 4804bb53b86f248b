"""Tests for CSV file ingestion. The malformed records are synthetic."""

import gzip
import random
import re
from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from holdfast import storage
from holdfast.operators import skew
from holdfast.operators.records import cast_records
from holdfast.plans.ingestion import (
    QUARANTINE_SCHEMA,
    RowCountError,
    ingest_export,
    refresh_store,
    write_deduplicated_usage,
    validate_row_counts,
    quarantine_folder,
)
from holdfast.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    SOURCE_TABLES,
    SUBSCRIPTIONS,
    TABLES,
    USAGE,
)
from holdfast.sources.csv_export import read_csv, read_export, write_csv
from holdfast.sources.tables import loaded_table_folder
from holdfast.storage import Folder, small_table
from tests.awkward import NAMES
from tests.compare import assert_same_table, collect_as_dict
from tests.tables import read_rows, make_table, write_tables

FILES = {
    "accounts/1 first+%.csv": 'account_id,account_name,country,seats\nA,"Two\nlines, ""quoted""",NA,3.0\nB,b,US,many\n',
    "accounts/2[second].csv": "\ufeffseats,account_id\r\n9,A\r\n5,C\r\n5,D,extra\r\n5\r\n5,\r\n",
    "subscriptions.csv": (
        "subscription_id,account_id,start_date,end_date\nS,A,2024-01-01,soon\nT,B,,\nU,,,\nV,A,soon,\n"
    ),
    "feature_usage/part.csv": "usage_id,subscription_id\nu,T\nu,S\nv,S\nw,U\n",
}


@pytest.fixture
def export(spark, tmp_path):
    def write_export(files, name="export"):
        for path, content in files.items():
            file = tmp_path / name / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(
                gzip.compress(content.encode())
                if path.endswith(".gz")
                else content.encode()
            )
        return Folder(spark, str(tmp_path / name))

    return write_export


def stored(store, source):
    return loaded_table_folder(store, source).read(source.columns)


def test_every_record_is_loaded_or_quarantined_with_a_reason(export, store):
    assert collect_as_dict(ingest_export(export(FILES), store)) == {
        "accounts": (7, 4, 1, 0, 2, True),
        "subscriptions": (4, 1, 0, 1, 2, True),
        "feature_usage": (4, 0, 1, 1, 2, True),
        "support_tickets": (0, 0, 0, 0, 0, True),
        "churn_events": (0, 0, 0, 0, 0, True),
    }
    assert collect_as_dict(
        stored(store, ACCOUNTS), "account_id", "account_name", "country", "seats"
    ) == {
        "A": ('Two\nlines, "quoted"', "NA", 3),
        "C": (None, None, 5),
    }
    dates = collect_as_dict(
        stored(store, SUBSCRIPTIONS), "subscription_id", "start_date", "end_date"
    )
    assert dates == {"S": (date(2024, 1, 1), None), "U": (None, None)}
    assert collect_as_dict(
        quarantine_folder(store, ACCOUNTS).read(QUARANTINE_SCHEMA), "csv_text", "reason"
    ) == {
        "B,b,US,many": "seats is unreadable",
        "9,A": "account_id was seen before",
        "5,D,extra": "not valid CSV for its header",
        "5": "not valid CSV for its header",
        "5,": "account_id is missing",
    }
    outcomes = collect_as_dict(
        quarantine_folder(store, USAGE).read(QUARANTINE_SCHEMA), "csv_text", "outcome"
    )
    assert outcomes == {"u,T": "orphaned", "u,S": "repeated"}


def test_output_is_unchanged_when_rejected_records_exceed_broadcast_limit(
    export, store, monkeypatch
):
    report = ingest_export(export(FILES), store / "few")
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_same_table(ingest_export(export(FILES), store / "many"), report)
    for source in (ACCOUNTS, SUBSCRIPTIONS, USAGE):
        assert_same_table(stored(store / "many", source), stored(store / "few", source))
        assert_same_table(
            *[
                quarantine_folder(store / name, source).read(QUARANTINE_SCHEMA)
                for name in ("many", "few")
            ]
        )


def test_raw_text_of_valid_records_is_stored_only_once(
    export, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage,
        "scratch_folder",
        lambda spark, name: Folder(spark, str(tmp_path / "scratch" / name)),
    )
    rng = random.Random(1)
    content = "\n".join(
        ["account_id,notes", *[f"A{i},{rng.randbytes(500).hex()}" for i in range(1000)]]
    )
    assert collect_as_dict(ingest_export(export({"accounts.csv": content}), store))[
        "accounts"
    ] == (1000, 0, 0, 0, 1000, True)
    assert (
        0
        < sum(file.stat().st_size for file in (tmp_path / "scratch").rglob("*.parquet"))
        < 0.8 * len(content)
    )


def test_new_export_overwrites_every_table(export, store):
    ingest_export(export(FILES), store)
    ingest_export(export({"accounts/all.csv.gz": "account_id\nZ\n"}, "next"), store)
    assert [stored(store, source).count() for source in SOURCE_TABLES] == [
        1,
        0,
        0,
        0,
        0,
    ]
    assert store.spark.read.parquet(
        loaded_table_folder(store, CHURN_EVENTS).path
    ).dtypes == list(CHURN_EVENTS.columns.items())


def test_csv_files_and_csv_records_table_load_identically(
    spark, export, store, data_dir
):
    records = sorted(read_rows(data_dir, "csv_records"), key=itemgetter("record_id"))
    files = {
        name: "\n".join([header, *[record["csv_text"] for record in file_records]])
        for (name, header), file_records in groupby(
            records, itemgetter("file_name", "header_line")
        )
    }
    assert_same_table(
        ingest_export(export(files), store / "a"),
        ingest_export(Folder(spark, data_dir), store / "b"),
    )
    for source in SOURCE_TABLES:
        assert_same_table(stored(store / "a", source), stored(store / "b", source))


def test_large_file_preserves_record_order_across_partitions(spark, export):
    lines = [f"u{i},{'x' * (i % 40)}" for i in range(3000)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    folder = export(
        {"feature_usage.csv": "\n".join(["usage_id,feature_name", *lines, "", ""])}
    )
    records = read_export(Folder(session, folder.path)).orderBy("record_id").collect()
    assert [(row.header_line, row.csv_text) for row in records] == [
        ("usage_id,feature_name", line) for line in lines
    ]
    assert len({row.record_id >> 33 for row in records}) > 5


def test_unclosed_quote_invalidates_only_its_own_record(export, store):
    valid_lines = [f"E{i},fine" for i in range(1000)]
    lines = [
        "churn_event_id,feedback_text",
        'E,"cut off',
        *valid_lines,
        'M,"two\nlines"',
        'Z,"cut off too',
    ]
    report = ingest_export(export({"churn_events.csv": "\n".join(lines)}), store)
    assert collect_as_dict(report)["churn_events"] == (1003, 2, 0, 0, 1001, True)
    quarantined = collect_as_dict(
        quarantine_folder(store, CHURN_EVENTS).read(QUARANTINE_SCHEMA),
        "csv_text",
        "outcome",
    )
    assert quarantined == {'E,"cut off': "malformed", 'Z,"cut off too': "malformed"}


def test_multiline_records_preserve_line_endings_without_masking_malformed_records(
    export, store
):
    files = {
        "churn_events.csv": 'churn_event_id,feedback_text\r\nA,ab"c\r\nB,"x"y\r\nC,"x\r\ny\n\nz\r"\r\nD,"\r\n"\r\n',
        "accounts.csv": "account_id\rA\rB\r",
    }
    report = collect_as_dict(ingest_export(export(files), store))
    assert (report["churn_events"], report["accounts"]) == (
        (4, 2, 0, 0, 2, True),
        (1, 1, 0, 0, 0, True),
    )
    assert collect_as_dict(
        stored(store, CHURN_EVENTS), "churn_event_id", "feedback_text"
    ) == {"C": "x\r\ny\n\nz\r", "D": "\r\n"}


def reference_csv_records(lines):
    field = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
    start = 0
    while start < len(lines):
        stop = start + 1
        while stop < len(lines) and re.fullmatch(
            rf'(?:{field},)*+"(?:[^"]|"")*+', "\n".join(lines[start:stop])
        ):
            stop += 1
        if re.fullmatch(rf"{field}(?:,{field})*+\r?", "\n".join(lines[start:stop])):
            yield "\n".join(lines[start:stop])
        else:
            stop = max(start + 1, stop - 1)
            yield from lines[start:stop]
        start = stop


def test_multiline_records_are_parsed_in_parallel_across_file_splits(
    shuffling_spark, export
):
    rng = random.Random(1)
    fragments = [
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "some text",
        '\nid,"' + "long field\n" * 900 + '"\n',
    ]
    body = "".join(rng.choices(fragments, [300] * 9 + [1], k=20_000))
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    records_df = read_export(
        Folder(session, export({"churn_events.csv": f"a,b\n{body}"}).path)
    )
    actual = records_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        text.removesuffix("\r") for text in reference_csv_records(body.split("\n"))
    ]
    assert [row.csv_text for row in sorted(actual)] == list(filter(None, expected))
    assert (
        len({row.task for row in actual}) > 5
        and sum("\n" in row.csv_text for row in actual) > 50
    )


def test_header_names_may_be_quoted_and_must_match_exactly(spark):
    record = {
        "source_table": "accounts",
        "header_line": '"notes, seats","account_id",Seats',
        "csv_text": "1,A,2",
    }
    typed_df = cast_records(make_table(spark, "csv_records", [record]), ACCOUNTS)
    assert typed_df.select("account_id", "seats", "reason").collect() == [
        ("A", None, None)
    ]


def test_missing_export_raises_instead_of_emptying_the_store(export, store):
    with pytest.raises(FileNotFoundError):
        ingest_export(export({"notes.txt": ""}), store)


def test_missing_rows_fail_row_count_validation(export, store, monkeypatch):
    original_replace = Folder.replace

    def replace_dropping_usage_rows(folder, df):
        return original_replace(
            folder, df.limit(1) if folder == loaded_table_folder(store, USAGE) else df
        )

    monkeypatch.setattr(Folder, "replace", replace_dropping_usage_rows)
    with pytest.raises(RowCountError, match="feature_usage"):
        validate_row_counts(ingest_export(export(FILES), store))


def test_refresh_leaves_no_stale_rows(spark, store, tiny_dir, tmp_path):
    refresh_store(Folder(spark, tiny_dir), store)
    updated_dir = write_tables(
        tmp_path / "newer",
        dict.fromkeys(TABLES, []) | {"accounts": [{"account_id": "Z"}]},
    )
    validate_row_counts(refresh_store(Folder(spark, updated_dir), store))
    assert [stored(store, source).count() for source in SOURCE_TABLES] == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_deduplication_reports_removed_row_count(spark, store):
    usage_df = make_table(
        spark,
        "feature_usage",
        [{"usage_id": key, "load_seq": -i} for i, key in enumerate("aaab")],
    )
    deduplicated_df, removed_count = write_deduplicated_usage(usage_df, store)
    assert (
        collect_as_dict(deduplicated_df, "usage_id", "load_seq"),
        removed_count,
    ) == ({"a": -2, "b": -3}, 2)


def test_csv_round_trip_preserves_text(spark, store):
    texts = [*NAMES, None, " ", '"', '""', ",", "\n", "\r", "a\r", "\\", '\\"']
    texts += ["\t", "\ufeffx", "a\x00b", "\x00", "NaN"]
    schema = {"first": "string", "position": "int", "last": "string"}
    df = small_table(
        spark, [(text, position, text) for position, text in enumerate(texts)], schema
    )
    write_csv(df.repartition(3), store)
    assert_same_table(read_csv(store, schema), df)
