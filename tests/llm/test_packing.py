import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm.packing import (
    assemble_sequences,
    pack,
    tokenize_into_pieces,
    with_levels,
)
from holdfast.llm.queries import SEQUENCE_TOKENS, packed_sequences, packing_plan
from holdfast.llm.tokens import tokenizer_file
from holdfast.storage import small_table
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    read_parquet_rows,
    with_colliding_columns,
)

VOCABULARY = "word_bpe_49k.json"


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequential_best_fit(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_chunks(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return small_table(
        spark, rows, {"doc_id": "bigint", "piece": "int", "length": "bigint"}
    )


def test_packed_corpus_matches_reference_chunks_and_best_fit_efficiency(
    spark, data_dir
):
    packed_rows = packed_sequences(spark, data_dir).collect()
    expected_chunks = reference_chunks(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), SEQUENCE_TOKENS
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    best_fit_count = sequential_best_fit(
        [row.length for row in packed_rows], SEQUENCE_TOKENS
    )
    assert count_valid_sequences(packed_rows, SEQUENCE_TOKENS) <= best_fit_count + 1


@pytest.mark.parametrize(
    "lengths",
    [
        [7] * 900 + [random.Random(seed).randint(1, 64) for seed in range(1800)],
        [33] * 100 + [1] * 3100,
        [64] * 5,
    ],
    ids=["one length holds a third", "tiny pieces fill wide gaps", "full pieces"],
)
def test_packs_skewed_lengths_efficiently_across_partitions(cluster_like, lengths):
    packed_rows = pack(make_chunks(cluster_like, lengths), 64).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_rows, 64) <= 1.01 * sequential_best_fit(
        lengths, 64
    )


def test_best_fit_placement_is_deterministic_across_cluster_configs(
    spark, cluster_like
):
    lengths = [60, 70, 80, 30, 20, 20]
    local_df, cluster_df = (
        pack(with_colliding_columns(make_chunks(session, lengths)), 100)
        for session in (spark, cluster_like)
    )
    sequence_ids = {row.doc_id: row.sequence_id for row in local_df.collect()}
    assert (sequence_ids[3], sequence_ids[4], sequence_ids[5]) == (
        sequence_ids[1],
        sequence_ids[2],
        sequence_ids[0],
    )
    assert (
        to_multiset(local_df) == to_multiset(cluster_df)
        and local_df.first()["rank"] == "rank"
    )


def test_levels_accumulate_across_partitions(cluster_like):
    rng = random.Random(5)
    items = [
        (rng.choice([9, rng.randint(1, 30)]), rng.random() < 0.5, rank)
        for rank in range(600)
    ]
    expected, total = {}, 0
    for size, is_piece, rank in sorted(items, key=lambda item: (-item[0], *item[1:])):
        next_total = total - size if is_piece else total + size
        expected[rank], total = max(total, next_total), next_total
    items_df = small_table(
        cluster_like, items, {"size": "bigint", "is_piece": "boolean", "rank": "bigint"}
    )
    assert {row.rank: row.level for row in with_levels(items_df).collect()} == expected


def test_chunks_deferred_by_narrow_bands_are_packed_deterministically(
    spark, cluster_like
):
    lengths = (
        [33] * 60
        + [17] * 90
        + [random.Random(seed).randint(9, 16) for seed in range(60)]
    )
    local_df, cluster_df = (
        pack(make_chunks(session, lengths), 64, band_sequences=2)
        for session in (spark, cluster_like)
    )
    assert sorted((row.doc_id, row.length) for row in local_df.collect()) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(local_df.collect(), 64) <= 1.1 * sequential_best_fit(
        lengths, 64
    )
    assert to_multiset(local_df) == to_multiset(cluster_df)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    chunks_df = tokenize_into_pieces(
        with_colliding_columns(make_documents(spark, edge_case_rows())),
        tokenizer_file(VOCABULARY),
        1,
        512,
    )
    packed_df = pack(chunks_df, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_chunks(edge_case_rows(), 512))


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 64"):
        pack(make_chunks(spark, [3, length]), 64)


def test_empty_input_returns_no_rows(spark):
    assert packing_plan(make_documents(spark, [])).count() == 0
