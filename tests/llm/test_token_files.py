import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import simple8b
from holdfast.llm.queries import token_shards
from holdfast.llm.token_files import SEGMENT_SCHEMA, read_token_files, write_token_files
from holdfast.llm.tokens import WordCachingTokenizer, tokenizer_file
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)

VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t  　\x85\x1caZ9é日😀Σİ.́",
    "  ",
    ",",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]

id_runs = st.tuples(
    st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.integers(1, 400),
)


@settings(deadline=None, max_examples=60)
@given(st.lists(id_runs, max_size=25), st.data())
def test_simple8b_round_trips_any_slice(runs, data):
    ids = np.array(
        [max(0, value - i % 3) for value, count in runs for i in range(count)],
        np.uint32,
    )
    encoded = simple8b.encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(simple8b.decode(encoded, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_words_match_published_layout():
    values = np.array([0] * 240 + [1] * 60 + [2**19, 5, 7], np.uint32)
    words, offsets = simple8b.pack(values, np.array([0, len(values)]))
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        13 << 60 | 7 << 40 | 5 << 20 | 2**19,
    ]
    assert offsets.tolist() == [0, 3]


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    encoded = simple8b.encode(np.array([2] * 15 + [2**32 - 1] + [2] * 14, np.uint32))
    assert (len(encoded.words), len(encoded.escapes)) == (1, 1)


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_word_caching_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("holdfast.llm.tokens.MAX_CACHE_BYTES", 3_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    caching_tokenizer = WordCachingTokenizer(tokenizer.to_str())
    assert caching_tokenizer.by_words

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_ids(texts):
        ids, end_offsets = caching_tokenizer.encode(pa.array(["ignored", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected

    assert_same_ids()


def test_word_caching_is_disabled_when_tokens_span_spaces():
    config = json.loads(Tokenizer.from_file(tokenizer_file(VOCABULARY)).to_str())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    assert not WordCachingTokenizer(json.dumps(config)).by_words


def test_edge_case_rows_round_trip_across_shards_in_doc_id_order(cluster_like, store):
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(60)
    ]
    write_token_files(
        with_colliding_columns(make_documents(cluster_like, rows)),
        store,
        tokenizer_file(VOCABULARY),
        end_id=0,
    )
    assert store.read(SEGMENT_SCHEMA).select("shard").distinct().count() > 1

    stored_rows = read_token_files(store).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    texts = [
        tokenizer.decode(token_ids[:-1], skip_special_tokens=False)
        for token_ids in ids_per_doc
    ]
    assert to_multiset(zip([row.doc_id for row in stored_rows], texts)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert {token_ids[-1] for token_ids in ids_per_doc} == {0}
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, ids_per_doc[:-1]), initial=0)
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]


def test_corpus_checksums_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_parquet_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(token_shards(spark, data_dir)) == to_multiset(expected)


def test_empty_input_writes_no_tokens(spark, store):
    write_token_files(
        make_documents(spark, []), store, tokenizer_file(VOCABULARY), end_id=0
    )
    assert read_token_files(store).count() == 0
