import math
import random
import re
from collections import Counter

import pytest

from holdfast.llm.decontamination import (
    LeakSettings,
    contamination_report,
    find_leaks,
    join_within_hamming_radius,
    drop_contaminated,
)
from holdfast.llm.queries import benchmark_leaks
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


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_shingles(words):
    return Counter(zip(*[words[offset:] for offset in range(5)]))


def reference_contamination(rows, items):
    """Return the maximum weighted Jaccard similarity (if >= 0.8) per (doc_id, item_id) over item-length windows."""
    doc_freq = Counter(
        shingle for _, text in items for shingle in count_shingles(split_words(text))
    )
    leaks = {}
    for item_id, item_text in items:
        window_size, item_shingles = len(split_words(item_text)), count_shingles(
            split_words(item_text)
        )
        weights = {
            shingle: math.log1p(len(items) / doc_freq[shingle]) / math.log1p(len(items))
            for shingle in item_shingles
        }
        for doc_id, text in rows:
            words = split_words(text)
            for start in range(len(words) - window_size + 1):
                window_shingles = count_shingles(words[start : start + window_size])
                intersection = sum(
                    weights[shingle] * n
                    for shingle, n in (item_shingles & window_shingles).items()
                )
                union = sum(
                    weights.get(shingle, 1) * n
                    for shingle, n in (item_shingles | window_shingles).items()
                )
                if intersection / union >= 0.8:
                    leaks[doc_id, item_id] = max(
                        intersection / union, leaks.get((doc_id, item_id), 0)
                    )
    return leaks


def test_find_leaks_matches_brute_force_search(cluster_like):
    template = "choose the right answer to this question"
    items = [(i, f"{template} {generate_text(i, 10 + 14 * i)}") for i in range(6)] + [
        (6, generate_text(6, 5)),
        (7, "la " * 12),
    ]
    injected_texts = [text for _, text in items] + [
        template,
        items[3][1].upper().replace(" ", ",\n"),
    ]
    injected_texts += [
        apply_random_edits(text, seed, 1 + seed // 2)
        for _, text in items[2:6]
        for seed in range(4)
    ]
    injected_texts += [
        " ".join(items[5][1].split()[:-n_dropped]) for n_dropped in (2, 5, 30)
    ]
    rows = [
        (
            i,
            f"{generate_text(100 + i, i * 7)} {text} {generate_text(200 + i, i % 3 * 20)}",
        )
        for i, text in enumerate(injected_texts)
    ]
    actual = find_leaks(
        make_documents(cluster_like, rows),
        make_documents(cluster_like, items, "item_id"),
    ).collect()
    expected = reference_contamination(rows, items)
    assert {
        (row.doc.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected, abs=1e-5)
    assert min(expected.values()) < 0.9 and all(
        row.first_word == 7 * row.item_id for row in actual if row.doc.doc_id < 8
    )


def test_hamming_join_finds_all_pairs_within_radius(spark):
    rng = random.Random(1)
    radius = LeakSettings().radius
    items = [(item_id, 20, rng.getrandbits(63)) for item_id in range(20)]
    windows = [
        (
            i,
            20,
            items[i % 20][2]
            ^ sum(1 << bit for bit in rng.sample(range(63), radius - 2 + i % 5)),
        )
        for i in range(1500)
    ]
    input_dfs = [
        small_table(
            spark,
            rows,
            {id_column: "bigint", "n_words": "int", "fingerprint": "bigint"},
        )
        for id_column, rows in (("start", windows), ("item", items))
    ]
    expected = [
        (start, item_id)
        for start, _, a in windows
        for item_id, _, b in items
        if (a ^ b).bit_count() <= radius
    ]
    assert to_multiset(
        join_within_hamming_radius(*input_dfs, radius).select("start", "item")
    ) == to_multiset(expected)


def test_flags_only_documents_containing_benchmark_items(spark, data_dir):
    items = [
        f" {' '.join(split_words(text))} "
        for (text,) in read_parquet_rows(data_dir, "benchmark", "text")
    ]
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    texts = {doc_id: f" {' '.join(split_words(text))} " for doc_id, text in rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert to_multiset(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    ) == to_multiset(expected.items())


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 400)
    items = [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "ka lo")]
    contaminated_rows = [
        (None, item),
        (6, item.rsplit(" ", 2)[0]),
        (7, item),
        (7, item),
    ]
    contaminated_rows += [(8, f"{generate_text(3, 20_000)} {long_item}")]
    docs_df = with_colliding_columns(
        make_documents(spark, edge_case_rows() + contaminated_rows)
    )
    clean_df = drop_contaminated(
        docs_df, with_colliding_columns(make_documents(spark, items, "item_id"))
    )
    assert clean_df.dtypes == docs_df.dtypes and to_multiset(clean_df) == to_multiset(
        with_colliding_columns(make_documents(spark, edge_case_rows()))
    )


def test_empty_inputs_report_no_contamination(spark):
    rows = [(1, generate_text(1, 30))]
    report_df = contamination_report(
        make_documents(spark, rows), make_documents(spark, [], "item_id")
    )
    assert to_multiset(
        report_df.select("doc_id", "contaminated", "n_items")
    ) == to_multiset([(1, False, 0)])
    assert (
        contamination_report(
            make_documents(spark, []), make_documents(spark, rows, "item_id")
        ).count()
        == 0
    )
