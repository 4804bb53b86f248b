import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.components import connected_components
from holdfast.llm.jaccard_join import (
    duplicate_groups,
    deduplicate_documents,
    similar_pairs,
)
from holdfast.llm.parity import SimilaritySettings, band_keys, bit_sketch
from holdfast.storage import small_table
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def reference_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def reference_similar_pairs(shingle_sets, similarity_settings):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and b and 100 * len(a & b) >= similarity_settings.min_percent * len(a | b)
    ]


def reference_clusters(rows, similarity_settings):
    shingle_sets = {
        doc_id: reference_shingles(text, similarity_settings.shingle_words)
        for doc_id, text in rows
    }
    roots = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets, similarity_settings)
    )
    return [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()]


def make_near_duplicate_corpus():
    """Build near-duplicates spanning the threshold and size bands, a transitive chain, a large cluster and a shared passage."""
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "É",
        "é",
        "a b",
        "a  b\n",
        "a a a a a a",
        "a a a a a a a a",
    ]
    for n_words in (12, 30, 66, 70, 131, 260):
        base = generate_text(n_words, n_words)
        texts += [
            base,
            base,
            *[
                apply_random_edits(base, seed, 1 + seed * n_words // 150)
                for seed in range(6)
            ],
        ]
        texts += [
            " ".join(base.split()[: n_words * percent // 100])
            for percent in (70, 80, 85, 90)
        ]
    texts += [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 200, 7)
    ]
    texts += [
        apply_random_edits(generate_text(2, 150), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(3, 40)
    ]
    random.Random(4).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("session", "likeness", "tile_members"),
    [
        ("spark", SimilaritySettings(4, 85), 6),
        ("cluster_like", SimilaritySettings(5, 80), 1000),
    ],
)
def test_duplicate_groups_match_all_pairs_reference(
    request, session, likeness, tile_members
):
    groups_df = duplicate_groups(
        make_documents(request.getfixturevalue(session), make_near_duplicate_corpus()),
        likeness,
        tile_members,
    )
    actual_df = groups_df.select("doc.doc_id", "n_shingles", "leader.doc_id")
    assert to_multiset(actual_df) == to_multiset(
        reference_clusters(make_near_duplicate_corpus(), likeness)
    )


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    pairs_df, membership_df = similar_pairs(
        make_documents(spark, make_near_duplicate_corpus()), tile_members=20
    )
    shingle_sets = {
        doc_id: frozenset(reference_shingles(text, 5))
        for doc_id, text in make_near_duplicate_corpus()
    }
    representatives = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    assert to_multiset(pairs_df) == to_multiset(
        reference_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in representatives.values()},
            SimilaritySettings(),
        )
    )
    assert to_multiset(membership_df) == to_multiset(
        (doc_id, representatives[shingles])
        for doc_id, shingles in shingle_sets.items()
        if shingles
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 80, 85, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_guaranteed_number_of_band_keys(
    n_shared, split_fraction, min_percent, seed
):
    similarity_settings = SimilaritySettings(min_percent=min_percent)
    n_differences = n_shared * (100 - min_percent) // min_percent
    shingles = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_differences, np.uint64
    )
    left = shingles[: n_shared + int(split_fraction * n_differences)]
    right = shingles[int(split_fraction * n_differences) :]
    assert any(
        len(np.intersect1d(left_keys, right_keys)) >= len(left_keys) - max_mismatches
        for max_mismatches, left_keys in band_keys(left, similarity_settings)
        for _, right_keys in band_keys(right, similarity_settings)
    )
    assert (
        np.bitwise_count(bit_sketch(left, 128) ^ bit_sketch(right, 128)).sum()
        <= n_differences
    )


def test_connected_components_on_shuffled_path_and_star_graph(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    components = connected_components(
        small_table(spark, edges, {"node": "bigint", "root": "bigint"})
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(components.rows) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_row_per_group_on_edge_cases(spark):
    long_text = dict(edge_case_rows())[9009]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [
                *edge_case_rows(),
                (9500, apply_random_edits(long_text, 1, 50)),
                (None, generate_text(9005, 60)),
            ],
        )
    )
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(
        with_colliding_columns(make_documents(spark, list(set(edge_case_rows()))))
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_documents(make_documents(spark, [])).count() == 0
