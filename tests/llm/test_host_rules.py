import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm.host_rules import TEXT_METRICS, apply_host_rules, fit_beta_prior
from holdfast.storage import small_table
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ]
    result_df = apply_host_rules(
        with_colliding_columns(
            make_documents(spark, rows, source=[None, "a", ""] * (len(rows) // 3))
        )
    )
    expected = [(doc_id, *reference_text_stats(text or "")) for doc_id, text in rows]
    assert to_multiset(result_df.select("doc_id", *TEXT_METRICS)) == to_multiset(
        expected
    )
    assert result_df.filter("kept IS NULL OR (n_words < 50 AND kept)").count() == 0


def test_blocks_large_low_quality_host_but_not_small_one(cluster_like):
    host_counts = {f"site{i}.example": (i % 5, 20 - i % 5) for i in range(30)}
    host_counts |= {
        "https://me@WWW.Spam.example:80/a?b": (280, 20),
        "small.example": (2, 1),
        None: (30, 1),
    }
    rows = [
        (host, fails)
        for host, (n_failing, n_passing) in host_counts.items()
        for fails in [True] * n_failing + [False] * n_passing
    ]
    texts = [
        (i, generate_text(i, 5 if fails else 60)) for i, (_, fails) in enumerate(rows)
    ]
    results = apply_host_rules(
        make_documents(cluster_like, texts, source=[host for host, _ in rows])
    ).collect()
    kept_by_host = Counter(row.host for row in results if row.kept)
    assert len(results) == len(rows) and {
        row.host for row in results if row.host_blocked
    } == {"spam.example"}
    assert (
        kept_by_host["spam.example"],
        kept_by_host["small.example"],
        kept_by_host[None],
        kept_by_host["site3.example"],
    ) == (0, 1, 1, 17)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    hosts = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    counts = [
        (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        for n_docs, failure_rate in hosts
    ]
    prior = fit_beta_prior(
        small_table(spark, counts, {"documents": "bigint", "failures": "bigint"})
    )
    assert prior == pytest.approx((2, 8), rel=0.12)


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_host_rules(
            make_documents(spark, [], source=pa.array([], pa.string()))
        ).count()
        == 0
    )
