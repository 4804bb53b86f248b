import random

import pytest

from holdfast.llm.line_dedup import (
    MinRunLength,
    deduplicate_lines,
    remove_repeated_runs,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def reference_line_dedup(rows, min_run):
    """Deduplicate lines by brute force, checking each run of up to 2 * min_run.lines lines against all earlier runs."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(
                start + 1, min(len(non_blank_lines), start + 2 * min_run.lines) + 1
            ):
                line_numbers, run = zip(*non_blank_lines[start:stop])
                if run in seen and (
                    len(run) >= min_run.lines
                    or len(" ".join(run).split()) >= min_run.words
                ):
                    removed.update(line_numbers)
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(lines), len(removed)


@pytest.mark.parametrize(
    "least", [MinRunLength(lines=4, words=12), MinRunLength(lines=1, words=99)]
)
def test_winnowing_matches_brute_force_deduplication(cluster_like, least):
    rng = random.Random(3)
    lines = [generate_text(i, 1 + i % 13) for i in range(25)] + [
        "",
        "  ",
        f" {generate_text(1, 2)}\r",
    ]
    weights = [30, 20, 10] + [1] * (len(lines) - 3)
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randint(0, 25))))
        for doc_id in range(120)
    ]
    assert to_multiset(
        deduplicate_lines(make_documents(cluster_like, rows), least)
    ) == to_multiset(reference_line_dedup(rows, least))


def test_trims_or_drops_duplicates_and_keeps_edge_case_rows(spark):
    passage = generate_text(1, 50)
    many_lines = "\n".join(f"line {i}" for i in range(60_000))
    unchanged_rows = [*edge_case_rows(), (1, passage), (4, many_lines)]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [
                *unchanged_rows,
                (2, f"own\n{passage}"),
                (3, f"\n{passage}"),
                (None, many_lines),
            ],
        )
    )
    deduplicated_df = remove_repeated_runs(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(
        with_colliding_columns(make_documents(spark, [*unchanged_rows, (2, "own")]))
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents(spark, [])).count() == 0
