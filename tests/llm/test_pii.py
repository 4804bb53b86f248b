import random
import re

import pytest

from holdfast.llm.pii import find_pii, fit_span_model, redact
from holdfast.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    edge_case_rows,
    read_parquet_rows,
    with_colliding_columns,
)

# All names, addresses and numbers in this file are synthetic test data.


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def reference_pii_matches(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regexes(cluster_like, model, data_dir):
    rng = random.Random(1)
    fragments = [
        *"@.. -_+()a😀\n",
        "a@b.c",
        "0",
        "25",
        "256",
        "0001.",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    rows += [(-i, "".join(rng.choices(fragments, k=25))) for i in range(1, 500)]
    results = find_pii(make_documents(cluster_like, rows), model).collect()
    certain_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.certain] for row in results
    }
    assert certain_spans == {
        doc_id: reference_pii_matches(text) for doc_id, text in rows
    }
    assert (
        sum(
            bool(row.spans) and not certain_spans[row.doc_id]
            for row in results
            if row.doc_id >= 0
        )
        <= 1
    )


def test_error_rates_are_low_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 8_000).filter("doc_id >= 6000")
    labels = {row.doc_id: bool(row.spans) for row in holdout_df.collect()}
    confusion_matrix = to_multiset(
        (labels[row.doc_id], bool(row.spans))
        for row in find_pii(holdout_df, model).collect()
    )
    assert (
        confusion_matrix[True, False] < 0.03 * confusion_matrix[True, True]
        and confusion_matrix[False, True] < 0.02 * confusion_matrix[False, False]
    )


def test_redacts_based_on_format_and_context(spark, model):
    expected_redactions = {
        "😀 Write to ann [at] example [dot] org today": "😀 Write to [EMAIL] today",
        "Call 020 7946 0123, or +1 (202) 555-0143.": "Call [PHONE], or [PHONE].",
        "She was born on 14/03/1985 in Lyon": "She was born on [BIRTH_DATE] in Lyon",
        "SSN: 900-12-3456": "SSN: [NATIONAL_ID]",
        "My card is 1234 5678 9012 3456": "My card is [CARD]",
        "Pay to GB33BUKB20201555555555 now": "Pay to [IBAN] now",
        "root@192.0.2.1 and 192.0.2.2": "[EMAIL] and [IP]",
    }
    non_pii_texts = [
        "Published 14/03/1985",
        "Order 1234 5678 9012 3456",
        "Version 2.0.1 at 10:30:15",
        "123456789 bytes",
    ]
    docs_df = make_documents(
        spark, list(enumerate([*expected_redactions, *non_pii_texts]))
    )
    assert to_multiset(redact(docs_df, model)) == to_multiset(
        enumerate([*expected_redactions.values(), *non_pii_texts])
    )


def test_redact_handles_edge_cases_and_pathological_inputs(spark, model):
    pathological_rows = [
        (1, "1 " * 100_000),
        (2, "a" * 200_000 + "@"),
        (3, "+1" + "(" * 100_000),
        (4, "7" * 100_000),
    ]
    pii_rows = [
        (None, "é a@b.c " * 5_000),
        (6, "x@y" + ".z" * 50_000),
        (7, "a@b.c"),
        (7, "a@b.c"),
    ]
    redacted_rows = [
        (None, "é [EMAIL] " * 5_000),
        (6, "[EMAIL]"),
        (7, "[EMAIL]"),
        (7, "[EMAIL]"),
    ]
    docs_df, expected_df = (
        with_colliding_columns(
            make_documents(spark, edge_case_rows() + pathological_rows + extra_rows)
        )
        for extra_rows in (pii_rows, redacted_rows)
    )
    assert to_multiset(redact(docs_df, model)) == to_multiset(expected_df)


def test_untrained_model_adds_no_spans_and_empty_input_returns_no_rows(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    result = find_pii(
        make_documents(spark, [(1, "SSN: 900-12-3456 a@b.c")]), untrained_model
    ).first()
    assert [span.kind for span in result.spans] == ["email"]
    assert find_pii(make_documents(spark, []), untrained_model).count() == 0
