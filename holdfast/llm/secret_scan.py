"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression layers."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import slice_text_batches
from holdfast.llm.decoding import Layer, decode_inner_layers
from holdfast.llm.tables import text_or_empty

# Secret kind -> (pattern, capture group of the value, minimum value length).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
UNSCANNED = "unscanned"
KINDS = [*RULES, UNSCANNED]
MAX_EXPANSION = 64
EXPANSION_ALLOWANCE_CHARS = 4 << 20


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and `secrets` (see `find_secrets`) without a shuffle. Null text yields no secrets."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = zip(
            Secret._fields, [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        )
        secrets_type = pa.list_(pa.struct(list(fields)))
        for batch in slice_text_batches(batches):
            secrets = [
                [secret._asdict() for secret in find_secrets(text)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "secrets": pa.array(secrets, secrets_type)}
            )

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        scan_batches,
        "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>",
    )


def find_secrets(text: str) -> list[Secret]:
    """Return secrets as code point spans sorted by start, then kind, with their encodings listed outermost first.

    Nested layers are decoded and scanned breadth-first until no new ones appear. A layer with the same content and
    origin as an earlier one indicates a cycle or a redundant decoding path, and is skipped.

    Total decoded size is capped at `MAX_EXPANSION` times the text length plus `EXPANSION_ALLOWANCE_CHARS`. A layer
    over budget, such as a decompression bomb, is reported as an `unscanned` span so it is never treated as clean.
    """
    char_budget = MAX_EXPANSION * len(text) + EXPANSION_ALLOWANCE_CHARS
    worklist = deque([Layer.of_document(text)])
    seen = set()
    findings = {}
    while worklist:
        layer = worklist.popleft()
        for kind, (pattern, value_group, min_length) in RULES.items():
            for match in pattern.finditer(layer.text):
                if match.end(value_group) - match.start(value_group) >= min_length:
                    findings.setdefault(
                        (kind, *layer.origin(*match.span())), layer.encodings
                    )
        for inner in decode_inner_layers(layer, char_budget):
            origin = inner.origin(0, len(inner.text))
            fingerprint = (
                origin,
                xxhash.xxh3_128_digest(inner.text.encode(errors="surrogatepass")),
            )
            if fingerprint in seen:
                continue
            seen.add(fingerprint)
            if len(inner.text) > char_budget:
                findings.setdefault((UNSCANNED, *origin), inner.encodings)
            else:
                char_budget -= len(inner.text)
                worklist.append(inner)
    return _drop_nested_secrets(
        [Secret(*span, encodings) for span, encodings in findings.items()]
    )


def _drop_nested_secrets(secrets: list[Secret]) -> list[Secret]:
    """Sort secrets and drop encoded ones that are contained in another span of the same kind."""
    retained = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for secret in sorted(
        secrets,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), -secret.end),
    ):
        if not secret.encodings or secret.end > max_end_by_kind[secret.kind]:
            retained.append(secret)
            max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)
    return retained
