"""Helpers for building small synthetic text corpora."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "row",
    "doc",
    "count",
    "node",
    "words",
    "lines",
    "removed",
    "spans",
    "kept",
    "grades",
    "rank",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su tra vé ño ix pu der gan".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long text, duplicate rows, a duplicate ID and unusual whitespace."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n \x0b\x0c"),
        (None, generate_text(9004, 70)),
        (None, None),
        (9005, generate_text(9005, 60)),
        (9005, generate_text(9005, 60)),
        (9006, generate_text(9006, 55)),
        (9006, generate_text(9007, 65)),
        (-9008, "😀 日本語 x  y  z\n\n 'll É <|endoftext|>\x1c \x85 end "),
        (9009, "\n".join(generate_text(9100 + line, 40) for line in range(600))),
        (2**62, "x" * 3_000),
    ]


def make_documents(
    spark: SparkSession,
    rows: Rows,
    id_column: str = "doc_id",
    **extra_columns: Sequence,
) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {
            id_column: pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
