"""Remove runs of lines that occur earlier in the corpus, using winnowing over line hashes.

1. Start a window at each line, covering the shortest run that meets the minimum length. The window's minimum line
   hash is its fingerprint, so two copies of such a run are guaranteed to share one.
2. Extend each occurrence of a repeated fingerprint in both directions to form candidate runs.
3. Join each candidate run to its first occurrence only, rather than to all occurrences, and remove the later ones.
   Overlapping candidates together cover the full repeated run, regardless of its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.expressions import (
    index_range,
    let,
    named_struct,
    array_slice,
    explode_structs,
)
from holdfast.llm.tables import Lookup, join_findings, document_key, text_or_empty
from holdfast.storage import materialize

_WHITESPACE = " \t\r\f\v"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length, in lines or words, for a repeated run to be removed. Meeting either threshold is enough."""

    lines: int = 3
    words: int = 50

    def is_reached_by(self, run: Column) -> Column:
        n_words = F.aggregate(run, F.lit(0), lambda total, line: total + line["words"])
        return (F.size(run) >= self.lines) | (n_words >= self.words)


def deduplicate_lines(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return doc_id, the text with repeated runs removed, n_lines and n_removed_lines for each row.

    Occurrences are ordered by document ID, then line number, so the first occurrence of every line is kept. Lines are
    split on line feeds and compared after trimming whitespace. Blank lines are ignored within a run and never
    removed. Null text stays null.
    """
    return _with_deduplicated_text(docs, min_run).select(
        "doc.doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def remove_repeated_runs(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_lines`, and drop rows whose words are all removed."""
    remaining = _with_deduplicated_text(docs, min_run).filter(
        F.col("emptied").isNull() | ~F.col("emptied")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_repeated_lines(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return doc, the 0-based `removed` line numbers and an `emptied` flag for each document with repeated runs."""
    hashed_docs = materialize(
        docs.select(document_key(), _hashed_lines(text_or_empty()).alias("lines"))
    )
    anchors = explode_structs(
        hashed_docs,
        _winnow(F.col("lines"), min_run),
        doc=F.col("doc"),
        n_lines=F.size("lines"),
    )
    repeated_fingerprints = Lookup(
        anchors.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    runs = materialize(
        repeated_fingerprints.onto_skewed(anchors, "fingerprint")
        .select(
            "doc",
            "n_lines",
            F.explode(
                _candidate_runs(F.col("context"), F.col("centre"), min_run)
            ).alias("run"),
        )
        .select(
            "doc",
            "n_lines",
            F.xxhash64("run.hash").alias("content"),
            F.col("run.number").alias("numbers"),
        )
    )
    position = named_struct(doc=F.col("doc"), line=F.col("numbers")[0])
    first_occurrences = runs.groupBy("content").agg(
        F.min(position).alias("origin"), F.count("*").alias("copies")
    )
    repeated_runs = Lookup(
        first_occurrences.filter("copies > 1").drop("copies")
    ).onto_skewed(runs, "content")
    return (
        repeated_runs.filter(position > F.col("origin"))
        .select("doc", "n_lines", F.explode("numbers").alias("number"))
        .groupBy("doc", "n_lines")
        .agg(F.collect_set("number").alias("removed"))
        .select(
            "doc", "removed", (F.size("removed") == F.col("n_lines")).alias("emptied")
        )
    )


def _with_deduplicated_text(docs: DataFrame, min_run: MinRunLength) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(lines)), "removed"),
                lambda i: lines[i],
            ),
            "\n",
        )

    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), rebuild_text)
    )
    findings = Lookup(
        find_repeated_lines(docs, min_run), entries=1 + F.floor(F.size("removed") / 16)
    )
    return join_findings(docs, findings).withColumn("text", text)


def _hashed_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(
            F.array_remove(F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " "), "")
        )
        return named_struct(number=line_number, hash=F.xxhash64(line), words=n_words)

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["words"] > 0
    )


def _winnow(lines: Column, min_run: MinRunLength) -> Column:
    """Select each window's minimum hash as a fingerprint, with its context lines and its index within them."""

    def find_shortest_window(lookahead: Column) -> Column:
        windows = [
            F.slice(lookahead, 1, length) for length in range(1, min_run.lines + 1)
        ]
        return F.coalesce(
            *[
                F.when(min_run.is_reached_by(window), window["hash"])
                for window in windows
            ]
        )

    def find_min_index(start: Column) -> Column:
        window = let(array_slice(lines, start, min_run.lines), find_shortest_window)
        return (
            start
            + let(
                window, lambda hashes: F.array_position(hashes, F.array_min(hashes))
            ).cast("int")
            - 1
        )

    def build_anchor(index: Column) -> Column:
        anchor_offset = F.least(index, F.lit(min_run.lines - 1))
        context = array_slice(
            lines, index - anchor_offset, anchor_offset + min_run.lines
        )
        return named_struct(
            fingerprint=lines[index]["hash"], context=context, centre=anchor_offset
        )

    return F.transform(
        F.array_distinct(
            F.array_compact(F.transform(index_range(F.size(lines)), find_min_index))
        ),
        build_anchor,
    )


def _candidate_runs(
    context: Column, anchor_offset: Column, min_run: MinRunLength
) -> Column:
    """Return the runs of up to `min_run.lines` lines around a fingerprint that meet the minimum length."""
    runs = [
        F.when(
            (anchor_offset >= before) & (anchor_offset + after < F.size(context)),
            F.slice(context, anchor_offset - before + 1, before + 1 + after),
        )
        for before in range(min_run.lines)
        for after in range(min_run.lines - before)
    ]
    return F.filter(F.array_compact(F.array(*runs)), min_run.is_reached_by)
