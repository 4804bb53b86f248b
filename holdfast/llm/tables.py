"""Corpus table schemas, and helpers that materialize operator results and join them back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.skew import salted_join
from holdfast.storage import Folder, materialize

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
BROADCAST_LIMIT_SETTING = "holdfast.llm.maxBroadcastEntries"
DEFAULT_BROADCAST_LIMIT = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (Folder(spark, data_dir) / f"{name}.parquet").read(TABLES[name])


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Build the document join and sort key: the id with nulls last, then a hash of the text."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("hash"),
    ).alias("doc")


class Lookup:
    """A materialized lookup table that is broadcast in joins only if its size is within the broadcast limit.

    `entries` is the number of entries per row, for rows that contain arrays. The session setting
    `holdfast.llm.maxBroadcastEntries` is the maximum total number of entries to broadcast.
    """

    def __init__(self, df: DataFrame, entries: Column | int = 1):
        self.rows = materialize(df)
        self.size = self.rows.agg(F.sum(F.lit(entries))).first()[0] or 0
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._is_small = self.size <= int(limit)

    def onto(
        self, facts: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table to `facts` on keys that are not skewed."""
        return facts.join(
            F.broadcast(self.rows) if self._is_small else self.rows, on, how
        )

    def onto_skewed(
        self, facts: DataFrame, key: str, how: str = "inner", **aliases: str
    ) -> DataFrame:
        """Join this table to `facts` on a potentially skewed key. `aliases` maps this table's columns to new names."""
        lookup = self.rows.select(
            *[F.col(name).alias(aliases.get(name, name)) for name in self.rows.columns]
        )
        return (
            facts.join(F.broadcast(lookup), key, how)
            if self._is_small
            else salted_join(facts, lookup, key, how)
        )


def join_findings(docs: DataFrame, findings: Lookup) -> DataFrame:
    """Left join findings on `doc`, nesting each input row in a `row` struct to avoid column name collisions."""
    return findings.onto(
        docs.select(F.struct("*").alias("row"), document_key()), "doc", "left"
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return at most `max_examples` rows of doc_id, text and label, sampled by a hash of the id.

    Null ids and labels are excluded. Duplicate ids are resolved to the highest label and a single text.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
