"""Five-stage `holdfast.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns. See `holdfast.llm` for how nulls, duplicate rows, extra columns and empty tables
are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jaccard_join import deduplicate_documents
from holdfast.llm.line_dedup import remove_repeated_runs
from holdfast.llm.quality_classifier import filter_by_quality
from holdfast.llm.queries import READABLE_BUT_TOXIC, packing_plan, quality_grader
from holdfast.llm.tables import read_corpus_table
from holdfast.storage import stage_parquet


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop unreadable documents using a classifier trained on the labels in `sf_dir`. Keep all if there are none."""
    return filter_by_quality(
        docs, quality_grader(spark, sf_dir), min_grade=READABLE_BUT_TOXIC
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first. Drop documents this empties and update `n_chars` if present."""
    deduped_df = remove_repeated_runs(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and offset."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name)
    return docs
