"""Queries that run each corpus operator with production settings on the `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    decontamination,
    host_rules,
    jaccard_join,
    line_dedup,
    packing,
    pii,
    quality_classifier,
    secret_scan,
    token_files,
    toxicity,
)
from holdfast.llm.ordinal import OrdinalModel
from holdfast.llm.parity import SimilaritySettings
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.tables import read_corpus_table
from holdfast.llm.tokens import tokenizer_file
from holdfast.storage import scratch_folder

SEQUENCE_TOKENS = 4096
JUNK, READABLE_BUT_TOXIC, CLEAN = range(3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    return decontamination.contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return one row per piece with doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(
        checksummed, SEQUENCE_TOKENS, ties=["doc_id", "piece", "ids_crc32"]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus all spans, including encoded secrets."""
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_span_summary(plaintext_secrets, F.col("secrets"), list(secret_scan.RULES)),
        (F.size("secrets") - F.size(plaintext_secrets))
        .cast("bigint")
        .alias("n_encoded"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it and its host pass all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return host_rules.apply_host_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "host",
        "host_failure_rate",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words and return each document's text and line counts."""
    return line_dedup.deduplicate_lines(_read_documents(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade from 0 (junk) to 2 (clean), non-junk probability and keep flag."""
    docs = _read_documents(spark, data_dir)
    return quality_classifier.grade_documents(
        docs, quality_grader(spark, data_dir), min_grade=READABLE_BUT_TOXIC
    )


def quality_grader(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit an ordinal model on the three grades derived from the `quality` and `toxic` labels."""
    readable_grade = F.when(F.col("toxic") > 0, READABLE_BUT_TOXIC).otherwise(CLEAN)
    grade = F.when(F.col("quality") > 0, readable_grade).when(
        F.isnotnull("quality"), JUNK
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality_classifier.fit_grader(_read_documents(spark, data_dir), ratings)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and evidence. Labels for 20% of the ids are held out."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_labels
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "evidence",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts and digest, plus all spans to redact."""
    detections = pii.find_pii(
        _read_documents(spark, data_dir),
        pii.fit_span_model(generate_synthetic_examples(spark)),
    )
    validated_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *_span_summary(
            validated_spans, F.col("spans"), ["email", "ip", "card", "phone"]
        ),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as encoded token ids, then read back each document's offset, length and checksum."""
    folder = scratch_folder(spark, "token-shards")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        folder,
        tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
    )
    return (
        token_files.read_token_files(folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and the lowest id in its connected component at 85% similarity."""
    groups = jaccard_join.duplicate_groups(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=4, min_percent=85),
    )
    return groups.select(
        "doc.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _span_summary(
    base_spans: Column, all_spans: Column, kinds: list[str]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of `base_spans`, followed by `all_spans` as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]
