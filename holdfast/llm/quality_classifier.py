"""Grade document quality with ordinal regression on hashed text features, and filter by tail probability."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    mix64,
    split_words,
    slice_text_batches,
)
from holdfast.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from holdfast.llm.tables import labelled_sample, text_or_empty
from holdfast.storage import materialize

HASH_BITS = 18
MAX_EXAMPLES = 10_000
L2_PENALTY = 0.05


def fit_grader(
    docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> OrdinalModel:
    """Train a quality model on `ratings` (doc_id, grade), where grades are integers and higher is better.

    Uses the hashed features of at most `max_examples` rated documents. Documents are not truncated.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            batch_features = hashed_features(batch["text"])
            offsets = lengths_to_offsets(
                np.bincount(batch_features.rows, minlength=len(batch))
            ).astype(np.int32)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "columns",
                    pa.ListArray.from_arrays(
                        offsets, batch_features.columns.astype(np.int32)
                    ),
                )
                .append_column(
                    "values", pa.ListArray.from_arrays(offsets, batch_features.values)
                )
            )

    sample = labelled_sample(docs, ratings, "grade", max_examples)
    examples = sample.mapInArrow(
        featurize, "doc_id bigint, label int, columns array<int>, values array<float>"
    )
    table = materialize(examples).orderBy("doc_id").toArrow().combine_chunks()
    features = SparseRows(
        np.repeat(
            np.arange(len(table), dtype=np.int32),
            pc.list_value_length(table["columns"]).to_numpy(),
        ),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        len(table),
    )
    return fit_ordinal(features, table["label"].to_numpy(), 1 << HASH_BITS, L2_PENALTY)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return doc_id, expected_grade, tail_probability and kept for each row, without a shuffle.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true when it is at least `min_probability`. Null or
    empty text is graded from the thresholds alone. A model trained on a single grade always predicts that grade, and
    a model trained on no ratings keeps every document with a null grade.
    """
    graded = docs.select(
        "doc_id", _predict_grades(model, min_grade).alias("grades")
    ).select("doc_id", "grades.*")
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` would mark as `kept`."""
    return docs.filter(
        _predict_grades(model, min_grade)["tail_probability"] >= min_probability
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Compute hashed features as sqrt(feature count / word count), which normalizes for text length.

    Each word produces three features: the lowercased word with punctuation trimmed; its shape (case, punctuation and
    length); and a shape bigram with the previous word, including whether the word is repeated.
    """
    words = split_words(texts)
    trimmed = pc.utf8_trim(words.vocabulary, string.punctuation)
    length = pc.utf8_length(trimmed).to_numpy()
    vocab_shapes = np.minimum(pc.utf8_length(words.vocabulary).to_numpy() - length, 3)
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_alpha):
        vocab_shapes = 2 * vocab_shapes + predicate(trimmed).to_numpy(
            zero_copy_only=False
        )
    word_hashes = hash_strings(pc.utf8_lower(trimmed))[words.codes]
    shape_keys = (32 * vocab_shapes + np.minimum(length, 31))[words.codes]
    word_shapes = vocab_shapes[words.codes]
    bigram_keys = (
        1024
        + 2 * (32 * word_shapes[:-1] + word_shapes[1:])
        + (word_hashes[:-1] == word_hashes[1:])
    )
    is_same_doc = words.owners[:-1] == words.owners[1:]

    keys = np.concatenate(
        [
            word_hashes,
            shape_keys.astype(np.uint64),
            bigram_keys[is_same_doc].astype(np.uint64),
        ]
    )
    columns = (mix64(keys) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    doc_indices = np.concatenate(
        [words.owners, words.owners, words.owners[1:][is_same_doc]]
    )
    flat_indices, counts = np.unique(
        doc_indices << HASH_BITS | columns, return_counts=True
    )
    rows = flat_indices >> HASH_BITS
    values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
    return SparseRows(rows, flat_indices & (1 << HASH_BITS) - 1, values, len(texts))


def _predict_grades(model: OrdinalModel, min_grade: int) -> Column:
    def grade_slice(texts: pa.Array) -> pa.Array:
        if len(model.grades):
            tail_probs = model.tails(hashed_features(texts))
            fields = [
                -np.diff(tail_probs) @ model.grades,
                tail_probs[:, np.searchsorted(model.grades, min_grade)],
            ]
        else:
            fields = [pa.nulls(len(texts), pa.float64()), np.ones(len(texts))]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability"]
        )

    def grade(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([grade_slice(batch["text"]) for batch in slices])

    return F.arrow_udf(grade, "expected_grade double, tail_probability double")(
        text_or_empty()
    )
