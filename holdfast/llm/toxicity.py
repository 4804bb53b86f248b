"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Each word is a separate term, with its inverse document frequency computed over the full corpus. Abusive words are a
small part of a long text, so with equal weights the nearest neighbours would be examples on the same topic. Only
discriminative terms, which are associated with the toxic label, therefore get full weight; the rest are downweighted.

An out-of-vocabulary (OOV) word, one that appears in no example, adds to a text's vector norm but not to any dot product.
OOV words stay on the executors and are joined to their IDF after the search, so the index does not grow with the corpus.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.block_max import BlockMaxIndex, Matches
from holdfast.llm.expressions import normalized_words
from holdfast.llm.ordinal import SparseRows, fit_ordinal
from holdfast.llm.tables import Lookup, labelled_sample, text_or_empty
from holdfast.operators.skew import salted_join
from holdfast.storage import materialize, stage_parquet

_OTHER_WORDS_WEIGHT = 0.2
_MIN_DISTANCE = 0.05
_NEAR_DUPLICATE_COSINE = 0.7
_ROWS_PER_BATCH = 2_000
_EXAMPLES_PER_TASK = 1_000


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN settings. `max_examples` caps the index size; `min_association` is the chi-squared a term needs for full weight."""

    neighbours: int = 15
    evidence: int = 3
    max_examples: int = 20_000
    min_association: float = 12.0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return each row's doc_id, calibrated score in [0, 1], discriminative `terms`, and nearest examples as evidence.

    `labels` has doc_id and toxic (0 or 1). Any label may be used for training, so exclude holdout rows. A row's score
    depends only on its text. A text that shares no word with any example, such as a null or empty one, has no evidence
    and uses the examples' toxic prevalence as its vote. If there are no labels, every score is 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), normalized_words(text_or_empty()).alias("words")
    )
    frequencies = DocumentFrequencies(texts)
    index, classifier = _fit_knn(
        _distinct_examples(docs, labels, settings), frequencies, settings
    )

    matches = _find_nearest_examples(texts, index, settings.neighbours).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return _with_cosines(stage_parquet(matches, "matches"), frequencies).mapInArrow(
        lambda batches: map(classifier.classify, batches),
        "doc_id bigint, score double, terms array<string>,"
        "evidence array<struct<example_id: bigint, similarity: double, toxic_share: double>>",
    )


class DocumentFrequencies:
    """Document frequency of each word. Most words appear in only one document, so those counts are not stored."""

    def __init__(self, texts: DataFrame):
        words = texts.select(F.explode(F.array_distinct("words")).alias("word"))
        self._repeated = stage_parquet(
            words.groupBy("word")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1"),
            "words",
        )
        self._n_texts = texts.count()

    def with_idf(self, df: DataFrame, skewed: bool = False) -> DataFrame:
        """Add the smoothed `idf` of each row's `word`. Set `skewed` to salt the join if many rows may share a word."""
        counts = self._repeated
        joined = (
            salted_join(df, counts, "word", "left")
            if skewed
            else df.join(counts, "word", "left")
        )
        idf = 1 + F.log((1 + self._n_texts) / (1 + F.coalesce("holders", F.lit(1))))
        return joined.select(*df.columns, idf.alias("idf"))


class DeferredBuild:
    """Unpickles as `factory(*args)`. A broadcast holds only the compressed arguments, and each worker builds the object once."""

    def __init__(self, factory: Callable, *args):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            pickle.dump((factory, args), stream, protocol=5)
        self._packed = sink.getvalue().to_pybytes()

    def __reduce__(self):
        return DeferredBuild._follow, (self._packed,)

    @staticmethod
    def _follow(payload: bytes):
        factory, args = pickle.load(
            pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
        )
        return factory(*args)


class ExampleIndex:
    """Index of the examples' unit vectors over their full vocabulary, weighted as (1 + log count) * term weight."""

    def __init__(
        self,
        vocabulary: pa.Array,
        weights: np.ndarray,
        is_discriminative: np.ndarray,
        bags: SparseRows,
    ):
        self._vocabulary = vocabulary
        self._weights = weights
        self._telling = is_discriminative
        self._index = BlockMaxIndex(self._unit_vectors(bags), len(vocabulary))

    def match(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each text's discriminative terms, top-k neighbours, in-vocabulary cosines and squared norm, and OOV words."""
        words, row_indices = _flatten_lists(batch["words"])
        term_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        in_vocab = term_ids >= 0
        bags = _count_terms(row_indices[in_vocab], term_ids[in_vocab], len(batch))
        neighbours, cosines = zip(*self._index.search_all(self._unit_vectors(bags), k))
        discriminative = np.flatnonzero(in_vocab)[self._telling[term_ids[in_vocab]]]
        oov_words = pc.dictionary_encode(words.filter(~in_vocab))
        oov_bags = _count_terms(
            row_indices[~in_vocab], oov_words.indices.to_numpy(), len(batch)
        )
        oov_counts = pa.StructArray.from_arrays(
            [oov_words.dictionary.take(oov_bags.columns), oov_bags.values],
            ["word", "count"],
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "terms": _to_list_array(
                    words.take(discriminative), row_indices[discriminative], len(batch)
                ),
                "entries": pa.array(neighbours, pa.list_(pa.int64())),
                "cosines": pa.array(cosines, pa.list_(pa.float64())),
                "known_square": _squared_norms(self._vectors(bags)),
                "unknown": _to_list_array(oov_counts, oov_bags.rows, len(batch)),
            }
        )

    def _vectors(self, bags: SparseRows) -> SparseRows:
        return bags._replace(
            values=(1 + np.log(bags.values)) * self._weights[bags.columns]
        )

    def _unit_vectors(self, bags: SparseRows) -> SparseRows:
        vectors = self._vectors(bags)
        np.divide(
            vectors.values,
            np.sqrt(_squared_norms(vectors))[vectors.rows],
            out=vectors.values,
        )
        return vectors


class NeighbourVote:
    """Distance-weighted k-NN classifier, calibrated on the `matches` of one representative example per group."""

    def __init__(
        self,
        ids: np.ndarray,
        toxic: np.ndarray,
        groups: np.ndarray,
        matches: pa.Table,
        settings: NeighbourSettings,
    ):
        self._ids = ids
        self._toxic = toxic.astype(np.float64)
        self._settings = settings
        _, representatives = np.unique(groups, return_index=True)
        self._prevalence = float(
            toxic[representatives].sum() / max(1, len(representatives))
        )
        self._calibration = self._calibrate(
            representatives, matches.take(representatives)
        )

    def classify(self, matches: pa.RecordBatch) -> pa.RecordBatch:
        scores, evidence = [], []
        for neighbours, cosines in _iter_neighbours(matches):
            scores.append(self._vote(neighbours, cosines))
            top_neighbours = neighbours[: self._settings.evidence]
            evidence.append(
                list(
                    zip(self._ids[top_neighbours], cosines, self._toxic[top_neighbours])
                )
            )
        if len(self._calibration.grades) == 2:
            scores = self._calibration.tails(_to_sparse_column(scores))[:, 1]
        evidence_type = pa.struct(
            {
                "example_id": pa.int64(),
                "similarity": pa.float64(),
                "toxic_share": pa.float64(),
            }
        )
        return pa.record_batch(
            {
                "doc_id": matches["doc_id"],
                "score": pa.array(scores, pa.float64()),
                "terms": matches["terms"],
                "evidence": pa.array(evidence, pa.list_(evidence_type)),
            }
        )

    def _vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the inverse-distance-weighted fraction of toxic neighbours, or the prevalence if there are no neighbours."""
        weights = 1 / (_MIN_DISTANCE + 1 - cosines)
        return (
            float((weights * self._toxic[neighbours]).sum() / weights.sum())
            if len(neighbours)
            else self._prevalence
        )

    def _calibrate(self, example_indices: np.ndarray, matches: pa.Table):
        """Fit Platt scaling: a logistic regression of the examples' labels on their leave-one-out votes."""
        votes = []
        for example_index, (neighbours, cosines) in zip(
            example_indices, _iter_neighbours(matches)
        ):
            others = np.flatnonzero(neighbours != example_index)[
                : self._settings.neighbours
            ]
            votes.append(self._vote(neighbours[others], cosines[others]))
        return fit_ordinal(
            _to_sparse_column(votes),
            self._toxic[example_indices],
            n_columns=1,
            penalty=0.05,
        )


def _distinct_examples(
    docs: DataFrame, labels: DataFrame, settings: NeighbourSettings
) -> DataFrame:
    """Return sampled examples (doc_id, toxic, words), deduplicated by words and label, keeping the lowest doc_id."""
    sample = stage_parquet(
        labelled_sample(docs, labels, "toxic", settings.max_examples), "examples"
    ).select(
        F.col("doc_id").cast("bigint"),
        (F.col("label") > 0).alias("toxic"),
        normalized_words(F.col("text")).alias("words"),
    )
    min_ids = (
        sample.groupBy(F.xxhash64("words"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample.join(F.broadcast(materialize(min_ids)), "doc_id", "left_semi")


def _fit_knn(
    examples: DataFrame, frequencies: DocumentFrequencies, settings: NeighbourSettings
) -> tuple[Broadcast, NeighbourVote]:
    """Fit the k-NN model and return the broadcast `ExampleIndex` and its calibrated classifier."""
    spark = examples.sparkSession
    idf_table = (
        frequencies.with_idf(
            examples.select(F.explode("words").alias("word")).distinct()
        )
        .toArrow()
        .sort_by("word")
    )
    vocabulary = idf_table["word"].combine_chunks()
    ids, toxic, bags = _example_term_counts(examples, vocabulary)
    # Split near-duplicates with different labels into separate groups.
    groups = 2 * _near_duplicate_groups(spark, bags, len(vocabulary)) + toxic
    weights, is_discriminative = _term_weights(
        bags, toxic, groups, idf_table["idf"].to_numpy(), settings
    )
    index = spark.sparkContext.broadcast(
        DeferredBuild(ExampleIndex, vocabulary, weights, is_discriminative, bags)
    )
    matches = (
        _find_nearest_examples(examples, index, settings.neighbours + 1)
        .select("doc_id", "entries", "cosines")
        .toArrow()
    )
    return index, NeighbourVote(ids, toxic, groups, matches.sort_by("doc_id"), settings)


def _iter_neighbours(matches: pa.Table | pa.RecordBatch) -> Iterator[Matches]:
    return zip(
        *[
            matches[name].to_numpy(zero_copy_only=False)
            for name in ("entries", "cosines")
        ]
    )


def _to_sparse_column(values: list[float]) -> SparseRows:
    return SparseRows(
        np.arange(len(values)),
        np.zeros(len(values), np.int64),
        np.array(values),
        len(values),
    )


def _squared_norms(vectors: SparseRows) -> np.ndarray:
    totals = np.zeros(vectors.n_rows)
    np.add.at(totals, vectors.rows, vectors.values**2)
    return totals


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the index of each value's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists), dtype=np.int32), pc.list_value_length(lists).to_numpy()
    )


def _to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(
            lengths_to_offsets(np.bincount(row_indices, minlength=n_lists)), pa.int32()
        ),
        values,
    )


def _count_terms(
    row_indices: np.ndarray, term_ids: np.ndarray, n_texts: int
) -> SparseRows:
    """Build a sparse document-term count matrix."""
    packed_keys, counts = np.unique(
        row_indices.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return SparseRows(
        (packed_keys >> 32).astype(np.int32),
        packed_keys.astype(np.int32),
        counts.astype(np.int32),
        n_texts,
    )


def _example_term_counts(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the examples' ids, labels and term counts, sorted by doc_id."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            words, row_indices = _flatten_lists(batch["words"])
            bags = _count_terms(
                row_indices, pc.index_in(words, vocabulary).to_numpy(), len(batch)
            )
            term_ids, counts = (
                _to_list_array(values, bags.rows, len(batch))
                for values in (bags.columns, bags.values)
            )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "terms", term_ids
            ).append_column("counts", counts)

    schema = "doc_id bigint, toxic boolean, terms array<int>, counts array<int>"
    table = examples.mapInArrow(vectorize_batches, schema).toArrow().sort_by("doc_id")
    row_indices = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["terms"]).to_numpy(),
    )
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return (
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        SparseRows(row_indices, term_ids, counts, len(table)),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _ROWS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _find_nearest_examples(texts: DataFrame, index: Broadcast, k: int) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: (
            index.value.match(batch, k) for batch in _slice_batches(batches)
        ),
        "doc_id bigint, terms array<string>, entries array<bigint>, cosines array<double>, known_square double,"
        "unknown array<struct<word: string, count: int>>",
    ).withColumn("terms", F.array_distinct("terms"))


def _with_cosines(matches: DataFrame, frequencies: DocumentFrequencies) -> DataFrame:
    """Rescale the cosines to include OOV words in each text's norm. This lowers them without changing their order."""
    oov_words = frequencies.with_idf(
        matches.select("row", F.inline("unknown")), skewed=True
    )
    weight = (1 + F.log("count")) * F.col("idf") * _OTHER_WORDS_WEIGHT
    # Sum as decimals so the result does not depend on row order.
    oov_squared_norm = (
        F.sum((weight * weight).cast("decimal(18, 12)"))
        .cast("double")
        .alias("unknown_square")
    )
    joined = Lookup(oov_words.groupBy("row").agg(oov_squared_norm)).onto(
        matches, "row", "left"
    )
    scale = F.expr("coalesce(sqrt(known_square / (known_square + unknown_square)), 1)")
    return joined.select(
        "doc_id",
        "terms",
        "entries",
        F.transform("cosines", lambda c: c * scale).alias("cosines"),
    )


def _term_weights(
    bags: SparseRows,
    toxic: np.ndarray,
    groups: np.ndarray,
    idf: np.ndarray,
    settings: NeighbourSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term weights and a mask of the discriminative terms, those associated with the toxic label.

    Each near-duplicate group counts once. Otherwise, many copies of a toxic text would make its harmless words look
    discriminative and lower the IDF of its abusive ones.
    """
    if toxic.all() or not toxic.any():
        return _OTHER_WORDS_WEIGHT * idf, np.zeros(len(idf), bool)
    sample_weights = 1 / np.bincount(groups)[groups]
    n_groups = len(np.unique(groups))
    prevalence = sample_weights[toxic].sum() / n_groups
    term_presence = bags._replace(values=bags.values > 0).transposed(len(idf))
    doc_freq = term_presence.times(sample_weights)
    toxic_doc_freq = term_presence.times(sample_weights * toxic)
    residual = toxic_doc_freq - doc_freq * prevalence
    variance = doc_freq * (1 - doc_freq / n_groups) * prevalence * (1 - prevalence)
    is_associated = (residual > 1e-6) & (
        residual * residual >= settings.min_association * variance
    )
    is_discriminative = is_associated & (
        toxic_doc_freq >= min(0.5, 4 * prevalence) * doc_freq
    )
    duplication_factor = term_presence.times(np.ones(len(groups))) / doc_freq
    return (
        np.where(
            is_discriminative,
            idf + np.log(duplication_factor),
            _OTHER_WORDS_WEIGHT * idf,
        ),
        is_discriminative,
    )


def _near_duplicate_groups(
    spark: SparkSession, bags: SparseRows, n_terms: int
) -> np.ndarray:
    """Label each example with the lowest index in its connected component, where edges join near-duplicate word sets."""
    n_examples = bags.n_rows
    broadcast_index = spark.sparkContext.broadcast(
        DeferredBuild(_index_word_sets, bags, n_terms)
    )

    def find_spanning_edges(start: int) -> pa.RecordBatch:
        """Return edges spanning the groups of one chunk of examples: one per member rather than one per pair."""
        word_sets, index = broadcast_index.value
        size = min(_EXAMPLES_PER_TASK, n_examples - start)
        chunk = slice(
            *np.searchsorted(word_sets.rows, np.array([start, start + size], np.int32))
        )
        queries = SparseRows(
            word_sets.rows[chunk] - start,
            word_sets.columns[chunk],
            word_sets.values[chunk],
            size,
        )
        groups = _label_components(
            n_examples,
            (
                hits
                for hits, _ in index.search_all(
                    queries, n_examples, _NEAR_DUPLICATE_COSINE
                )
            ),
        )
        members = np.flatnonzero(groups != np.arange(n_examples))
        return pa.record_batch({"member": members, "group": groups[members]})

    edges = spark.range(
        0, n_examples, _EXAMPLES_PER_TASK, 1 + n_examples // _EXAMPLES_PER_TASK
    ).mapInArrow(
        lambda batches: (
            find_spanning_edges(start)
            for batch in batches
            for start in batch["id"].to_pylist()
        ),
        "member bigint, group bigint",
    )
    components = _label_components(n_examples, map(list, edges.collect()))
    broadcast_index.destroy()
    return components


def _index_word_sets(
    bags: SparseRows, n_terms: int
) -> tuple[SparseRows, BlockMaxIndex]:
    """Return L2-normalized binary bag-of-words vectors and their search index."""
    sizes = np.bincount(bags.rows, minlength=bags.n_rows)
    word_sets = bags._replace(values=(1 / np.sqrt(np.maximum(sizes, 1)))[bags.rows])
    return word_sets, BlockMaxIndex(word_sets, n_terms)


def _label_components(n_examples: int, links: Iterable[Sequence[int]]) -> np.ndarray:
    groups = np.arange(n_examples)
    for members in links:
        if len(linked_groups := np.unique(groups[members])) > 1:
            groups[np.isin(groups, linked_groups, kind="sort")] = linked_groups[0]
    return groups
