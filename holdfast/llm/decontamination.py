"""Detect benchmark items in documents with SimHash over item-sized windows, using only Spark SQL functions.

1. Compute a word-level SimHash fingerprint for every document window with the same length as some item. A Bloom
   filter prunes windows with too few benchmark shingles to pass step 3.
2. Split each fingerprint into five blocks. Two fingerprints within the Hamming radius have a block that differs by at
   most a fifth of the radius, so an equi-join against an index of bit-flipped item blocks finds every such pair.
3. Report a candidate as a leak if the weighted Jaccard similarity of its shingles and the item's meets the threshold.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.llm.expressions import (
    index_range,
    let,
    named_struct,
    normalized_words,
    array_slice,
    explode_structs,
)
from holdfast.llm.tables import Lookup, join_findings, document_key, text_or_empty
from holdfast.operators.ranking import keep_first
from holdfast.storage import materialize

BLOCKS, BLOCK_BITS = 5, 13
MAX_FILTER_WORDS = 1 << 19
FULL_WEIGHT = 1_000_000

# A fingerprint's 63 per-bit counters are packed three per bigint, so one addition updates three counters.
_COUNTER_BITS = 21
_COUNTER_ONES = 1 | 1 << _COUNTER_BITS | 1 << 2 * _COUNTER_BITS
_FILTER_PROBES = 3
_SEGMENT_KEYS = ["doc", "offset"]


@dataclass(frozen=True)
class LeakSettings:
    """`radius` is the maximum Hamming distance in bits. An exact copy is at 0; replacing 10% of words gives about 9."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return doc, item_id, and the best window's similarity and first_word (0-based) per document and leaked item.

    `benchmark` has item_id and text columns. Texts are compared by their `normalized_words`. Items that are null or
    shorter than one shingle never match. A window may extend past the end of its document, where the padding matches
    no item shingle. Shingles are weighted by inverse item frequency, so a shared template is weak evidence.
    """
    tokenized = benchmark.select(
        F.col("item_id").cast("bigint"),
        normalized_words(text_or_empty()).alias("words"),
    )
    items = materialize(
        tokenized.filter(F.size("words") >= settings.shingle_words)
        .distinct()
        .withColumns(
            {"item": F.xxhash64("item_id", "words"), "n_words": F.size("words")}
        )
    )
    length_counts = dict(items.groupBy("n_words").count().collect())
    lengths = sorted(length_counts) or [settings.shingle_words]
    terms = Lookup(_weighted_shingles(items, sum(length_counts.values()), settings))
    segments = materialize(
        _candidate_segments(docs, _build_bloom_filter(terms), lengths, settings)
    )
    candidates = join_within_hamming_radius(
        _window_fingerprints(segments, lengths, settings),
        _item_fingerprints(items),
        settings.radius,
    )
    scored = _weighted_jaccard_similarities(
        candidates.join(segments, _SEGMENT_KEYS), terms, settings
    )
    best_match = F.max(
        named_struct(
            similarity=F.col("similarity"),
            earliness=-(F.col("offset") + F.col("start")),
        )
    )
    return (
        scored.filter(F.col("similarity") >= settings.min_similarity)
        .groupBy("doc", "item_id")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("first_word"),
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return doc_id, contaminated, n_items, and the best match's item_id, similarity and first_word for each row."""
    best_match = F.max(F.struct("similarity", "item_id", "first_word"))
    leaks = (
        find_leaks(docs, benchmark, settings)
        .groupBy("doc")
        .agg(F.count("*").alias("n"), best_match.alias("leak"))
    )
    return join_findings(docs, Lookup(leaks)).select(
        "doc.doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "leak.item_id",
        "leak.similarity",
        "leak.first_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows that contain no benchmark item."""
    contaminated = Lookup(find_leaks(docs, benchmark, settings).groupBy("doc").count())
    return join_findings(docs, contaminated).filter(F.isnull("count")).select("row.*")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every `item` with the same `n_words` and a `fingerprint` within Hamming distance `radius`."""

    def join_keys(flip_mask: Column) -> Column:
        blocks = [
            F.shiftright("fingerprint", i * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
            for i in range(BLOCKS)
        ]
        block_keys = [
            F.xxhash64("n_words", F.lit(i), block.bitwiseXOR(flip_mask))
            for i, block in enumerate(blocks)
        ]
        return F.explode(F.array(*block_keys)).alias("key")

    flip_masks = [
        mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]
    variants = items.withColumn(
        "flipped", F.explode(typed_literal(flip_masks, "array<bigint>"))
    )
    index = Lookup(
        variants.select(
            "item",
            F.col("fingerprint").alias("item_fingerprint"),
            join_keys(F.col("flipped")),
        )
    )
    return (
        index.onto_skewed(windows.select("*", join_keys(F.lit(0))), "key")
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
            <= radius
        )
        .select(*windows.columns, "item")
        .distinct()
    )


def _shingles(words: Column, width: int) -> Column:
    return F.transform(
        index_range(F.size(words) - width + 1),
        lambda i: F.xxhash64(*[words[i + k] for k in range(width)]),
    )


def _weighted_shingles(
    items: DataFrame, n_items: int, settings: LeakSettings
) -> DataFrame:
    """Return the count, integer-scaled inverse item frequency and total item weight per item and shingle."""
    shingle = F.explode(_shingles(F.col("words"), settings.shingle_words)).alias(
        "shingle"
    )
    counts = (
        items.select("item", "item_id", shingle)
        .groupBy("item", "item_id", "shingle")
        .count()
    )
    idf = F.log1p(n_items / F.count("*")) / math.log1p(max(n_items, 1))
    weights = counts.groupBy("shingle").agg(
        F.round(FULL_WEIGHT * idf).cast("bigint").alias("weight")
    )
    item_weight = F.sum(F.col("weight") * F.col("count")).over(
        Window.partitionBy("item")
    )
    return counts.join(weights, "shingle").select(
        _term_key(),
        "item_id",
        "shingle",
        "weight",
        F.col("count").alias("in_item"),
        item_weight.alias("item_weight"),
    )


def _term_key() -> Column:
    return F.xxhash64("item", "shingle").alias("term")


def _bloom_bit_positions(shingle: Column) -> list[Column]:
    return [
        F.shiftright(shingle, 58 - 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_FILTER_PROBES)
    ]


def _build_bloom_filter(terms: Lookup) -> list[int]:
    """Build a Bloom filter with one 64-bit word per shingle, up to `MAX_FILTER_WORDS`.

    A saturated filter increases run time but does not affect the results.
    """
    size = min(1 << terms.size.bit_length(), MAX_FILTER_WORDS)
    shingle = F.col("shingle")
    one = F.lit(1).cast("bigint")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [
            F.call_function("shiftleft", one, pos)
            for pos in _bloom_bit_positions(shingle)
        ],
    )
    words_by_index = dict(
        terms.rows.groupBy(shingle.bitwiseAND(size - 1)).agg(F.bit_or(mask)).collect()
    )
    return [words_by_index.get(i, 0) for i in range(size)]


def _min_known_shingles(n_words: Column, settings: LeakSettings) -> Column:
    """Return the minimum number of benchmark shingles a window needs to meet the similarity threshold.

    Unknown shingles have the maximum weight, so a window's similarity is at most its fraction of known shingles.
    """
    return F.ceil(
        (n_words - settings.shingle_words + 1) * settings.min_similarity - 1e-9
    )


def _candidate_segments(
    docs: DataFrame, bloom: list[int], lengths: list[int], settings: LeakSettings
) -> DataFrame:
    """Return the document segments that may contain a leak: doc, offset, words, and a `known` flag per shingle.

    If the longest item has n words, each segment covers n window start positions and spans 2n words.
    """
    step = lengths[-1]

    def might_contain(shingle: Column, bloom_words: Column) -> Column:
        word = bloom_words[shingle.bitwiseAND(len(bloom) - 1)]
        return reduce(
            operator.and_,
            [F.getbit(word, pos) == 1 for pos in _bloom_bit_positions(shingle)],
        )

    def split_segments(words: Column, known: Column) -> Column:
        def slice_segment(values: Column, offset: Column) -> Column:
            return array_slice(values, offset, 2 * step)

        min_known = _min_known_shingles(F.lit(lengths[0]), settings)
        offsets = F.filter(
            index_range(F.size(known), step),
            lambda i: F.size(F.array_remove(slice_segment(known, i), 0)) >= min_known,
        )
        segments = F.transform(
            offsets,
            lambda i: named_struct(
                offset=i, words=slice_segment(words, i), known=slice_segment(known, i)
            ),
        )
        return F.when(F.array_contains(known, 1), segments)

    def prefilter(words: Column) -> Column:
        shingles = _shingles(words, settings.shingle_words)
        known = let(
            typed_literal(bloom, "array<bigint>"),
            lambda bloom_words: F.transform(
                shingles,
                lambda shingle: might_contain(shingle, bloom_words).cast("int"),
            ),
        )
        return let(known, lambda flags: split_segments(words, flags))

    padding = typed_literal(
        [f" {i}" for i in range(int(step * (1 - settings.min_similarity)))],
        "array<string>",
    )
    candidates = explode_structs(
        docs,
        let(F.concat(normalized_words(text_or_empty()), padding), prefilter),
        doc=document_key(),
    )
    return keep_first(candidates, _SEGMENT_KEYS, ["offset"])


def _bit_counters(word: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(F.xxhash64(word), bit).bitwiseAND(_COUNTER_ONES)
        for bit in range(_COUNTER_BITS)
    ]


def _simhash(counters: list[Column], n_words: Column) -> Column:
    """Compute the SimHash by per-bit majority vote. Adding a bias sets a counter's top bit only for a majority."""
    top_bit = _COUNTER_BITS - 1
    return let(
        (2**top_bit - 1 - F.shiftright(n_words, 1).cast("bigint")) * _COUNTER_ONES,
        lambda bias: reduce(
            operator.add,
            [
                F.shiftright(
                    (counter + bias).bitwiseAND(_COUNTER_ONES << top_bit), top_bit - bit
                )
                for bit, counter in enumerate(counters)
            ],
        ),
    )


def _item_fingerprints(items: DataFrame) -> DataFrame:
    words = items.select("item", "n_words", F.explode("words").alias("word"))
    sums = words.groupBy("item", "n_words").agg(
        F.array(*map(F.sum, _bit_counters(F.col("word")))).alias("sums")
    )
    counters = [F.col("sums")[bit] for bit in range(_COUNTER_BITS)]
    return sums.select(
        "item", "n_words", _simhash(counters, F.col("n_words")).alias("fingerprint")
    )


def _window_fingerprints(
    segments: DataFrame, lengths: list[int], settings: LeakSettings
) -> DataFrame:
    """Return each window's start, n_words and fingerprint, computed from the difference of two prefix sums."""
    preceding_rows = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_words = F.arrays_zip(F.array_append("words", "").alias("word"), "known")
    increments = [*_bit_counters(F.col("marked.word")), F.col("marked.known")]
    prefix_sums = F.array(
        *[
            F.coalesce(F.sum(increment).over(preceding_rows), F.lit(0))
            for increment in increments
        ]
    )
    segment_sums = (
        segments.repartition(*_SEGMENT_KEYS)
        .select(*_SEGMENT_KEYS, F.posexplode(flagged_words).alias("at", "marked"))
        .withColumn("before", prefix_sums)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "before")))["before"].alias(
                "sums"
            )
        )
    )
    sums, n_words = F.col("sums"), F.col("n_words")

    def count_known(start: Column) -> Column:
        return (
            sums[start + n_words - settings.shingle_words + 1][_COUNTER_BITS]
            - sums[start][_COUNTER_BITS]
        )

    def hash_window(start: Column) -> Column:
        counters = F.zip_with(
            sums[start + n_words],
            sums[start],
            lambda end_sum, start_sum: end_sum - start_sum,
        )
        fingerprint = let(
            counters,
            lambda c: _simhash([c[bit] for bit in range(_COUNTER_BITS)], n_words),
        )
        return named_struct(start=start, fingerprint=fingerprint)

    starts = index_range(F.least(F.size(sums) - n_words, F.lit(lengths[-1])))
    return (
        segment_sums.withColumn(
            "n_words", F.explode(typed_literal(lengths, "array<int>"))
        )
        .withColumn("fewest", _min_known_shingles(n_words, settings))
        .filter(F.element_at(sums, -1)[_COUNTER_BITS] >= F.col("fewest"))
        .select(
            *_SEGMENT_KEYS,
            "n_words",
            F.inline(
                F.transform(
                    F.filter(
                        starts, lambda start: count_known(start) >= F.col("fewest")
                    ),
                    hash_window,
                )
            ),
        )
    )


def _weighted_jaccard_similarities(
    candidates: DataFrame, terms: Lookup, settings: LeakSettings
) -> DataFrame:
    """Compute the weighted Jaccard similarity of each window-item pair. Shingles not in the item get full weight."""
    pair_keys = [*_SEGMENT_KEYS, "start", "n_words", "item"]
    words = F.slice("words", F.col("start") + 1, F.col("n_words"))
    shingle = F.explode(
        let(words, lambda window: _shingles(window, settings.shingle_words))
    ).alias("shingle")
    matched_shingles = (
        terms.onto_skewed(
            candidates.select(*pair_keys, shingle).select(*pair_keys, _term_key()),
            "term",
        )
        .groupBy(*pair_keys, "item_id", "item_weight", "shingle", "weight", "in_item")
        .agg(F.count("*").alias("in_window"))
    )
    intersection_weight = F.sum(F.col("weight") * F.least("in_item", "in_window"))
    n_unmatched = F.col("n_words") - settings.shingle_words + 1 - F.sum("in_window")
    window_weight = (
        F.sum(F.col("weight") * F.col("in_window")) + FULL_WEIGHT * n_unmatched
    )
    similarity = intersection_weight / (
        F.col("item_weight") + window_weight - intersection_weight
    )
    return matched_shingles.groupBy(*pair_keys, "item_id", "item_weight").agg(
        similarity.alias("similarity")
    )
