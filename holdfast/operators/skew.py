"""Salted, broadcast and Bloom filter joins for fact tables with skewed join keys or few matching rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ranking import top_per_group
from holdfast.session import get_shuffle_partitions
from holdfast.storage import materialize

MAX_HOT_KEYS = 1000
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_OCCURRENCES = 20
MAX_BROADCAST_ROWS = 100_000
MAX_BLOOM_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def estimate_frequent_values(facts: DataFrame, columns: Sequence[str]) -> list[dict]:
    """For each column, map its most frequent values to their fraction of all rows, most frequent first.

    The columns must have the same type. Frequencies are estimated from a sample in one pass, and affect only
    how work is partitioned, never query results.
    """
    row_count_sentinel = F.lit(None)
    sampled_values = (
        facts.select(*columns)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.posexplode(F.array(row_count_sentinel, *columns)))
    )
    value_counts = (
        sampled_values.filter("pos = 0 OR col IS NOT NULL")
        .groupBy("pos", "col")
        .count()
    )
    frequent_df = value_counts.filter(F.col("count") >= MIN_SAMPLE_OCCURRENCES)
    counts = defaultdict(dict)
    ranked_df = top_per_group(
        frequent_df, ["pos"], [F.desc("count"), "col"], MAX_HOT_KEYS, "rank"
    )
    for position, value, count, _ in sorted(
        ranked_df.collect(), key=lambda row: row["rank"]
    ):
        counts[position][value] = count
    return [
        {value: n / counts[0][None] for value, n in counts[i + 1].items()}
        for i in range(len(columns))
    ]


def find_hot_keys(facts: DataFrame, key: str, shares: Mapping | None = None) -> list:
    """Return the keys that would fill at least half a shuffle partition.

    Key frequencies come from `shares` if given, otherwise from `estimate_frequent_values`.
    """
    [shares] = estimate_frequent_values(facts, [key]) if shares is None else [shares]
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    return [value for value, share in shares.items() if 2 * num_partitions * share >= 1]


def salted_join(
    facts: DataFrame, parents: DataFrame, key: str, how: str, hot: list | None = None
) -> DataFrame:
    """Run an inner or left (outer, semi or anti) join, salting hot keys across all shuffle partitions.

    A hot key's parent row is replicated for every salt value; all other keys use salt 0. Null keys never match
    and are salted too. The salt is a hash of the row's contents, so it is deterministic across task retries, and
    `facts` must still have a column that distinguishes its rows. `hot` may be computed from a cheaper table with
    the same keys; by default `facts` is sampled.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = F.col(key).isin(find_hot_keys(facts, key) if hot is None else hot)
    fact_salt = F.when(
        is_hot | F.col(key).isNull(), F.pmod(F.hash(*facts.columns), F.lit(num_salts))
    ).otherwise(0)
    parent_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined_df = facts.withColumn("_lane", fact_salt).join(
        parents.withColumn("_lane", parent_salts), [key, "_lane"], how
    )
    return joined_df.drop("_lane")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Inner join to a narrow, usually small lookup table: a broadcast join up to `max_rows`, else a salted join."""
    lookup = materialize(lookup)
    if lookup.count() <= max_rows:
        return facts.join(F.broadcast(lookup), key)
    return salted_join(facts, lookup, key, "inner")


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow table for repeated joins on a unique key, with a broadcast hint if within `max_rows`."""
    lookup = materialize(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match `keys`, plus some false positives, without shuffling `df`.

    The keys are broadcast as a Bloom filter of at most `MAX_BLOOM_FILTER_WORDS` words, regardless of their count.
    """
    return _bloom_filter_join(df, keys, MAX_BLOOM_FILTER_WORDS, "left_semi")


class SparseLookup:
    """A narrow lookup table with a unique key, materialized for joins that match a small fraction of the facts.

    It is broadcast if small enough. Otherwise only the rows that pass a Bloom filter of its keys are shuffled.
    """

    def __init__(self, lookup: DataFrame, key: str):
        self._lookup, self._key = materialize(lookup), key
        row_count = self._lookup.count()
        self._is_small = row_count <= MAX_BROADCAST_ROWS
        self._words = min(
            MAX_BLOOM_FILTER_WORDS, 1 << (row_count // _KEYS_PER_WORD).bit_length()
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> "SparseLookup":
        """Build a lookup of the duplicate values of `key`."""
        return cls(df.groupBy(key).count().filter("count > 1").select(key), key)

    def matched(self, facts: DataFrame, unique: bool = False) -> DataFrame:
        """Inner join `facts` to the lookup. Hot keys are salted unless the key is also `unique` in `facts`."""
        if self._is_small:
            return facts.join(F.broadcast(self._lookup), self._key)
        candidates = self._screen(facts, "left_semi")
        if not unique and (hot_keys := find_hot_keys(facts, self._key)):
            return salted_join(candidates, self._lookup, self._key, "inner", hot_keys)
        return candidates.join(self._lookup, self._key)

    def unmatched(self, facts: DataFrame) -> DataFrame:
        """Anti join `facts` to the lookup."""
        if self._is_small:
            return facts.join(F.broadcast(self._lookup), self._key, "left_anti")
        false_positives = self._screen(facts, "left_semi").join(
            self._lookup, self._key, "left_anti"
        )
        return (
            self._screen(facts, "left_anti")
            .select(*false_positives.columns)
            .union(false_positives)
        )

    def _screen(self, facts: DataFrame, how: str) -> DataFrame:
        return _bloom_filter_join(
            facts, self._lookup.select(self._key), self._words, how
        )


def _bloom_filter_join(
    df: DataFrame, keys: DataFrame, words: int, how: str
) -> DataFrame:
    """Semi or anti join `df` to a Bloom filter of `keys`. The filter size, `words`, must be a power of two."""
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    word_index = F.col("_hash").bitwiseAND(words - 1)
    bitmask = F.expr(
        " | ".join(f"(1L << int((_hash >> {shift}) & 63))" for shift in (40, 46, 52))
    )
    bloom_filter = (
        keys.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(bloom_filter), might_contain, how)
        .drop("_hash")
    )
