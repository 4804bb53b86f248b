"""Test that skew-handling operators match their plain equivalents, which process each group in a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import skew
from holdfast.operators.features import usage_with_accounts
from holdfast.operators.ranking import (
    keep_first,
    rank_all,
    running_totals,
    top_rows,
    with_ordered_buckets,
)
from holdfast.operators.skew import (
    SparseLookup,
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    salted_join,
)
from holdfast.operators.vocabulary import cross_join_vocabulary
from holdfast.storage import small_table
from tests.compare import assert_same_table, get_final_plan


@pytest.fixture
def facts(shuffling_spark):
    """Return a skewed fact table where a third of the rows have the key `hot` and some have a null key."""
    return shuffling_spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id % 1000) END AS key",
        "sin(id) * pow(10, id % 9 - 4) AS value",
        "nullif(id % 5, 0) AS amount",
    )


def largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_match_plain_window_sums(facts):
    window = Window.partitionBy("key")
    expected = facts.select(
        "id",
        F.sum("amount").over(window.orderBy("value")).alias("running"),
        F.sum("amount").over(window).alias("total"),
    )
    bucketed_df = with_ordered_buckets(facts, ["key", "value"])
    actual = running_totals(
        bucketed_df, ["key"], F.col("bucket"), ["value"], ["amount"]
    )
    assert_same_table(
        actual.selectExpr("id", "running_amount AS running", "total_amount AS total"),
        expected,
    )
    assert largest_partition_share(actual.filter("running_amount IS NOT NULL")) < 0.2


@pytest.fixture
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "value", ["0.9995D + id / 6e8", "1e9 + id / 3", "sin(id) * pow(10, id % 600 - 300)"]
)
def test_buckets_are_ordered_and_balanced_for_any_value_range(wide_spark, value):
    bucketed_df = with_ordered_buckets(
        wide_spark.range(300_000).selectExpr(f"{value} AS x"), ["x"]
    )
    assert largest_partition_share(bucketed_df.repartition("bucket")) < 0.1
    ranges = sorted(bucketed_df.groupBy("bucket").agg(F.min("x"), F.max("x")).collect())
    assert all(lower[2] <= higher[1] for lower, higher in zip(ranges, ranges[1:]))


def test_events_with_identical_measures_are_spread_across_partitions(wide_spark):
    usage_df = wide_spark.range(300_000).selectExpr(
        "string(id) AS usage_id",
        "id AS load_seq",
        "string(if(id % 3 = 0, 0, id % 5000)) AS subscription_id",
        "1 AS n",
    )
    subscriptions_df = wide_spark.range(5000).selectExpr(
        "string(id) AS subscription_id", "string(id) AS account_id"
    )
    assert (
        largest_partition_share(usage_with_accounts(usage_df, subscriptions_df, ["n"]))
        < 0.1
    )


def test_frequent_keys_that_fit_in_one_partition_are_not_salted(shuffling_spark):
    assert (
        find_hot_keys(
            shuffling_spark.range(500_000).selectExpr("id % 100 AS key"), "key"
        )
        == []
    )


def test_bloom_prefilter_filters_rows_without_shuffle(facts):
    filtered_df = bloom_prefilter(facts, facts.sparkSession.range(0, 60_000, 100))
    assert (
        set(range(0, 30_000, 100)) <= {row.id for row in filtered_df.collect()}
        and filtered_df.count() < 330
    )
    assert "hashpartitioning(id" not in get_final_plan(filtered_df)


def test_sparse_lookup_above_broadcast_limit_is_exact_and_shuffles_few_unmatched_rows(
    facts, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    lookup_df = facts.sparkSession.range(127).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS parent"
    )
    lookup = SparseLookup(lookup_df, "key")
    matched_df = lookup.matched(facts)
    assert_same_table(matched_df, facts.join(lookup_df, "key"))
    salted_df = salted_join(facts, lookup_df, "key", "inner")
    plain_df = facts.join(lookup_df, "key")
    assert (
        largest_partition_share(matched_df)
        == largest_partition_share(salted_df)
        < largest_partition_share(plain_df) / 2
    )
    assert_same_table(
        lookup.unmatched(facts), facts.join(lookup_df, "key", "left_anti")
    )
    unmatched_df = lookup.unmatched(facts.withColumn("task", F.spark_partition_id()))
    partition_changed = [
        before != after
        for before, after in unmatched_df.select(
            "task", F.spark_partition_id()
        ).collect()
    ]
    assert sum(partition_changed) < 0.05 * len(partition_changed)


def test_rank_all_spreads_ties_across_partitions_without_rank_gaps(facts):
    order_by = [F.desc("key"), "id"]
    ranked_df = rank_all(facts, order_by, "rank")
    assert_same_table(
        ranked_df,
        facts.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        ),
    )
    assert largest_partition_share(ranked_df) < 0.25


def test_top_rows_are_ranked_in_sort_order(facts):
    top_df = top_rows(facts.dropna(), [-F.col("amount"), "id"], 3, "rank")
    assert top_df.select("rank", "id").collect() == [(1, 4), (2, 9), (3, 14)]


def test_keep_first_preserves_nulls(facts):
    assert keep_first(facts, ["key"], ["id"]).filter("key = 'hot'").select(
        "id", "amount"
    ).collect() == [(0, None)]


def test_find_hot_keys_returns_only_skewed_key(facts):
    assert find_hot_keys(facts, "key") == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_parent", ["hot", "cold"])
def test_salted_join_matches_plain_join(facts, how, first_parent):
    ids_df = facts.sparkSession.range(800)
    lookup_df = ids_df.selectExpr(
        f"if(id = 0, '{first_parent}', string(id)) AS key", "id AS parent"
    )
    assert_same_table(
        salted_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(facts):
    lookup_df = facts.select("key").distinct()
    assert largest_partition_share(facts.join(lookup_df, "key")) > 0.33
    assert largest_partition_share(salted_join(facts, lookup_df, "key", "inner")) < 0.25


@pytest.mark.parametrize("max_rows, broadcast", [(2, True), (1, False)])
def test_lookup_join_broadcasts_only_within_row_limit(facts, max_rows, broadcast):
    lookup_df = small_table(
        facts.sparkSession, [("hot", 1), ("7", 2)], {"key": "string", "parent": "int"}
    )
    joined_df = lookup_join(facts, lookup_df, "key", max_rows)
    assert ("Broadcast" in get_final_plan(joined_df)) == broadcast
    assert_same_table(joined_df, facts.join(lookup_df, "key"))


@pytest.mark.parametrize("page_size", [3, 10])
def test_cross_join_vocabulary_returns_all_pairs_for_any_page_size(spark, page_size):
    words = ["b", "", "😀", "Ａ", "a", "B", "a ", "é", "z", "0"]
    actual = cross_join_vocabulary(
        spark.range(4),
        small_table(spark, zip(words), {"word": "string"}),
        "index",
        page_size,
    )
    assert actual.dtypes == [("id", "bigint"), ("index", "int"), ("word", "string")]
    assert sorted(actual.collect()) == [
        (row_id, *entry) for row_id in range(4) for entry in enumerate(sorted(words))
    ]
