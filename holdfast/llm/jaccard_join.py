"""Group near-duplicate documents with an exact n-gram Jaccard similarity join on parity sketches.

1. Sketch each text, and collapse texts with identical shingle sets into one node.
2. Use sketch cells as join keys within a size band (see `parity.band_keys`). A node with more unshared keys than its
   slack allows cannot match any other. A single aggregation finds these nodes and prunes most of the corpus.
3. Join the remaining nodes on their rarest keys without generating pairs. Nodes that share a key are assigned to the
   cohort of its lowest node, so a near-duplicate group produces only a few cohorts, however many keys it shares.
4. Verify cohorts in tiles of bounded size, each including the cohort's first node. This connects a true duplicate group
   of any size in linear time. Only members still outside their cohort's main group are then compared across tiles.

There are no false negatives, provided that no 64-bit shingle hashes collide within a pair of texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import slice_text_batches
from holdfast.llm.components import connected_components, replace_with_roots
from holdfast.llm.expressions import index_range
from holdfast.llm.parity import (
    SimilaritySettings,
    all_links,
    band_keys,
    shingle_sets,
    spanning_links,
)
from holdfast.llm.tables import Lookup, join_findings, document_key, text_or_empty
from holdfast.operators.ranking import deduplicate_by_key
from holdfast.storage import materialize, stage_parquet

TILE_MEMBERS = 1000
# When sizing tiles, a text counts as one extra member per this many shingles.
SHINGLES_PER_MEMBER = 1000


def duplicate_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each row's doc and n_shingles, and its connected component's `leader` (lowest doc) and group_size in rows.

    Text that is null or has no words has no shingles and never matches. `tile_members` limits how much one task
    compares at a time and does not affect the result.
    """
    sketches, distinct_sets, members, texts = _generate_candidates(docs, settings)
    roots = _cohort_components(members, texts, settings, tile_members)
    labeled_sets = replace_with_roots(distinct_sets.rows, "node", roots)
    groups = labeled_sets.groupBy("node").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("group_size")
    )
    leaders = (
        Lookup(groups.filter("group_size > 1"))
        .onto_skewed(labeled_sets, "node")
        .select("digest", "leader", "group_size")
    )
    joined = Lookup(leaders).onto_skewed(
        sketches.select("node", "doc", "n_shingles", "digest"), "digest", "left"
    )
    leader = F.coalesce("leader", "doc")
    group_size = F.coalesce("group_size", F.lit(1))
    return joined.select(
        "doc", "n_shingles", leader.alias("leader"), group_size.alias("group_size")
    )


def deduplicate_documents(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row for the leader of each group in `duplicate_groups`, even if the leader has duplicate rows."""
    doc_counts = (
        duplicate_groups(docs, settings)
        .groupBy("doc", (F.col("doc") == F.col("leader")).alias("leads"))
        .count()
    )
    duplicates = Lookup(doc_counts.filter("NOT leads OR count > 1").drop("count"))
    flagged = join_findings(docs, duplicates)
    deduplicated = flagged.filter(F.isnull("leads"))
    if not duplicates.rows.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            deduplicate_by_key(flagged.filter("leads"), "doc")
        )
    return deduplicated.select("row.*")


def similar_pairs(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_members: int = TILE_MEMBERS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Each set is represented by its lowest document ID. Pairs are (doc_id, other_id) of representatives, lower ID first.
    The mapping is (doc_id, representative_id) for each row that has words. A group of n near-duplicates produces about
    n * n / 2 pairs, so prefer `duplicate_groups` when only the groups are needed.
    """
    sketches, distinct_sets, members, texts = _generate_candidates(docs, settings)
    singletons = members.withColumns({"group": F.col("node"), "outside": F.lit(True)})
    edges = materialize(
        _verify_tiles(
            _assign_tile_pairs(singletons, tile_members), texts, settings, all_links
        ).distinct()
    )
    for endpoint, alias in (("node", "one"), ("root", "other")):
        edges = distinct_sets.onto_skewed(edges, endpoint, node=endpoint).select(
            *edges.columns, F.col("first").alias(alias)
        )
    membership = distinct_sets.onto_skewed(sketches.select("doc", "digest"), "digest")
    return (
        edges.selectExpr(
            "least(one, other).doc_id AS doc_id",
            "greatest(one, other).doc_id AS other_id",
        ),
        membership.selectExpr("doc.doc_id", "first.doc_id AS representative_id"),
    )


def _generate_candidates(
    docs: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, Lookup, DataFrame, DataFrame]:
    """Return the per-row sketches, the node of each distinct shingle set, the cohort members, and their texts."""
    sketches = stage_parquet(
        _sketch_documents(docs, settings).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "sketches",
    )
    distinct_sets = Lookup(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    members = materialize(
        _assign_cohorts(distinct_sets.onto(sketches, "node", "left_semi"))
    )
    candidates = Lookup(
        sketches.join(members.select("node").distinct(), "node").select("doc", "node")
    )
    texts = deduplicate_by_key(
        candidates.onto(docs.select(document_key(), text_or_empty()), "doc").select(
            "node", "text"
        ),
        "node",
    )
    return sketches, distinct_sets, members, materialize(texts)


def _sketch_documents(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return doc, n_shingles, a 128-bit digest of the shingle set, and the per-band slack and keys for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            bands = [list(band_keys(shingles, settings)) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "slack": pa.array(
                        [[slack for slack, _ in doc_bands] for doc_bands in bands],
                        pa.list_(pa.int32()),
                    ),
                    "keys": pa.array(
                        [[keys for _, keys in doc_bands] for doc_bands in bands],
                        pa.list_(pa.list_(pa.int64())),
                    ),
                }
            )

    texts = docs.select(document_key(), text_or_empty())
    sketch_ddl = (
        "n_shingles bigint, digest binary, slack array<int>, keys array<array<bigint>>"
    )
    return texts.mapInArrow(
        sketch_batches,
        f"doc {texts.schema['doc'].dataType.simpleString()}, {sketch_ddl}",
    )


def _assign_cohorts(sketches: DataFrame) -> DataFrame:
    """Assign nodes to cohorts so that every similar pair shares at least one. Return cohort, node and tile load."""
    bands = sketches.select(
        "node", "n_shingles", "slack", F.posexplode("keys").alias("band", "own_keys")
    )
    bands = bands.withColumn("sure", F.size("own_keys") - F.col("slack")[F.col("band")])
    unshared_counts = (
        bands.select("node", "band", F.explode("own_keys").alias("key"))
        .groupBy("key")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("band").alias("band"),
        )
        .filter("holders = 1")
        .groupBy("node", "band")
        .count()
    )
    band_slack = sketches.select("node", F.posexplode("slack").alias("band", "slack"))
    candidates = band_slack.join(unshared_counts, ["node", "band"], "left").filter(
        "coalesce(count, 0) <= slack"
    )
    postings = Lookup(candidates.select("node", "band")).onto(bands, ["node", "band"])
    postings = postings.select(
        "node",
        "band",
        (1 + F.col("n_shingles") / SHINGLES_PER_MEMBER).cast("int").alias("load"),
        "sure",
        F.explode("own_keys").alias("key"),
    )
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("node").alias("cohort")
    )
    # Prefix filtering: similar nodes share at least `sure` keys, so each can drop its `sure` - 1 most frequent keys.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "band").orderBy(F.desc("holders"), "key")
    )
    ranked_postings = (
        Lookup(buckets.filter("holders > 1"))
        .onto_skewed(postings, "key")
        .withColumn("place", frequency_rank)
    )
    return (
        ranked_postings.filter("place >= sure")
        .select("cohort", "node", "load")
        .distinct()
    )


def _cohort_components(
    members: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    tile_members: int,
) -> Lookup:
    """Compute the connected components of all similarity edges within cohorts."""
    n_tiles = _tile_count(F.col("load"), tile_members).alias("tiles")
    sizes = members.groupBy("cohort").agg(
        n_tiles, F.min("node").alias("anchor"), F.count("*").alias("n_members")
    )
    cohorts = Lookup(sizes.filter("n_members > 1"))
    members = cohorts.onto_skewed(members, "cohort").withColumn("group", F.col("node"))
    tile_ids = F.when(
        F.col("node") == F.col("anchor"), index_range(F.col("tiles"))
    ).otherwise(F.array(_tile_index("tiles")))
    assignments = members.select(
        "cohort",
        "node",
        F.explode(tile_ids).alias("task"),
        "group",
        F.lit(True).alias("left"),
    )
    roots = connected_components(
        _verify_tiles(assignments, texts, settings, spanning_links)
    )
    if cohorts.rows.filter("tiles > 1").isEmpty():
        return roots

    multi_tile = materialize(
        replace_with_roots(members.filter("tiles > 1"), "group", roots)
    )
    loads = multi_tile.groupBy("cohort", "group").agg(F.sum("load").alias("load"))
    main_groups = Lookup(
        loads.groupBy("cohort").agg(
            F.max(F.struct("load", "group"))["group"].alias("main")
        )
    )
    multi_tile = main_groups.onto_skewed(multi_tile, "cohort").withColumn(
        "outside", F.col("group") != F.col("main")
    )
    cross_tile_edges = _verify_tiles(
        _assign_tile_pairs(multi_tile, tile_members), texts, settings, spanning_links
    )
    return connected_components(cross_tile_edges.union(roots.rows))


def _assign_tile_pairs(members: DataFrame, tile_members: int) -> DataFrame:
    """Assign members to tasks that compare each `outside` tile with itself and every other tile in its cohort."""
    is_outside, load = F.col("outside"), F.col("load")
    tile_counts = members.groupBy("cohort").agg(
        _tile_count(F.when(is_outside, load), tile_members).alias("outer_tiles"),
        _tile_count(F.when(~is_outside, load), tile_members).alias("main_tiles"),
    )
    tile = F.when(is_outside, _tile_index("outer_tiles")).otherwise(
        F.col("outer_tiles") + _tile_index("main_tiles")
    )
    return (
        Lookup(tile_counts)
        .onto_skewed(members, "cohort")
        .withColumn("tile", tile)
        .withColumn(
            "met",
            F.explode(index_range(F.expr("outer_tiles + if(outside, main_tiles, 0)"))),
        )
        .selectExpr(
            "cohort",
            "node",
            "sort_array(array(tile, met)) AS task",
            "group",
            "tile <= met AS left",
        )
    )


def _tile_count(load: Column, tile_members: int) -> Column:
    return F.ceil(F.coalesce(F.sum(load), F.lit(0)) / tile_members).cast("int")


def _tile_index(tile_count_col: str) -> Column:
    return F.pmod(F.hash("cohort", "node"), F.col(tile_count_col))


def _verify_tiles(
    assignments: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    find_edges: Callable,
) -> DataFrame:
    """Compare the nodes that share a cohort and task, and return (node, root) edges between their groups."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("left", "descending"), ("group", "ascending")])
        sets = shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
        edges = find_edges(
            tile["group"].to_numpy(),
            sets,
            np.count_nonzero(tile["left"].to_numpy()),
            settings,
        )
        return pa.table({"node": edges[:, 1], "root": edges[:, 0]})

    tasks = assignments.join(texts, "node").groupBy("cohort", "task")
    return tasks.applyInArrow(verify_tile, "node bigint, root bigint")
