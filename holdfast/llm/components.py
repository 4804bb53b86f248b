"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import Lookup
from holdfast.storage import materialize


def connected_components(edges_df: DataFrame) -> Lookup:
    """Map each non-root node to the smallest id (`root`) in its component, given edges (node, root) with root < node.

    Each node is hooked to its smallest neighbor, then pointer jumping runs until every node points to a root. Edges
    that still span two trees become edges between their roots, and the process repeats. Both loops converge in a
    logarithmic number of iterations. To handle skew, high-degree nodes are aggregated map-side and salted in joins.
    """
    edges_df = materialize(edges_df)
    while True:
        roots = Lookup(edges_df.groupBy("node").agg(F.min("root").alias("root")))
        while _has_chains(roots):
            roots = Lookup(replace_with_roots(roots.rows, "root", roots))
        # Keep the original endpoints through both joins, since the salt for high-degree nodes is derived from them.
        resolved_df = replace_with_roots(
            replace_with_roots(
                edges_df.selectExpr("*", "node AS a", "root AS b"), "a", roots
            ),
            "b",
            roots,
        )
        cross_edges_df = resolved_df.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
        cross_edges_df = materialize(cross_edges_df.distinct())
        if cross_edges_df.isEmpty():
            return roots
        edges_df = cross_edges_df.union(roots.rows)


def replace_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace each node id in `column` with its root, leaving unmatched ids unchanged."""
    joined_df = roots.onto_skewed(df, column, "left", node=column, root="_root")
    return joined_df.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _has_chains(roots: Lookup) -> bool:
    parents_df = roots.rows.select(F.col("root").alias("node")).distinct()
    return not roots.onto(parents_df, "node", "left_semi").isEmpty()
