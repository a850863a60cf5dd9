"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.materialize import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Links are rewired until every node points to the smallest of its component:
    in turn, a node's larger neighbours and then its smaller ones are linked to
    the smallest node among its neighbours.  Each turn is a grouped minimum and
    a join, so no component has to fit anywhere as a whole.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (node, near) with the smallest of each node and its neighbours."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        return pairs.join(least, "node")

    def rewired(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        down = smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        found = smallest(down)
        return (
            found.select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(found.select("node", F.col("least").alias("near")))
            .where("node <> near")
            .distinct()
        )

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())

    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    )
    before = None
    while before != (before := state(edges)):
        edges = cut_lineage(rewired(edges))
    roots = edges.select(F.col("near").alias("node")).distinct()
    return edges.select("node", F.col("near").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
