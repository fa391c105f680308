"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every ``node`` and its listed neighbours to the smallest of them.

    ``links`` holds ``(node, other)``. The minimum per node is aggregated before
    it is joined back, so a node with very many neighbours is no single group.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and nulls don't matter. Returns ``(node, component)``,
    one row per node that reaches a smaller one; the smallest node of a component
    has no row. An empty table gives an empty result.

    Each round links larger neighbours, then smaller ones, to the least node
    seen, and stores the result in the shared checkpoint folder. The number of
    rounds grows with the logarithm of the longest path.
    """
    edges = pinned(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _towards_smallest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        small = _towards_smallest(large)
        edges = pinned(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
