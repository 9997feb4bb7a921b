"""Connected components by alternating star steps.

Each step points the neighbours of every node at its smallest neighbour, first the larger ones
(large star), then the smaller ones (small star). The number of steps grows with the logarithm
of the longest chain, and no step holds more links than it was given. Links are checkpointed
after each pair of steps (to the session's checkpoint directory), so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``links``; component is the smallest node reachable.

    Rows with a null end are left out; a node linked only with itself has no row.
    """
    checkpoint_root(links.sparkSession)
    links = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links, before = _small_star(_large_star(links)).checkpoint(), state


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node id in the node's component.

    ``nodes`` has one row per node id; ``memberships`` has (node, key) rows. Nodes that share a
    key are linked through its smallest holder, so a key costs one link per holder.
    """
    held = memberships.select(F.col(node).alias("a"), F.col(key).alias("k"))
    first = held.groupBy("k").agg(F.min("a").alias("b"))
    labels = component_labels(held.join(first, "k").select("a", "b")).withColumnRenamed("node", "_n")
    ids = nodes.select(F.col(node).alias("_n")).distinct()
    return ids.join(labels, "_n", "left").select(
        F.col("_n").alias(node), F.coalesce("component", "_n").alias("component")
    )
