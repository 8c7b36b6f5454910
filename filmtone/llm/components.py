"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Each round points every node to its smallest neighbour and merges the two,
    so what is left shrinks to nothing in a few rounds, also for long chains and
    for stars of any size.  Self-links and repeated links do no harm.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.union(both.select("other", "node")).distinct().checkpoint()
    labels = both.select("node", F.col("node").alias("component")).distinct()
    links = both.where("node != other")
    while not links.isEmpty():
        parents = links.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")).checkpoint()
        parent = parents.select(F.col("node").alias("_n"), "parent")
        labels = (labels.join(parent, F.col("component") == F.col("_n"), "left")
                  .select("node", F.coalesce("parent", "component").alias("component")).checkpoint())
        moved = links.join(parents, "node").select(F.col("parent").alias("node"), "other")
        moved = (moved.join(parent, F.col("other") == F.col("_n"))
                 .select("node", F.col("parent").alias("other")))
        links = moved.where("node != other").distinct().checkpoint()
    return labels
