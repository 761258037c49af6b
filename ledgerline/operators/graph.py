"""Connected components of large graphs.

Edges are rewritten until each component is a star around its smallest node:
every node links its larger neighbours to the smallest one it knows, then its
smaller neighbours likewise. Chains shrink geometrically, so the number of
rounds grows with the logarithm of the longest one. Both steps are a minimum per
node (combined map-side) and a join back to the edges. The minima are
checkpointed before they are joined: beside a stored table, Spark can split the
links of a node with very many. Each round's edges are checkpointed too, which
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of an edge table (a, b); a component is named by its smallest node.

    Loops and repeated edges do no harm; edges with a null end are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")).checkpoint()
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        small = large.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        # a node keeps its link to the minimum also where that neighbour did not pass it on
        new = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        if new.exceptAll(stars).isEmpty() and stars.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(new.select("b", "b").distinct())
        stars = new


def connected_components(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """``node`` -> ``component``, the smallest node of its component.

    ``pairs`` holds (node, value) rows; nodes with a common value are linked,
    and links are transitive. Nodes that share no value with another keep
    themselves as component.
    """
    pairs = pairs.select(F.col(node).alias("a"), F.col(value).alias("value")).distinct()
    ensure_checkpoint_dir(pairs.sparkSession)
    edges = pairs.join(pairs.groupBy("value").agg(F.min("a").alias("b")).checkpoint(), "value").select("a", "b")
    found = linked_components(edges)
    nodes = pairs.select(F.col("a").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
