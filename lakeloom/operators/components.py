"""Connected components by alternating star contractions.

A *large star* step links every neighbour above a node to the smallest node around it; a *small star*
step links the neighbours below a node, and the node itself, to the smallest of them. Neither step
breaks a component apart or adds edges, and together they turn every component into a star around
its smallest node in a number of rounds that grows with the logarithm of its size, long chains
included (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Only edges are joined, never pairs of nodes that share a neighbour. Each node's smallest neighbour is
aggregated with a map-side combine and written to the shared checkpoint folder before it is
joined back: a join whose inputs come straight from a shuffle lets adaptive execution split a node
that has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_dir


def component_labels(edges: DataFrame, a: str, b: str, label: str = "component") -> DataFrame:
    """``(node, label)`` for every node of the undirected ``edges`` between columns ``a`` and ``b``;
    the label is the smallest node that can be reached. Edges with a NULL end are ignored."""
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct().checkpoint()
    # Every edge once, from its larger to its smaller end.
    star = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = star.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if after == before:
            break
        before = after
    return nodes.join(star.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias(label))


def connected_components(edges: DataFrame, left: str, right: str, label: str = "component") -> DataFrame:
    """``(left, label)`` for every left node of a bipartite graph (say, customers linked to
    addresses); the label is the smallest left node of its component. Edges with a NULL end are
    ignored."""
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    # All left nodes around a right node are linked to the smallest of them.
    hubs = ends.groupBy(right).agg(F.min(left).alias("hub")).checkpoint()
    links = ends.join(hubs, right).select(left, "hub")
    return component_labels(links, left, "hub", label).withColumnRenamed("node", left)
