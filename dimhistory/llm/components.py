"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.storage import discard, stored


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it.

    ``larger_only`` moves the neighbours above a node, otherwise those below it and the node.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = both if larger_only else edges
    smallest = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = seen.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        )
    return moved.where("u > v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one, which itself has none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below > 1 or below = 1 and above = 1").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; ``links`` has long columns ``a`` and ``b``.

    The component is its smallest node.  Each round joins the links with one row per node, so a
    node with very many links is split by adaptive execution; the rounds grow with the logarithm
    of the longest chain.  NULL ends and links of a node with itself are ignored.  A round deletes
    the links of the one before it; the result names its own, for :func:`discard`.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
        release=False,
    )
    while not _settled(edges):
        previous, edges = edges, stored(_towards_smallest(_towards_smallest(edges, True), False), "links", release=False)
        discard(previous)
    roots = edges.select(F.col("v").alias("node")).distinct()
    out = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
    out.stored_at = edges.stored_at
    return out
