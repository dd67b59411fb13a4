"""Connected components of an edge table, by alternating star steps.

Each step reconnects neighbours to their smallest neighbour, which keeps the components and
shrinks their depth. All state stays in edge tables; the driver sees two numbers per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import reliable_checkpoint


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Connect the neighbours of each ``u`` to the smallest of them and ``u`` itself.

    With ``smaller_only`` the neighbours below ``u`` (and ``u``) move, otherwise those above it.
    """
    if smaller_only:
        near = edges
    else:
        near = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("c", "m").alias("m"))
    moved = near.join(least, near.u == least.c).select("u", "v", "m")
    if smaller_only:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select(F.col("c"), "m"))
    else:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; the component is its smallest node.

    Self-links, repeated links and links in both directions are fine; an end that is null drops the link.
    """
    links = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = reliable_checkpoint(links)
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        links = reliable_checkpoint(_star(_star(links, smaller_only=False), smaller_only=True))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
