"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import stored


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours (``small`` < ``large``) on the smallest node it knows."""
    near = edges.select(F.col("large").alias("node"), F.col("small").alias("other"))
    if both_ways:
        near = near.unionByName(
            edges.select(F.col("small").alias("node"), F.col("large").alias("other")))
    lowest = near.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    moved = near.join(lowest, "node").where("other > low" if both_ways else "other != low").select(
        F.col("low").alias("small"), F.col("other").alias("large"))
    own = lowest.where("node != low").select(
        F.col("low").alias("small"), F.col("node").alias("large"))
    if both_ways:
        moved = moved.where("large > small")
    return moved.unionByName(own).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component (``root``), for every linked node.

    ``links`` has the ends ``a`` and ``b``; direction, repeats and loops don't
    matter.  Every round hangs neighbours on smaller nodes, first all of a
    node's, then only those below it, until each component is a star around
    its smallest node.  Rounds grow with the logarithm of the longest chain,
    and no node's neighbours are ever gathered in one row.
    """
    edges = stored(links.where("a != b").select(
        F.least("a", "b").alias("small"), F.greatest("a", "b").alias("large")).distinct(), "edges")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("small", "large"))).first()
    before, now = None, mark(edges)
    while before != now:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
        before, now = now, mark(edges)
    leaves = edges.select(F.col("large").alias("node"), F.col("small").alias("root"))
    roots = edges.select(F.col("small").alias("node"), F.col("small").alias("root")).distinct()
    return leaves.unionByName(roots)
