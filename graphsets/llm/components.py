"""Connected components of a graph of links, by alternating star contractions.

Each round links every vertex's larger neighbours to its smallest one, then its smaller ones
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Links turn into stars
around each component's smallest id in a number of rounds that grows with the logarithm of the
component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.llm.common import stage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each vertex's larger (else smaller) neighbours to its smallest neighbour or itself."""
    near = links.select("a", "b")
    if large:
        near = near.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    found = near.join(least, "a")
    moved = found.where("b > a" if large else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The component of every linked vertex: ``id`` and ``component``, its smallest id.

    ``links`` has whole numbers ``a`` and ``b``; direction, repeats and self-links don't matter.
    The smallest id of a component has no row, nor has a vertex without links.
    """
    found = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    for _ in range(max_rounds):
        found = stage(_star(_star(found, large=True), large=False), "links")
        # Equal sums over two rounds mean equal links: the stars no longer change.
        now = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return found.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
    raise RuntimeError(f"components still change after {max_rounds} rounds")
