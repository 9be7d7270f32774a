"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import written


def _to_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest node among them.

    With ``larger_only`` just the neighbours above the node are moved, otherwise
    the node itself and those below it.  Only a minimum per node is computed, so
    no node's neighbours are ever gathered in one place."""
    a, b = F.col("a"), F.col("b")
    if larger_only:
        links = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        low = links.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        moved = links.join(low, "a").filter(b > a).select(b.alias("a"), F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").select(b.alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return moved.filter(a > b).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Lowest reachable node of every node that can reach a lower one.

    ``edges`` has the columns ``a`` and ``b`` (long).  Returns ``node`` and
    ``component``.  Alternating passes turn each component into a star around its
    lowest node; the number of passes grows with the logarithm of its diameter.
    Every pass is written to the shared checkpoint folder, so a lost executor costs
    one pass at most.  Loops and repeated edges do no harm; no edges give no rows.
    """
    a, b = F.col("a"), F.col("b")
    edges = written(edges.filter(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        # Every node above its one neighbour, and no neighbour above another node: all are stars.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == seen:
            return edges.select(a.alias("node"), b.alias("component"))
        seen = state
        edges = written(_to_lowest(_to_lowest(edges, True), False), "links")
