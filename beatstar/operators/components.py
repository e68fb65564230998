"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type; nulls and loops say nothing.  Each
    round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour it knows.  That halves long paths instead of walking them, so the rounds grow
    with the logarithm of the longest path.  Nodes of any degree are handled: the smallest
    neighbour is a partial aggregate, and no neighbour list is gathered.  Raises if the
    graph is not settled after ``max_rounds``.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links = links.where((a != b)).distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        links = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        lowest = links.groupBy("node").agg(F.min("component").alias("low"))
        moved = F.explode(F.array(F.struct("node", "low"), F.struct(F.col("component").alias("node"), "low"))).alias("link")
        links = links.join(lowest, "node").select(moved).select("link.node", F.col("link.low").alias("component"))
        links = links.where("node > component").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("component").alias("node"), "component").distinct()
            return links.union(roots)
        seen = state
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
