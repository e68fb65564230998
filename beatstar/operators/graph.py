"""Graph analyses over the catalog and the listening flow.

Both are iterative DataFrame jobs.  After every iteration the working table is
checkpointed (reliable checkpoint to ``spark.checkpoint.dir``), which cuts the
growing lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatstar.functions.keys import normalized_text
from beatstar.operators.components import connected_components
from beatstar.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a working table to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# --- artist clusters --------------------------------------------------------------

def artist_links(songs: DataFrame) -> DataFrame:
    """(artist_id, key) memberships: two artists sharing a key are linked.

    Keys are a normalized name (stripped, lower-cased) and a normalized title with an
    exact non-NULL duration.  Linking every artist to its keys, rather than artists
    to each other, keeps the graph linear in the catalog: a name shared by many ids
    is one node, never all pairs of those ids.
    """
    name = normalized_text("artist_name")
    title = normalized_text("title")
    by_name = songs.where(F.col("artist_name").isNotNull()).select(
        "artist_id", F.concat(F.lit("n:"), name).alias("key"))
    by_song = songs.where(F.col("title").isNotNull() & F.col("duration").isNotNull()).select(
        "artist_id", F.concat(F.lit("t:"), F.col("duration").cast("string"), F.lit(":"), title).alias("key"))
    return by_name.unionByName(by_song).distinct()


def artist_clusters(songs: DataFrame, max_rounds: int = 100) -> DataFrame:
    """artist_id, cluster_id (smallest id of its component), cluster_size."""
    nodes = songs.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    links = artist_links(songs).where(F.col("artist_id").isNotNull())
    first = links.groupBy("key").agg(F.min("artist_id").alias("first"))
    linked = connected_components(links.join(first, "key").select("artist_id", "first"), max_rounds)
    labels = nodes.join(linked.withColumnRenamed("node", "artist_id"), "artist_id", "left").select(
        "artist_id", F.coalesce("component", "artist_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("artist_id", "cluster_id", "cluster_size")


# --- artist transition rank ---------------------------------------------------------

def transition_edges(songplays: DataFrame) -> DataFrame:
    """Weighted artist-to-artist edges of consecutive plays within (session_id, user_id).

    Plays are ordered by start_time, ties by artist_id and song_id.  A session is a
    bounded group, so ordering within it never gathers one user's whole history.
    """
    sp = songplays.where(F.col("artist_id").isNotNull() & F.col("session_id").isNotNull()
                         & F.col("start_time").isNotNull())
    w = Window.partitionBy("session_id", "user_id").orderBy("start_time", "artist_id", "song_id")
    pairs = sp.select(F.lag("artist_id").over(w).alias("src"), F.col("artist_id").alias("dst"))
    return pairs.where(F.col("src").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iterations: int = 500) -> DataFrame:
    """Stationary PageRank of a weighted directed graph (ranks sum to 1).

    rank(a) = (1-d)/n + d * (sum over b->a of rank(b) w(b,a)/out(b) + dangling/n),
    iterated from the uniform vector until the largest change is below ``tol``; raises
    if that is not reached within ``max_iterations``.
    """
    spark = edges.sparkSession
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    checkpoint_root(spark)
    norm = norm.checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("out").isNull().alias("dangling")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("artist_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling", "rank",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("new_rank")))
        new = _cut(new)
        # one pass gives both the largest change and the next iteration's dangling mass
        stats = new.agg(F.max(F.abs(F.col("new_rank") - F.col("rank"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("new_rank"))).alias("dangling")).first()
        ranks = new.select("node", "dangling", F.col("new_rank").alias("rank"))
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            return ranks.select(F.col("node").alias("artist_id"), "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']:.1e} after {max_iterations} iterations")


def artist_transition_rank(songplays: DataFrame) -> DataFrame:
    return pagerank(transition_edges(songplays))
