"""Graph results against plain-Python computations on the same inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatstar import runs
from beatstar.operators import graph
from tests.rows import song_frame


def components(songs_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for r in songs_rows:
        if r["artist_id"] is None:
            continue
        find(r["artist_id"])
        if r["artist_name"] is not None:
            keys.setdefault(("n", r["artist_name"].strip(" \t\n\r\x0b\f").lower()), []).append(r["artist_id"])
        if r["title"] is not None and r["duration"] is not None:
            keys.setdefault(("t", r["title"].strip(" \t\n\r\x0b\f").lower(), r["duration"]), []).append(r["artist_id"])
    for members in keys.values():
        for m in members[1:]:
            union(members[0], m)
    return {a: find(a) for a in parent}


def test_clusters_of_made_up_catalog(spark):
    # made-up artists: case and blank variants of one name, a shared song, a loner
    songs = song_frame(spark, [
        dict(artist_id="A3", artist_name="The Band", title="x", duration=1.0),
        dict(artist_id="A1", artist_name=" the band", title="y", duration=2.0),
        dict(artist_id="A2", artist_name="Other", title="Y ", duration=2.0),
        dict(artist_id="A4", artist_name="Solo", title="y", duration=3.0),
        dict(artist_id="A5", artist_name=None, title=None, duration=None),
    ])
    got = {r["artist_id"]: (r["cluster_id"], r["cluster_size"]) for r in graph.artist_clusters(songs).collect()}
    assert got == {"A1": ("A1", 3), "A2": ("A1", 3), "A3": ("A1", 3), "A4": ("A4", 1), "A5": ("A5", 1)}


@pytest.mark.parametrize("folder", ["odd"])
def test_clusters_of_tables(spark, odd, folder):
    songs = runs.song_feed(spark, odd)
    want = components([r.asDict() for r in songs.collect()])
    got = graph.artist_clusters(songs).collect()
    assert {r["artist_id"]: r["cluster_id"] for r in got} == want
    sizes = {}
    for label in want.values():
        sizes[label] = sizes.get(label, 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster_id"]] for r in got)


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_of_tables(spark, small):
    edges = graph.transition_edges(runs.lake_songplays(spark, small))
    want = numpy_pagerank([(r["src"], r["dst"], r["w"]) for r in edges.collect()])
    got = {r["artist_id"]: r["rank"] for r in graph.pagerank(edges).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_transitions_stay_within_sessions(spark):
    # made-up plays: two sessions of one user
    rows = [(1, "2018-11-01 10:00:00", "u", "A", "s1"), (1, "2018-11-01 10:05:00", "u", "B", "s2"),
            (2, "2018-11-01 10:06:00", "u", "C", "s3"), (1, "2018-11-01 10:07:00", "u", "A", "s1")]
    sp = spark.createDataFrame(rows, "session_id long, start_time string, user_id string, artist_id string, song_id string")
    sp = sp.withColumn("start_time", F.to_timestamp("start_time"))
    edges = {(r["src"], r["dst"]): r["w"] for r in graph.transition_edges(sp).collect()}
    assert edges == {("A", "B"): 1.0, ("B", "A"): 1.0}


def test_long_chain_is_one_cluster(spark):
    # made-up artists: each shares a name with the next, 5,000 in a row
    ids = spark.range(5_000).select(F.format_string("A%05d", "id").alias("artist_id"), "id")
    songs = ids.select("artist_id", F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("artist_name"),
                       F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("duration"))
    assert graph.artist_clusters(songs).select("cluster_id", "cluster_size").distinct().collect() == [("A00000", 5_000)]
    with pytest.raises(RuntimeError, match="not settled"):
        graph.artist_clusters(songs, max_rounds=2)


def test_unfinished_ranks_raise(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank(edges, max_iterations=2)
