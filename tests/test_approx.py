"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import pytest

from beatstar import runs
from beatstar.functions.keys import listener_key
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("medium", [data_dir("sf0.01"), data_dir("odd")], ids=["sf0.01", "odd"])


@FOLDERS
def test_daily_uniques_within_5_percent(spark, medium):
    exact = {r["day"]: r["active_users"] for r in runs.daily_active_users(spark, medium).collect()}
    est = {r["day"]: r["users_est"] for r in runs.approx_daily_uniques(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@FOLDERS
def test_listeners_per_song_within_10_percent(spark, medium):
    sp = runs.lake_songplays(spark, medium).where(F.col("song_id").isNotNull())
    exact = {r["song_id"]: r["n"] for r in sp.groupBy("song_id").agg(
        F.count_distinct(listener_key("user_id")).alias("n")).collect()}
    est = {r["song_id"]: r["listeners_est"] for r in runs.approx_listeners_per_song(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.1 * exact[s] for s in exact)


@FOLDERS
def test_session_quantile_ranks(spark, medium):
    from beatstar.operators import listening

    sessions = listening.session_rows(runs.listen_log(spark, medium)).where(F.col("user_id").rlike(r"^[+-]?[0-9]+$"))
    by_level = {}
    for r in sessions.collect():
        by_level.setdefault("paid" if r["_any_paid"] else "free", []).append(r["duration_seconds"])
    got = runs.approx_session_length_quantiles(spark, medium).collect()
    assert {r["level"] for r in got} == set(by_level)
    for r in got:
        values = sorted(by_level[r["level"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@FOLDERS
def test_heavy_hitters(spark, medium):
    sp = runs.lake_songplays(spark, medium).where(F.col("song_id").isNotNull())
    n = sp.count()
    exact = {r["song_id"]: r["c"] for r in sp.groupBy("song_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["song_id"]: r for r in runs.approx_top_songs(spark, medium).collect()}
    assert {s for s, c in exact.items() if c >= 0.005 * n} <= set(got)
    for s, r in got.items():
        assert exact[s] >= 0.004 * n
        assert exact[s] <= r["plays_est"] <= exact[s] + 0.001 * n
        assert abs(r["share_est"] - r["plays_est"] / n) < 1e-12
