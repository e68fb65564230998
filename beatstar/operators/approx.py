"""Approximate aggregates for very large inputs: sketches instead of exact distinct sets.

Distinct counts use the HyperLogLog sketch aggregate ``hll_sketch_agg`` (Apache
DataSketches): a group's sketch has bounded size (2^lg_k registers), is merged
map-side, keeps the exact set of hashed values while a group is small (so small
days and songs are counted exactly) and has about 1.04/sqrt(2^lg_k) relative error
beyond.  Sketches also merge across days with ``hll_union_agg`` for rollups.
``percentile_approx`` keeps a bounded quantile summary per group.  None of them
ever gathers a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.calendar import utc_date
from beatstar.functions.keys import listener_key
from beatstar.operators.listening import user_events

QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(c, lg_k: int) -> F.Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_uniques(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per UTC day (about 0.8% relative error at lg_k=14)."""
    ev = user_events(log, keep_repeats=True)
    return ev.groupBy(utc_date("ts").alias("day")).agg(distinct_estimate(F.col("user_id"), lg_k).alias("users_est"))


def approx_listeners_per_song(songplays: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct listeners of every song in the fact table (about 1.6% at lg_k=12)."""
    sp = songplays.where(F.col("song_id").isNotNull())
    return sp.groupBy("song_id").agg(distinct_estimate(listener_key("user_id"), lg_k).alias("listeners_est"))


def approx_session_length_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of session duration per level.

    ``sessions`` are session summaries carrying ``_any_paid``; a session is 'paid'
    when any of its events is.  Rank error is at most count/accuracy.
    """
    s = sessions.where(F.col("user_id").rlike(r"^[+-]?[0-9]+$"))
    s = s.withColumn("level", F.when(F.col("_any_paid"), F.lit("paid")).otherwise(F.lit("free")))
    q = s.groupBy("level").agg(
        F.percentile_approx("duration_seconds", list(QUANTILES), accuracy).alias("_v")
    )
    return q.select(
        "level",
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("_v").alias("value"))).alias("z"),
    ).select("level", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_top_songs(songplays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Songs holding at least ``min_share`` of matched plays, with their counts and shares.

    Per-song counts are a hash aggregate with map-side combining, whose shuffle is
    one row per (task, song); the total N is taken from the same per-song counts,
    so the fact table is scanned once.  The counts are exact, which satisfies any
    error bound a heavy-hitter sketch would give.
    """
    sp = songplays.where(F.col("song_id").isNotNull())
    counts = sp.groupBy("song_id").agg(F.count(F.lit(1)).cast("double").alias("plays_est"))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    total = counts.agg(F.sum("plays_est").alias("_n")).withColumn("_k", F.lit(1))
    out = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    out = out.where(F.col("plays_est") >= F.lit(min_share) * F.col("_n"))
    return out.select("song_id", "plays_est", (F.col("plays_est") / F.col("_n")).alias("share_est"))
