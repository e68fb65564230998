"""Songs that sessions play together or one after another, to fill playlists and autoplay."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.functions.keys import strip_blanks
from beatstar.session import materialize, new_work_dir

PER_THOUSAND = 5  # sessions that must share a group or sequence
LONGEST = 1_000_000


def _session() -> list[Column]:
    """A logged session of one user; a missing user is a user of their own."""
    return [F.col("session_id"), strip_blanks("user_id").alias("user_id")]


def _support(sessions: int) -> tuple[int, float]:
    """The fewest sessions that count, and the share that makes the miners ask for exactly so many."""
    least = max(2, -(-PER_THOUSAND * sessions // 1000))
    return least, min(1.0, (least - 0.5) / max(1, sessions))


def songs_heard_together(songplays: DataFrame) -> DataFrame:
    """Every set of three or more songs that at least 0.5% of all sessions hold, and two at least.

    One row for each song of a set: how many sessions hold the set, how often sessions with the
    other songs hold this one too (``confidence``), and how many times more often that is than
    among all sessions (``lift``).
    """
    spark = songplays.sparkSession
    played = songplays.where("song_id IS NOT NULL AND session_id IS NOT NULL")
    sessions = materialize(played.groupBy(*_session()).agg(F.collect_set("song_id").alias("items")).select("items"), new_work_dir(spark, "session-songs"))
    n = sessions.count()
    least, share = _support(n)
    sets = FPGrowth(minSupport=share).fit(sessions).freqItemsets.where(F.col("freq") >= least)
    sets = materialize(sets.select(F.sort_array("items").alias("songs"), "freq"), new_work_dir(spark, "song-sets"))
    groups = sets.where(F.size("songs") > 2).select("songs", F.col("freq").alias("sessions"), F.explode("songs").alias("song_id"))
    groups = groups.withColumn("other_songs", F.array_remove("songs", F.col("song_id")))
    others = sets.select(F.col("songs").alias("other_songs"), F.col("freq").alias("_others"))
    alone = sets.where(F.size("songs") == 1).select(F.col("songs")[0].alias("song_id"), F.col("freq").alias("_alone"))
    confidence = F.col("sessions") / F.col("_others")
    return groups.join(others, "other_songs").join(alone, "song_id").select(
        "other_songs", "song_id", "sessions", confidence.alias("confidence"), (confidence / (F.col("_alone") / n)).alias("lift")
    )


def frequent_song_sequences(songplays: DataFrame) -> DataFrame:
    """Every sequence of two or more songs that at least 0.5% of all sessions play in this order,
    and two at least.

    Each song starts later than the one before; others may lie between.  ``next_share`` is the
    share of sessions with the sequence so far that go on to its last song.
    """
    spark = songplays.sparkSession
    played = songplays.where("song_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL")
    # Songs that start at one moment are one step, of which a sequence can take one.
    steps = played.groupBy(*_session(), "start_time").agg(F.collect_set("song_id").alias("songs"))
    sessions = steps.groupBy("session_id", "user_id").agg(F.sort_array(F.collect_list(F.struct("start_time", "songs"))).alias("steps"))
    sessions = materialize(sessions.select(F.col("steps.songs").alias("sequence")), new_work_dir(spark, "session-sequences"))
    n = sessions.count()
    least, share = _support(n)
    found = PrefixSpan(minSupport=share, maxPatternLength=LONGEST).findFrequentSequentialPatterns(sessions)
    found = found.where((F.col("freq") >= least) & F.forall("sequence", lambda step: F.size(step) == 1))
    found = materialize(found.select(F.flatten("sequence").alias("songs"), F.col("freq").alias("sessions")), new_work_dir(spark, "song-sequences"))
    longer = found.where(F.size("songs") > 1).withColumn("_before", F.slice("songs", 1, F.size("songs") - 1))
    before = found.select(F.col("songs").alias("_before"), F.col("sessions").alias("_n"))
    return longer.join(before, "_before").select("songs", "sessions", (F.col("sessions") / n).alias("share"), (F.col("sessions") / F.col("_n")).alias("next_share"))
