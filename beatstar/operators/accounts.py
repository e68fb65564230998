"""How accounts are used over time: pauses between plays, and sessions playing at once.

Plays are ordered within hours.  Hours are joined through one row each, or need no joining
because plays are cut at the full hour, so no task holds the whole history of an account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatstar.functions.calendar import MS_PER_HOUR, epoch_ms_to_timestamp, floor_div
from beatstar.functions.keys import strip_blanks
from beatstar.operators import listening

MS_PER_MINUTE = 60_000


def session_gap_profile(log: DataFrame) -> DataFrame:
    """Per level and length in started minutes: gaps between consecutive plays of a session,
    and the share of the level's gaps that are longer (``split_share``).

    A gap belongs to the level of the later play.  An inactivity threshold of that many
    minutes would split ``split_share`` of the gaps.
    """
    plays = listening.distinct_plays(log).where("ts IS NOT NULL AND sessionId IS NOT NULL")
    plays = plays.select("sessionId", strip_blanks("userId").alias("user"), floor_div("ts", MS_PER_HOUR).alias("hour"),
                         F.struct("ts", "itemInSession", "level").alias("play"))
    in_hour = Window.partitionBy("sessionId", "user", "hour").orderBy("play")
    within = plays.select(F.col("play.level").alias("level"), (F.col("play.ts") - F.lag("play.ts").over(in_hour)).alias("gap"))
    hours = plays.groupBy("sessionId", "user", "hour").agg(F.min("play").alias("first"), F.max("play.ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("sessionId", "user").orderBy("hour"))
    between = hours.select(F.col("first.level").alias("level"), (F.col("first.ts") - before).alias("gap"))

    gaps = within.unionByName(between).where("gap IS NOT NULL")
    counts = gaps.groupBy("level", floor_div(F.col("gap") + (MS_PER_MINUTE - 1), MS_PER_MINUTE).alias("minutes")).agg(F.count("*").alias("gaps"))
    level = Window.partitionBy("level")
    total, up_to = F.sum("gaps").over(level), F.sum("gaps").over(level.orderBy("minutes"))
    return counts.select("level", "minutes", "gaps", ((total - up_to) / total).alias("split_share"))


def concurrent_streams(log: DataFrame) -> DataFrame:
    """Per user: how many sessions play at the same moment at most, when first, and for how
    long two or more do.

    A play runs from its ts for its length in whole seconds.  Overlapping plays of one
    session count once.
    """
    plays = listening.user_events(log).where(listening.is_play() & F.col("sessionId").isNotNull() & (F.col("length") >= 1))
    plays = plays.select("user_id", "sessionId", F.col("ts").alias("start"), (F.col("ts") + F.floor("length") * 1000).alias("stop"))
    hours = F.sequence(floor_div("start", MS_PER_HOUR), floor_div(F.col("stop") - 1, MS_PER_HOUR))
    pieces = plays.withColumn("hour", F.explode(hours)).select(
        "user_id", "sessionId", "hour",
        F.greatest("start", F.col("hour") * MS_PER_HOUR).alias("start"),
        F.least("stop", (F.col("hour") + 1) * MS_PER_HOUR).alias("stop"),
    )
    earlier = Window.partitionBy("user_id", "hour", "sessionId").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    alone = pieces.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("stop > start")
    change = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sessions")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("sessions")),
    )).alias("change")
    changes = alone.select("user_id", "hour", change).groupBy("user_id", "hour", "change.at").agg(F.sum("change.sessions").alias("change"))
    in_order = Window.partitionBy("user_id", "hour").orderBy("at")
    moments = changes.select("user_id", "at", F.sum("change").over(in_order).alias("playing"), (F.lead("at").over(in_order) - F.col("at")).alias("ms"))
    peaks = moments.groupBy("user_id").agg(
        F.max(F.struct("playing", (-F.col("at")).alias("before"))).alias("peak"),
        F.sum(F.when(F.col("playing") > 1, F.col("ms")).otherwise(0)).alias("overlap_ms"),
    )
    sessions = plays.groupBy("user_id").agg(F.count_distinct("sessionId").alias("sessions"))
    return sessions.join(peaks, "user_id").select(
        "user_id", "sessions", F.col("peak.playing").alias("peak_sessions"),
        epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_time"), "overlap_ms",
    )


# Reference SQL (DuckDB).
SESSION_GAP_PROFILE_SQL = rf"""
WITH g AS (SELECT level, ts - lag(ts) OVER (PARTITION BY sessionId, regexp_replace(userId, '^\s+|\s+$', '', 'g')
                                            ORDER BY ts, itemInSession, level) AS gap
           FROM (SELECT DISTINCT * EXCLUDE (file_path) FROM listen_log)
           WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL),
     m AS (SELECT level, (gap + 59999) // 60000 AS minutes, count(*) AS gaps FROM g WHERE gap IS NOT NULL GROUP BY ALL)
SELECT level, minutes, gaps,
       (SELECT coalesce(sum(n.gaps), 0) FROM m n WHERE n.level = m.level AND n.minutes > m.minutes)
       / (SELECT sum(n.gaps) FROM m n WHERE n.level = m.level) AS split_share
FROM m
"""
CONCURRENT_STREAMS_SQL = f"""
WITH p AS (SELECT user_id, sessionId, ts AS start, ts + CAST(floor(length) AS BIGINT) * 1000 AS stop
           FROM {listening.USER_EVENTS_SQL} WHERE page = 'NextSong' AND sessionId IS NOT NULL AND length >= 1),
     b AS (SELECT user_id, start AS t FROM p UNION SELECT user_id, stop FROM p),
     s AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) - t AS ms FROM b),
     c AS (SELECT s.user_id, t, ms, count(DISTINCT sessionId) AS n
           FROM s JOIN p ON p.user_id = s.user_id AND start <= t AND t < stop GROUP BY ALL),
     m AS (SELECT user_id, max(n) AS peak, coalesce(sum(ms) FILTER (WHERE n > 1), 0) AS overlap_ms FROM c GROUP BY user_id)
SELECT user_id, (SELECT count(DISTINCT sessionId) FROM p WHERE p.user_id = m.user_id) AS sessions, peak AS peak_sessions,
       make_timestamp((SELECT min(t) FROM c WHERE c.user_id = m.user_id AND n = peak) * 1000) AS peak_time,
       CAST(overlap_ms AS BIGINT) AS overlap_ms
FROM m
"""
