"""What listeners think of songs: thumbs and playlist adds, credited to the play they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatstar.functions.calendar import MS_PER_HOUR, floor_div
from beatstar.functions.keys import strip_blanks
from beatstar.operators.core import PLAY_PAGE, distinct_events
from beatstar.session import materialize, new_work_dir

FEEDBACK_PAGES = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}
_SESSION = ["session_id", "user_id"]


def song_feedback(log: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist adds of every (song, artist) played.

    Feedback belongs to the last play before it in its session.  It is looked for within the
    hour first; feedback that no play precedes in its hour takes the last play of the hours
    before, of which one row each is kept.  So no session is ordered as a whole.
    """
    ev = distinct_events(log).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
    ev = ev.where(F.col("page").isin(PLAY_PAGE, *FEEDBACK_PAGES.values())).select(
        F.col("sessionId").alias("session_id"), strip_blanks("userId").alias("user_id"), floor_div("ts", MS_PER_HOUR).alias("hour"),
        "ts", F.col("itemInSession").alias("item"), "page", F.when(F.col("page") == PLAY_PAGE, F.struct("song", "artist")).alias("play"),
    )
    # At one position feedback comes first, as no play is before it; the play that counts comes last.
    order = [F.col("ts"), F.col("item"), F.col("play").isNotNull(), F.col("play.song").desc_nulls_first(), F.col("play.artist").desc_nulls_first()]
    hour = Window.partitionBy(*_SESSION, "hour")
    last_play = F.last("play", ignorenulls=True)
    ev = ev.withColumn("credited", last_play.over(hour.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    # The last row of an hour carries the hour's last play to the next hours.
    ev = ev.withColumn("_ends_hour", F.row_number().over(hour.orderBy(*order)) == F.count(F.lit(1)).over(hour))
    ev = materialize(ev, new_work_dir(log.sparkSession, "feedback"))
    hours = ev.where("_ends_hour").select(*_SESSION, "hour", F.col("credited").alias("_last"))
    before = Window.partitionBy(*_SESSION).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_earlier", F.last("_last", ignorenulls=True).over(before)).where("_earlier is not null")
    open_ = ev.where("credited is null").select(*_SESSION, "hour", "page")
    same = [open_[c].eqNullSafe(hours[c]) for c in (*_SESSION, "hour")]
    late = open_.join(hours, same).select("page", F.col("_earlier").alias("credited"))
    found = ev.where("credited is not null").select("page", "credited").unionByName(late)
    counts = found.groupBy(F.col("credited.song").alias("song"), F.col("credited.artist").alias("artist")).agg(
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"), *(F.count_if(F.col("page") == page).alias(name) for name, page in FEEDBACK_PAGES.items())
    )
    return counts.withColumn("liked_share", F.try_divide("thumbs_up", F.col("thumbs_up") + F.col("thumbs_down")))


SONG_FEEDBACK_SQL = r"""
WITH ev AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                   method, page, registration, sessionId, song, status, ts, userAgent, userId
            FROM listen_log WHERE ts IS NOT NULL AND sessionId IS NOT NULL),
e AS (SELECT row_number() OVER () AS id, sessionId, regexp_replace(userId, '^\s+|\s+$', '', 'g') AS u, ts, itemInSession AS item,
             page, song, artist FROM ev),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
credited AS (
  SELECT f.id, f.page, p.song, p.artist,
         row_number() OVER (PARTITION BY f.id ORDER BY p.ts DESC, p.item DESC, p.song NULLS LAST, p.artist NULLS LAST) AS place
  FROM e f JOIN p ON p.sessionId = f.sessionId AND p.u IS NOT DISTINCT FROM f.u AND (p.ts, p.item) < (f.ts, f.item)
  WHERE f.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
rows_ AS (SELECT page, song, artist FROM p UNION ALL SELECT page, song, artist FROM credited WHERE place = 1),
n AS (SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
             count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
      FROM rows_ GROUP BY ALL)
SELECT *, CASE WHEN thumbs_up + thumbs_down > 0 THEN thumbs_up / (thumbs_up + thumbs_down) END AS liked_share FROM n
"""
