"""How well the catalog explains the plays: gaps, daily match rates, lenient matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.functions.calendar import epoch_ms_to_timestamp, utc_date
from beatstar.functions.keys import listener_key, normalized_text
from beatstar.operators.core import distinct_events, distinct_records, filter_plays


def whole_seconds(c) -> Column:
    """Seconds truncated toward zero, as a whole number (NULL and NaN give NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c.try_cast("long"))


def unmatched_plays_report(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Per played (song, artist) that matches no catalog record: plays, listeners, first and last play."""
    plays = filter_plays(distinct_events(log))
    keys = distinct_records(songs).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    unmatched = plays.join(keys, ["song", "artist", "length"], "left_anti")
    out = unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(listener_key("userId")).alias("listeners"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return out.select(
        "song", "artist", "plays", "listeners",
        epoch_ms_to_timestamp("_first").alias("first_play"),
        epoch_ms_to_timestamp("_last").alias("last_play"),
    )


def match_rate_by_day(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matched exactly, plays matched at whole seconds, exact rate.

    The catalog is reduced to one row per (title, artist, whole seconds) holding the
    set of its exact durations, so one join on the whole-second key answers both
    questions without multiplying plays.
    """
    plays = filter_plays(distinct_events(log)).select("song", "artist", "length", "ts")
    cat = distinct_records(songs).select("title", "artist_name", "duration").where(F.col("duration").isNotNull())
    cat = cat.groupBy(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), whole_seconds("duration").alias("_s")
    ).agg(F.collect_set("duration").alias("_durations"))
    joined = plays.join(
        cat,
        (plays["song"] == cat["_t"]) & (plays["artist"] == cat["_a"]) & (whole_seconds(plays["length"]) == cat["_s"]),
        "left",
    )
    out = joined.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.coalesce(F.array_contains("_durations", F.col("length")), F.lit(False))).alias("exact_matched"),
        F.count_if(F.col("_s").isNotNull()).alias("whole_second_matched"),
    )
    return out.withColumn("exact_rate", F.col("exact_matched") / F.col("plays"))


def normalized_match(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct played (song, artist, length) and each song_id it names, ignoring case,
    surrounding blanks and the fraction of the length."""
    triples = filter_plays(log).select("song", "artist", "length").distinct()
    t = triples.select(
        "song", "artist", "length",
        normalized_text("song").alias("_k1"), normalized_text("artist").alias("_k2"),
        whole_seconds("length").alias("_k3"),
    )
    c = songs.select(
        normalized_text("title").alias("_k1"), normalized_text("artist_name").alias("_k2"),
        whole_seconds("duration").alias("_k3"), "song_id",
    ).distinct()
    return t.join(c, ["_k1", "_k2", "_k3"], "left").select("song", "artist", "length", "song_id")


# Reference SQL (DuckDB, over views named like the raw tables).
_DISTINCT_PLAYS_SQL = (
    "(SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, "
    "method, page, registration, sessionId, song, status, ts, userAgent, userId "
    "FROM listen_log WHERE page = 'NextSong')"
)
_DISTINCT_RECORDS_SQL = (
    "(SELECT DISTINCT num_songs, artist_id, artist_name, artist_latitude, artist_longitude, "
    "artist_location, song_id, title, duration, year FROM song_feed)"
)
_LISTENER_SQL = r"NULLIF(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '')"

UNMATCHED_PLAYS_SQL = f"""
SELECT p.song, p.artist, count(*) AS plays, count(DISTINCT {_LISTENER_SQL}) AS listeners,
       make_timestamp(min(p.ts) * 1000) AS first_play, make_timestamp(max(p.ts) * 1000) AS last_play
FROM {_DISTINCT_PLAYS_SQL} p
WHERE NOT EXISTS (SELECT 1 FROM {_DISTINCT_RECORDS_SQL} c
                  WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)
GROUP BY p.song, p.artist
"""

MATCH_RATE_BY_DAY_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid FROM {_DISTINCT_PLAYS_SQL}),
     c AS {_DISTINCT_RECORDS_SQL},
     f AS (
       SELECT p.rid, any_value(p.ts) AS ts,
              bool_or(c.duration = p.length) AS exact,
              bool_or(trunc(c.duration) = trunc(p.length)) AS whole
       FROM p LEFT JOIN c ON c.title = p.song AND c.artist_name = p.artist
       GROUP BY p.rid)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE coalesce(exact, false)) AS exact_matched,
       count(*) FILTER (WHERE coalesce(whole, false)) AS whole_second_matched,
       (count(*) FILTER (WHERE coalesce(exact, false)))::DOUBLE / count(*) AS exact_rate
FROM f GROUP BY 1
"""

NORMALIZED_MATCH_SQL = r"""
WITH t AS (SELECT DISTINCT song, artist, length FROM listen_log WHERE page = 'NextSong'),
     c AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS k1,
                  lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS k2,
                  CAST(trunc(duration) AS BIGINT) AS k3, song_id FROM song_feed)
SELECT t.song, t.artist, t.length, c.song_id
FROM t LEFT JOIN c ON lower(regexp_replace(t.song, '^\s+|\s+$', '', 'g')) = c.k1
                  AND lower(regexp_replace(t.artist, '^\s+|\s+$', '', 'g')) = c.k2
                  AND CAST(trunc(t.length) AS BIGINT) = c.k3
"""
