"""The lake profile's star schema: songs, artists, users, time and songplays.

The lake deduplicates the raw rows first and projects afterwards, so dimensions keep
one row per distinct raw record or play (an artist repeats once per song, a user once
per play).  Times keep their milliseconds and are computed in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.calendar import calendar_columns, epoch_ms_to_timestamp, epoch_ms_to_whole_seconds
from beatstar.operators.core import catalog_keys, distinct_events, distinct_records, filter_plays, match_plays


def distinct_plays(log: DataFrame) -> DataFrame:
    """Distinct events whose page is 'NextSong'; Catalyst pushes the page filter below the dedup."""
    return filter_plays(distinct_events(log))


def songs_table(records: DataFrame) -> DataFrame:
    """Song columns of distinct catalog records (``records`` already deduplicated)."""
    return records.select("song_id", "title", "artist_id", "year", "duration")


def artists_table(records: DataFrame) -> DataFrame:
    """Artist columns of distinct catalog records; no second deduplication."""
    return records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def users_table(plays: DataFrame) -> DataFrame:
    """User columns of every distinct play, userId kept as logged text."""
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def time_table(plays: DataFrame) -> DataFrame:
    """Timestamp (milliseconds kept) and UTC calendar parts of every distinct play."""
    cal = calendar_columns("ts", sunday_first=1)
    return plays.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        *[cal[k].alias(k) for k in ("hour", "day", "week", "month", "year", "weekday")],
    )


def songplays_table(plays: DataFrame, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays left-joined to catalog records with a generated 64-bit id.

    ``monotonically_increasing_id`` is unique across the output (partition index in
    the upper bits) without a shuffle or a global counter.  ``keep`` names columns of the
    plays to add.
    """
    joined = match_plays(plays, catalog_keys(records))
    cal = calendar_columns("ts")
    return joined.select(
        F.monotonically_increasing_id().alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        *keep,
    )


def lake_songs(song_feed: DataFrame) -> DataFrame:
    return songs_table(distinct_records(song_feed))


def lake_artists(song_feed: DataFrame) -> DataFrame:
    return artists_table(distinct_records(song_feed))


def lake_users(listen_log: DataFrame) -> DataFrame:
    return users_table(distinct_plays(listen_log))


def lake_time(listen_log: DataFrame) -> DataFrame:
    return time_table(distinct_plays(listen_log))


def lake_songplays(listen_log: DataFrame, song_feed: DataFrame) -> DataFrame:
    return songplays_table(distinct_plays(listen_log), distinct_records(song_feed))


def sort_songs(songs: DataFrame) -> DataFrame:
    """Songs ordered by year, then artist_id (code-point order), NULLs first.

    A global sort is a range shuffle; when the goal is only clustered output files,
    the dataset writer's partitioned layout gives the same grouping without it.
    """
    return songs.orderBy(F.col("year").asc_nulls_first(), F.col("artist_id").asc_nulls_first())


def calendar_parts(listen_log: DataFrame) -> DataFrame:
    """Both profiles' start time and calendar breakdown of every distinct play time."""
    ts = filter_plays(listen_log).select("ts").where(F.col("ts").isNotNull()).distinct()
    lake = calendar_columns("ts", sunday_first=1)
    return ts.select(
        "ts",
        epoch_ms_to_timestamp("ts").alias("lake_start_time"),
        epoch_ms_to_whole_seconds("ts").alias("wh_start_time"),
        *[lake[k].alias(k) for k in ("hour", "day", "week", "month", "year")],
        lake["weekday"].alias("lake_weekday"),
        lake["month"].cast("string").alias("wh_month"),
        (lake["weekday"] - 1).cast("string").alias("wh_weekday"),
    )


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
LAKE_SONGS_SQL = f"SELECT song_id, title, artist_id, year, duration FROM {_DISTINCT_RECORDS_SQL}"
LAKE_ARTISTS_SQL = (
    "SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, "
    f"artist_longitude AS longitude FROM {_DISTINCT_RECORDS_SQL}"
)
LAKE_USERS_SQL = (
    "SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level "
    f"FROM {_DISTINCT_PLAYS_SQL}"
)
LAKE_TIME_SQL = f"""
SELECT make_timestamp(ts * 1000) AS start_time,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
       CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday
FROM {_DISTINCT_PLAYS_SQL}
"""
# songplay_id values are only required to be unique, so this SQL leaves them out.
LAKE_SONGPLAYS_WITHOUT_ID_SQL = f"""
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM {_DISTINCT_PLAYS_SQL} p
LEFT JOIN {_DISTINCT_RECORDS_SQL} c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""
CALENDAR_PARTS_SQL = """
WITH t AS (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
     s AS (SELECT ts, make_timestamp(ts * 1000) AS st FROM t)
SELECT ts, st AS lake_start_time,
       make_timestamp(CAST(floor(ts / 1000.0) AS BIGINT) * 1000000) AS wh_start_time,
       CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) + 1 AS INTEGER) AS lake_weekday,
       CAST(month(st) AS VARCHAR) AS wh_month, CAST(dayofweek(st) AS VARCHAR) AS wh_weekday
FROM s
"""
