"""The warehouse profile's star schema, built from the typed staging rows.

The warehouse keeps every staged row (no raw deduplication), matches plays to songs
at whole seconds, keys a play by the MD5 of its session and second, and removes
duplicates only after projecting the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.calendar import calendar_columns, epoch_ms_to_whole_seconds, timestamp_to_epoch_ms
from beatstar.functions.keys import md5_play_key
from beatstar.operators.core import filter_plays, match_plays, match_triples
from beatstar.operators.staging import STAGED_EVENTS_SQL, STAGED_EVENTS_WITH_FILE_SQL, STAGED_SONGS_SQL

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]


def staged_plays(staging_events: DataFrame) -> DataFrame:
    return filter_plays(staging_events)


def match_staged_plays(plays: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Staged plays left-joined to staged songs at whole seconds, play columns kept."""
    return match_plays(plays, staging_songs.select("title", "artist_name", "duration", "song_id", "artist_id"))


def unmatched_plays(matched: DataFrame) -> DataFrame:
    """The staged columns of the plays that matched no song."""
    return matched.where(F.col("song_id").isNull()).drop("song_id", "artist_id")


def songplays_rows(plays: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Staged plays left-joined to staged songs at whole seconds, keyed by the MD5 play key."""
    return fact_rows(match_staged_plays(plays, staging_songs))


def fact_rows(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of matched staged plays (plus any ``keep`` columns)."""
    return joined.select(
        md5_play_key("sessionid", "ts").alias("songplay_id"),
        epoch_ms_to_whole_seconds("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        *keep,
    )


def wh_songplays(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    return songplays_rows(staged_plays(staging_events), staging_songs)


def wh_users(staging_events: DataFrame) -> DataFrame:
    return staged_plays(staging_events).select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def wh_songs(staging_songs: DataFrame) -> DataFrame:
    return staging_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def wh_artists(staging_songs: DataFrame) -> DataFrame:
    return staging_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def wh_time(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start time, not deduplicated.

    Month and weekday are text, weekday counting from '0' for Sunday.  The parts are
    derived from the instant, so they are UTC whatever the session time zone.
    """
    ms = timestamp_to_epoch_ms("start_time")
    cal = calendar_columns(ms, sunday_first=0)
    return songplays.select(
        "start_time",
        cal["hour"].alias("hour"),
        cal["day"].alias("day"),
        cal["week"].alias("week"),
        cal["month"].cast("string").alias("month"),
        cal["year"].alias("year"),
        cal["weekday"].cast("string").alias("weekday"),
    )


def md5_play_keys(staging_events: DataFrame) -> DataFrame:
    """Distinct (session_id, start_time) of staged plays with their MD5 play key."""
    pairs = staged_plays(staging_events).select(
        F.col("sessionid").alias("session_id"), "ts",
        epoch_ms_to_whole_seconds("ts").alias("start_time"),
    )
    keyed = pairs.select("session_id", "start_time", md5_play_key("session_id", "ts").alias("songplay_id"))
    return keyed.distinct()


def match_whole_seconds(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Which staged songs each distinct staged (song, artist, whole-second length) names."""
    return match_triples(staged_plays(staging_events), staging_songs)


# Reference SQL (DuckDB, over views named like the raw tables).

_STAGED_CTE = f"WITH staging_events AS ({STAGED_EVENTS_SQL}), staging_songs AS ({STAGED_SONGS_SQL})"
_WH_START_SQL = "make_timestamp(CAST(floor(e.ts / 1000.0) AS BIGINT) * 1000000)"

WH_SONGPLAYS_SQL = f"""
{_STAGED_CTE}
SELECT md5(CAST(e.sessionid AS VARCHAR) || strftime({_WH_START_SQL}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_WH_START_SQL} AS start_time, e.userid AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionid AS session_id, e.location, e.useragent AS user_agent
FROM (SELECT * FROM staging_events WHERE page = 'NextSong') e
LEFT JOIN staging_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
"""
WH_USERS_SQL = f"""
{_STAGED_CTE}
SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM staging_events WHERE page = 'NextSong'
"""
WH_SONGS_SQL = f"{_STAGED_CTE} SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs"
WH_ARTISTS_SQL = f"""
{_STAGED_CTE}
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM staging_songs
"""
WH_TIME_SQL = f"""
WITH songplays AS ({WH_SONGPLAYS_SQL})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM songplays
"""
MD5_PLAY_KEYS_SQL = f"""
{_STAGED_CTE}
SELECT DISTINCT e.sessionid AS session_id, {_WH_START_SQL} AS start_time,
       md5(CAST(e.sessionid AS VARCHAR) || strftime({_WH_START_SQL}, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM staging_events e WHERE page = 'NextSong'
"""
WHOLE_SECOND_MATCHES_SQL = f"""
{_STAGED_CTE},
t AS (SELECT DISTINCT song, artist, length FROM staging_events WHERE page = 'NextSong'),
c AS (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM staging_songs)
SELECT t.song, t.artist, t.length, c.song_id, c.artist_id
FROM t LEFT JOIN c ON t.song = c.title AND t.artist = c.artist_name AND t.length = c.duration
"""

WH_USERS_TWICE_SQL = f"SELECT * FROM ({WH_USERS_SQL}) UNION ALL SELECT * FROM ({WH_USERS_SQL})"
CHECK_NULL_COUNT_SQL = f"""
WITH sp AS ({WH_SONGPLAYS_SQL})
SELECT 'songplays' AS table_name, 'user_id' AS column_name, CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE user_id IS NULL) AS actual, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed
FROM sp
"""
_NOT_NULL_SONGPLAYS = "songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL"
STORED_SONGPLAYS_SQL = f"SELECT * FROM ({WH_SONGPLAYS_SQL}) WHERE {_NOT_NULL_SONGPLAYS}"
REFRESH_COUNTS_SQL = f"""
WITH sp AS ({WH_SONGPLAYS_SQL})
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM ({STAGED_EVENTS_SQL})) AS rows
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM ({STAGED_SONGS_SQL}))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM sp WHERE {_NOT_NULL_SONGPLAYS})
UNION ALL SELECT 'users', (SELECT count(*) FROM ({WH_USERS_SQL}) WHERE user_id IS NOT NULL)
UNION ALL SELECT 'songs', (SELECT count(*) FROM ({WH_SONGS_SQL}) WHERE song_id IS NOT NULL)
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({WH_ARTISTS_SQL}) WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'time', (SELECT count(*) FROM sp WHERE {_NOT_NULL_SONGPLAYS})
"""
# Who listens each month, by gender and plan, over the stored star schema (Spark and DuckDB).
LISTENERS_BY_MONTH_QUERY = """
SELECT CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month, gender, level,
       count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM songplays p LEFT JOIN (SELECT user_id, min(gender) AS gender FROM users GROUP BY user_id) u ON p.user_id = u.user_id
GROUP BY ALL
"""
LISTENERS_BY_MONTH_SQL = f"""
WITH songplays AS (SELECT * FROM ({WH_SONGPLAYS_SQL}) WHERE {_NOT_NULL_SONGPLAYS}), users AS ({WH_USERS_SQL})
{LISTENERS_BY_MONTH_QUERY}
"""

_STAGED_WITH_FILE_CTE = (f"WITH staging_events AS ({STAGED_EVENTS_WITH_FILE_SQL}), "
                         f"staging_songs AS ({STAGED_SONGS_SQL})")
DAILY_FACT_SQL = f"""
{_STAGED_WITH_FILE_CTE}
SELECT CAST(regexp_extract(e.file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events\\.json$', 1) AS DATE) AS load_date,
       md5(CAST(e.sessionid AS VARCHAR) || strftime({_WH_START_SQL}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_WH_START_SQL} AS start_time, e.userid AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionid AS session_id, e.location, e.useragent AS user_agent
FROM (SELECT * FROM staging_events WHERE page = 'NextSong') e
LEFT JOIN staging_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.sessionid IS NOT NULL AND e.ts IS NOT NULL AND e.userid IS NOT NULL
"""

