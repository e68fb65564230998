"""Conversion of the raw feeds to the warehouse's typed staging rows.

Each raw row is either staged with warehouse types or quarantined with a reason, so
staged plus quarantined rows always equal the input rows.  Both outputs come from
one classified DataFrame; the rules are built-in expressions (no UDF).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar import schemas
from beatstar.functions.keys import strip_blanks, user_id_int, whole_number

MAX_TEXT = 256
REASON_BAD_USER = "bad_user_id"
REASON_LONG_TEXT = "text_too_long"
REASON_BAD_NUMBER = "bad_number"
REASON_MALFORMED = "malformed_record"
# Column in which the JSON readers keep a line that does not fit the feed's schema.
MALFORMED = "_malformed"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def long_text(columns: list[str], limit: int = MAX_TEXT) -> Column:
    """True when any of the text columns holds more than ``limit`` characters."""
    return F.coalesce(_any([F.length(F.col(c)) > limit for c in columns]), F.lit(False))


def bad_user_id(col: str = "userId") -> Column:
    """userId that, stripped, is neither empty nor integer text within int range."""
    s = strip_blanks(col)
    return F.col(col).isNotNull() & (s != "") & user_id_int(col).isNull()


def bad_number(integers: list[str], decimals: list[str]) -> Column:
    """True when a number is present but does not fit its warehouse type."""
    lost = [F.col(c).isNotNull() & F.col(c).try_cast("int").isNull() for c in integers]
    return _any(lost + [F.col(c).isNotNull() & whole_number(c).isNull() for c in decimals])


def event_reason(text_columns=schemas.TEXT_LOG_COLUMNS) -> Column:
    numbers = bad_number(["itemInSession", "sessionId", "status"], ["length", "registration"])
    return (F.when(bad_user_id(), F.lit(REASON_BAD_USER)).when(long_text(list(text_columns)), F.lit(REASON_LONG_TEXT))
            .when(numbers, F.lit(REASON_BAD_NUMBER)))


def song_reason(text_columns=schemas.TEXT_SONG_COLUMNS) -> Column:
    numbers = bad_number(["num_songs", "year"], ["artist_latitude", "artist_longitude", "duration"])
    return F.when(long_text(list(text_columns)), F.lit(REASON_LONG_TEXT)).when(numbers, F.lit(REASON_BAD_NUMBER))


def _unless_malformed(rows: DataFrame, reason: Column) -> Column:
    """Malformed lines first: their other columns say nothing."""
    return F.when(F.col(MALFORMED).isNotNull(), F.lit(REASON_MALFORMED)).otherwise(reason) if MALFORMED in rows.columns else reason


def staged_event_columns() -> list[Column]:
    """Warehouse-typed staging_events columns of a raw log row, in table order."""
    return [
        F.col("artist"),
        F.col("auth"),
        F.col("firstName").alias("firstname"),
        F.col("gender"),
        F.col("itemInSession").try_cast("int").alias("iteminsession"),
        F.col("lastName").alias("lastname"),
        whole_number("length").alias("length"),
        F.col("level"),
        F.col("location"),
        F.col("method"),
        F.col("page"),
        whole_number("registration").alias("registration"),
        F.col("sessionId").try_cast("int").alias("sessionid"),
        F.col("song"),
        F.col("status").try_cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        F.col("userAgent").alias("useragent"),
        user_id_int("userId").alias("userid"),
    ]


def staged_song_columns() -> list[Column]:
    """Warehouse-typed staging_songs columns of a raw catalog row, in table order."""
    return [
        F.col("num_songs").try_cast("int").alias("num_songs"),
        F.col("artist_id"),
        F.col("artist_name"),
        whole_number("artist_latitude").alias("artist_latitude"),
        whole_number("artist_longitude").alias("artist_longitude"),
        F.col("artist_location"),
        F.col("song_id"),
        F.col("title"),
        whole_number("duration").alias("duration"),
        F.col("year").try_cast("int").alias("year"),
    ]


def classify_events(log: DataFrame) -> DataFrame:
    """Raw log rows with a ``_reason`` column: NULL when the row can be staged."""
    return log.withColumn("_reason", _unless_malformed(log, event_reason()))


def classify_songs(songs: DataFrame) -> DataFrame:
    return songs.withColumn("_reason", _unless_malformed(songs, song_reason()))


def staged_events(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stageable rows converted to staging_events columns (plus any ``keep`` columns)."""
    return classified.where(F.col("_reason").isNull()).select(*staged_event_columns(), *keep)


def staged_songs(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_reason").isNull()).select(*staged_song_columns())


def quarantined(classified: DataFrame) -> DataFrame:
    """Rows that cannot be staged: the raw columns, file_path and the reason."""
    return classified.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")


def stage_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined rows) of raw log rows."""
    c = classify_events(log)
    return staged_events(c), quarantined(c)


def stage_songs(songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined rows) of raw catalog rows."""
    c = classify_songs(songs)
    return staged_songs(c), quarantined(c)


# Reference SQL (DuckDB, over views named like the raw tables) of the staged rows.
def long_text_sql(columns) -> str:
    return "coalesce(" + " OR ".join(f"length({c}) > {MAX_TEXT}" for c in columns) + ", false)"


_STRIPPED_USER_SQL = r"regexp_replace(userId, '^\s+|\s+$', '', 'g')"
_USER_INT_SQL = (
    f"CASE WHEN regexp_full_match({_STRIPPED_USER_SQL}, '[+-]?[0-9]+') "
    f"THEN TRY_CAST({_STRIPPED_USER_SQL} AS INTEGER) END"
)
BAD_USER_SQL = f"(userId IS NOT NULL AND {_STRIPPED_USER_SQL} <> '' AND {_USER_INT_SQL} IS NULL)"

STAGED_EVENTS_SQL = f"""
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(trunc(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionid,
       song, CAST(status AS INTEGER) AS status, ts, userAgent AS useragent, {_USER_INT_SQL} AS userid
FROM listen_log
WHERE NOT {BAD_USER_SQL} AND NOT {long_text_sql(schemas.TEXT_LOG_COLUMNS)}
"""

STAGED_SONGS_SQL = f"""
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration,
       CAST(year AS INTEGER) AS year
FROM song_feed
WHERE NOT {long_text_sql(schemas.TEXT_SONG_COLUMNS)}
"""

STAGED_EVENTS_WITH_FILE_SQL = STAGED_EVENTS_SQL.replace(
    "AS userid\nFROM listen_log", "AS userid, file_path\nFROM listen_log"
)
# Staged rows of the files of December 2018 (the month of run date 2018-12-15).
STAGED_EVENTS_DECEMBER_2018_SQL = STAGED_EVENTS_SQL + " AND starts_with(file_path, 'log_data/2018/12/')"
