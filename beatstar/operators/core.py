"""Deduplication, filters, NULL counts and catalog matching.

Everything here is a plain DataFrame transformation: Catalyst pushes the filters to
the scan, prunes columns and runs deduplication as a partial (map-side) aggregate
followed by a final aggregate on the shuffled full-row hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def by_session(log: DataFrame) -> DataFrame:
    """The log's rows with all rows of a user's session, and so all copies of an event, in one task.

    Repeated events are few, so looking for them before this shuffle would only fill the memory
    of the tasks that read the log.  Rows of one session resemble each other and compress well.
    """
    return log.repartition("sessionId", "userId")


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per distinct event, comparing every column except ``file_path``.

    A row repeated within a file and a row delivered again by a later file count
    once; NULLs compare equal and text is compared exactly.
    """
    return by_session(log.drop("file_path")).distinct()


def distinct_records(songs: DataFrame) -> DataFrame:
    """One row per distinct catalog record, comparing every column except ``file_path``."""
    return songs.drop("file_path").distinct()


def filter_plays(df: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows whose page is exactly 'NextSong' (case-sensitive, untrimmed; NULL dropped)."""
    return df.where(F.col(page_col) == F.lit(PLAY_PAGE))


def filter_nulls(df: DataFrame, column: str = "ts") -> DataFrame:
    """Rows whose ``column`` is NULL, for inspection; empty strings are not NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, nulls, rows - in a single pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                for i, c in enumerate(cols)
            ])
        ).alias("c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.nulls").cast("long").alias("nulls"),
        F.col("rows").cast("long").alias("rows"),
    )


def count_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of several tables, one row per (table, column)."""
    return reduce(DataFrame.unionByName, [null_counts(df, name) for name, df in tables.items()])


def catalog_keys(records: DataFrame) -> DataFrame:
    """The catalog columns a play is matched on, plus the ids it receives.

    Projecting before the join keeps the shuffle narrow; it does not deduplicate, so a
    play still matches once per catalog record.
    """
    return records.select("title", "artist_name", "duration", "song_id", "artist_id")


def match_plays(plays: DataFrame, catalog: DataFrame, length_col: str = "length",
                duration_col: str = "duration") -> DataFrame:
    """Left join of plays to catalog records on song/title, artist/artist_name, length/duration.

    Unmatched plays survive once with NULL ``song_id``/``artist_id``; several matching
    records multiply a play; a NULL key never matches.  No broadcast is forced: Spark
    broadcasts the catalog only when its measured size is under the broadcast
    threshold, and otherwise runs a sort-merge join whose skewed play partitions (a
    few very popular songs) are split by adaptive execution.
    """
    cat = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col(duration_col).alias("_duration"),
        F.col("song_id"),
        F.col("artist_id"),
    )
    cond = [
        plays["song"] == cat["_title"],
        plays["artist"] == cat["_artist_name"],
        plays[length_col] == cat["_duration"],
    ]
    return plays.join(cat, cond, "left").drop("_title", "_artist_name", "_duration")


def match_triples(plays: DataFrame, catalog: DataFrame, length_col: str = "length",
                  duration_col: str = "duration") -> DataFrame:
    """Which catalog songs each distinct played (song, artist, length) names.

    Plays are reduced to distinct triples before the join (a partial aggregate per
    task), so the join input is the number of distinct played songs, not of plays.
    The catalog side is reduced to distinct (keys, ids); then every output row is
    already distinct and no final aggregate is needed.
    """
    triples = plays.select("song", "artist", F.col(length_col).alias("length")).distinct()
    cat = catalog.select("title", "artist_name", F.col(duration_col).alias("duration"),
                         "song_id", "artist_id").distinct()
    return match_plays(triples, cat).select("song", "artist", "length", "song_id", "artist_id")


# Reference SQL (DuckDB, over views named like the raw tables).
_LOG_COLS_SQL = ", ".join(
    ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
     "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
)
_SONG_COLS_SQL = ("num_songs, artist_id, artist_name, artist_latitude, artist_longitude, artist_location, "
                  "song_id, title, duration, year")

DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {_LOG_COLS_SQL} FROM listen_log"
DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {_SONG_COLS_SQL} FROM song_feed"
PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"
NULL_TS_ROWS_SQL = "SELECT * FROM listen_log WHERE ts IS NULL"


def _null_counts_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
        f"count(*) AS rows FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = (
    _null_counts_sql("song_feed", _SONG_COLS_SQL.split(", ") + ["file_path"])
    + "\nUNION ALL\n"
    + _null_counts_sql("listen_log", _LOG_COLS_SQL.split(", ") + ["file_path"])
)

EXACT_MATCHES_SQL = """
WITH t AS (SELECT DISTINCT song, artist, length FROM listen_log WHERE page = 'NextSong'),
     c AS (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM song_feed)
SELECT t.song, t.artist, t.length, c.song_id, c.artist_id
FROM t LEFT JOIN c ON t.song = c.title AND t.artist = c.artist_name AND t.length = c.duration
"""
