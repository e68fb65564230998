"""Schemas of the raw feeds, the typed staging tables and the star schema.

The raw feeds are read with these schemas instead of being inferred, which saves a
full pass over the input and keeps JSON keys (which are case-sensitive) bound to the
right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw song catalog: one JSON object per song file, plus the file that carried it.
SONG_FEED_FIELDS = [
    ("num_songs", T.LongType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.LongType()),
]

# Raw activity log: one JSON object per event.
LISTEN_LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.LongType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.LongType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]


def _struct(fields, extra=()):
    return T.StructType([T.StructField(n, t, True) for n, t in list(fields) + list(extra)])


SONG_RECORD = _struct(SONG_FEED_FIELDS)
SONG_FEED = _struct(SONG_FEED_FIELDS, [("file_path", T.StringType())])
LOG_EVENT = _struct(LISTEN_LOG_FIELDS)
LISTEN_LOG = _struct(LISTEN_LOG_FIELDS, [("file_path", T.StringType())])
SONG_COLUMNS = [n for n, _ in SONG_FEED_FIELDS]
LOG_COLUMNS = [n for n, _ in LISTEN_LOG_FIELDS]
TEXT_LOG_COLUMNS = [n for n, t in LISTEN_LOG_FIELDS if isinstance(t, T.StringType)]
TEXT_SONG_COLUMNS = [n for n, t in SONG_FEED_FIELDS if isinstance(t, T.StringType)]

WHOLE = T.DecimalType(18, 0)

# Warehouse tables: (column, type, declared non-nullable, declared max length).
WAREHOUSE_TABLES: dict[str, list[tuple[str, T.DataType, bool, int | None]]] = {
    "staging_events": [
        ("artist", T.StringType(), False, 256),
        ("auth", T.StringType(), False, 256),
        ("firstname", T.StringType(), False, 256),
        ("gender", T.StringType(), False, 256),
        ("iteminsession", T.IntegerType(), False, None),
        ("lastname", T.StringType(), False, 256),
        ("length", WHOLE, False, None),
        ("level", T.StringType(), False, 256),
        ("location", T.StringType(), False, 256),
        ("method", T.StringType(), False, 256),
        ("page", T.StringType(), False, 256),
        ("registration", WHOLE, False, None),
        ("sessionid", T.IntegerType(), False, None),
        ("song", T.StringType(), False, 256),
        ("status", T.IntegerType(), False, None),
        ("ts", T.LongType(), False, None),
        ("useragent", T.StringType(), False, 256),
        ("userid", T.IntegerType(), False, None),
    ],
    "staging_songs": [
        ("num_songs", T.IntegerType(), False, None),
        ("artist_id", T.StringType(), False, 256),
        ("artist_name", T.StringType(), False, 256),
        ("artist_latitude", WHOLE, False, None),
        ("artist_longitude", WHOLE, False, None),
        ("artist_location", T.StringType(), False, 256),
        ("song_id", T.StringType(), False, 256),
        ("title", T.StringType(), False, 256),
        ("duration", WHOLE, False, None),
        ("year", T.IntegerType(), False, None),
    ],
    "songplays": [
        ("songplay_id", T.StringType(), True, 32),
        ("start_time", T.TimestampType(), True, None),
        ("user_id", T.IntegerType(), True, None),
        ("level", T.StringType(), False, 256),
        ("song_id", T.StringType(), False, 256),
        ("artist_id", T.StringType(), False, 256),
        ("session_id", T.IntegerType(), False, None),
        ("location", T.StringType(), False, 256),
        ("user_agent", T.StringType(), False, 256),
    ],
    "users": [
        ("user_id", T.IntegerType(), True, None),
        ("first_name", T.StringType(), False, 256),
        ("last_name", T.StringType(), False, 256),
        ("gender", T.StringType(), False, 256),
        ("level", T.StringType(), False, 256),
    ],
    "songs": [
        ("song_id", T.StringType(), True, 256),
        ("title", T.StringType(), False, 256),
        ("artist_id", T.StringType(), False, 256),
        ("year", T.IntegerType(), False, None),
        ("duration", WHOLE, False, None),
    ],
    "artists": [
        ("artist_id", T.StringType(), True, 256),
        ("name", T.StringType(), False, 256),
        ("location", T.StringType(), False, 256),
        ("latitude", WHOLE, False, None),
        ("longitude", WHOLE, False, None),
    ],
    "time": [
        ("start_time", T.TimestampType(), True, None),
        ("hour", T.IntegerType(), False, None),
        ("day", T.IntegerType(), False, None),
        ("week", T.IntegerType(), False, None),
        ("month", T.StringType(), False, 256),
        ("year", T.IntegerType(), False, None),
        ("weekday", T.StringType(), False, 256),
    ],
}

# Declared primary keys of the warehouse tables.
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "time": "start_time",
}


def warehouse_schema(table: str) -> T.StructType:
    """Spark schema of a warehouse table (all columns nullable, as Parquet stores them)."""
    return T.StructType([T.StructField(c, t, True) for c, t, _, _ in WAREHOUSE_TABLES[table]])


def warehouse_columns(table: str) -> list[str]:
    return [c for c, _, _, _ in WAREHOUSE_TABLES[table]]


def not_null_columns(table: str) -> list[str]:
    return [c for c, _, nn, _ in WAREHOUSE_TABLES[table] if nn]


# Lake datasets as read back from Parquet.
LAKE_SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("duration", T.DoubleType()),
])
LAKE_ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
LAKE_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
LAKE_TIME = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
LAKE_SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

LAKE_DATASETS = {
    "songs": LAKE_SONGS,
    "artists": LAKE_ARTISTS,
    "users": LAKE_USERS,
    "time": LAKE_TIME,
    "songplays": LAKE_SONGPLAYS,
}
