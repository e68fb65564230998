"""Small hand-built feeds for edge cases (all values made up for the tests)."""

from __future__ import annotations

from beatstar import schemas

LOG_DEFAULTS = dict(
    artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee", length=None,
    level="free", location="Oslo", method="PUT", page="NextSong", registration=1.5e12, sessionId=10, song=None,
    status=200, ts=None, userAgent="agent", userId="1", file_path="log_data/2018/11/2018-11-01-events.json",
)
SONG_DEFAULTS = dict(
    num_songs=1, artist_id="A1", artist_name="Ann", artist_latitude=None, artist_longitude=None,
    artist_location=None, song_id="S1", title="Alpha", duration=200.25, year=2001,
    file_path="song_data/A/A/A/TR1.json",
)


def log_frame(spark, rows: list[dict]):
    full = [{**LOG_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.LISTEN_LOG) for r in full], schemas.LISTEN_LOG)


def song_frame(spark, rows: list[dict]):
    full = [{**SONG_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.SONG_FEED) for r in full], schemas.SONG_FEED)


def edge_songs(spark):
    return song_frame(spark, [
        dict(song_id="S1", title="Alpha", artist_id="A1", artist_name="Ann", artist_location="Oslo",
             artist_latitude=59.91, artist_longitude=10.75, duration=200.25, year=2001),
        dict(song_id="S1", title="Alpha", artist_id="A1", artist_name="Ann", artist_location="Oslo",
             artist_latitude=59.91, artist_longitude=10.75, duration=200.25, year=2001,
             file_path="song_data/A/A/B/TR2.json"),
        dict(song_id="S2", title="Beta", artist_id="A1", artist_name="Ann", artist_location="Oslo",
             artist_latitude=59.91, artist_longitude=10.75, duration=180.75, year=0),
        dict(song_id="S3", title="Gamma", artist_id="A2", artist_name="Bo", duration=99.5, year=1999),
    ])


def edge_log(spark):
    return log_frame(spark, [
        dict(userId="1", level="free", sessionId=10, ts=1541106106796, song="Alpha", artist="Ann", length=200.25),
        dict(userId="1", level="free", sessionId=10, ts=1541106106796, song="Alpha", artist="Ann", length=200.25,
             file_path="log_data/2018/11/2018-11-02-events.json"),
        dict(userId="1", level="paid", sessionId=11, ts=1541289600000, song="Beta", artist="Ann", length=180.5),
        dict(userId="2", level="free", sessionId=12, ts=1546214400500, song="Delta", artist="Cy", length=50.0),
        dict(userId="2", level="free", sessionId=12, ts=1546214400900, song="Gamma", artist="Bo", length=99.5),
        dict(userId="", level="free", sessionId=13, ts=1546214500000, page="Home"),
    ])
