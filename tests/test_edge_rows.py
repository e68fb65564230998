"""Hand-built rows that separate the lake and warehouse profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from beatstar.operators import lake, staging, warehouse
from tests.rows import edge_log, edge_songs, log_frame


def test_lake_counts(spark):
    songs, log = edge_songs(spark), edge_log(spark)
    assert lake.lake_songs(songs).count() == 3
    assert lake.lake_artists(songs).count() == 3
    assert lake.lake_users(log).count() == 4
    sp = lake.lake_songplays(log, songs)
    assert sp.count() == 4
    assert sp.where(F.col("song_id").isNotNull()).count() == 2


def test_lake_time_parts(spark):
    t = {r["start_time"]: r for r in lake.lake_time(edge_log(spark)).collect()}
    first = t[dt.datetime(2018, 11, 1, 21, 1, 46, 796000)]
    assert (first.hour, first.day, first.week, first.month, first.year, first.weekday) == (21, 1, 44, 11, 2018, 5)
    sunday = t[dt.datetime(2018, 11, 4)]
    assert (sunday.hour, sunday.week, sunday.weekday) == (0, 44, 1)
    new_year_week = t[dt.datetime(2018, 12, 31, 0, 0, 0, 500000)]
    assert (new_year_week.week, new_year_week.year, new_year_week.weekday) == (1, 2018, 2)


def test_warehouse_rows(spark):
    events, _ = staging.stage_events(edge_log(spark))
    songs, _ = staging.stage_songs(edge_songs(spark))
    fact = warehouse.wh_songplays(events, songs)
    assert fact.count() == 7
    assert fact.where(F.col("song_id").isNotNull()).count() == 6
    keys = {r["songplay_id"] for r in fact.collect()}
    assert keys == {"a455c2da96d9fd2ac161416db3b71c98", "f325334cf5559918837943acf5858586",
                    "8e3cf615fd16ffdb8cd3fa1747b194a9"}
    assert warehouse.wh_users(events).count() == 3
    assert warehouse.wh_songs(songs).count() == 3
    assert warehouse.wh_artists(songs).count() == 2
    time = warehouse.wh_time(fact).where(F.col("start_time") == F.lit(dt.datetime(2018, 11, 4))).first()
    assert (time["month"], time["weekday"]) == ("11", "0")


def test_results_ignore_session_time_zone(spark):
    log = edge_log(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(tuple(r[1:]) for r in lake.lake_time(log).collect())
        keys = sorted(r["songplay_id"] for r in warehouse.wh_songplays(
            staging.stage_events(log)[0], staging.stage_songs(edge_songs(spark))[0]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == sorted(tuple(r[1:]) for r in lake.lake_time(log).collect())
    assert keys == sorted(r["songplay_id"] for r in warehouse.wh_songplays(
        staging.stage_events(log)[0], staging.stage_songs(edge_songs(spark))[0]).collect())


def test_staging_quarantines_and_converts(spark):
    # made-up rows: blanks, padding, non-numeric and out-of-range ids, over-long text
    log = log_frame(spark, [
        dict(userId=" 42 ", length=227.99, registration=-39.9),
        dict(userId=""),
        dict(userId="   "),
        dict(userId=None),
        dict(userId="abc"),
        dict(userId="99999999999"),
        dict(userId="7", location="x" * 257),
        dict(userId="8", location="y" * 256),
    ])
    staged, bad = staging.stage_events(log)
    rows = staged.orderBy("userid").collect()
    assert staged.count() + bad.count() == 8
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_user_id", "bad_user_id", "text_too_long"]
    by_user = {r["userid"]: r for r in rows}
    assert float(by_user[42]["length"]) == 227 and float(by_user[42]["registration"]) == -39
    assert [r["userid"] for r in rows].count(None) == 3


def test_null_ts_gives_null_parts(spark):
    log = log_frame(spark, [dict(ts=None)])
    row = lake.lake_time(log).first()
    assert all(row[c] is None for c in row.asDict())
    key = warehouse.md5_play_keys(staging.stage_events(log)[0]).first()
    assert key["songplay_id"] is None
