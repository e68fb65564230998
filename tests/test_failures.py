"""Loaders and jobs reject bad arguments before touching data, and checks fail loudly."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from beatstar.operators import lake, quality, staging, warehouse
from beatstar.plans import warehouse_jobs
from beatstar.session import new_work_dir
from beatstar.sinks.warehouse_tables import Warehouse
from beatstar.sources import feeds
from tests.rows import edge_log, edge_songs, log_frame


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, "t_" + uuid.uuid4().hex[:10], new_work_dir(spark, "wh") + "/db")
    w.create_tables()
    return w


def _users(spark):
    return warehouse.wh_users(staging.stage_events(edge_log(spark))[0])


def test_unknown_load_mode_leaves_table(spark, wh):
    wh.load_dimension("users", _users(spark), "insert")
    for mode in ["", "append", None]:
        with pytest.raises(ValueError):
            wh.load_dimension("users", _users(spark), mode)
    assert wh.count("users") == 3


def test_truncate_mode_ignores_case(spark, wh):
    wh.load_dimension("users", _users(spark), "insert")
    wh.load_dimension("users", _users(spark), "insert")
    wh.load_dimension("users", _users(spark), "TrUnCaTe")
    assert wh.count("users") == 3


def test_fact_column_count_mismatch(spark, wh):
    events, songs = staging.stage_events(edge_log(spark))[0], staging.stage_songs(edge_songs(spark))[0]
    fact = warehouse.wh_songplays(events, songs)
    wh.load_fact("songplays", fact)
    with pytest.raises(ValueError):
        wh.load_fact("songplays", fact.drop("user_agent"))
    assert wh.count("songplays") == 7


def test_clear_missing_table(spark, wh):
    with pytest.raises(ValueError):
        wh.clear_table("no_such_table")
    assert not wh.exists("no_such_table")


def test_check_suite_reports_all_then_fails(spark):
    tables = {"songplays": warehouse.wh_songplays(staging.stage_events(edge_log(spark))[0],
                                                  staging.stage_songs(edge_songs(spark))[0])}
    # made-up rules: a passing one, a failing one, an unknown type, a missing column and table
    rules = spark.createDataFrame(
        [(1, "songplays", "null", "user_id", 0), (2, "SongPlays", "null", "SONG_ID", 0),
         (3, "songplays", "NULL", "user_id", 0), (4, "songplays", "null", "nope", 0),
         (5, "users", "null", "user_id", 0), (6, "songplays", "null", None, 0)],
        "rule_id long, table_name string, check_type string, column_name string, expected_results long")
    path = new_work_dir(spark, "report")
    with pytest.raises(quality.QualityCheckFailed):
        quality.check_suite(spark, rules, tables, path)
    report = {r["rule_id"]: (r["outcome"], r["actual"]) for r in spark.read.parquet(path).collect()}
    assert report == {1: ("pass", 0), 2: ("fail", 1), 3: ("unknown_type", None), 4: ("error", None),
                      5: ("error", None), 6: ("error", None)}


def test_null_check_fewer_also_fails(spark):
    df = spark.createDataFrame([(1,), (2,)], "user_id int")
    row = quality.check_null_count(df, "songplays", "user_id", 1).first()
    assert row["actual"] == 0 and row["passed"] is False
    empty = quality.check_null_count(df.where(F.lit(False)), "songplays", "user_id", 0).first()
    assert empty["actual"] == 0 and empty["passed"] is True


def test_sql_over_registered_tables(spark, small):
    from beatstar.operators import lake
    from beatstar.sources.tables import sql_over_tables
    from tests.conftest import assert_same_rows

    df = sql_over_tables(spark, small, "SELECT song_id, title, artist_id, year, duration FROM "
                         "(SELECT DISTINCT * EXCEPT (file_path) FROM song_feed)")
    assert_same_rows(df, small, lake.LAKE_SONGS_SQL)


def test_json_feeds_keep_paths_below_any_root(spark, tmp_path):
    from beatstar.sources import feeds

    # made-up feeds under a root whose name also ends a feed folder name
    root = tmp_path / "data"
    song = root / "song_data" / "A" / "B" / "C"
    song.mkdir(parents=True)
    (song / "TR1.json").write_text('{"song_id": "S1", "title": "T", "duration": 1.5, "year": 2001}\n')
    day = root / "log_data" / "2018" / "11"
    day.mkdir(parents=True)
    (day / "2018-11-01-events.json").write_text('{"userId": "1", "ts": 5, "page": "NextSong"}\n\n')
    songs = feeds.read_song_json(spark, str(root)).collect()
    assert [(r["song_id"], r["file_path"]) for r in songs] == [("S1", "song_data/A/B/C/TR1.json")]
    log = feeds.read_log_json(spark, str(root)).where("ts IS NOT NULL").collect()
    assert [(r["userId"], r["file_path"]) for r in log] == [("1", "log_data/2018/11/2018-11-01-events.json")]


def test_lines_that_do_not_convert_are_quarantined(spark, tmp_path):
    # made-up log lines: one good, one cut off, one with text for a number, one too large
    folder = tmp_path / "log_data" / "2018" / "11"
    folder.mkdir(parents=True)
    lines = ['{"page": "NextSong", "ts": 1541106106796, "userId": "1"}', '{"page": "NextSong", "ts": 15',
             '{"page": "NextSong", "ts": "soon", "userId": "1"}', '{"page": "Home", "ts": 1541106106796, "sessionId": 3000000000}']
    (folder / "2018-11-01-events.json").write_text("\n".join(lines))
    log = feeds.read_log_json(spark, str(tmp_path), malformed=staging.MALFORMED).cache()
    good, bad = staging.stage_events(log)
    assert good.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["bad_number", "malformed_record", "malformed_record"]


def test_reloaded_days_without_plays_are_emptied(spark, wh):
    day = lambda d: f"log_data/2018/11/2018-11-0{d}-events.json"
    play = lambda d: dict(ts=1541030400000 + d * 86_400_000, song="x", artist="y", length=1.0, file_path=day(d))
    days = [dt.date(2018, 11, d) for d in (1, 2, 3)]
    warehouse_jobs.load_days(wh, log_frame(spark, [play(1), play(2), play(3)]), days)
    warehouse_jobs.load_days(wh, log_frame(spark, [play(1), {**play(2), "page": "Home"}]), days[:2])
    assert sorted(r.load_date for r in warehouse_jobs.daily_fact(wh).collect()) == [days[0], days[2]]
