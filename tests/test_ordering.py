"""Per-user ordering done per (user, hour) bucket gives the same answers as ordering
a user's whole history; merges keep the latest row per user."""

from __future__ import annotations

from pyspark.sql import functions as F

from beatstar.operators import dimensions, lake, listening
from tests.rows import log_frame, song_frame

MIN = 60_000
T0 = 1541106000000  # 2018-11-01 21:00:00 UTC, made up


def sessions(spark, stamps, user="1"):
    log = log_frame(spark, [dict(ts=t, userId=user, itemInSession=i) for i, t in enumerate(stamps)])
    rows = listening.sessionize_by_gap(log).orderBy("session_no").collect()
    return [(r["session_no"], r["events"]) for r in rows]


def test_gap_of_exactly_thirty_minutes_continues_across_hours(spark):
    stamps = [T0 + 50 * MIN, T0 + 80 * MIN, T0 + 110 * MIN + 1, T0 + 140 * MIN + 1]
    assert sessions(spark, stamps) == [(1, 2), (2, 2)]


def test_session_spanning_many_hours_and_empty_hours(spark):
    steady = [T0 + k * 25 * MIN for k in range(20)]  # one long session over eight hours
    later = [steady[-1] + 3 * 60 * MIN, steady[-1] + 3 * 60 * MIN + MIN]
    assert sessions(spark, steady + later) == [(1, 20), (2, 2)]


def test_level_runs_across_bucket_edges(spark):
    # made-up level changes at and around hour boundaries
    events = [(T0 + 59 * MIN, "free"), (T0 + 60 * MIN, "paid"), (T0 + 61 * MIN, "paid"),
              (T0 + 180 * MIN, "paid"), (T0 + 240 * MIN, "free"), (T0 + 240 * MIN, "paid")]
    log = log_frame(spark, [dict(ts=t, level=lv, itemInSession=0, page="Home") for t, lv in events])
    runs = [(r["level"], r["events"], r["is_current"])
            for r in listening.users_level_history(log).orderBy("valid_from", "level").collect()]
    # ties on (ts, itemInSession) order by level: 'free' before 'paid'
    assert runs == [("free", 1, False), ("paid", 3, False), ("free", 1, False), ("paid", 1, True)]


def test_merge_keeps_latest_and_ignores_late_older_rows(spark):
    day1 = log_frame(spark, [dict(userId="5", ts=T0 + 10, level="free", location="A", itemInSession=1),
                             dict(userId="5", ts=T0 + 10, level="paid", location="B", itemInSession=1),
                             dict(userId="6", ts=T0, level="free", location="C")])
    day2 = log_frame(spark, [dict(userId=" 5 ", ts=T0 + 5, level="free", location="late"),
                             dict(userId="7", ts=T0, location="D"), dict(userId="x", ts=T0 + 99)])
    state = dimensions.merge_users(None, day1)
    state = dimensions.merge_users(state, day2)
    got = {r["user_id"]: (r["level"], r["location"]) for r in dimensions.users_table(state).collect()}
    assert got == {5: ("paid", "B"), 6: ("free", "C"), 7: ("free", "D")}


def test_hot_user_is_split_over_buckets(spark):
    # one made-up user with many events: the plan partitions the ordering by (user, hour)
    stamps = [T0 + k * 7 * MIN for k in range(300)]
    log = log_frame(spark, [dict(ts=t, itemInSession=k) for k, t in enumerate(stamps)])
    df = listening.sessionize_by_gap(log)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and "_bucket" in plan
    assert df.agg(F.sum("events")).first()[0] == 300 and df.count() == 1


def test_level_changes_at_one_instant_keep_their_order(spark):
    # made-up user who changes to paid and back within one millisecond
    levels = ["free", "paid", "free", "paid"]
    log = log_frame(spark, [dict(ts=T0, level=lv, itemInSession=i, page="Home") for i, lv in enumerate(levels)])
    runs = listening.level_runs(log)
    for shuffled in (runs.orderBy("level"), runs.orderBy(F.desc("level")), runs.orderBy(F.desc("run"))):
        assert [tuple(r)[2:] for r in listening.level_conversions(shuffled).collect()] == [(2, 1, 1)]


def test_user_ids_of_sessions_lose_all_surrounding_space(spark):
    log = log_frame(spark, [dict(ts=T0, userId="\u00a05"), dict(ts=T0 + 1, userId="5\u2003"), dict(ts=T0 + 2, userId="5")])
    assert [(r.user_id, r.events) for r in listening.session_summary(log).collect()] == [("5", 3)]


def test_songs_come_sorted_by_year_and_artist(spark):
    keys = [(2001, "b"), (None, "a"), (0, "é"), (2001, "B"), (0, "z"), (1999, "c"), (None, "B"), (0, "a")]
    songs = lake.lake_songs(song_frame(spark, [dict(song_id=str(i), year=y, artist_id=a) for i, (y, a) in enumerate(keys)]).repartition(5))
    expected = sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1].encode()))
    assert [(r.year, r.artist_id) for r in lake.sort_songs(songs).collect()] == expected
