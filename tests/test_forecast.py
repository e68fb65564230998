"""The forecast beats repeating the last week and ignores the newest, incomplete day."""

from __future__ import annotations

import datetime as dt
import random

from beatstar.operators.forecast import WeeklyPlays, song_demand_forecast

NEWEST = dt.datetime(2018, 12, 31, 9)


def frame(spark, rows):
    return spark.createDataFrame(rows, "song_id string, start_time timestamp")


def days_ago(song, days):
    return song, NEWEST - dt.timedelta(days=days)


def test_better_than_repeating_the_week_before(spark):
    rng = random.Random(3)  # made-up plays, about as many of a song every day
    rates = {f"S{i}": rng.random() for i in range(60)}
    rows = [days_ago(song, day) for song, rate in rates.items() for day in range(1, 60) if rng.random() < rate]
    weekly = WeeklyPlays(frame(spark, [*rows, days_ago("S0", 0)]))
    ours, repeated = weekly.withheld_errors()
    assert ours < repeated
    expected = {r.song_id: r.expected_plays for r in weekly.forecast().collect()}
    assert set(expected) == {song for song, _ in rows} and min(expected.values()) >= 0
    assert all(abs(expected[song] - 7 * rate) < 4 for song, rate in rates.items())
    more_on_newest = song_demand_forecast(frame(spark, [*rows, *[days_ago("S1", 0)] * 50, days_ago("new", 0)]))
    assert {r.song_id: r.expected_plays for r in more_on_newest.collect()} == expected


def test_short_history(spark):
    assert song_demand_forecast(frame(spark, [])).collect() == []
    assert song_demand_forecast(frame(spark, [days_ago("S1", 0)])).collect() == []
    one_week = song_demand_forecast(frame(spark, [days_ago("S1", 0), days_ago("S1", 2), days_ago("S1", 3), (None, NEWEST), ("S2", None)]))
    assert [tuple(r) for r in one_week.collect()] == [("S1", 2.0)]
