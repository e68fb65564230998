"""Song groups, sequences, shared audiences and trend breaks against plain counts on small plays."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from beatstar.operators import listening, playlists, trends
from tests.rows import log_frame

START = dt.datetime(2018, 11, 5, 12)
PLAYS = "song_id string, session_id long, user_id string, start_time timestamp, artist_id string, level string"


@pytest.fixture(scope="module")
def plays():
    rng = random.Random(7)
    rows = []
    for session in range(60):
        user = rng.choice(["1", " 1", "2", None])
        for _ in range(rng.randint(1, 6)):
            rows.append((rng.choices("abcdef", [9, 6, 5, 3, 2, 1])[0], session // 2, user, START + dt.timedelta(minutes=rng.randint(0, 4)), "A", "free"))
    return [*rows, ("a", None, "1", START, "A", "free"), (None, 3, "1", START, "A", "free"), ("b", 70, "1", None, "A", "free")]


def sessions_of(plays, timed):
    found = {}
    for song, session, user, start, *_ in plays:
        if song and session is not None and (start or not timed):
            found.setdefault((session, user and user.strip()), []).append((start, song))
    return list(found.values())


def test_groups_of_songs(spark, plays, monkeypatch):
    monkeypatch.setattr(playlists, "PER_THOUSAND", 60)
    sessions = [{song for _, song in s} for s in sessions_of(plays, timed=False)]
    least = max(2, -(-60 * len(sessions) // 1000))
    holding = lambda songs: sum(s.issuperset(songs) for s in sessions)
    expected = {}
    for group in (g for size in range(3, 7) for g in itertools.combinations("abcdef", size)):
        if holding(group) >= least:
            for song in group:
                others = tuple(s for s in group if s != song)
                confidence = holding(group) / holding(others)
                expected[others, song] = (holding(group), confidence, confidence / (holding([song]) / len(sessions)))
    found = {(tuple(r.other_songs), r.song_id): (r.sessions, r.confidence, r.lift) for r in playlists.songs_heard_together(spark.createDataFrame(plays, PLAYS)).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert playlists.songs_heard_together(spark.createDataFrame([], PLAYS)).count() == 0


def test_sequences_of_songs(spark, plays, monkeypatch):
    monkeypatch.setattr(playlists, "PER_THOUSAND", 60)
    sessions = sessions_of(plays, timed=True)
    held = Counter()
    for session in sessions:
        patterns = set()
        for size in range(1, 6):
            for chosen in itertools.combinations(sorted(session), size):
                if all(a[0] < b[0] for a, b in itertools.pairwise(chosen)):
                    patterns.add(tuple(song for _, song in chosen))
        held.update(patterns)
    least = max(2, -(-60 * len(sessions) // 1000))
    expected = {s: (n, n / len(sessions), n / held[s[:-1]]) for s, n in held.items() if n >= least and len(s) > 1}
    found = {tuple(r.songs): (r.sessions, r.share, r.next_share) for r in playlists.frequent_song_sequences(spark.createDataFrame(plays, PLAYS)).collect()}
    assert found.keys() == expected.keys() and any(len(s) > 2 for s in found)
    assert all(found[s] == pytest.approx(expected[s]) for s in expected)


def test_best_split_of_daily_counts():
    def best(counts):
        n, found = len(counts), []
        for k in range(n):
            for breaks in itertools.combinations(range(1, n), k):
                edges = [0, *breaks, n]
                parts = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
                found.append((round(sum(2 * p * np.log(d / p) for p, d in parts if p) + 3 * np.log(n) * k, 9), k, list(breaks)))
        return min(found)[2]

    rng = np.random.default_rng(3)
    cases = [rng.poisson([2] * a + [15] * (9 - a)) for a in range(1, 9)] + [np.array([0, 0, 30, 30, 0, 0, 0]), np.full(8, 4), np.array([0] * 4 + [20] + [0] * 4)]
    for counts in cases:
        assert trends.stretches(counts) == best(counts.tolist())


def test_trend_breaks_by_day(spark):
    rate = {"up": [1] * 10 + [9] * 10, "flat": [3] * 20, "late": [0] * 15 + [8] * 5}
    rows = [(song, 1, "1", START + dt.timedelta(days=day), "A", "free") for song, counts in rate.items() for day, n in enumerate(counts) for _ in range(n)]
    rows += [("flat", 1, "1", START + dt.timedelta(days=20), "A", "free")] * 50  # the last day may be incomplete
    found = sorted(map(tuple, trends.play_trend_breaks(spark.createDataFrame(rows, PLAYS)).collect()))
    assert found == [("late", dt.date(2018, 11, 20), 0.0, 8.0), ("up", dt.date(2018, 11, 15), 1.0, 9.0)]


def test_survival_of_a_worked_example(spark):
    day = 86_400_000
    events = [  # user, day, level, cancels; made up
        ("1", 0, "free", False), ("1", 3.5, "paid", True), ("2", 0, "free", False), ("3", 8, "free", False), ("3", 11.5, "free", True),
        ("4", 0, "free", False), ("4", 6, "free", True), ("5", 1, "paid", False), ("6", 0, "free", False), ("6", 0, "paid", False), ("2", 12, "free", False),
    ]
    log = log_frame(spark, [dict(userId=u, ts=int(d * day), level=lv, page="Cancellation Confirmation" if c else "Home") for u, d, lv, c in events])
    found = sorted(map(tuple, listening.time_to_cancel(log).collect()))
    assert found == [("free", 3, 4, 2, 0.5), ("free", 6, 2, 1, 0.25)]
