"""Nearest spellings against a comparison of every pair."""

from __future__ import annotations

import random

from beatstar.operators import spelling
from tests.rows import song_frame


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def played_frame(spark, names):
    return spark.createDataFrame([(s, a, 1) for s, a in names], "song string, artist string, plays long")


def test_no_near_song_is_missed(spark):
    letters = random.Random(5)

    def word(most):
        return "".join(letters.choice("abé") for _ in range(letters.randint(0, most)))

    catalog = [(word(6), word(4), f"S{i:03}") for i in range(120)]
    played = sorted({(word(6), word(4)) for _ in range(150)})
    songs = song_frame(spark, [dict(title=t, artist_name=a, song_id=i) for t, a, i in catalog])
    got = {(r.song, r.artist): (r.distance, r.song_id) for r in
           spelling.suggest_catalog_matches(played_frame(spark, played), songs).collect()}
    for song, artist in played:
        distance, song_id = min((edits(song, t) + edits(artist, a), i) for t, a, i in catalog)
        assert got[song, artist] == ((distance, song_id) if distance <= 2 else (None, None))


def test_case_blanks_and_nulls(spark):
    songs = song_frame(spark, [dict(title="ΟΔΟΣ", artist_name="İz", song_id="S1"), dict(title=None, song_id="S2")])
    played = played_frame(spark, [(" οδοσ ", "iz"), (None, "iz"), ("unlike any", None)])
    got = {r.song: (r.distance, r.song_id) for r in spelling.suggest_catalog_matches(played, songs).collect()}
    assert got == {" οδοσ ": (0, "S1"), None: (None, None), "unlike any": (None, None)}


def test_a_name_is_looked_up_only_where_a_near_one_can_lie(spark):
    name = spark.createDataFrame([("abcdefghijklmnop", "qrstuvwxyz", "abcdefghijklmnop\u0001qrstuvwxyz")], "k_song string, k_artist string, name string")
    assert spelling.looked_up(name).count() == 19
