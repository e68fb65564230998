"""Catalog songs whose spelling is nearest to what listeners played.

Two names within two edits of each other share at least one of three equal pieces, shifted by
two places at most.  Each catalog name is therefore stored under its three pieces, and each
played name looks up the pieces it may share.  Only names that meet there are compared, and
no pair within the distance is missed.

Of the pieces, counted from 0, some piece p is unedited and has exactly p edits before it, which
leaves it at most ``MAX_EDITS - p`` edits after it.  So p bounds how far the piece is shifted from
the start of the name, and the rest how far from its end; other places need no look-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.keys import normalized_text

MAX_EDITS = 2
_PIECES = MAX_EDITS + 1
# Between song and artist in a joined name; control characters do not occur in names.
_BETWEEN = "\u0001"


def _piece_start(length, piece):
    return F.floor(length * piece / _PIECES).cast("int")


def _with_pieces(names: DataFrame, length) -> DataFrame:
    """Three rows per name: the piece's number, start (from 0) and size in a name of ``length``."""
    pieces = names.withColumn("piece", F.explode(F.array(*[F.lit(i) for i in range(_PIECES)])))
    start = _piece_start(length, F.col("piece"))
    return pieces.withColumn("start", start).withColumn("size", _piece_start(length, F.col("piece") + 1) - start)


def _names(rows: DataFrame, song: str, artist: str) -> DataFrame:
    named = rows.withColumn("k_song", normalized_text(song)).withColumn("k_artist", normalized_text(artist))
    return named.withColumn("name", F.concat("k_song", F.lit(_BETWEEN), "k_artist")).where(F.col("name").isNotNull())


def _met_at(piece_text):
    """One number for where names meet; names that meet by a clash of hashes are compared and part."""
    return F.xxhash64("length", "piece", piece_text).alias("place")


def looked_up(names: DataFrame) -> DataFrame:
    """Each (k_song, k_artist, name) under every ``place`` where a catalog name within the distance may lie."""
    shifts = F.array(*[F.lit(i) for i in range(-MAX_EDITS, MAX_EDITS + 1)])
    asked = names.withColumn("length", F.explode(F.transform(shifts, lambda s: F.length("name") + s))).where("length > 0")
    asked = _with_pieces(asked, F.col("length")).withColumn("shift", F.explode(shifts))
    asked = asked.where(f"abs(shift) <= piece AND abs(length(name) - length - shift) <= {MAX_EDITS} - piece")
    return asked.where("start + shift >= 0 AND start + shift + size <= length(name)").select(
        "k_song", "k_artist", _met_at(F.substr("name", F.col("start") + F.col("shift") + 1, F.col("size"))))


def nearest_songs(played: DataFrame, songs: DataFrame) -> DataFrame:
    """(k_song, k_artist, distance, song_id): the nearest catalog song within two edits of each
    distinct played (song, artist), by smallest song_id among equals.

    Letter case and surrounding white space do not count.
    """
    catalog = _names(songs, "title", "artist_name").groupBy("k_song", "k_artist", "name").agg(F.min("song_id").alias("song_id"))
    stored = _with_pieces(catalog.withColumn("length", F.length("name")), F.col("length")).select(
        _met_at(F.substr("name", F.col("start") + 1, F.col("size"))),
        F.col("k_song").alias("title"), F.col("k_artist").alias("artist_name"), "song_id")

    asked = looked_up(_names(played, "song", "artist").select("k_song", "k_artist", "name").distinct())

    song_edits = F.levenshtein("k_song", "title", MAX_EDITS)
    artist_edits = F.levenshtein("k_artist", "artist_name", MAX_EDITS)
    near = asked.join(stored, "place").select(
        "k_song", "k_artist", "song_id", song_edits.alias("song_edits"), artist_edits.alias("artist_edits"))
    near = near.where(f"song_edits >= 0 AND artist_edits >= 0 AND song_edits + artist_edits <= {MAX_EDITS}")
    best = F.min(F.struct((F.col("song_edits") + F.col("artist_edits")).alias("distance"), "song_id"))
    return near.groupBy("k_song", "k_artist").agg(best.alias("best")).select("k_song", "k_artist", "best.distance", "best.song_id")


def suggest_catalog_matches(unmatched: DataFrame, songs: DataFrame) -> DataFrame:
    """Each played (song, artist) missing from the catalog with its plays and the nearest song;
    NULL when no catalog song is within two edits, or the song or artist is NULL."""
    nearest = nearest_songs(unmatched, songs)
    keyed = unmatched.withColumn("k_song", normalized_text("song")).withColumn("k_artist", normalized_text("artist"))
    return keyed.join(nearest, ["k_song", "k_artist"], "left").select("song", "artist", "plays", "song_id", "distance")
