"""Lasting changes in how often a song is played."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS = "song_id string, first date, at int, before double, after double"


def stretches(counts: np.ndarray) -> list[int]:
    """Where new stretches begin when daily counts are split best.

    The split has the smallest sum of 2 P ln(D / P) over all stretches (P plays in D days) and
    3 ln n per break: plays are taken as Poisson counts with one rate a stretch.  Equal sums
    prefer fewer breaks, then earlier ones.
    """
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    best, breaks = np.zeros(n + 1), [[]]
    for end in range(1, n + 1):
        start = np.arange(end)
        plays, days = total[end] - total[:end], end - start
        cost = best[:end] + 2 * plays * np.log(days / np.maximum(plays, 1)) + np.where(start > 0, 3 * np.log(n), 0)
        equal = np.flatnonzero(cost <= cost.min() + 1e-9)
        best[end] = cost.min()
        breaks.append(min(([*breaks[i], int(i)] if i else [] for i in equal), key=lambda b: (len(b), b)))
    return breaks[n]


def stretches_of_all(counts: np.ndarray) -> list[list[int]]:
    """``stretches`` of every row of daily counts, computed for all rows together."""
    songs, n = counts.shape
    total = np.concatenate([np.zeros((songs, 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
    best, last, tied = np.zeros((songs, n + 1)), np.zeros((songs, n + 1), int), np.zeros((songs, n + 1), bool)
    row = np.arange(songs)
    for end in range(1, n + 1):
        start = np.arange(end)
        plays, days = total[:, end:end + 1] - total[:, :end], end - start
        cost = best[:, :end] + 2 * plays * np.log(days / np.maximum(plays, 1)) + np.where(start > 0, 3 * np.log(n), 0)
        last[:, end] = cost.argmin(axis=1)
        best[:, end] = cost[row, last[:, end]]
        equal = (cost <= best[:, end:end + 1] + 1e-9).sum(axis=1) > 1
        tied[:, end] = equal | tied[row, last[:, end]]

    def breaks(song: int) -> list[int]:
        found, at = [], last[song, n]
        while at:
            found.append(int(at))
            at = last[song, at]
        return found[::-1]

    # equal splits are rare, and choosing among them takes the breaks of each
    return [stretches(counts[song]) if tied[song, n] else breaks(song) for song in range(songs)]


def _breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for songs in batches:
        if songs.empty:
            continue
        counts = np.zeros((len(songs), songs["n"].iloc[0]), np.int64)
        for row, at, plays in zip(counts, songs["at"], songs["plays"], strict=True):
            row[at] = plays
        found = []
        for song_id, first, row, breaks in zip(songs["song_id"], songs["first"], counts, stretches_of_all(counts), strict=True):
            if breaks:
                edges = [0, *breaks, len(row)]
                rates = [float(row[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
                found += [(song_id, first, *change) for change in zip(breaks, rates, rates[1:], strict=False)]
        yield pd.DataFrame(found, columns=["song_id", "first", "at", "before", "after"])


def play_trend_breaks(songplays: DataFrame) -> DataFrame:
    """One row for each day on which a song's daily plays changed: the rates before and after.

    The log's last day may be incomplete and is left out.  Each song is one short list of
    daily counts, so songs are independent of each other and of how often they are played.
    """
    daily = songplays.where("song_id IS NOT NULL AND start_time IS NOT NULL").groupBy("song_id", F.to_date("start_time").alias("day")).agg(F.count("*").alias("plays"))
    span = F.broadcast(daily.agg(F.min("day").alias("first"), F.max("day").alias("last")))
    days = F.collect_list(F.struct(F.datediff("day", "first").alias("at"), "plays")).alias("days")
    songs = daily.crossJoin(span).where("day < last").groupBy("song_id", "first", "last").agg(days)
    songs = songs.select("song_id", "first", F.datediff("last", "first").alias("n"), "days.at", "days.plays")
    found = songs.mapInPandas(_breaks, BREAKS)
    return found.select("song_id", F.date_add("first", F.col("at")).alias("day"), "before", "after")
