"""Keep the lake current from newly arrived files, without rebuilding it.

Every run adds one version (see ``sinks.versions``), so a run that fails has changed nothing
and is simply repeated.  Beside the five datasets the lake keeps the distinct plays and catalog
records, to know them again, and the names of the files it has read.  Plays without a song lie
apart: they alone are rewritten when the catalog grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.functions.calendar import calendar_columns
from beatstar.operators import lake
from beatstar.operators.core import distinct_records
from beatstar.session import work_copy
from beatstar.sinks.versions import Run, Versions

FILES = T.StructType([T.StructField("file_path", T.StringType())])
RECORDS = T.StructType([f for f in schemas.SONG_FEED if f.name != "file_path"])
MONTH_NO = T.StructField("month_no", T.IntegerType())
PLAYS = T.StructType([*(f for f in schemas.LISTEN_LOG if f.name != "file_path"), MONTH_NO])
MATCHED_ON = ("song", "artist", "length")
FACT = schemas.LAKE_DATASETS["songplays"]
PENDING = T.StructType([*FACT, *(PLAYS[c] for c in MATCHED_ON)])


def update_lake(spark: SparkSession, song_feed: DataFrame, listen_log: DataFrame, root: str) -> None:
    """Add the files of both feeds that no earlier run has read.

    Events and records known already add nothing.  Stored plays gain the songs that new catalog
    records name; rows that stay as they are keep their ``songplay_id``.
    """
    versions = Versions(spark, root)
    datasets = versions.record()["datasets"] if versions.numbers() else {}

    def stored(name: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        return versions.read_folders(name, schema, folders or datasets.get(name, [])).select(*schema.fieldNames())

    known = stored("files", FILES)
    new_songs, new_log = (feed.join(known, "file_path", "left_anti") for feed in (song_feed, listen_log))
    files = new_songs.select("file_path").union(new_log.select("file_path")).distinct()
    if files.isEmpty():
        return
    old_plays, old_records = stored("plays", PLAYS), stored("records", RECORDS)
    with versions.run() as run:
        _append(run, "files", files)
        _append(run, "records", _unseen(distinct_records(new_songs).select(*RECORDS.fieldNames()), old_records))
        cal = calendar_columns("ts")
        plays = lake.distinct_plays(new_log).withColumn("month_no", F.coalesce(cal["year"] * 12 + cal["month"], F.lit(0)).cast("int"))
        with work_copy(plays.select(*PLAYS.fieldNames()), "arrived-plays") as arrived:
            months = [r.month_no for r in arrived.select("month_no").distinct().collect()]
            _append(run, "plays", _unseen(arrived, old_plays.where(F.col("month_no").isin(months))), "month_no")
        records, plays = stored("records", RECORDS, [run.own]), stored("plays", PLAYS, [run.own])
        _append(run, "songs", lake.songs_table(records))
        _append(run, "artists", lake.artists_table(records))
        _append(run, "users", lake.users_table(plays))
        _append(run, "time", lake.time_table(plays), "year", "month")

        catalog = old_records.union(records)
        matched = lake.songplays_table(_by_song(plays, catalog, "left_semi"), catalog)
        pending = lake.songplays_table(_by_song(plays, catalog, "left_anti"), catalog, MATCHED_ON)
        if not records.isEmpty():
            matched = matched.union(lake.songplays_table(_by_song(old_plays, records, "left_semi"), records))
            waiting = _by_song(stored("pending", PENDING), records, "left_anti")
            waiting.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(run.path("pending") + "-kept")
            run.datasets["pending"] = [f"{run.own}-kept"]
        _append_fact(versions, run, "songplays", matched, FACT)
        _append_fact(versions, run, "pending", pending, PENDING)


def _append(run: Run, name: str, rows: DataFrame, *partitions: str) -> None:
    rows.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(run.path(name))
    run.append(name)


def _append_fact(versions: Versions, run: Run, name: str, rows: DataFrame, schema: T.StructType) -> None:
    """Append plays with ids above all that were given before."""
    ids = F.monotonically_increasing_id() + F.lit(run.notes.get("next_id", 0))
    rows = rows.hint("rebalance", "year", "month").withColumn("songplay_id", ids)
    rows.write.partitionBy("year", "month").parquet(run.path(name))
    run.append(name)
    last = versions.read_folders(name, schema, [run.own]).agg(F.max("songplay_id")).first()[0]
    run.notes["next_id"] = run.notes.get("next_id", 0) if last is None else last + 1


def _unseen(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows that are not in ``known``, NULLs being equal."""
    return rows.join(known, reduce(lambda a, b: a & b, (rows[c].eqNullSafe(known[c]) for c in rows.columns)), "left_anti")


def _by_song(plays: DataFrame, records: DataFrame, how: str) -> DataFrame:
    """Plays with (``left_semi``) or without (``left_anti``) a song among the records."""
    keys = records.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"), F.col("duration").alias("_duration"))
    return plays.join(keys, (plays["song"] == keys["_title"]) & (plays["artist"] == keys["_name"]) & (plays["length"] == keys["_duration"]), how)


def read_updated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lake dataset as the last complete run left it."""
    versions = Versions(spark, root)
    rows = versions.read(name, schemas.LAKE_DATASETS[name])
    return rows.union(versions.read("pending", FACT)) if name == "songplays" else rows


def updated_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.createDataFrame([(name, read_updated(spark, root, name).count()) for name in schemas.LAKE_DATASETS], "table_name string, rows bigint")
