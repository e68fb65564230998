"""The whole warehouse star schema kept current from raw log drops.

Every batch of new files adds one version of all tables (see ``sinks.versions``), so readers
see a batch in the fact and in all dimensions or in none.  The version notes which batch it
holds: a batch that runs again after a stop finds its version and does nothing, or finds none
and starts over.

The catalog is fixed while the stream runs; its songs and artists come with the first batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beatstar import schemas
from beatstar.operators import quality, staging, warehouse
from beatstar.plans.warehouse_jobs import COUNTS_SCHEMA, with_reasons
from beatstar.session import work_copy
from beatstar.sinks.versions import Run, Versions
from beatstar.sources.log_lines import classify_lines
from beatstar.streaming.jobs import Trigger, start_query
from beatstar.streaming.sources import read_drop_stream

TABLES = ("songplays", "users", "songs", "artists", "time")
ACCEPTED = T.StructField("accepted", T.BooleanType())
MERGED_FOLDERS = 16


def stream_star_schema(spark: SparkSession, drop_root: str, staging_songs: DataFrame, out_root: str, checkpoint_root: str,
                       trigger: Trigger = Trigger(), max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Load newly arrived drops into the five tables under ``out_root``.

    Lines are staged or quarantined as in a load of all lines at once, and rows that break a
    NOT NULL rule are kept apart as rejects.  A batch whose fact has a NULL ``user_id`` fails and
    changes nothing.
    """

    def load(lines: DataFrame, batch_id: int) -> None:
        query = lines.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        _load_batch(spark, lines, {"query": query, "batch": batch_id}, staging_songs, Versions(spark, out_root))

    writer = read_drop_stream(spark, drop_root, max_files_per_trigger).writeStream.foreachBatch(load).queryName("star_schema")
    return [start_query(spark, writer, f"{checkpoint_root}/star_schema", trigger)]


def _load_batch(spark: SparkSession, lines: DataFrame, source: dict, staging_songs: DataFrame, versions: Versions) -> None:
    stored = versions.record()["notes"]["source"] if versions.numbers() else source | {"batch": -1}
    if stored["query"] != source["query"]:
        raise ValueError(f"{versions.root} was filled from another checkpoint; its files would be loaded twice")
    if stored["batch"] >= source["batch"]:
        return
    _merge_folders(versions)
    with versions.run() as run, work_copy(classify_lines(lines), "parsed-drops", spark) as parsed:
        run.notes["source"] = source
        classified = with_reasons(parsed)
        events = staging.staged_events(classified)
        if "songs" not in run.datasets:
            _add(run, "songs", warehouse.wh_songs(staging_songs))
            _add(run, "artists", warehouse.wh_artists(staging_songs))
        _add(run, "songplays", warehouse.wh_songplays(events, staging_songs))
        plays = _read(versions, "songplays", [run.own]).where("accepted")
        check = quality.check_null_count(plays, "songplays", "user_id", 0).first()
        if not check.passed:
            raise quality.QualityCheckFailed([("songplays", "user_id", check.actual)])
        _add(run, "time", warehouse.wh_time(plays))
        _add(run, "users", _unseen(warehouse.wh_users(events), _read(versions, "users", run.datasets.get("users", []))))
        staging.quarantined(classified).write.parquet(run.path("quarantine"))
        run.append("quarantine")


def _add(run: Run, table: str, rows: DataFrame) -> None:
    """Write rows with whether they keep the table's NOT NULL rules."""
    kept = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.not_null_columns(table)], F.lit(True))
    rows.withColumn("accepted", kept).hint("rebalance").write.partitionBy("accepted").parquet(run.path(table))
    run.append(table)
    run.notes.setdefault("batches", {}).setdefault(table, []).append(1)


def _unseen(users: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``users`` that no earlier batch has brought, NULLs being equal."""
    same = [users[c].eqNullSafe(known[c]) for c in users.columns]
    return users.join(known, reduce(lambda a, b: a & b, same), "left_anti")


def _read(versions: Versions, table: str, folders: list[str]) -> DataFrame:
    return versions.read_folders(table, T.StructType([*schemas.warehouse_schema(table), ACCEPTED]), folders)


def _merge_folders(versions: Versions) -> None:
    """Write the newest folders of a table as one when there are many of the same size.

    A row is written again only each time its folder has grown sixteen-fold, and a table never
    has more than a few dozen folders.
    """
    batches = versions.record()["notes"]["batches"] if versions.numbers() else {}
    due = [table for table, sizes in batches.items() if len(sizes) >= MERGED_FOLDERS and len(set(sizes[-MERGED_FOLDERS:])) == 1]
    if not due:
        return
    with versions.run() as run:
        for table in due:
            folders, sizes = run.datasets[table], run.notes["batches"][table]
            rows = _read(versions, table, folders[-MERGED_FOLDERS:]).select(*schemas.warehouse_columns(table), "accepted")
            rows.hint("rebalance", "accepted").write.partitionBy("accepted").parquet(run.path(table))
            run.datasets[table] = [*folders[:-MERGED_FOLDERS], run.own]
            run.notes["batches"][table] = [*sizes[:-MERGED_FOLDERS], sum(sizes[-MERGED_FOLDERS:])]


def read_table(spark: SparkSession, out_root: str, table: str, rejects: bool = False) -> DataFrame:
    """A table as the last complete batch left it, or the rows that its rules rejected."""
    versions = Versions(spark, out_root)
    rows = _read(versions, table, versions.record()["datasets"][table])
    return rows.where(F.col("accepted") != rejects).select(*schemas.warehouse_columns(table))


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """The raw lines that could not be staged, with file, line number and reason."""
    record = Versions(spark, out_root).record()
    return spark.read.parquet(*(f"{out_root}/quarantine/{folder}" for folder in record["datasets"]["quarantine"]))


def table_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.createDataFrame([(table, read_table(spark, out_root, table).count()) for table in TABLES], COUNTS_SCHEMA)
