"""Warehouse jobs: staging, the full refresh, and per-day and catalog-growth loads.

``warehouse_refresh`` is the whole scheduled load in dependency order: create the
tables, stage both feeds (quarantining rows that cannot be converted), load the fact,
load the four dimensions (``time`` from the stored fact), reject rows that break a
NOT NULL rule to a side output, then run the configured NULL check on the fact.
Every table is replaced, never appended, so a rerun on the same input stores the
same tables.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.operators import quality, staging, warehouse
from beatstar.session import work_copy
from beatstar.sinks.versions import Versions
from beatstar.sinks.warehouse_tables import Warehouse
from beatstar.sources import log_lines

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _stage(wh: Warehouse, table: str, classified: DataFrame, staged: DataFrame, quarantine_path: str | None) -> None:
    """Replace a staging table and write its quarantined rows.

    The input is read once for each: two scans cost less than holding a whole feed on executors.
    """
    wh.replace(table, staged)
    if quarantine_path:
        staging.quarantined(classified).write.mode("error").parquet(quarantine_path)


def stage_events(wh: Warehouse, log: DataFrame, quarantine_path: str | None = None) -> None:
    """Replace staging_events with every convertible log row; the rest go to quarantine."""
    c = staging.classify_events(log)
    _stage(wh, "staging_events", c, staging.staged_events(c), quarantine_path)


def stage_songs(wh: Warehouse, songs: DataFrame, quarantine_path: str | None = None) -> None:
    """Replace staging_songs with every convertible catalog row; the rest go to quarantine."""
    c = staging.classify_songs(songs)
    _stage(wh, "staging_songs", c, staging.staged_songs(c), quarantine_path)


def with_reasons(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a ``_reason`` column: NULL when the line can be staged."""
    unparsed = F.when(F.col("outcome") != "ok", F.col("outcome"))
    return parsed.withColumn("_reason", F.coalesce(unparsed, staging.event_reason()))


def stage_lines(wh: Warehouse, lines: DataFrame, prefix: str, quarantine_path: str | None = None) -> None:
    """Replace staging_events with the raw JSON lines of every file whose path starts with ``prefix``.

    Keys are matched to columns by name.  Lines that do not parse, or that staging rejects, go to
    quarantine with their file, line number and reason.
    """
    parsed = log_lines.classify_lines(lines.where(F.col("file_path").startswith(prefix)))
    # Stored, because the conversion reads every parsed field several times and Spark would
    # otherwise parse the line anew for each.
    with work_copy(parsed, "parsed-lines") as stored:
        classified = with_reasons(stored)
        _stage(wh, "staging_events", classified, staging.staged_events(classified), quarantine_path)


def _load_checked(wh: Warehouse, table: str, rows: DataFrame, rejects_root: str, dimension: bool) -> None:
    """Load the rows that satisfy the table's NOT NULL rules and write the others to rejects.

    The rules concern columns of the play or record itself, so the query for the rejects
    filters its input first: it joins and sorts only the few rows that break a rule.
    """
    ok, bad = quality.split_not_null(rows, table)
    bad.write.mode("error").parquet(f"{rejects_root.rstrip('/')}/{table}")
    if dimension:
        wh.load_dimension(table, ok, "truncate")
    else:
        wh.load_fact(table, ok)


def load_star(wh: Warehouse, rejects_root: str) -> None:
    """Load the fact and the four dimensions from the staging tables."""
    events, songs = wh.table("staging_events"), wh.table("staging_songs")
    _load_checked(wh, "songplays", warehouse.wh_songplays(events, songs), rejects_root, dimension=False)
    _load_checked(wh, "users", warehouse.wh_users(events), rejects_root, dimension=True)
    _load_checked(wh, "songs", warehouse.wh_songs(songs), rejects_root, dimension=True)
    _load_checked(wh, "artists", warehouse.wh_artists(songs), rejects_root, dimension=True)
    _load_checked(wh, "time", warehouse.wh_time(wh.table("songplays")), rejects_root, dimension=True)


def table_counts(wh: Warehouse) -> DataFrame:
    rows = [(t, wh.count(t)) for t in schemas.WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(rows, COUNTS_SCHEMA)


def warehouse_refresh(spark: SparkSession, song_feed: DataFrame, listen_log: DataFrame, wh: Warehouse,
                      work_root: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse; returns rows stored per table and fails if the check fails.

    Quarantined staging rows, NOT NULL rejects and the check result of a run are
    written under ``work_root/run-<run_id>`` (a fresh id by default), so reruns
    never overwrite an earlier run's side outputs.
    """
    run_root = f"{work_root.rstrip('/')}/run-{run_id or uuid.uuid4().hex[:12]}"
    wh.create_tables()
    stage_events(wh, listen_log, f"{run_root}/quarantine/staging_events")
    stage_songs(wh, song_feed, f"{run_root}/quarantine/staging_songs")
    load_star(wh, f"{run_root}/rejects")
    counts = table_counts(wh)
    check = quality.check_null_count(wh.table("songplays"), "songplays", "user_id", 0)
    check.write.mode("error").parquet(f"{run_root}/checks")
    passed = [r["passed"] for r in spark.read.parquet(f"{run_root}/checks").collect()]
    if not all(passed):
        raise quality.QualityCheckFailed([("songplays", "user_id")])
    return counts


# --- per-day idempotent loads --------------------------------------------------

DAILY_FACT = "songplays_daily"


def daily_fact_sql(database: str) -> str:
    cols = ", ".join(
        f"`{c}` {t.simpleString().upper()}" for c, t, _, _ in schemas.WAREHOUSE_TABLES["songplays"]
    )
    return (f"CREATE TABLE IF NOT EXISTS `{database}`.`{DAILY_FACT}` ({cols}, load_date DATE) "
            "USING parquet PARTITIONED BY (load_date)")


def day_file(day) -> str:
    return f"log_data/{day:%Y}/{day:%m}/{day:%Y-%m-%d}-events.json"


def _file_date():
    return F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))


def day_fact_rows(log_rows: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Fact rows of log rows, tagged with their file's date, rows with a NULL key column dropped."""
    classified = staging.classify_events(log_rows.withColumn("load_date", _file_date()))
    plays = warehouse.staged_plays(staging.staged_events(classified, keep=("load_date",)))
    fact = warehouse.fact_rows(warehouse.match_staged_plays(plays, staging_songs), keep=("load_date",))
    return fact.where(F.col("songplay_id").isNotNull() & F.col("start_time").isNotNull()
                      & F.col("user_id").isNotNull())


def load_day(wh: Warehouse, listen_log: DataFrame, day) -> None:
    """Load one day's log file into the daily fact, replacing whatever an earlier run stored for it.

    The day's rows are located by their file, staged, matched against the stored
    staging_songs and written with a static partition spec, so only that day's
    partition is replaced - a rerun of a day leaves the table as it was.
    """
    spark = wh.spark
    spark.sql(daily_fact_sql(wh.database))
    fact = day_fact_rows(listen_log.where(F.col("file_path") == day_file(day)), wh.table("staging_songs"))
    view = f"day_rows_{day:%Y%m%d}"
    fact.drop("load_date").createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE `{wh.database}`.`{DAILY_FACT}` PARTITION (load_date = DATE'{day:%Y-%m-%d}') "
        f"SELECT * FROM {view}"
    )
    spark.catalog.dropTempView(view)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def load_days(wh: Warehouse, listen_log: DataFrame, days: list) -> None:
    """Backfill several days in one job: each listed day's partition is replaced by
    that day's rows (dynamic partition overwrite), other days are left as stored.
    Listed days for which this run has no rows are cleared with a single-day load."""
    wh.spark.sql(daily_fact_sql(wh.database))
    rows = listen_log.where(F.col("file_path").isin([day_file(d) for d in days]))
    with work_copy(day_fact_rows(rows, wh.table("staging_songs")), "day-rows") as fact:
        with dynamic_partition_overwrite(wh.spark):
            fact.write.insertInto(f"{wh.database}.{DAILY_FACT}", overwrite=True)
        loaded = {r[0] for r in fact.select("load_date").distinct().collect()}
    for d in days:
        if d not in loaded:
            load_day(wh, listen_log, d)


def daily_fact(wh: Warehouse) -> DataFrame:
    df = wh.spark.table(f"`{wh.database}`.`{DAILY_FACT}`")
    return df.select("load_date", *[df[c].cast(t).alias(c) for c, t, _, _ in schemas.WAREHOUSE_TABLES["songplays"]])


def log_days(listen_log: DataFrame) -> list:
    """The dates of the daily log files present (one per file: metadata, not data)."""
    d = F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))
    return [r[0] for r in listen_log.select(d.alias("d")).where(F.col("d").isNotNull()).distinct()
            .orderBy("d").collect()]


# --- rematching after the catalog grows ---------------------------------------

def initial_fact(plays: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Staged plays matched to a catalog, with the play columns kept for later rematching."""
    return warehouse.match_staged_plays(plays, staging_songs)


def store_fact(matched: DataFrame, root: str) -> None:
    """Store a matched fact in two parts: the rows with a song (only ever appended to)
    and the staged plays without one, from which the NULL-song rows are formed."""
    with Versions(matched.sparkSession, root).run() as run:
        warehouse.fact_rows(matched.where(F.col("song_id").isNotNull())).write.parquet(run.path("songplays"))
        warehouse.unmatched_plays(matched).write.parquet(run.path("pending"))
        run.append("songplays")
        run.replace("pending")


def _pending(spark: SparkSession, root: str) -> DataFrame:
    return Versions(spark, root).read("pending", schemas.warehouse_schema("staging_events"))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact: rows with a song plus one NULL-song row per pending play."""
    matched = Versions(spark, root).read("songplays", schemas.warehouse_schema("songplays"))
    nothing = {c: F.lit(None).cast("string") for c in ("song_id", "artist_id")}
    return matched.unionByName(warehouse.fact_rows(_pending(spark, root).withColumns(nothing)))


def rematch_pending(spark: SparkSession, root: str, staging_songs: DataFrame) -> int:
    """Update only the fact rows without a song after the catalog grew; returns how many plays
    were newly matched.

    New matches join the rows with a song, which are never rewritten, and the plays that
    still match nothing take the place of the pending ones.  Both happen at once, so a job
    that fails is simply run again.
    """
    pending = _pending(spark, root)
    with work_copy(warehouse.match_staged_plays(pending, staging_songs), "rematched") as matched:
        store_fact(matched, root)
    return pending.count() - _pending(spark, root).count()
