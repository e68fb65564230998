"""Runnable jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the raw tables
(``song_feed.parquet``, ``listen_log.parquet``, ``log_lines.parquet``,
``quality_rules.parquet``), runs one job over the whole tables and returns its result
as a DataFrame.  Jobs that write (datasets, warehouse tables, streams) write under a
fresh folder inside ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatstar import schemas
from beatstar.operators import (
    accounts,
    approx,
    artists,
    audience,
    core,
    dimensions,
    feedback,
    forecast,
    graph,
    lake,
    listening,
    matching,
    models,
    monitoring,
    payouts,
    playlists,
    quality,
    reconcile,
    similarity,
    spelling,
    staging,
    trends,
    warehouse,
)
from beatstar.plans import erasure, lake_jobs, lake_update as lake_updates, lake_versions, replay, warehouse_jobs
from beatstar.session import materialize, new_work_dir, use_utc
from beatstar.sinks import datasets
from beatstar.sinks.warehouse_tables import Warehouse
from beatstar.sources import feeds
from beatstar.sources import log_lines as log_lines_source


def song_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_song_feed(spark, feeds.table_path(tables_dir, "song_feed"))


def listen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_listen_log(spark, feeds.table_path(tables_dir, "listen_log"))


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_events(listen_log(spark, tables_dir))[0]


def staged_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_songs(song_feed(spark, tables_dir))[0]


# --- lake tables -------------------------------------------------------------

def lake_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song columns of every distinct catalog record."""
    return lake.lake_songs(song_feed(spark, tables_dir))


def lake_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist columns of every distinct catalog record."""
    return lake.lake_artists(song_feed(spark, tables_dir))


def lake_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User columns of every distinct play."""
    return lake.lake_users(listen_log(spark, tables_dir))


def lake_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start time and UTC calendar parts of every distinct play."""
    return lake.lake_time(listen_log(spark, tables_dir))


def lake_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays matched exactly to distinct catalog records, with a generated id."""
    return lake.lake_songplays(listen_log(spark, tables_dir), song_feed(spark, tables_dir))


def sort_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs dimension ordered by year, then artist_id."""
    return lake.sort_songs(lake_songs(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both profiles' calendar breakdown of every distinct play time."""
    return lake.calendar_parts(listen_log(spark, tables_dir))


# --- raw-feed operators ------------------------------------------------------

def dedup_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log events, comparing every column except file_path."""
    return core.distinct_events(listen_log(spark, tables_dir))


def filter_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose page is exactly 'NextSong'."""
    return core.filter_plays(listen_log(spark, tables_dir))


def filter_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose ts is NULL."""
    return core.filter_nulls(listen_log(spark, tables_dir), "ts")


def count_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of both raw feeds."""
    return core.count_nulls({"song_feed": song_feed(spark, tables_dir), "listen_log": listen_log(spark, tables_dir)})


def match_songs_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog songs named by each distinct played (song, artist, length)."""
    plays = core.filter_plays(listen_log(spark, tables_dir))
    return core.match_triples(plays, song_feed(spark, tables_dir))


# --- warehouse tables computed from staged rows ------------------------------

def wh_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged plays matched at whole seconds, keyed by the MD5 play key."""
    return warehouse.wh_songplays(staged_events(spark, tables_dir), staged_songs(spark, tables_dir))


def wh_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.wh_users(staged_events(spark, tables_dir))


def wh_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.wh_songs(staged_songs(spark, tables_dir))


def wh_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.wh_artists(staged_songs(spark, tables_dir))


def wh_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.wh_time(wh_songplays(spark, tables_dir))


def md5_play_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.md5_play_keys(staged_events(spark, tables_dir))


def match_songs_whole_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.match_whole_seconds(staged_events(spark, tables_dir), staged_songs(spark, tables_dir))


# --- listening analyses ------------------------------------------------------

def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.daily_active_users(listen_log(spark, tables_dir))


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.monthly_active_users(listen_log(spark, tables_dir))


def plays_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.plays_by_weekday_hour(listen_log(spark, tables_dir))


def plays_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.plays_by_location(listen_log(spark, tables_dir))


def user_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.user_listening_profile(listen_log(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.session_summary(listen_log(spark, tables_dir))


def sessionize_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.sessionize_by_gap(listen_log(spark, tables_dir))


def users_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.users_level_history(listen_log(spark, tables_dir))


def level_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.level_conversions(listening.level_runs(listen_log(spark, tables_dir)))


def churned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.churned_users(listen_log(spark, tables_dir))


def upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.upgrade_funnel(listen_log(spark, tables_dir))


def top_songs_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.top_songs_monthly(lake_songplays(spark, tables_dir))


def top_artists_by_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.top_artists_by_listeners(lake_songplays(spark, tables_dir))


# --- catalog coverage and load monitoring ------------------------------------

def unmatched_plays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.unmatched_plays_report(listen_log(spark, tables_dir), song_feed(spark, tables_dir))


def match_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_rate_by_day(listen_log(spark, tables_dir), song_feed(spark, tables_dir))


def normalized_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.normalized_match(listen_log(spark, tables_dir), song_feed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_arrivals(listen_log(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_deliveries(listen_log(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.file_quality_report(listen_log(spark, tables_dir))


# --- approximate aggregates --------------------------------------------------

def approx_daily_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_uniques(listen_log(spark, tables_dir))


def approx_listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    # repeated plays do not change who listens, so they are not removed first
    plays = core.filter_plays(listen_log(spark, tables_dir))
    return approx.approx_listeners_per_song(lake.songplays_table(plays, song_feed(spark, tables_dir)))


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_session_length_quantiles(listening.session_rows(listen_log(spark, tables_dir), keep_repeats=True))


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_songs(lake_songplays(spark, tables_dir))


# --- jobs that write: lake datasets ------------------------------------------

def _lake_out(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name) + "/lake"


def lake_song_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write songs and artists under a fresh output root; rows written per dataset."""
    return lake_jobs.lake_song_job(spark, song_feed(spark, tables_dir), _lake_out(spark, "lake-song-job"))


def lake_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write users, time and songplays under a fresh output root; rows written per dataset."""
    return lake_jobs.lake_log_job(spark, listen_log(spark, tables_dir), song_feed(spark, tables_dir),
                                  _lake_out(spark, "lake-log-job"))


def lake_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five lake datasets under a fresh output root; rows written per dataset."""
    return lake_jobs.lake_etl(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir),
                              _lake_out(spark, "lake-etl"))


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lake, then erase every user who cancelled; rows removed and kept per dataset."""
    log, out = listen_log(spark, tables_dir), _lake_out(spark, "erase-users")
    lake_versions.add_version(spark, song_feed(spark, tables_dir), log, out)
    cancelled = log.where(F.col("page") == listening.CANCEL_PAGE).select("userId")
    return erasure.erase_users(spark, out, log, cancelled)


def lake_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the lake for each log folder with all earlier ones; rows of every version, read back."""
    log, songs, out = listen_log(spark, tables_dir), song_feed(spark, tables_dir), _lake_out(spark, "lake-as-of")
    folder = F.regexp_replace("file_path", "/[^/]*$", "")
    for i, (last,) in enumerate(log.select(folder.alias("folder")).distinct().orderBy("folder").collect()):
        lake_versions.add_version(spark, songs, log.where(folder <= last), out, same_songs=i > 0)
    return lake_versions.version_counts(spark, out)


def lake_update(spark: SparkSession, tables_dir: str, cutoff: str = "song_data/M") -> DataFrame:
    """Build the lake by three runs, each adding the files that came since the one before.

    The last run brings the catalog from ``cutoff`` on; returns the rows of every dataset.
    """
    use_utc(spark)
    songs, log, root = song_feed(spark, tables_dir), listen_log(spark, tables_dir), _lake_out(spark, "updates")
    early = songs.where(F.col("file_path") < cutoff)
    for catalog, until in ((early, "log_data/2018/12"), (early, "log_data/2019"), (songs, "log_data/~")):
        lake_updates.update_lake(spark, catalog, log.where(F.col("file_path") < until), root)
    return lake_updates.updated_counts(spark, root)


def write_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the users dimension unpartitioned and return what reads back."""
    path = new_work_dir(spark, "users") + "/users"
    datasets.write_dataset(lake_users(spark, tables_dir), path, "error")
    return datasets.read_dataset(spark, path, schemas.LAKE_USERS)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lake fact by (year, month) and return rows per written partition."""
    path = new_work_dir(spark, "songplays") + "/songplays"
    datasets.write_dataset(lake_songplays(spark, tables_dir), path, "error", ["year", "month"], row_id="songplay_id")
    return datasets.partition_counts(datasets.read_dataset(spark, path, schemas.LAKE_SONGPLAYS), ["year", "month"])


# --- jobs that write: warehouse tables ---------------------------------------

def _warehouse(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    root = new_work_dir(spark, name)
    wh = Warehouse(spark, "wh_" + uuid.uuid4().hex[:12], f"{root}/db")
    wh.create_tables()
    return wh, root


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging_events with every convertible log row; returns the table."""
    wh, root = _warehouse(spark, "stage-events")
    warehouse_jobs.stage_events(wh, listen_log(spark, tables_dir), f"{root}/quarantine")
    return wh.table("staging_events")


def stage_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging_songs with every convertible catalog row; returns the table."""
    wh, root = _warehouse(spark, "stage-songs")
    warehouse_jobs.stage_songs(wh, song_feed(spark, tables_dir), f"{root}/quarantine")
    return wh.table("staging_songs")


def stage_events_by_run_date(spark: SparkSession, tables_dir: str, run_date=dt.date(2018, 12, 15)) -> DataFrame:
    """Stage only the files of the run date's month; returns staging_events."""
    wh, root = _warehouse(spark, "stage-month")
    rows = feeds.log_rows_of_month(listen_log(spark, tables_dir), run_date)
    warehouse_jobs.stage_events(wh, rows, f"{root}/quarantine")
    return wh.table("staging_events")


def clear_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the log, then clear staging_events; returns the table and its row count."""
    wh, root = _warehouse(spark, "clear")
    warehouse_jobs.stage_events(wh, listen_log(spark, tables_dir), f"{root}/quarantine")
    wh.clear_table("staging_events")
    return spark.createDataFrame([("staging_events", wh.count("staging_events"))], warehouse_jobs.COUNTS_SCHEMA)


def load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill songplays, then replace it from a query whose columns bind by position."""
    wh, _ = _warehouse(spark, "load-fact")
    query = wh_songplays(spark, tables_dir)
    wh.load_fact("songplays", query.where(F.col("song_id").isNotNull()))
    renamed = query.toDF(*[f"c{i}" for i in range(len(query.columns))])
    wh.load_fact("songplays", renamed)
    return wh.table("songplays")


def load_dim_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load users twice, then once more in 'TRUNCATE' mode; only the last load remains."""
    wh, _ = _warehouse(spark, "load-dim-truncate")
    query = wh_users(spark, tables_dir)
    wh.load_dimension("users", query, "insert")
    wh.load_dimension("users", query, "insert")
    wh.load_dimension("users", query, "TRUNCATE")
    return wh.table("users")


def load_dim_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the users query twice to an empty users table."""
    wh, _ = _warehouse(spark, "load-dim-insert")
    query = wh_users(spark, tables_dir)
    wh.load_dimension("users", query, "insert")
    wh.load_dimension("users", query, "insert")
    return wh.table("users")


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse; rows stored per table."""
    wh, root = _warehouse(spark, "refresh")
    return warehouse_jobs.warehouse_refresh(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir),
                                            wh, root)


def lake_warehouse_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse and list the plays that it and the lake do not hold equally often."""
    wh, root = _warehouse(spark, "diff")
    warehouse_jobs.warehouse_refresh(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir), wh, root)
    return reconcile.lake_warehouse_diff(lake_songplays(spark, tables_dir), wh.table("songplays"))


def stage_json_auto(spark: SparkSession, tables_dir: str, prefix: str = "incoming/") -> DataFrame:
    """Stage the raw JSON lines of every file under a prefix by key name; returns staging_events."""
    use_utc(spark)
    wh, root = _warehouse(spark, "stage-lines")
    lines = log_lines_source.read_log_lines(spark, feeds.table_path(tables_dir, "log_lines"))
    warehouse_jobs.stage_lines(wh, lines, prefix, f"{root}/quarantine")
    return wh.table("staging_events")


def replay_quarantine(spark: SparkSession, tables_dir: str, prefix: str = "incoming/") -> DataFrame:
    """Stage the raw lines, then load those quarantined lines that can be repaired; returns these."""
    use_utc(spark)
    wh, root = _warehouse(spark, "replay")
    lines = log_lines_source.read_log_lines(spark, feeds.table_path(tables_dir, "log_lines"))
    replay.stage_replayable(wh, lines, prefix, f"{root}/quarantine")
    return replay.replay_quarantine(wh, f"{root}/quarantine")


def check_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured NULL check of the fact's user_id, on every fact row."""
    return quality.check_null_count(wh_songplays(spark, tables_dir), "songplays", "user_id", 0)


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse, run every configured rule and return the written report.

    The suite raises after writing the report when a rule does not pass; the report
    is what this run returns either way.
    """
    wh, root = _warehouse(spark, "check-suite")
    warehouse_jobs.warehouse_refresh(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir), wh, root)
    rules = spark.read.parquet(feeds.table_path(tables_dir, "quality_rules"))
    tables = {t: wh.table(t) for t in schemas.WAREHOUSE_TABLES}
    report_path = f"{root}/quality_report"
    try:
        return quality.check_suite(spark, rules, tables, report_path)
    except quality.QualityCheckFailed:
        return spark.read.schema(quality.REPORT_SCHEMA).parquet(report_path)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared constraints in the warehouse tables as built, each stored once."""
    root = new_work_dir(spark, "constraints")
    events = materialize(staged_events(spark, tables_dir), f"{root}/events")
    songs = materialize(staged_songs(spark, tables_dir), f"{root}/staged")
    fact = materialize(warehouse.wh_songplays(events, songs), f"{root}/songplays")
    dimensions = {
        "users": warehouse.wh_users(events),
        "songs": warehouse.wh_songs(songs),
        "artists": warehouse.wh_artists(songs),
        "time": warehouse.wh_time(fact),
    }
    return quality.check_constraints({"songplays": fact} | {t: materialize(rows, f"{root}/{t}") for t, rows in dimensions.items()})


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing tables beside a filled songs table; every column of all seven."""
    wh = Warehouse(spark, "wh_" + uuid.uuid4().hex[:12], new_work_dir(spark, "create") + "/db")
    wh.create_tables(["songs"])
    wh.load_dimension("songs", wh_songs(spark, tables_dir))
    wh.create_tables()
    return wh.describe()


def scan_table_sql(spark: SparkSession, tables_dir: str, query: str = warehouse.LISTENERS_BY_MONTH_QUERY) -> DataFrame:
    """Refresh the warehouse and answer a SQL question over its tables."""
    wh, root = _warehouse(spark, "question")
    warehouse_jobs.warehouse_refresh(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir), wh, root)
    return wh.query(query)


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse and report every configured rule, row counts included.

    As in ``check_suite``, the report is returned although failed rules raise.
    """
    wh, root = _warehouse(spark, "check-rows")
    warehouse_jobs.warehouse_refresh(spark, song_feed(spark, tables_dir), listen_log(spark, tables_dir), wh, root)
    rules = spark.read.parquet(feeds.table_path(tables_dir, "quality_rules"))
    report_path = f"{root}/row_count_report"
    try:
        return quality.check_row_counts(spark, rules, {t: wh.table(t) for t in schemas.WAREHOUSE_TABLES}, report_path)
    except quality.QualityCheckFailed:
        return spark.read.schema(quality.ROW_COUNT_REPORT_SCHEMA).parquet(report_path)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify and parse raw log lines; lines that are not ok are also quarantined."""
    use_utc(spark)
    lines = log_lines_source.read_log_lines(spark, feeds.table_path(tables_dir, "log_lines"))
    path = new_work_dir(spark, "parsed-lines")
    parsed = log_lines_source.parse_log_lines(lines)
    parsed.write.mode("error").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(F.col("outcome") != "ok").select("file_path", "line_no", "outcome").write.parquet(path + "-quarantine")
    return stored


def daily_load_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of the log into the daily fact, rerun some days, return the table."""
    wh, root = _warehouse(spark, "daily")
    log = listen_log(spark, tables_dir)
    warehouse_jobs.stage_songs(wh, song_feed(spark, tables_dir), f"{root}/quarantine")
    days = warehouse_jobs.log_days(log)
    # a backfill of the whole span, then single-day reruns and an overlapping backfill
    warehouse_jobs.load_days(wh, log, days)
    for day in days[:: max(1, len(days) // 4)]:
        warehouse_jobs.load_day(wh, log, day)
    warehouse_jobs.load_days(wh, log, days[-7:])
    return warehouse_jobs.daily_fact(wh)


def rematch_unmatched_plays(spark: SparkSession, tables_dir: str, cutoff: str = "song_data/M") -> DataFrame:
    """Load the fact against the catalog files before ``cutoff``, then rematch its NULL-song rows
    against the whole catalog; returns the fact afterwards."""
    root = new_work_dir(spark, "rematch")
    songs = song_feed(spark, tables_dir)
    plays = warehouse.staged_plays(staged_events(spark, tables_dir))
    older = staging.stage_songs(songs.where(F.col("file_path") < cutoff))[0]
    warehouse_jobs.store_fact(warehouse_jobs.initial_fact(plays, older), root)
    grown = staging.stage_songs(songs)[0]
    warehouse_jobs.rematch_pending(spark, root, grown)
    return warehouse_jobs.read_fact(spark, root)


def users_latest_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each daily file's users into the users table in date order; returns the table."""
    root = new_work_dir(spark, "users-merge")
    log = listen_log(spark, tables_dir)
    # every daily file reduced to its latest row per user in one pass, stored once in a folder per
    # file, so that a day's merge reads that day only
    per_file = dimensions.latest_per_user_and_file(log)
    datasets.write_dataset(per_file, f"{root}/per-file", "error", ["file_path"], count=False)
    per_file = datasets.read_dataset(spark, f"{root}/per-file", per_file.schema)
    state = None
    days = warehouse_jobs.log_days(log)
    for i, day in enumerate(days):
        day_users = per_file.where(F.col("file_path") == warehouse_jobs.day_file(day)).drop("file_path")
        state = dimensions.merge_latest(state, day_users)
        # store the table weekly (and at the end), which also bounds the plan's lineage
        if i % 7 == 6 or i == len(days) - 1:
            state = materialize(state, f"{root}/v{i}")
    return dimensions.users_table(state)


# --- graphs, similarity and learned scores ---------------------------------------

def artist_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog artist ids grouped into components linked by shared names or songs."""
    return graph.artist_clusters(song_feed(spark, tables_dir))


def artist_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of artists over play-to-play transitions within sessions."""
    return graph.artist_transition_rank(lake_songplays(spark, tables_dir))


def similar_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar songs per played song by cosine of listener play counts."""
    return similarity.similar_songs(lake_songplays(spark, tables_dir))


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of every user who has not cancelled."""
    return models.churn_prediction(listen_log(spark, tables_dir))


def upgrade_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of moving to paid for every user currently on the free level."""
    return models.upgrade_propensity(listen_log(spark, tables_dir))


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unheard catalog songs per listener from implicit play feedback."""
    return models.song_recommendations(lake_songplays(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's subscription income among artists, by pooled plays and by listener."""
    return payouts.artist_payout_shares(lake_songplays(spark, tables_dir))


def suggest_catalog_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog song spelled most like each played song that the catalog lacks."""
    return spelling.suggest_catalog_matches(unmatched_plays_report(spark, tables_dir), song_feed(spark, tables_dir))


def listener_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment of every listener, and what sets it apart."""
    return audience.listener_segments(lake_songplays(spark, tables_dir), song_feed(spark, tables_dir))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners that any two widely heard artists share, estimated."""
    return audience.audience_overlap(lake_songplays(spark, tables_dir))


def songs_heard_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three or more songs that share sessions, and how the others point to each."""
    return playlists.songs_heard_together(lake_songplays(spark, tables_dir))


def frequent_song_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that many sessions play in the same order."""
    return playlists.frequent_song_sequences(lake_songplays(spark, tables_dir))


def play_trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a song's daily plays changed to a new level."""
    return trends.play_trend_breaks(lake_songplays(spark, tables_dir))


def time_to_cancel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users stay before they cancel, by the level they started on."""
    return listening.time_to_cancel(listen_log(spark, tables_dir))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly first-play cohorts and the share of each still playing 1, 2, 4 and 8 weeks later."""
    return listening.user_retention_cohorts(listen_log(spark, tables_dir))


def session_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses between consecutive plays of a session, by level and minutes."""
    return accounts.session_gap_profile(listen_log(spark, tables_dir))


def concurrent_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions of each account play at the same moment, and for how long."""
    return accounts.concurrent_streams(listen_log(spark, tables_dir))


def artists_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalog artist with its most frequent name and place."""
    return artists.artists_master(song_feed(spark, tables_dir))


def song_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, thumbs and playlist adds of every song, and the share of thumbs that point up."""
    return feedback.song_feedback(listen_log(spark, tables_dir))


def song_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected plays of every catalog song in the coming week."""
    use_utc(spark)
    return forecast.song_demand_forecast(lake_songplays(spark, tables_dir))
