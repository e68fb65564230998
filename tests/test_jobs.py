"""Laws of the incremental and repeated jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from beatstar import runs
from beatstar.operators import staging, warehouse
from beatstar.plans import warehouse_jobs
from beatstar.session import new_work_dir
from beatstar.sinks.warehouse_tables import Warehouse
from tests.conftest import rows_of


def multiset(df):
    return Counter(rows_of(df.collect()))


def test_daily_loads_are_idempotent(spark, small):
    log = runs.listen_log(spark, small)
    wh = Warehouse(spark, "daily_t", new_work_dir(spark, "daily") + "/db")
    wh.create_tables()
    warehouse_jobs.stage_songs(wh, runs.song_feed(spark, small))
    days = warehouse_jobs.log_days(log)
    for d in reversed(days[:5]):
        warehouse_jobs.load_day(wh, log, d)
    once = multiset(warehouse_jobs.daily_fact(wh))
    warehouse_jobs.load_day(wh, log, days[2])
    warehouse_jobs.load_days(wh, log, days[:3])
    assert multiset(warehouse_jobs.daily_fact(wh)) == once
    assert {r[0] for r in warehouse_jobs.daily_fact(wh).select("load_date").distinct().collect()} == set(days[:5])


def test_rematch_updates_only_unmatched_rows(spark, odd):
    before_cut = runs.song_feed(spark, odd).where(F.col("file_path") < "song_data/M")
    plays = warehouse.staged_plays(runs.staged_events(spark, odd))
    old = warehouse.wh_songplays(runs.staged_events(spark, odd), staging.stage_songs(before_cut)[0])
    after = runs.rematch_unmatched_plays(spark, odd)
    full = warehouse.wh_songplays(runs.staged_events(spark, odd), runs.staged_songs(spark, odd))
    # matched rows survive untouched
    old_matched = multiset(old.where(F.col("song_id").isNotNull()))
    after_rows = multiset(after)
    assert all(after_rows[r] >= n for r, n in old_matched.items())
    # plays unmatched before now look as on the full catalog
    assert sum(after_rows.values()) == sum(old_matched.values()) + (
        warehouse.match_staged_plays(plays, staging.stage_songs(before_cut)[0])
        .where(F.col("song_id").isNull())
        .transform(lambda p: warehouse.songplays_rows(p.drop("song_id", "artist_id"), runs.staged_songs(spark, odd)))
        .count())
    assert set(after_rows) <= set(multiset(full))


def test_refresh_twice_stores_identical_tables(spark, small):
    wh = Warehouse(spark, "refresh_t", new_work_dir(spark, "refresh") + "/db")
    root = new_work_dir(spark, "refresh-work")
    songs, log = runs.song_feed(spark, small), runs.listen_log(spark, small)
    first = {r[0]: r[1] for r in warehouse_jobs.warehouse_refresh(spark, songs, log, wh, root).collect()}
    tables = {t: multiset(wh.table(t)) for t in first}
    second = {r[0]: r[1] for r in warehouse_jobs.warehouse_refresh(spark, songs, log, wh, root).collect()}
    assert first == second
    assert all(multiset(wh.table(t)) == tables[t] for t in first)


def test_check_suite_on_configured_rules(spark, small):
    import os

    from beatstar.operators import quality

    wh = Warehouse(spark, "suite_t", new_work_dir(spark, "suite") + "/db")
    root = new_work_dir(spark, "suite-work")
    warehouse_jobs.warehouse_refresh(spark, runs.song_feed(spark, small), runs.listen_log(spark, small), wh, root)
    rules = spark.read.parquet(os.path.join(small, "quality_rules.parquet"))
    tables = {t: wh.table(t) for t in ("staging_events", "staging_songs", "songplays", "users", "songs",
                                       "artists", "time")}
    expected = {}
    for r in rules.collect():
        table = tables.get((r["table_name"] or "").lower())
        columns = {c.lower(): c for c in table.columns} if table is not None else {}
        if r["check_type"] != "null":
            expected[r["rule_id"]] = ("unknown_type", None)
        elif table is None or r["column_name"] is None or r["column_name"].lower() not in columns:
            expected[r["rule_id"]] = ("error", None)
        else:
            nulls = sum(1 for row in table.select(columns[r["column_name"].lower()]).collect() if row[0] is None)
            expected[r["rule_id"]] = ("pass" if nulls == r["expected_results"] else "fail", nulls)
    report_path = new_work_dir(spark, "suite-report")
    try:
        quality.check_suite(spark, rules, tables, report_path)
        raised = False
    except quality.QualityCheckFailed:
        raised = True
    got = {r["rule_id"]: (r["outcome"], r["actual"]) for r in spark.read.parquet(report_path).collect()}
    assert got == expected
    assert raised == any(o != "pass" for o, _ in expected.values())
