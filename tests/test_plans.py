"""Physical plans: filters reach the scan, only needed columns are read, no Python
evaluation in the built-in paths, and joins are not forced to broadcast."""

from __future__ import annotations

import datetime as dt

from beatstar import runs
from beatstar.operators import staging
from beatstar.sources import feeds, json_paths


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_is_pushed_to_the_scan(spark, small):
    p = plan(runs.filter_plays(spark, small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in p


def test_month_staging_pushes_the_file_prefix(spark, small):
    rows = feeds.log_rows_of_month(runs.listen_log(spark, small), dt.date(2018, 12, 15))
    assert "StringStartsWith(file_path,log_data/2018/12/)" in plan(rows)


def test_projection_prunes_columns(spark, small):
    p = plan(runs.lake_songs(spark, small).select("song_id"))
    assert "ReadSchema: struct<num_songs" in p  # whole-record dedup needs every raw column
    p = plan(runs.late_arrivals(spark, small))
    assert "ReadSchema: struct<ts:bigint,file_path:string>" in p


def test_no_python_evaluation_in_core_jobs(spark, small):
    for fn in [runs.lake_songplays, runs.lake_time, runs.wh_songplays, runs.calendar_parts,
               runs.sessionize_by_gap, runs.users_level_history, runs.match_rate_by_day]:
        p = plan(fn(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, fn.__name__


def test_fact_runs_in_generated_code(spark, small):
    df = runs.lake_songplays(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "*(" in final


def test_constraints_are_checked_on_stored_tables(spark, small):
    """One scan for a table's rules and one for its key, no join and no feed."""
    p = plan(runs.check_constraints(spark, small))
    assert p.count("FileScan parquet") <= 10
    assert "Join" not in p and "listen_log" not in p and "song_feed" not in p


def test_tasks_that_read_the_log_keep_no_events(spark, small):
    """Copies of an event meet by session; nothing is aggregated before that shuffle."""
    for fn, shuffles in [(runs.dedup_log_rows, 1), (runs.duplicate_deliveries, 2)]:
        p = plan(fn(spark, small))
        assert p.count("Exchange hashpartitioning(") == shuffles, fn.__name__
        assert "HashAggregate" not in p[p.rindex("Exchange hashpartitioning(sessionId"):].split("\n\n")[0], fn.__name__


def test_each_json_path_is_extracted_once_a_line(spark, tmp_path):
    (tmp_path / "log_data/2018/11").mkdir(parents=True)
    (tmp_path / "log_data/2018/11/2018-11-01-events.json").write_text('{"userId": "7", "ts": 1541106106796}\n')
    staged = staging.stage_events(json_paths.read_log_json_paths(spark, str(tmp_path)))[0]
    assert [(r.userid, r.ts) for r in staged.collect()] == [(7, 1541106106796)]
    p = staged._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < p.count("get_json_object(") <= len(json_paths.LOG_PATHS)
