"""Lines that do not load are quarantined with their reason, never staged as rows of NULLs.

All lines are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from beatstar.operators import staging
from beatstar.plans import replay, warehouse_jobs
from beatstar.session import new_work_dir
from beatstar.sinks.warehouse_tables import Warehouse
from beatstar.sources import json_paths, log_lines

GOOD = json.dumps({"page": "NextSong", "ts": 1541106106796, "sessionId": 7, "userId": "3", "song": "Alpha"})
LINES = {
    GOOD: None,
    '{"page": "Home", "userId": "3", "userId": "4"}': None,
    '{"page": "NextSong", "ts": 15411': "malformed",
    '{"page": "NextSong", "ts": "soon"}': "bad_type",
    '{"sessionId": 3000000000}': staging.REASON_BAD_NUMBER,
    '{"userId": "x9"}': staging.REASON_BAD_USER,
    " ": "empty",
}


def test_lines_under_a_prefix(spark):
    rows = [(i, "incoming/2018/11/a.json", i, text) for i, text in enumerate(LINES)]
    rows.append((99, "incoming/2019/01/b.json", 1, GOOD))
    wh = Warehouse(spark, "lines_t", new_work_dir(spark, "lines") + "/db")
    wh.create_tables()
    path = new_work_dir(spark, "lines-quarantine")
    lines = spark.createDataFrame(rows, log_lines.LOG_LINES_SCHEMA)
    warehouse_jobs.stage_lines(wh, lines, "incoming/2018/1", path)
    assert sorted(r.userid for r in wh.table("staging_events").collect()) == [3, 4]
    reasons = {r.line_no: r.reason for r in spark.read.parquet(path).collect()}
    assert reasons == {i: reason for i, reason in enumerate(LINES.values()) if reason}
    warehouse_jobs.stage_lines(wh, lines, "no such folder/")
    assert wh.count("staging_events") == 0


def test_replay_of_lines_with_values_of_the_wrong_kind(spark, monkeypatch):
    faults = {
        '{"page": "Home", "ts": " 1541106106796 ", "userId": 17, "song": 1.50, "artist": 1e3, "level": "a \\" 7", "length": "2.5E2"}': (17, 1541106106796, "1.50", "1e3", 250),
        '{"page": "Home", "ts": "1541106106796", "userId": "x9"}': None,
        '{"page": "Home", "ts": "1.5"}': None,
        '{"page": "Home", "ts": "015"}': None,
        '{"page": "Home", "ts": true}': None,
        '{"page": {"a": 1}, "ts": 5}': None,
        '{"page": "Home", "sessionId": "3000000000"}': None,
    }
    texts = [*LINES, *faults, next(iter(faults))]  # one line comes twice
    wh = Warehouse(spark, "replay_t", new_work_dir(spark, "replay") + "/db")
    wh.create_tables()
    root = new_work_dir(spark, "replay-quarantine")
    lines = spark.createDataFrame([(i, "incoming/a.json", i, text) for i, text in enumerate(texts)], log_lines.LOG_LINES_SCHEMA)
    replay.stage_replayable(wh, lines, "incoming/", root)
    before = {r.line_no: r.reason for r in replay.quarantined_lines(wh, root).collect()}
    assert wh.count("staging_events") == 2

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(wh, "load_dimension", stop)
    with pytest.raises(OSError, match="stopped"):
        replay.replay_quarantine(wh, root)
    monkeypatch.undo()
    assert replay.replay_quarantine(wh, root).collect() == []  # finishes the one before
    assert wh.count("staging_events") == 4
    new = [(r.userid, r.ts, r.song, r.artist, r.length) for r in wh.table("staging_events").where("userid = 17").collect()]
    assert new == [next(iter(faults.values()))] * 2
    moved = {len(LINES), len(texts) - 1}
    assert {r.line_no: r.reason for r in replay.quarantined_lines(wh, root).collect()} == {i: reason for i, reason in before.items() if i not in moved}


def test_lines_through_a_path_mapping(spark, tmp_path):
    folder = tmp_path / "log_data/2018/11"
    folder.mkdir(parents=True)
    (folder / "2018-11-01-events.json").write_text("\n".join(LINES))
    staged, bad = staging.stage_events(json_paths.read_log_json_paths(spark, str(tmp_path)))
    # a path finds the first of two equal keys
    assert sorted(r.userid for r in staged.collect()) == [3, 3]
    assert sorted(r.reason for r in bad.collect()) == sorted([
        staging.REASON_MALFORMED, staging.REASON_MALFORMED, staging.REASON_BAD_NUMBER, staging.REASON_BAD_USER])
