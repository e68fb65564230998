"""Users merged from daily files."""

from __future__ import annotations

from beatstar import runs
from tests.rows import log_frame


def test_a_merge_reads_only_the_users_of_its_day(spark, tmp_path, monkeypatch):
    days = [f"log_data/2018/11/2018-11-{day:02}-events.json" for day in (1, 2, 3)]
    rows = [dict(userId="1", level=level, ts=1541030400000 + i, file_path=day)
            for i, (level, day) in enumerate(zip(("free", "paid", "free"), days, strict=True))]
    log_frame(spark, rows).write.parquet(str(tmp_path / "listen_log.parquet"))
    merged, merge = [], runs.dimensions.merge_latest

    def merge_and_note(state, day_users):
        merged.append(day_users)
        scanned = day_users._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(file_path" in scanned
        return merge(state, day_users)

    monkeypatch.setattr(runs.dimensions, "merge_latest", merge_and_note)
    assert [(r.user_id, r.level) for r in runs.users_latest_merge(spark, str(tmp_path)).collect()] == [(1, "free")]
    assert len(merged) == len(days)
