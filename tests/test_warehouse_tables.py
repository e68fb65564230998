"""Creation and description of the warehouse tables, questions in SQL, row-count rules."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from beatstar import runs
from beatstar.operators import quality


def test_missing_tables_are_created_and_rows_kept(spark, odd):
    found = {(r.table_name, r.column_name): r for r in runs.create_tables(spark, odd).collect()}
    assert {r.table_name for r in found.values() if r.rows} == {"songs"}
    assert len({r.table_name for r in found.values()}) == 7
    assert {k for k, r in found.items() if not r.nullable} == {
        ("songplays", "songplay_id"), ("songplays", "start_time"), ("songplays", "user_id"), ("users", "user_id"),
        ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time"),
    }
    assert found["songplays", "songplay_id"].max_length == 32
    assert found["staging_events", "length"].data_type == "decimal(18,0)"
    assert found["time", "month"].data_type == "string"


def test_question_about_an_unknown_column_fails(spark, odd):
    with pytest.raises(AnalysisException):
        runs.scan_table_sql(spark, odd, "SELECT nothing FROM songplays")


def test_row_count_rules(spark, tmp_path):
    tables = {"songs": spark.createDataFrame([("a",), ("a",), (None,)], "song_id string"), "users": spark.createDataFrame([], "user_id int")}
    rules = spark.createDataFrame(
        [(1, "SONGS", "row_count", None, 3), (2, "songs", "row_count", "song_id", 2), (3, "users", "row_count", None, 0),
         (4, "gone", "row_count", None, 0), (5, "songs", "null", "song_id", 1), (6, "songs", "Row_Count", None, 3)],
        "rule_id long, table_name string, check_type string, column_name string, expected_results long",
    )
    with pytest.raises(quality.QualityCheckFailed):
        quality.check_row_counts(spark, rules, tables, f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert {r.rule_id: (r.outcome, r.actual) for r in report} == {
        1: ("pass", 3), 2: ("fail", 3), 3: ("pass", 0), 4: ("error", None), 5: ("pass", 1), 6: ("unknown_type", None),
    }
