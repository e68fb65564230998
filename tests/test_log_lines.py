"""Raw line validation against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import os
import re

import pytest

from beatstar import schemas
from beatstar.sources import log_lines
from pyspark.sql import types as T

WHITE = re.compile(r"[ \t\n\x0b\f\r]*")


def expected_outcome(value):
    if value is None or WHITE.fullmatch(value):
        return "empty", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    fields = {}
    for name, dtype in schemas.LISTEN_LOG_FIELDS:
        v = obj.get(name)
        if v is None:
            fields[name] = None
            continue
        if isinstance(dtype, T.StringType):
            ok = isinstance(v, str)
        elif isinstance(dtype, T.LongType):
            ok = isinstance(v, int) and not isinstance(v, bool)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            v = float(v) if ok else v
        if not ok:
            return "bad_type", None
        fields[name] = v
    return "ok", fields


def check(spark, rows):
    df = spark.createDataFrame(rows, log_lines.LOG_LINES_SCHEMA)
    got = {r["line_id"]: r for r in log_lines.parse_log_lines(df).collect()}
    assert len(got) == len(rows)
    for line_id, _, _, value in rows:
        outcome, fields = expected_outcome(value)
        row = got[line_id]
        assert row["outcome"] == outcome, value
        for name in schemas.LOG_COLUMNS:
            assert row[name] == (fields or {}).get(name), (value, name)


def test_made_up_lines(spark):
    # made-up lines covering each outcome
    values = [
        '{"userId": "7", "ts": 1541106106796, "page": "NextSong", "length": 200}',
        '  {"userId": "7", "ts": 1}\r',
        "", "   ", "\r", None,
        '{"userId": "7"', "[1, 2]", '"text"', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}}', '{"a": 1},{"b": 2}',
        '{"ts": "1541106106796"}', '{"sessionId": 1.5}', '{"length": "200"}', '{"artist": 5}',
        '{"song": ["a"]}', '{"userId": {"x": 1}}', '{"userid": "7", "ts": 5}', '{"extra": {"deep": [1]}}',
        '{"artist": "\\u00d1ina", "song": "Café"}', '{"registration": 1.5e12, "status": 200}',
        '{"ts": null, "userId": null}',
    ]
    check(spark, [(i, "incoming/2018/11/2018-11-01-00-events.json", i, v) for i, v in enumerate(values)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_of_the_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "log_lines.parquet")
    rows = [tuple(r) for r in log_lines.read_log_lines(spark, path).collect()]
    check(spark, rows)
