"""Each query against its reference SQL, as multisets of rows, on the odd tables
(NULLs, repeated rows and repeated keys) and on the smallest scale."""

from __future__ import annotations

import pytest

from beatstar import runs
from beatstar.operators import (
    dimensions,
    lake,
)
from tests.conftest import assert_same_rows


def test_lake_songplays_without_ids(spark, odd):
    df = runs.lake_songplays(spark, odd)
    assert df.select("songplay_id").distinct().count() == df.count()
    assert_same_rows(df.drop("songplay_id"), odd, lake.LAKE_SONGPLAYS_WITHOUT_ID_SQL)
