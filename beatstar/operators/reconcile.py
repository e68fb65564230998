"""Comparison of the lake's and the warehouse's fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.keys import strip_blanks

COMPARED = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def lake_warehouse_diff(lake_plays: DataFrame, warehouse_plays: DataFrame) -> DataFrame:
    """Play rows that the two fact tables do not hold equally often, with both counts.

    Times are compared at whole seconds, user ids as trimmed text and session ids as 64-bit
    integers; generated keys are not compared.  NULLs equal each other.  Both tables are counted
    in one grouping, so each row is shuffled once at most and no join is needed.
    """
    def comparable(plays: DataFrame, lake: int) -> DataFrame:
        same_form = {
            "start_time": F.date_trunc("second", "start_time"),
            "user_id": strip_blanks(F.col("user_id").cast("string")),
            "session_id": F.col("session_id").cast("long"),
        }
        return plays.select(*[same_form.get(c, F.col(c)).alias(c) for c in COMPARED], F.lit(lake).alias("lake"))

    both = comparable(lake_plays, 1).unionByName(comparable(warehouse_plays, 0))
    counts = both.groupBy(*COMPARED).agg(
        F.count_if(F.col("lake") == 1).alias("lake_rows"), F.count_if(F.col("lake") == 0).alias("warehouse_rows"))
    return counts.where(F.col("lake_rows") != F.col("warehouse_rows"))


# Reference SQL (DuckDB) over the SQL of both fact tables.
def lake_warehouse_diff_sql(lake_sql: str, warehouse_sql: str) -> str:
    columns = ("date_trunc('second', start_time) AS start_time, {user} AS user_id, level, song_id, artist_id, "
               "CAST(session_id AS BIGINT) AS session_id, location, user_agent")
    lake_user = r"regexp_replace(user_id, '^\s+|\s+$', '', 'g')"
    return f"""
WITH b AS (SELECT {columns.format(user=lake_user)}, 1 AS l, 0 AS w FROM ({lake_sql})
           UNION ALL SELECT {columns.format(user="CAST(user_id AS VARCHAR)")}, 0, 1 FROM ({warehouse_sql}))
SELECT {", ".join(COMPARED)}, CAST(sum(l) AS BIGINT) AS lake_rows, CAST(sum(w) AS BIGINT) AS warehouse_rows
FROM b GROUP BY ALL HAVING sum(l) <> sum(w)
"""
