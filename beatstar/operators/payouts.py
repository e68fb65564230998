"""How a month's subscription income divides among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatstar.functions.keys import listener_key

MONTH = ["year", "month"]


def artist_payout_shares(songplays: DataFrame) -> DataFrame:
    """Per month and artist: the share of all paid plays (``pooled_share``), and the share when
    every paying listener divides one equal part among the artists they heard (``listener_share``).

    Plays without a time, a catalog artist or a user are left out.  A busy listener or artist is
    reduced to one row per month and pair before anything is brought together.
    """
    paid = songplays.where((F.col("level") == "paid") & F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
    paid = paid.withColumn("user", listener_key("user_id")).where(F.col("user").isNotNull())
    heard = paid.groupBy(*MONTH, "user", "artist_id").agg(F.count("*").alias("plays"))
    of_user = Window.partitionBy(*MONTH, "user")
    parts = heard.select(
        *MONTH, "artist_id", "plays",
        (F.col("plays") / F.sum("plays").over(of_user)).alias("part"),
        # true on one row of each user, so that adding it up counts users
        (F.col("artist_id") == F.min("artist_id").over(of_user)).cast("long").alias("user_once"),
    )
    artists = parts.groupBy(*MONTH, "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"),
        F.sum("part").alias("part"), F.sum("user_once").alias("users"),
    )
    months = artists.groupBy(*MONTH).agg(F.sum("plays").alias("all_plays"), F.sum("users").alias("all_users"))
    return artists.join(months, MONTH).select(
        *MONTH, "artist_id", "plays", "listeners",
        (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("part") / F.col("all_users")).alias("listener_share"),
    )


# Reference SQL (DuckDB) over the SQL of the lake's fact rows.
def artist_payout_shares_sql(fact_sql: str) -> str:
    return rf"""
WITH p AS (SELECT year, month, artist_id, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u FROM ({fact_sql})
           WHERE level = 'paid' AND artist_id IS NOT NULL AND start_time IS NOT NULL),
     q AS (SELECT * FROM p WHERE u <> ''),
     w AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY year, month, u) AS part FROM q),
     m AS (SELECT year, month, count(*) AS all_plays, count(DISTINCT u) AS all_users FROM q GROUP BY ALL)
SELECT year, month, artist_id, count(*) AS plays, count(DISTINCT u) AS listeners,
       count(*)::DOUBLE / any_value(all_plays) AS pooled_share, sum(part) / any_value(all_users) AS listener_share
FROM w JOIN m USING (year, month) GROUP BY year, month, artist_id
"""
