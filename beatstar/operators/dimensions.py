"""Slowly changing user dimension: the current row per user, merged day by day.

The latest event of a user is the one with the largest (ts, itemInSession, paid
before free).  A merge takes the per-user latest row of the day's events and keeps,
per user, whichever of the stored row and the new row is later - so users absent
from the day keep their row and a late, older event changes nothing.  The merge is
a per-user ``max_by`` aggregate: partial aggregation bounds the work of a busy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.functions.calendar import epoch_ms_to_timestamp
from beatstar.functions.keys import user_id_long

USER_COLUMNS = ["first_name", "last_name", "gender", "level", "location"]


def user_rows(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events with a ts and an integer user id, as candidate user rows with their order key."""
    ev = log.where(F.col("ts").isNotNull()).withColumn("user_id", user_id_long("userId"))
    return ev.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "location",
        F.col("ts").alias("_ts"),
        F.col("itemInSession").alias("_item"),
        *keep,
    )


def _order_key():
    return F.struct("_ts", "_item", (F.col("level") == "paid").alias("_paid"))


def latest_per_user(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per user (and ``keys``): the candidate with the largest order key."""
    payload = F.struct(*USER_COLUMNS, "_ts", "_item")
    best = rows.groupBy(*keys, "user_id").agg(F.max_by(payload, _order_key()).alias("_b"))
    return best.select(*keys, "user_id", *[F.col(f"_b.{c}").alias(c) for c in USER_COLUMNS + ["_ts", "_item"]])


def merge_users(state: DataFrame | None, day_log: DataFrame) -> DataFrame:
    """Upsert a day's users into the stored state (state rows keep ``_ts`` and ``_item``)."""
    return merge_latest(state, latest_per_user(user_rows(day_log)))


def merge_latest(state: DataFrame | None, day_users: DataFrame) -> DataFrame:
    """Upsert already-reduced day rows (one per user) into the stored state."""
    if state is None:
        return day_users
    return latest_per_user(state.unionByName(day_users))


def latest_per_user_and_file(log: DataFrame) -> DataFrame:
    """Each daily file's latest row per user, for all files in one grouped pass."""
    return latest_per_user(user_rows(log, keep=("file_path",)), keys=("file_path",))


def users_table(state: DataFrame) -> DataFrame:
    """The published users table of a merge state."""
    return state.select("user_id", *USER_COLUMNS, epoch_ms_to_timestamp("_ts").alias("last_seen"))


# Reference SQL (DuckDB, over views named like the raw tables).
USERS_LATEST_SQL = r"""
WITH e AS (
  SELECT TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS BIGINT) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level, location, ts, itemInSession
  FROM listen_log
  WHERE ts IS NOT NULL AND regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, itemInSession DESC, (level = 'paid') DESC) AS rn FROM e WHERE user_id IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level, location, make_timestamp(ts * 1000) AS last_seen
FROM r WHERE rn = 1
"""
