"""Per-file load monitoring of the daily log files: lateness, repeats and rule breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatstar import schemas
from beatstar.functions.calendar import utc_date
from beatstar.functions.keys import strip_blanks
from beatstar.operators.core import PLAY_PAGE, by_session
from beatstar.operators.staging import BAD_USER_SQL, bad_user_id, event_reason, long_text, long_text_sql


def file_date(c: str = "file_path"):
    """The YYYY-MM-DD date in a daily log file's name."""
    return F.try_to_date(F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})-events", 1))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per daily file: rows, rows whose UTC event date is before the file date, max days late, NULL ts."""
    df = log.select("file_path", "ts").withColumn("_fd", file_date()).withColumn("_ed", utc_date("ts"))
    late = F.col("_ed") < F.col("_fd")
    out = df.groupBy("file_path").agg(
        F.first("_fd").alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("_fd", "_ed"))), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
    )
    return out


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Per daily file: rows, repeats within the file, and distinct events an earlier file delivered.

    Rows are first counted per (event, file); then the earliest file of each event is
    found with a window partitioned by the event's columns - groups as small as the
    number of deliveries of one event, so no key is hot.  Both find the copies of an event in one
    task, as ``by_session`` brings them there.
    """
    cols = schemas.LOG_COLUMNS
    per_file = by_session(log).groupBy(*cols, "file_path").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*cols)
    per_file = per_file.withColumn("_first", F.min("file_path").over(w))
    out = per_file.groupBy("file_path").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_first") < F.col("file_path")).alias("seen_before"),
    )
    return out.select(
        "file_path", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats_in_file"), "seen_before"
    )


def file_quality_report(log: DataFrame) -> DataFrame:
    """Per daily file: counts of rows breaking each staging rule and of rows staging quarantines."""
    user = strip_blanks("userId")
    return log.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("sessionId").isNull()).alias("null_session"),
        F.count_if(F.col("page").isNull()).alias("null_page"),
        F.count_if(F.col("userId").isNull()).alias("null_user"),
        F.count_if(F.col("userId").isNotNull() & (user == "")).alias("blank_user"),
        F.count_if(bad_user_id()).alias("bad_user"),
        F.count_if(long_text(schemas.TEXT_LOG_COLUMNS)).alias("long_text"),
        F.count_if(event_reason().isNotNull()).alias("quarantined"),
    )


# Reference SQL (DuckDB, over views named like the raw tables).
_FILE_DATE_SQL = r"CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE)"

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT file_path, ts, {_FILE_DATE_SQL} AS fd, CAST(make_timestamp(ts * 1000) AS DATE) AS ed FROM listen_log)
SELECT file_path, any_value(fd) AS file_date, count(*) AS rows, count(*) FILTER (WHERE ed < fd) AS late_rows,
       CAST(coalesce(max(CASE WHEN ed < fd THEN date_diff('day', ed, fd) END), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts
FROM d GROUP BY file_path
"""

_EV_COLS_SQL = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, "
                "registration, sessionId, song, status, ts, userAgent, userId")
DUPLICATE_DELIVERIES_SQL = f"""
WITH pf AS (SELECT {_EV_COLS_SQL}, file_path, count(*) AS n FROM listen_log GROUP BY ALL),
     f AS (SELECT *, min(file_path) OVER (PARTITION BY {_EV_COLS_SQL}) AS first_fp FROM pf)
SELECT file_path, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeats_in_file,
       count(*) FILTER (WHERE first_fp < file_path) AS seen_before
FROM f GROUP BY file_path
"""

FILE_QUALITY_SQL = f"""
SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts, count(*) FILTER (WHERE sessionId IS NULL) AS null_session,
       count(*) FILTER (WHERE page IS NULL) AS null_page, count(*) FILTER (WHERE userId IS NULL) AS null_user,
       count(*) FILTER (WHERE userId IS NOT NULL AND regexp_replace(userId, '^\\s+|\\s+$', '', 'g') = '') AS blank_user,
       count(*) FILTER (WHERE {BAD_USER_SQL}) AS bad_user,
       count(*) FILTER (WHERE {long_text_sql(schemas.TEXT_LOG_COLUMNS)}) AS long_text,
       count(*) FILTER (WHERE {BAD_USER_SQL} OR {long_text_sql(schemas.TEXT_LOG_COLUMNS)}) AS quarantined
FROM listen_log GROUP BY file_path
"""
