"""Listening analyses over the activity log and the lake fact table.

All aggregations are hash aggregates with map-side partial aggregation, so a user
holding a large share of the rows costs no more than its partial results.  Where the
logic needs events in time order per user (gap sessions, level runs), the order is
established per (user, hour) bucket, and only a per-bucket summary - one row per
user and active hour - is ordered per user to stitch the buckets together.  No task
ever holds one user's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatstar.functions.calendar import (
    MS_PER_DAY,
    MS_PER_HOUR,
    calendar_columns,
    epoch_ms_to_timestamp,
    floor_div,
    utc_date,
)
from beatstar.functions.keys import listener_key, strip_blanks, user_id_long
from beatstar.operators.core import PLAY_PAGE, distinct_events, filter_plays
from beatstar.session import materialize, new_work_dir
from beatstar.operators.lake import LAKE_SONGPLAYS_WITHOUT_ID_SQL

PAID = "paid"
FREE = "free"
CANCEL_PAGE = "Cancellation Confirmation"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
SESSION_GAP_MS = 30 * 60 * 1000


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def user_events(log: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Distinct events with a ts whose userId (stripped) is integer text, with ``user_id`` bigint.

    ``keep_repeats`` saves the shuffle of whole rows where repeats cannot change the result.
    """
    ev = (log if keep_repeats else distinct_events(log)).where(F.col("ts").isNotNull())
    return ev.withColumn("user_id", user_id_long("userId")).where(F.col("user_id").isNotNull())


def distinct_plays(log: DataFrame) -> DataFrame:
    return filter_plays(distinct_events(log))


# --- activity ----------------------------------------------------------------

def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: active, paying and playing users, and plays."""
    ev = user_events(log).withColumn("day", utc_date("ts"))
    return ev.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == PAID, F.col("user_id"))).alias("paid_users"),
        F.count_distinct(F.when(is_play(), F.col("user_id"))).alias("playing_users"),
        F.count_if(is_play()).alias("plays"),
    )


def monthly_active_users(log: DataFrame) -> DataFrame:
    """Per UTC (year, month): active users, plays and plays per active user."""
    cal = calendar_columns("ts")
    ev = user_events(log).withColumn("year", cal["year"]).withColumn("month", cal["month"])
    out = ev.groupBy("year", "month").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(is_play()).alias("plays"),
    )
    return out.withColumn("plays_per_user", F.col("plays") / F.col("active_users"))


def plays_by_weekday_hour(log: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday 1=Sunday, UTC hour)."""
    cal = calendar_columns("ts", sunday_first=1)
    plays = distinct_plays(log).where(F.col("ts").isNotNull())
    return plays.groupBy(cal["weekday"].alias("weekday"), cal["hour"].alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(listener_key("userId")).alias("listeners"),
    )


def plays_by_location(log: DataFrame) -> DataFrame:
    """Plays, listeners and paid plays per reported location text."""
    return distinct_plays(log).groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(listener_key("userId")).alias("listeners"),
        F.count_if(F.col("level") == PAID).alias("paid_plays"),
    )


def user_listening_profile(log: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs and artists, first/last play, paid share."""
    plays = distinct_plays(log).withColumn("user_id", user_id_long("userId")).where(F.col("user_id").isNotNull())
    out = plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song", "artist").alias("distinct_songs"),
        F.count_distinct("artist").alias("distinct_artists"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if(F.col("level") == PAID).alias("_paid"),
    )
    return out.select(
        "user_id", "plays", "distinct_songs", "distinct_artists",
        epoch_ms_to_timestamp("_first").alias("first_play"),
        epoch_ms_to_timestamp("_last").alias("last_play"),
        (F.col("_paid") / F.col("plays")).alias("paid_share"),
    )


# --- sessions ----------------------------------------------------------------

def session_summary(log: DataFrame) -> DataFrame:
    """One row per logged session (sessionId, stripped userId): times, events, plays, duration."""
    return session_rows(log).drop("_any_paid")


def session_rows(log: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Session summaries plus ``_any_paid`` (whether any event of the session is on 'paid').

    ``keep_repeats`` saves the shuffle of whole rows for callers that use no counts.
    """
    ev = (log if keep_repeats else distinct_events(log)).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
    ev = ev.withColumn("user_id", strip_blanks("userId"))
    out = ev.groupBy(F.col("sessionId").alias("session_id"), "user_id").agg(
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.max(F.col("level") == PAID).alias("_any_paid"),
    )
    return out.select(
        "session_id", "user_id",
        epoch_ms_to_timestamp("_start").alias("start_time"),
        epoch_ms_to_timestamp("_end").alias("end_time"),
        "events", "plays",
        ((F.col("_end") - F.col("_start")) / 1000.0).alias("duration_seconds"),
        "_any_paid",
    )


def _bucketed(ev: DataFrame) -> DataFrame:
    """Events with their hour, stored once: the log is scanned and deduplicated for both the
    hours' summaries and the events they are joined back to."""
    return materialize(ev.withColumn("_bucket", floor_div("ts", MS_PER_HOUR)), new_work_dir(ev.sparkSession, "events"))


def sessionize_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from inactivity gaps longer than ``gap_ms`` per user.

    1. Within each (user, hour) bucket, an event starts a session when it comes more
       than ``gap_ms`` after the previous event of the bucket.
    2. Per user, buckets are ordered on a one-row-per-bucket summary; the first event
       of a bucket starts a session when it is more than ``gap_ms`` after the last
       event of the previous active bucket (or is the user's first event).
    3. Session numbers are the running count of starts: an offset per bucket from
       the summary plus a running count within the bucket.
    """
    ev = _bucketed(user_events(log).select("user_id", "ts", "page"))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    ev = ev.withColumn("_prev", F.lag("ts").over(in_bucket)).withColumn("_pos", F.row_number().over(in_bucket))
    ev = ev.withColumn("_inner_start", (F.col("_prev").isNotNull() & ((F.col("ts") - F.col("_prev")) > gap_ms)))

    buckets = ev.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_bmin"),
        F.max("ts").alias("_bmax"),
        F.count_if("_inner_start").alias("_inner_starts"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_bucket")
    buckets = buckets.withColumn("_prev_max", F.lag("_bmax").over(per_user))
    buckets = buckets.withColumn(
        "_head_start", F.col("_prev_max").isNull() | ((F.col("_bmin") - F.col("_prev_max")) > gap_ms)
    )
    starts_here = F.col("_inner_starts") + F.col("_head_start").cast("long")
    buckets = buckets.withColumn(
        "_offset",
        F.coalesce(F.sum(starts_here).over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user_id", "_bucket", "_offset", "_head_start")

    ev = ev.join(buckets, ["user_id", "_bucket"])
    is_start = F.when(F.col("_pos") == 1, F.col("_head_start")).otherwise(F.col("_inner_start")).cast("long")
    running = Window.partitionBy("user_id", "_bucket").orderBy("ts", "_pos").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("session_no", (F.col("_offset") + F.sum(is_start).over(running)).cast("int"))
    out = ev.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
    )
    return out.select(
        "user_id", "session_no",
        epoch_ms_to_timestamp("_start").alias("start_time"),
        epoch_ms_to_timestamp("_end").alias("end_time"),
        "events", "plays",
    )


# --- subscription levels -----------------------------------------------------

def users_level_history(log: DataFrame) -> DataFrame:
    """Validity intervals of each user's level: one row per maximal run of equal levels."""
    return level_runs(log).drop("run")


def level_runs(log: DataFrame) -> DataFrame:
    """The level history with ``run``, which numbers a user's intervals: two can begin at once.

    Events are ordered per user by (ts, itemInSession, level).  As in
    ``sessionize_by_gap`` the order is set within (user, hour) buckets and buckets
    are chained through a per-bucket summary holding their first and last level.
    """
    ev = user_events(log).where(F.col("level").isNotNull()).select("user_id", "ts", "itemInSession", "level")
    ev = _bucketed(ev)
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts", "itemInSession", "level")
    ev = ev.withColumn("_prev_level", F.lag("level").over(in_bucket)).withColumn("_pos", F.row_number().over(in_bucket))
    ev = ev.withColumn("_inner_start", F.col("_prev_level").isNotNull() & (F.col("_prev_level") != F.col("level")))

    order_key = F.struct("ts", "itemInSession", "level")
    buckets = ev.groupBy("user_id", "_bucket").agg(
        F.min_by("level", order_key).alias("_first_level"),
        F.max_by("level", order_key).alias("_last_level"),
        F.count_if("_inner_start").alias("_inner_starts"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_bucket")
    buckets = buckets.withColumn("_prev_last", F.lag("_last_level").over(per_user))
    buckets = buckets.withColumn(
        "_head_start", F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first_level"))
    )
    starts_here = F.col("_inner_starts") + F.col("_head_start").cast("long")
    buckets = buckets.withColumn(
        "_offset",
        F.coalesce(F.sum(starts_here).over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user_id", "_bucket", "_offset", "_head_start")

    ev = ev.join(buckets, ["user_id", "_bucket"])
    is_start = F.when(F.col("_pos") == 1, F.col("_head_start")).otherwise(F.col("_inner_start")).cast("long")
    running = Window.partitionBy("user_id", "_bucket").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_run", F.col("_offset") + F.sum(is_start).over(running))
    runs = ev.groupBy("user_id", "_run").agg(
        F.first("level").alias("level"),
        F.min("ts").alias("_from"),
        F.count(F.lit(1)).alias("events"),
    )
    # Runs are few per user (one per level change), so ordering them per user is cheap.
    w = Window.partitionBy("user_id").orderBy("_run")
    runs = runs.withColumn("_to", F.lead("_from").over(w))
    return runs.select(
        "user_id", F.col("_run").alias("run"), "level",
        epoch_ms_to_timestamp("_from").alias("valid_from"),
        epoch_ms_to_timestamp("_to").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
        "events",
    )


def level_conversions(level_runs: DataFrame) -> DataFrame:
    """Per UTC month of change: upgrades (free to paid), downgrades and users changing."""
    w = Window.partitionBy("user_id").orderBy("run")
    ch = level_runs.withColumn("_prev", F.lag("level").over(w)).where(F.col("_prev").isNotNull())
    ms = F.unix_millis("valid_from")
    cal = calendar_columns(ms)
    ch = ch.withColumn("year", cal["year"]).withColumn("month", cal["month"])
    return ch.groupBy("year", "month").agg(
        F.count_if((F.col("level") == PAID) & (F.col("_prev") == FREE)).alias("upgrades"),
        F.count_if((F.col("level") == FREE) & (F.col("_prev") == PAID)).alias("downgrades"),
        F.count_distinct("user_id").alias("users_changing"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Users with a cancellation: when, at which level, plays before and active days."""
    ev = user_events(log).select("user_id", "ts", "page", "level")
    first_cancel = ev.where(F.col("page") == CANCEL_PAGE).groupBy("user_id").agg(
        F.min(F.struct("ts", (F.col("level") != PAID).alias("_not_paid"), "level")).alias("_c")
    ).select("user_id", F.col("_c.ts").alias("_cancel_ts"), F.col("_c.level").alias("_cancel_level"))
    joined = ev.join(first_cancel, "user_id")
    out = joined.groupBy("user_id", "_cancel_ts", "_cancel_level").agg(
        F.count_if(is_play() & (F.col("ts") < F.col("_cancel_ts"))).alias("plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("_cancel_ts"), utc_date("ts"))).alias("active_days"),
    )
    return out.select(
        "user_id", epoch_ms_to_timestamp("_cancel_ts").alias("cancel_time"), F.col("_cancel_level").alias("level"),
        "plays_before", "active_days"
    )


def time_to_cancel(log: DataFrame) -> DataFrame:
    """Survival curve of each starting level: the share of users who stay beyond so many days.

    Users who have not cancelled count as at risk for as long as they can be followed, which
    is up to the log's last event.  One row for each number of whole days after which somebody
    cancelled.  The log is reduced to one row a user, and then to one a level and day.
    """
    ev = user_events(log).select("user_id", "ts", "page", "level")
    users = ev.groupBy("user_id").agg(
        F.max(F.struct((-F.col("ts")).alias("back"), "level")).alias("_start"),
        F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("_cancel"),
    )
    last = F.broadcast(ev.agg(F.max("ts").alias("_last")))
    start = -F.col("_start.back")
    days = floor_div(F.coalesce("_cancel", "_last") - start, MS_PER_DAY).cast("int")
    by_day = users.crossJoin(last).groupBy(F.col("_start.level").alias("level"), days.alias("days")).agg(
        F.count("*").alias("_users"), F.count("_cancel").alias("cancelled")
    )
    of_level = Window.partitionBy("level")
    risk = by_day.withColumn("at_risk", F.sum("_users").over(of_level.orderBy(F.desc("days")))).where("cancelled > 0")
    surviving = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(of_level.orderBy("days"))
    return risk.select("level", "days", "at_risk", "cancelled", surviving.alias("surviving"))


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Users who viewed the upgrade page, then submitted an upgrade, then played on paid.

    Only per-user aggregates (first view, last paid play) and the few submission
    events are joined, so a user with a huge history adds one row, not its events.
    """
    ev = user_events(log, keep_repeats=True).select("user_id", "ts", "page", "level")
    viewed = ev.where(F.col("page") == UPGRADE_PAGE).groupBy("user_id").agg(F.min("ts").alias("_viewed"))
    submits = ev.where(F.col("page") == SUBMIT_UPGRADE_PAGE).select("user_id", F.col("ts").alias("_submit_ts"))
    last_paid = ev.where(is_play() & (F.col("level") == PAID)).groupBy("user_id").agg(
        F.max("ts").alias("_last_paid_play"))
    submitted = (viewed.join(submits, "user_id")
                 .where(F.col("_submit_ts") >= F.col("_viewed"))
                 .groupBy("user_id").agg(F.min("_submit_ts").alias("_submitted")))
    paid = submitted.join(last_paid, "user_id").where(F.col("_last_paid_play") > F.col("_submitted"))
    steps = [("viewed", viewed), ("submitted", submitted), ("paid_play", paid)]
    counts = [df.agg(F.count(F.lit(1)).alias("users")).select(F.lit(step).alias("step"), "users")
              for step, df in steps]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return out.select("step", F.col("users").cast("long").alias("users"))


# --- rankings over the fact table --------------------------------------------

def top_songs_monthly(songplays: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs per UTC month; ties by song_id.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so each
    task forwards at most k rows per month.
    """
    sp = songplays.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
    cal = calendar_columns(F.unix_millis("start_time"))
    counts = sp.groupBy(cal["year"].alias("year"), cal["month"].alias("month"), "song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "song_id", "plays")


def top_artists_by_listeners(songplays: DataFrame, k: int = 20) -> DataFrame:
    """The k artists with the most distinct listeners, then plays, then artist_id."""
    sp = songplays.where(F.col("artist_id").isNotNull())
    counts = sp.groupBy("artist_id").agg(
        F.count_distinct(listener_key("user_id")).alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "artist_id", "listeners", "plays"
    )


# Reference SQL (DuckDB, over views named like the raw tables).
_EV_COLS = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, "
            "registration, sessionId, song, status, ts, userAgent, userId")
_STRIP = r"regexp_replace(userId, '^\s+|\s+$', '', 'g')"
_EVENTS_SQL = f"(SELECT DISTINCT {_EV_COLS} FROM listen_log)"
USER_EVENTS_SQL = f"""(SELECT *, TRY_CAST({_STRIP} AS BIGINT) AS user_id FROM {_EVENTS_SQL}
 WHERE ts IS NOT NULL AND regexp_full_match({_STRIP}, '[+-]?[0-9]+') AND TRY_CAST({_STRIP} AS BIGINT) IS NOT NULL)"""
_PLAYS_SQL = f"(SELECT * FROM {_EVENTS_SQL} WHERE page = 'NextSong')"
_LISTENER = f"NULLIF({_STRIP}, '')"
_TS = "make_timestamp(ts * 1000)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(DISTINCT user_id) FILTER (WHERE page = 'NextSong') AS playing_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM {USER_EVENTS_SQL} GROUP BY 1
"""
MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({_TS}) AS INTEGER) AS year, CAST(month({_TS}) AS INTEGER) AS month,
       count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       (count(*) FILTER (WHERE page = 'NextSong'))::DOUBLE / count(DISTINCT user_id) AS plays_per_user
FROM {USER_EVENTS_SQL} GROUP BY 1, 2
"""
PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek({_TS}) + 1 AS INTEGER) AS weekday, CAST(hour({_TS}) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_PLAYS_SQL} WHERE ts IS NOT NULL GROUP BY 1, 2
"""
PLAYS_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM {_PLAYS_SQL} GROUP BY location
"""
USER_LISTENING_PROFILE_SQL = f"""
SELECT TRY_CAST({_STRIP} AS BIGINT) AS user_id, count(*) AS plays,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
       count(DISTINCT artist) AS distinct_artists,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM {_PLAYS_SQL}
WHERE regexp_full_match({_STRIP}, '[+-]?[0-9]+') AND TRY_CAST({_STRIP} AS BIGINT) IS NOT NULL
GROUP BY 1
"""
SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, {_STRIP} AS user_id, make_timestamp(min(ts) * 1000) AS start_time,
       make_timestamp(max(ts) * 1000) AS end_time, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM {_EVENTS_SQL} WHERE ts IS NOT NULL AND sessionId IS NOT NULL
GROUP BY 1, 2
"""
SESSIONIZE_BY_GAP_SQL = f"""
WITH e AS (SELECT user_id, ts, page, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM {USER_EVENTS_SQL}),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
           FROM e)
SELECT user_id, CAST(sno AS INTEGER) AS session_no, make_timestamp(min(ts) * 1000) AS start_time,
       make_timestamp(max(ts) * 1000) AS end_time, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY user_id, sno
"""
USERS_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT user_id, ts, itemInSession, level,
                  lag(level) OVER (PARTITION BY user_id ORDER BY ts, itemInSession, level) AS prev
           FROM {USER_EVENTS_SQL} WHERE level IS NOT NULL),
     r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY ts, itemInSession, level
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM e),
     g AS (SELECT user_id, run, any_value(level) AS level, min(ts) AS f, count(*) AS events FROM r GROUP BY 1, 2)
SELECT user_id, level, make_timestamp(f * 1000) AS valid_from,
       make_timestamp(lead(f) OVER (PARTITION BY user_id ORDER BY run) * 1000) AS valid_to,
       lead(f) OVER (PARTITION BY user_id ORDER BY run) IS NULL AS is_current, events
FROM g
"""
LEVEL_CONVERSIONS_SQL = f"""
WITH h AS ({USERS_LEVEL_HISTORY_SQL}),
     c AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from) AS prev FROM h)
SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month,
       count(*) FILTER (WHERE level = 'paid' AND prev = 'free') AS upgrades,
       count(*) FILTER (WHERE level = 'free' AND prev = 'paid') AS downgrades,
       count(DISTINCT user_id) AS users_changing
FROM c WHERE prev IS NOT NULL GROUP BY 1, 2
"""
CHURNED_USERS_SQL = f"""
WITH e AS {USER_EVENTS_SQL},
     c AS (SELECT user_id, min(ts) AS cts FROM e WHERE page = 'Cancellation Confirmation' GROUP BY user_id),
     l AS (SELECT c.user_id, max(e.level) AS level FROM c JOIN e ON e.user_id = c.user_id AND e.ts = c.cts
           AND e.page = 'Cancellation Confirmation' GROUP BY c.user_id)
SELECT c.user_id, make_timestamp(c.cts * 1000) AS cancel_time, l.level,
       count(*) FILTER (WHERE e.page = 'NextSong' AND e.ts < c.cts) AS plays_before,
       count(DISTINCT CASE WHEN e.ts <= c.cts THEN CAST(make_timestamp(e.ts * 1000) AS DATE) END) AS active_days
FROM c JOIN l ON l.user_id = c.user_id JOIN e ON e.user_id = c.user_id
GROUP BY c.user_id, c.cts, l.level
"""
UPGRADE_FUNNEL_SQL = f"""
WITH e AS {USER_EVENTS_SQL},
     v AS (SELECT user_id, min(ts) AS vts FROM e WHERE page = 'Upgrade' GROUP BY user_id),
     s AS (SELECT v.user_id, min(e.ts) AS sts FROM v JOIN e ON e.user_id = v.user_id
           WHERE e.page = 'Submit Upgrade' AND e.ts >= v.vts GROUP BY v.user_id),
     p AS (SELECT DISTINCT s.user_id FROM s JOIN e ON e.user_id = s.user_id
           WHERE e.page = 'NextSong' AND e.level = 'paid' AND e.ts > s.sts)
SELECT 'viewed' AS step, (SELECT count(*) FROM v) AS users
UNION ALL SELECT 'submitted', (SELECT count(*) FROM s)
UNION ALL SELECT 'paid_play', (SELECT count(*) FROM p)
"""

TOP_SONGS_MONTHLY_SQL = """
WITH sp AS ({songplays}),
     c AS (SELECT year, month, song_id, count(*) AS plays FROM sp
           WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT year, month, CAST(rank AS INTEGER) AS rank, song_id, plays FROM r WHERE rank <= 10
"""
TOP_ARTISTS_BY_LISTENERS_SQL = """
WITH sp AS ({songplays}),
     c AS (SELECT artist_id, count(DISTINCT NULLIF(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), '')) AS listeners,
                  count(*) AS plays FROM sp WHERE artist_id IS NOT NULL GROUP BY artist_id),
     r AS (SELECT *, row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, artist_id, listeners, plays FROM r WHERE rank <= 20
"""

TOP_SONGS_MONTHLY_SQL = TOP_SONGS_MONTHLY_SQL.replace("{songplays}", LAKE_SONGPLAYS_WITHOUT_ID_SQL)
TOP_ARTISTS_BY_LISTENERS_SQL = TOP_ARTISTS_BY_LISTENERS_SQL.replace("{songplays}", LAKE_SONGPLAYS_WITHOUT_ID_SQL)


# --- retention ---------------------------------------------------------------------

RETENTION_WEEKS = (1, 2, 4, 8)


def user_retention_cohorts(log: DataFrame, weeks=RETENTION_WEEKS) -> DataFrame:
    """Weekly cohorts by first play: cohort size and the share still playing n weeks later.

    Weeks start on Monday (UTC).  Plays are reduced to one row per (user, week)
    before the cohort join, so a very active user adds a row per active week only.
    """
    plays = user_events(log).where(is_play())
    day = utc_date("ts")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    active = plays.select("user_id", monday.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    rel = active.join(first, "user_id").withColumn(
        "_n", (F.datediff("week", "cohort_week") / 7).cast("int"))
    out = rel.groupBy("cohort_week").agg(
        F.count_distinct("user_id").alias("users"),
        *[F.count_if(F.col("_n") == n).alias(f"_w{n}") for n in weeks],
    )
    # A week that the log doesn't reach yet is unknown, not empty.
    out = out.crossJoin(F.broadcast(active.agg(F.max("week").alias("_last"))))
    reached = lambda n: F.date_add("cohort_week", 7 * n) <= F.col("_last")
    return out.select("cohort_week", "users", *[F.when(reached(n), F.col(f"_w{n}") / F.col("users")).alias(f"week_{n}") for n in weeks])


USER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM {USER_EVENTS_SQL} WHERE page = 'NextSong'),
     f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
     r AS (SELECT f.cohort_week, a.user_id, CAST(date_diff('day', f.cohort_week, a.week) / 7 AS INTEGER) AS n
           FROM a JOIN f USING (user_id))
SELECT cohort_week, count(DISTINCT user_id) AS users,
       CASE WHEN cohort_week + 7 <= (SELECT max(week) FROM a)
            THEN (count(*) FILTER (WHERE n = 1))::DOUBLE / count(DISTINCT user_id) END AS week_1,
       CASE WHEN cohort_week + 14 <= (SELECT max(week) FROM a)
            THEN (count(*) FILTER (WHERE n = 2))::DOUBLE / count(DISTINCT user_id) END AS week_2,
       CASE WHEN cohort_week + 28 <= (SELECT max(week) FROM a)
            THEN (count(*) FILTER (WHERE n = 4))::DOUBLE / count(DISTINCT user_id) END AS week_4,
       CASE WHEN cohort_week + 56 <= (SELECT max(week) FROM a)
            THEN (count(*) FILTER (WHERE n = 8))::DOUBLE / count(DISTINCT user_id) END AS week_8
FROM r GROUP BY cohort_week
"""


# --- time to cancel ------------------------------------------------------------------

TIME_TO_CANCEL_SQL = f"""
WITH u AS (SELECT user_id, min(ts) AS s, max(level) FILTER (WHERE ts = first_ts) AS level,
                  min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS c
           FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM {USER_EVENTS_SQL}) GROUP BY user_id),
     d AS (SELECT level, c IS NOT NULL AS gone,
                  CAST((coalesce(c, (SELECT max(ts) FROM {USER_EVENTS_SQL})) - s) // 86400000 AS INTEGER) AS days FROM u),
     r AS (SELECT level, days, (SELECT count(*) FROM d o WHERE o.level = d.level AND o.days >= d.days) AS at_risk,
                  count(*) AS cancelled
           FROM d WHERE gone GROUP BY level, days)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY level ORDER BY days) AS surviving FROM r
"""
