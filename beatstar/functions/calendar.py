"""Epoch-millisecond conversions and calendar parts, independent of the session time zone.

Every part is derived from the epoch value with integer arithmetic and ``DATE``
functions, which carry no time zone, so the results are the UTC calendar whatever
``spark.sql.session.timeZone`` says.  All of them are built-in expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Floor division of a whole number by a positive constant, exact for negatives too."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds; NULL stays NULL."""
    return F.timestamp_millis(_col(ts))


def epoch_ms_to_whole_seconds(ts) -> Column:
    """Epoch milliseconds to a timestamp with the milliseconds dropped (floor of ts/1000)."""
    return F.timestamp_seconds(floor_div(ts, 1000))


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(ts, MS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value."""
    return (F.pmod(_col(ts), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_hour_start(ts) -> Column:
    """First instant of the UTC hour holding an epoch-millisecond value."""
    return F.timestamp_seconds(floor_div(ts, MS_PER_HOUR) * 3600)


def seconds_of_day_text(ts) -> Column:
    """'HH:mm:ss' of the UTC time of day of an epoch-millisecond value."""
    ms = F.pmod(_col(ts), F.lit(MS_PER_DAY))
    secs = (ms / 1000).cast("int")
    return F.concat_ws(
        ":",
        F.lpad((secs / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(secs / 60, F.lit(60)).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"),
    )


def utc_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch-millisecond value in UTC; NULL stays NULL."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.concat(utc_date(ts).cast("string"), F.lit(" "), seconds_of_day_text(ts)))


def calendar_columns(ts, sunday_first: int = 1) -> dict[str, Column]:
    """hour, day, week (ISO-8601), month, year (calendar) and weekday of epoch ms in UTC.

    ``sunday_first`` is the number given to Sunday: 1 gives 1..7 (lake), 0 gives 0..6
    (warehouse).
    """
    d = utc_date(ts)
    return {
        "hour": utc_hour(ts),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d) - F.lit(1 - sunday_first),
    }


def timestamp_to_epoch_ms(ts) -> Column:
    """Timestamp back to epoch milliseconds (used on stored tables)."""
    return F.unix_millis(_col(ts))
