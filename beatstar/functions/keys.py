"""Play keys and user-id conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatstar.functions.calendar import utc_text

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def strip_blanks(c) -> Column:
    """Remove surrounding white space of any kind, no-break spaces included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalized_text(c) -> Column:
    """Text without surrounding white space, each character lower-cased by itself.

    ``lower`` alone writes a sigma differently at the end of a word and makes two characters
    of a dotted capital I.
    """
    return F.lower(F.translate(strip_blanks(c), "\u0130\u03a3", "i\u03c3"))


def is_integer_text(c) -> Column:
    """True when the text, stripped of surrounding blanks, is an integer within int range."""
    s = strip_blanks(c)
    return s.rlike(r"^[+-]?[0-9]+$") & s.try_cast("int").isNotNull()


def user_id_int(c) -> Column:
    """Integer user id of integer text (surrounding blanks ignored); NULL otherwise."""
    s = strip_blanks(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def user_id_long(c) -> Column:
    s = strip_blanks(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))


def listener_key(c) -> Column:
    """userId stripped of surrounding blanks; NULL when empty, so it drops out of counts."""
    s = strip_blanks(c)
    return F.when(s != "", s)


def md5_play_key(session_id, ts_ms) -> Column:
    """32-character hex MD5 of session id digits followed by the UTC 'yyyy-MM-dd HH:mm:ss'.

    NULL when either part is NULL, as a plain concatenation propagates NULL.
    """
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    return F.md5(F.concat(sid.cast("string"), utc_text(ts_ms)))


def whole_number(c) -> Column:
    """Truncate a double toward zero to a decimal(18,0); a plain decimal cast would round."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(c.try_cast("long")).try_cast("decimal(18,0)")
