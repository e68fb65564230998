"""Column expressions shared by the operators: calendar parts, keys, conversions."""

from beatstar.functions.calendar import (
    calendar_columns,
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_seconds,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_text,
)
from beatstar.functions.keys import (
    is_integer_text,
    listener_key,
    md5_play_key,
    strip_blanks,
    user_id_int,
    user_id_long,
    whole_number,
)

__all__ = [
    "calendar_columns",
    "epoch_ms_to_timestamp",
    "epoch_ms_to_whole_seconds",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_text",
    "is_integer_text",
    "listener_key",
    "md5_play_key",
    "strip_blanks",
    "user_id_int",
    "user_id_long",
    "whole_number",
]
