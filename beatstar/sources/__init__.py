"""Readers of the raw feeds, the raw log lines and stored tables."""

from beatstar.sources.feeds import (
    log_rows_of_month,
    month_prefix,
    read_listen_log,
    read_log_json,
    read_log_month_json,
    read_song_feed,
    read_song_json,
    table_path,
)
from beatstar.sources.log_lines import parse_log_lines, read_log_lines

__all__ = [
    "log_rows_of_month",
    "month_prefix",
    "read_listen_log",
    "read_log_json",
    "read_log_month_json",
    "read_song_feed",
    "read_song_json",
    "table_path",
    "parse_log_lines",
    "read_log_lines",
]
