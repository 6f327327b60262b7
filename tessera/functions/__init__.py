"""Column expressions shared by the jobs. Every helper returns a Spark ``Column`` (JVM-side, codegen)."""

from tessera.functions.columns import (
    cell_number,
    cell_text,
    cells_equal,
    col,
    hashed_key,
    iso_timestamp,
    money,
    numbers_close,
    or_blank,
    state_code,
    strip_ws,
    text,
    timestamp_seconds,
    trim_spaces,
    whole_int,
    ymd_date,
)

__all__ = [
    "cell_number",
    "cell_text",
    "cells_equal",
    "col",
    "hashed_key",
    "iso_timestamp",
    "money",
    "numbers_close",
    "or_blank",
    "state_code",
    "strip_ws",
    "text",
    "timestamp_seconds",
    "trim_spaces",
    "whole_int",
    "ymd_date",
]
