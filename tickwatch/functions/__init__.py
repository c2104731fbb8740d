"""Column expressions shared by every tickwatch operator.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from tickwatch.functions.calendar import parse_holiday_text, weekday_monday0
from tickwatch.functions.names import canonical_symbol, file_stream_id, file_trade_date
from tickwatch.functions.numeric import floor_div, notional
from tickwatch.functions.ticks import (
    WIDTH_FACTORS,
    bucket_start,
    check_width,
    decode_ns_since_1980,
    parse_tick_text_time,
    parse_token,
    tick_side,
    tick_token,
)

__all__ = [
    "WIDTH_FACTORS",
    "bucket_start",
    "canonical_symbol",
    "check_width",
    "decode_ns_since_1980",
    "file_stream_id",
    "file_trade_date",
    "floor_div",
    "notional",
    "parse_holiday_text",
    "parse_tick_text_time",
    "parse_token",
    "tick_side",
    "tick_token",
    "weekday_monday0",
]
