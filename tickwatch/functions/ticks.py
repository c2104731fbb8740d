"""Expressions that decode one tick line.

A dump line is a tagged union: for a trade (``T``) the instrument token is in
field ``c4``; for every other message type the token is in ``c3`` and ``c4``
holds the order side (``B`` or ``S``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds from 1970-01-01 to 1980-01-01, the epoch of raw dump times.
EPOCH_1980_MICROS = 315_532_800_000_000

# Bar widths in minutes and the number of such bars in the 375-minute session.
WIDTH_FACTORS = {1: 375, 5: 75}

# Text time of cleansed files: date, time, and an optional fraction of 1-9 digits.
TICK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# A token field: digits, optionally followed by '.' and zeros (pandas wrote some as floats).
TOKEN_PATTERN = r"^(\d+)(\.0+)?$"


def check_width(width: int) -> int:
    """Refuse bar widths other than 1 and 5 minutes before any work starts."""
    if width not in WIDTH_FACTORS:
        raise ValueError(f"bar width must be 1 or 5 minutes, got {width!r}")
    return width


def decode_ns_since_1980(ns: Column | str) -> Column:
    """Nanoseconds since 1980-01-01 00:00:00 as a timestamp, truncated to microseconds."""
    ns = F.col(ns) if isinstance(ns, str) else ns
    # Floor to whole microseconds in exact decimal arithmetic; a double would lose precision.
    whole = (ns - F.pmod(ns, F.lit(1000))).cast("decimal(20,0)")
    micros = (whole / F.lit(1000)).cast("long")
    return F.timestamp_micros(micros + F.lit(EPOCH_1980_MICROS))


def parse_tick_text_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,9}]``; the fraction is cut to microseconds.

    Text of any other shape, or an impossible date, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TICK_TIME_PATTERN), text.try_cast("timestamp"))


def parse_token(text: Column | str) -> Column:
    """Read an instrument token from a text field, or NULL when it is not one."""
    text = F.col(text) if isinstance(text, str) else text
    # Text of another shape has no digits to extract, and an empty text is no number.
    return F.regexp_extract(F.trim(text), TOKEN_PATTERN, 1).try_cast("long")


def tick_token(msg_type: Column | str = "msg_type", c3: Column | str = "c3", c4: Column | str = "c4") -> Column:
    """Token from ``c4`` for trades and from ``c3`` for every other type (NULL type included)."""
    msg_type = F.col(msg_type) if isinstance(msg_type, str) else msg_type
    c3, c4 = (F.col(c) if isinstance(c, str) else c for c in (c3, c4))
    return parse_token(F.when(msg_type == F.lit("T"), c4).otherwise(c3))


def tick_side(msg_type: Column | str = "msg_type", c4: Column | str = "c4") -> Column:
    """Order side ``B``/``S`` from ``c4`` for non-trade lines; NULL otherwise."""
    msg_type = F.col(msg_type) if isinstance(msg_type, str) else msg_type
    c4 = F.col(c4) if isinstance(c4, str) else c4
    return F.when(~msg_type.eqNullSafe(F.lit("T")) & c4.isin("B", "S"), c4)


def bucket_start(ts: Column | str, width: int) -> Column:
    """Floor a timestamp to a multiple of ``width`` minutes, labelled by its start."""
    check_width(width)
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    step = F.lit(width * 60_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
