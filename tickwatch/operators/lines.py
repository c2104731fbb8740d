"""From dump lines to normalised ticks.

Raw lines are replicated in overlapping increments, so the same line can be
stored more than once; a raw line is identified by ``(source_file, src_seq)``
and a cleansed line by ``(source_file, seq)``.  Copies are exact, so keeping
any one of them is correct.  De-duplication hashes on those keys, which spread
evenly whatever the skew of instruments or streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import (
    decode_ns_since_1980,
    file_stream_id,
    file_trade_date,
    parse_tick_text_time,
    tick_side,
    tick_token,
)
from tickwatch.schemas import TICK_COLUMNS

RAW_LINE_KEY = ["source_file", "src_seq"]
CLEAN_LINE_KEY = ["source_file", "seq"]

CLEANSED_RAW_COLUMNS = ["source_file", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "ts", "src_seq"]


def with_file_keys(df: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``stream_id`` taken from ``source_file``."""
    return df.withColumns({"trade_date": file_trade_date("source_file"), "stream_id": file_stream_id("source_file")})


def distinct_raw_lines(raw: DataFrame) -> DataFrame:
    """One row per raw line ``(source_file, src_seq)``; copies count once.

    Copies are exact, so removing identical rows removes them.  Unlike
    ``dropDuplicates`` this is a plain hash aggregate, and Spark can drop it
    below aggregates that ignore duplicates (such as a maximum).
    """
    return raw.distinct()


def cleanse_raw_lines(raw: DataFrame) -> DataFrame:
    """Cleanse raw dump lines: one copy each, no ``M`` (modify) messages, decoded time.

    A NULL message type is kept: only an explicit ``M`` is dropped.  Unused raw
    fields ``r1``-``r3`` and ``ts_ns`` are dropped; text fields pass unchanged.
    """
    lines = raw.select(*RAW_LINE_KEY, "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "ts_ns")
    lines = lines.where(~F.col("msg_type").eqNullSafe(F.lit("M")))
    lines = distinct_raw_lines(lines)
    return lines.withColumn("ts", decode_ns_since_1980("ts_ns")).select(*CLEANSED_RAW_COLUMNS)


def normalise_raw_lines(raw: DataFrame) -> DataFrame:
    """Cleansed raw lines as typed ticks with token, side, day and stream.

    Lines with a NULL token or time are kept: they are quarantined elsewhere but
    still advance event time for closing bars.
    """
    cleansed = cleanse_raw_lines(raw)
    ticks = cleansed.withColumns({"token": tick_token(), "side": tick_side()})
    return with_file_keys(ticks).select(*TICK_COLUMNS, "src_seq")


def typed_clean_lines(clean: DataFrame) -> DataFrame:
    """Cleansed dump lines as typed ticks, copies not yet removed.

    The text time is parsed (fraction cut to microseconds, bad text is NULL),
    the token is read from ``c4`` for trades and ``c3`` otherwise, and the side
    from ``c4`` for order lines.
    """
    ticks = clean.select(
        "source_file",
        "seq",
        "msg_type",
        tick_token().alias("token"),
        tick_side().alias("side"),
        "price",
        "qty",
        parse_tick_text_time("ts").alias("ts"),
    )
    return with_file_keys(ticks).select(*TICK_COLUMNS)


def normalise_clean_lines(clean: DataFrame) -> DataFrame:
    """Cleansed dump lines as typed ticks: one row per ``(source_file, seq)``.

    Copies are exact, so removing identical typed rows removes them.
    """
    return typed_clean_lines(clean).distinct()


def timed(ticks: DataFrame) -> DataFrame:
    """Only lines with a known event time; the others cannot fall in a bar."""
    return ticks.where(F.col("ts").isNotNull())


def typed_raw_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines of every type (``M`` included) with token, time, day and stream."""
    lines = distinct_raw_lines(
        raw.select(*RAW_LINE_KEY, "seq", "msg_type", "c3", "c4", "price", "qty", "ts_ns")
    )
    typed = lines.select(
        *RAW_LINE_KEY,
        "seq",
        "msg_type",
        tick_token().alias("token"),
        tick_side().alias("side"),
        "price",
        "qty",
        decode_ns_since_1980("ts_ns").alias("ts"),
    )
    return with_file_keys(typed)
