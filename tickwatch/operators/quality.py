"""Data-quality reports: lines that cannot feed bars and instruments that cannot be named."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.dimensions import token_reasons
from tickwatch.operators.joins import join_dimension
from tickwatch.operators.lines import cleanse_raw_lines
from tickwatch.functions import tick_side, tick_token

MALFORMED_COLUMNS = ["source_file", "src_seq", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "reason"]


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Cleansed raw lines with a problem, and the first problem found.

    In order: no type, no time, unreadable token, order line without a side,
    no price, no quantity.  Raw text is returned unchanged.
    """
    lines = cleanse_raw_lines(raw).withColumns({"token": tick_token(), "side": tick_side()})
    reason = (
        F.when(F.col("msg_type").isNull(), F.lit("no_type"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
        .when(F.col("token").isNull(), F.lit("bad_token"))
        .when((F.col("msg_type") != "T") & F.col("side").isNull(), F.lit("bad_side"))
        .when(F.col("price").isNull(), F.lit("no_price"))
        .when(F.col("qty").isNull(), F.lit("no_qty"))
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*MALFORMED_COLUMNS)


def unknown_token_lines(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """Tick lines whose token is read but names no single instrument, with the reason: absent, no symbol, ambiguous."""
    listed = master.select("token").distinct().join(token_reasons(master).select("token", "reason"), "token", "left")
    looked_up = join_dimension(ticks.where(F.col("token").isNotNull()), listed.withColumn("_listed", F.lit(True)), "token", "left")
    reason = F.when(F.col("_listed").isNull(), F.lit("absent")).otherwise(F.col("reason"))
    return looked_up.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_listed")


def unknown_token_summary(unknown_lines: DataFrame) -> DataFrame:
    """Per day and unnamed token: lines and trades."""
    return unknown_lines.groupBy("trade_date", "token", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("msg_type") == "T", F.lit(1))).alias("n_trades"),
    ).select("trade_date", "token", "reason", "n_lines", "n_trades")


def token_stream_map(ticks: DataFrame) -> DataFrame:
    """Which streams carry each instrument per day, and how many lines in all."""
    per_stream = ticks.where(F.col("token").isNotNull()).groupBy("trade_date", "token", "stream_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_stream.groupBy("trade_date", "token").agg(
        F.array_sort(F.collect_list("stream_id")).alias("streams"),
        F.count(F.lit(1)).alias("n_streams"),
        F.sum("n").cast("long").alias("n_lines"),
    )
