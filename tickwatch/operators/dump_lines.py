"""Cleansed lines as the text of headerless dump files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import decode_ns_since_1980
from tickwatch.operators.lines import RAW_LINE_KEY, distinct_raw_lines
from tickwatch.operators.ordering import DEFAULT_BLOCK

FIELDS = ("seq", "msg_type", "c2", "c3", "c4", "price", "qty")


def csv_field(value: Column | str) -> Column:
    """A field's text: nothing for null, in double quotes only where it holds a comma, a double quote or a line break."""
    text = F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def nanosecond_text(ns: str) -> Column:
    """Nanoseconds since 1980 as ``yyyy-MM-dd HH:mm:ss.fffffffff``."""
    fraction = F.lpad(F.pmod(F.col(ns), F.lit(1_000_000_000)).cast("string"), 9, "0")
    return F.concat(F.date_format(decode_ns_since_1980(ns), "yyyy-MM-dd HH:mm:ss."), fraction)


def clean_dump_lines(raw: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``file_name, line_no, line``: what each raw dump file holds once it is cleansed.

    Modify messages are left out and copies count once.  Lines are numbered in the order of ``src_seq``, block by block, so that
    no task numbers a whole file.
    """
    kept = raw.where(~F.col("msg_type").eqNullSafe(F.lit("M"))).select(*RAW_LINE_KEY, *FIELDS, "ts_ns")
    lines = distinct_raw_lines(kept).select(
        F.regexp_replace("source_file", r"\.DAT$", ".csv_Clean").alias("file_name"), "src_seq",
        F.concat_ws(",", *[csv_field(name) for name in FIELDS], F.coalesce(nanosecond_text("ts_ns"), F.lit(""))).alias("line"),
    )
    keys = ["file_name", "block"]
    lines = lines.withColumn("block", F.floor(F.col("src_seq") / block))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy("src_seq"))
    numbered = lines.withColumn("inside", inside).join(before, keys)
    return numbered.select("file_name", (F.col("before") + F.col("inside")).alias("line_no"), "line")
