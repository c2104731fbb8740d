"""Replication audits over the raw replica and its increment log.

The replica is filled by fetching each server dump file in increments
``(start_seq, end_seq]`` of line numbers (``src_seq``).  Overlapping fetches
store lines twice, failed fetches leave holes, and the last line of a file
may be half written when it is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import decode_ns_since_1980, file_stream_id, file_trade_date
from tickwatch.operators.joins import join_per_file, join_ranges
from tickwatch.operators.lines import distinct_raw_lines
from tickwatch.operators.ordering import prior_max

RAW_EXTRACT_COLUMNS = ["source_file", "src_seq", "seq", "msg_type", "c2", "c3", "c4", "price", "qty"]


def _per_line(raw: DataFrame) -> DataFrame:
    """One row per ``(source_file, src_seq)`` with its number of stored copies.

    Grouping on the line key spreads evenly and is combined map-side.
    """
    complete = F.col("price").isNotNull() & F.col("qty").isNotNull()
    return raw.groupBy("source_file", "src_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("seq").alias("seq"),
        F.max(complete.cast("int")).alias("complete"),
    )


def duplicate_replica_rows(raw: DataFrame) -> DataFrame:
    """Per file: stored rows, distinct lines, extra copies, and lines stored more than once."""
    per_file = _per_line(raw).groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("n_repeated_lines"),
    )
    return per_file.select(
        "source_file", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("n_extra"), "n_repeated_lines"
    )


def high_water_marks(raw: DataFrame) -> DataFrame:
    """Per file: last complete line number, last exchange sequence, and distinct lines.

    A line is complete when both price and quantity arrived; a half-written
    last line must be fetched again, so it does not move the mark.
    """
    per_file = _per_line(raw).groupBy("source_file").agg(
        F.max(F.when(F.col("complete") == 1, F.col("src_seq"))).alias("max_src_seq"),
        F.max("seq").alias("max_seq"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_file.select(
        "source_file",
        file_trade_date("source_file").alias("trade_date"),
        file_stream_id("source_file").alias("stream_id"),
        "max_src_seq",
        "max_seq",
        "n_lines",
    )


def replication_cursors(increments: DataFrame, as_of: str) -> DataFrame:
    """Per file: the last line fetched successfully by ``as_of``."""
    ok = increments.where((F.col("status") == "ok") & (F.col("fetched_at") <= F.lit(as_of).cast("timestamp")))
    return ok.groupBy("source_file").agg(F.max("end_seq").alias("last_seq"))


def incremental_extract(raw: DataFrame, increments: DataFrame, as_of: str, complete_only: bool = False) -> DataFrame:
    """Distinct lines of each file past its replication cursor as of a time (0 when never fetched).

    With ``complete_only`` the extract stops at the file's last complete line
    (price and quantity present), so a half-written tail is fetched again by
    the next increment instead of being passed on.
    """
    cursors = replication_cursors(increments, as_of)
    joined = join_per_file(raw.select(*RAW_EXTRACT_COLUMNS), cursors, "source_file", "left")
    # Only new lines are shuffled to remove copies, not the whole history.
    extract = distinct_raw_lines(joined.where(F.col("src_seq") > F.coalesce(F.col("last_seq"), F.lit(0))).select(*RAW_EXTRACT_COLUMNS))
    if complete_only:
        marks = high_water_marks(raw).select("source_file", "max_src_seq")
        extract = join_per_file(extract, marks, "source_file").where(F.col("src_seq") <= F.col("max_src_seq"))
    return extract.select(*RAW_EXTRACT_COLUMNS)


def sequence_gaps(raw: DataFrame) -> DataFrame:
    """Jumps in each file's exchange sequence numbers: neighbours more than one apart."""
    seqs = raw.where(F.col("seq").isNotNull()).select("source_file", "seq").distinct()
    with_prev = prior_max(seqs, ["source_file"], "seq", "seq", out="prev_seq")
    gaps = with_prev.where(F.col("seq") - F.col("prev_seq") > 1)
    return gaps.select(
        "source_file",
        "prev_seq",
        F.col("seq").alias("next_seq"),
        (F.col("seq") - F.col("prev_seq") - 1).alias("n_skipped"),
    )


def merged_failed_ranges(increments: DataFrame) -> DataFrame:
    """Failed increments per file, merged where their line ranges touch or overlap.

    The increment log has one row per fetch, far fewer than lines, so this
    window over each file's failed fetches stays small.
    """
    failed = increments.where(F.col("status") == "failed").select("source_file", "start_seq", "end_seq")
    order = Window.partitionBy("source_file").orderBy("start_seq", "end_seq")
    reach = F.max("end_seq").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = failed.withColumn("_new", F.coalesce(F.col("start_seq") > reach, F.lit(True)).cast("int"))
    grouped = flagged.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("source_file", "_island").agg(
        F.min("start_seq").alias("start_seq"), F.max("end_seq").alias("end_seq")
    ).drop("_island")


def replication_gaps(raw: DataFrame, increments: DataFrame) -> DataFrame:
    """Runs of line numbers missing from each file, and whether a failed fetch explains them.

    Missing values run from 1 to the file's largest stored line number.  A run
    is explained when the merged failed ranges of its file cover all of it.
    """
    lines = raw.select("source_file", "src_seq").distinct()
    with_prev = prior_max(lines, ["source_file"], "src_seq", "src_seq", out="prev")
    prev = F.coalesce(F.col("prev"), F.lit(0))
    gaps = with_prev.where(F.col("src_seq") - prev > 1).select(
        "source_file", (prev + 1).alias("gap_start"), (F.col("src_seq") - 1).alias("gap_end")
    )
    # Each gap looks up the failed range starting latest before it: the ranges
    # and gaps are put in one order (a range before a gap at the same line)
    # and the running maximum of range ends is carried forward.
    ranges = merged_failed_ranges(increments)
    events = ranges.select(
        "source_file",
        ((F.col("start_seq") + 1) * 2).alias("_pos"),
        F.col("end_seq").alias("_reach"),
        F.lit(None).cast("long").alias("gap_start"),
        F.lit(None).cast("long").alias("gap_end"),
    ).unionByName(
        gaps.select(
            "source_file",
            (F.col("gap_start") * 2 + 1).alias("_pos"),
            F.lit(None).cast("long").alias("_reach"),
            "gap_start",
            "gap_end",
        )
    )
    looked_up = prior_max(events, ["source_file"], "_pos", "_reach", out="_covered_to")
    result = looked_up.where(F.col("gap_start").isNotNull())
    return result.select(
        "source_file",
        "gap_start",
        "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing"),
        F.coalesce(F.col("_covered_to") >= F.col("gap_end"), F.lit(False)).alias("in_failed"),
    )


def replication_lag(raw: DataFrame, increments: DataFrame) -> DataFrame:
    """Per file: how long after the newest event time each successful fetch brought its lines.

    A fetch's lines are those of its file with ``src_seq`` in its range.  Copies of a line cannot change
    the newest time, so they are left in.
    """
    lines = raw.where(F.col("ts_ns").isNotNull()).select("source_file", "src_seq", decode_ns_since_1980("ts_ns").alias("event_ts"))
    ok = increments.where(F.col("status") == "ok").select(
        "source_file", "increment_no", "start_seq", "end_seq", "fetched_at"
    )
    matched = join_ranges(lines, ok, ["source_file"], "src_seq", "start_seq", "end_seq")
    per_increment = matched.groupBy("source_file", "increment_no", "start_seq", "end_seq", "fetched_at").agg(
        F.max("event_ts").alias("latest_event")
    )
    lag = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("latest_event"))) / F.lit(1_000_000.0)
    return per_increment.withColumn("lag", lag).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_increments"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"),
    )


def feed_daily_summary(ticks_all_types: DataFrame) -> DataFrame:
    """Per day and stream: lines by message type, instruments seen and time range.

    ``ticks_all_types`` are distinct raw lines of every type with token and
    decoded time.
    """
    t = F.col("msg_type")
    return ticks_all_types.groupBy("trade_date", "stream_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(t == "T", F.lit(1))).alias("n_trades"),
        F.count(F.when(t == "N", F.lit(1))).alias("n_new"),
        F.count(F.when(t == "M", F.lit(1))).alias("n_modify"),
        F.count(F.when(t == "X", F.lit(1))).alias("n_cancel"),
        F.count(F.when(t.isNull() | ~t.isin("T", "N", "M", "X"), F.lit(1))).alias("n_other"),
        F.countDistinct("token").alias("n_tokens"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def partitions_to_expire(raw: DataFrame, as_of: str, keep_days: int) -> DataFrame:
    """Replica partitions (day, stream) older than ``as_of`` minus ``keep_days``, with their distinct lines."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), keep_days)
    per_line = raw.select("source_file", "src_seq").distinct()
    keyed = per_line.select(
        file_trade_date("source_file").alias("trade_date"), file_stream_id("source_file").alias("stream_id")
    )
    return keyed.where(F.col("trade_date") < cutoff).groupBy("trade_date", "stream_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
