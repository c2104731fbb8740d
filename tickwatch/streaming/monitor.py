"""Health of growing dump files: lines, unreadable and late lines, delay and silence, in five-minute windows.

The monitor replicates the dumps like ``DumpReplicator`` and keeps, besides, one row for each piece: when it was read, and
what its lines were like.  Windows are added up from those rows when someone looks, so they are current after every micro-batch, and a
micro-batch that Spark repeats replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import bucket_start, decode_ns_since_1980
from tickwatch.operators.lateness import judge_lateness
from tickwatch.operators.lines import with_file_keys
from tickwatch.operators.prices import SESSION_MINUTES, SESSION_START
from tickwatch.sinks import tables as tb
from tickwatch.streaming.live import DumpReplicator

WINDOW_MINUTES = 5


class FeedMonitor(DumpReplicator):
    """``foreachBatch`` sink that replicates growing dumps and counts what each piece brought.

    Tables besides those of the replicator: ``piece_times``, ``piece_lines``, and ``file_clocks`` (after each micro-batch, the newest
    minute of every file, which tells late lines).
    """

    def __call__(self, pieces: DataFrame, batch_id: int) -> None:
        times = self.of_trading_days(pieces.select("source_file", "piece_no", "read_at")).distinct()
        tb.overwrite_partitions(tb.with_batch_id(times, batch_id), self.table("piece_times"), ["batch_id"])
        super().__call__(pieces, batch_id)

    def _store_lines(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> None:
        super()._store_lines(spark, lines, batch_id)
        read = lines.groupBy("source_file", "piece_no").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count(F.when(~F.col("readable"), 1)).alias("n_unreadable"),
            F.min(F.when(F.col("readable"), decode_ns_since_1980("ts_ns"))).alias("oldest"),
        )
        late = self._late_lines(spark, lines, batch_id).groupBy("source_file", "piece_no").agg(F.count(F.lit(1)).alias("n_late"))
        counts = read.join(late, ["source_file", "piece_no"], "left").fillna(0, ["n_late"])
        tb.overwrite_partitions(tb.with_batch_id(counts, batch_id), self.table("piece_lines"), ["batch_id"])

    def _late_lines(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> DataFrame:
        """Newly stored lines older than their file's newest minute, with the piece that completed them."""
        clocks = self.table("file_clocks")
        stored = spark.table(self.table("clean_ticks")).where(F.col("batch_id") == batch_id)
        judged = judge_lateness(stored.select("source_file", "src_seq", "ts"), 1, "src_seq")
        newest = judged.groupBy("source_file").agg(F.max("bucket").alias("clock"))
        if tb.table_exists(spark, clocks):
            before = spark.table(clocks).where(F.col("batch_id") == batch_id - 1).select("source_file", "clock")
            newest = newest.unionByName(before).groupBy("source_file").agg(F.max("clock").alias("clock"))
            # One row per dump file.
            judged = judged.join(F.broadcast(before), "source_file", "left").withColumn("late", F.col("late") | F.coalesce(F.col("bucket") < F.col("clock"), F.lit(False)))
        tb.overwrite_partitions(tb.with_batch_id(newest, batch_id), clocks, ["batch_id"])
        ended = lines.where("readable").groupBy("source_file", "src_seq").agg(F.min("piece_no").alias("piece_no"))
        return judged.where("late").select("source_file", "src_seq").join(ended, ["source_file", "src_seq"])


def feed_windows(spark: SparkSession, database: str, so_far: bool = False) -> DataFrame:
    """One row for each dump file and five-minute window of the session, or outside it with a piece.

    ``longest_delay`` is the most whole seconds from a line's time to the reading of its piece.  ``is_silent`` marks windows without a
    line.  With ``so_far``, windows that begin after the day's newest piece of any file are left out: while the day goes on, a
    silent window then means that a file has stopped, not that the window is still to come.
    """
    # One row per piece.
    times = spark.table(f"{database}.piece_times").groupBy("source_file", "piece_no").agg(F.min("read_at").alias("read_at"))
    read = times.join(spark.table(f"{database}.piece_lines").drop("batch_id"), ["source_file", "piece_no"], "left")
    delay = F.floor((F.unix_micros("read_at") - F.unix_micros("oldest")) / 1_000_000)
    seen = with_file_keys(read).withColumns({"window_start": bucket_start("read_at", WINDOW_MINUTES), "delay": delay})
    keys = ["source_file", "trade_date", "stream_id", "window_start"]
    opens = F.to_timestamp(F.concat_ws(" ", "trade_date", F.lit(SESSION_START)))
    closes = F.timestamp_micros(F.unix_micros(opens) + (SESSION_MINUTES - WINDOW_MINUTES) * 60_000_000)
    session = F.explode(F.sequence(opens, closes, F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")))
    grid = seen.select(*keys[:3]).distinct().withColumn("window_start", session)
    windows = seen.unionByName(grid, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_lines", "n_unreadable", "n_late")], F.max("delay").alias("longest_delay")
    )
    if so_far:
        newest = seen.groupBy("trade_date").agg(F.max("read_at").alias("newest"))
        windows = windows.join(F.broadcast(newest), "trade_date").where("window_start <= newest").drop("newest")
    return windows.withColumn("is_silent", F.col("n_lines") == 0).select(*keys, "n_lines", "n_unreadable", "n_late", "longest_delay", "is_silent")
