"""Live replication and analysis of dump files that are still growing.

The text added to each dump file since the last look arrives as a numbered piece.  Every
micro-batch turns new pieces into lines, stores them, and moves the bars of each width
on.  What a micro-batch leaves to the next one lies in tables under its ``batch_id``: per file
the text after its last line feed and pieces that came too early, and the sums of bars that may still be
filling.  A micro-batch reads only that and replaces its own
partitions, so one that Spark repeats after a failure leaves the same rows, and its cost does not grow through the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions import check_width, decode_ns_since_1980, tick_side, tick_token
from tickwatch.operators import alerts as al
from tickwatch.operators import bars as br
from tickwatch.operators import calendar as cal
from tickwatch.operators import dimensions as dm
from tickwatch.operators.joins import join_dimension
from tickwatch.operators.lines import with_file_keys
from tickwatch.operators.pieces import first_lines, parse_raw_lines, split_pieces
from tickwatch.plans import jobs
from tickwatch.session import planned_by_size, require_utc
from tickwatch.sinks import tables as tb
from tickwatch.streaming.open_bars import advance_bars

PIECE_SCHEMA = "source_file string, piece_no long, read_at timestamp, piece string"
LINE_PARTITIONS = ["trade_date", "stream_id", "batch_id"]


END_COLUMNS = ["source_file", "piece_no", "piece", "last_line", "waiting"]


class DumpReplicator:
    """``foreachBatch`` sink that stores every complete line of growing dumps once.

    Tables: ``raw_replica`` (all readable lines), ``clean_ticks`` (without ``M`` messages, times decoded),
    ``unreadable_lines``, and ``file_ends`` (after each micro-batch, per file the last piece used, the text after its last line feed and the
    last complete line; also pieces that wait).  Files of days on which the exchange is closed are skipped.  A file's pieces are
    numbered from 1; one that arrives before its turn waits until those before it have come.  Copies count once.
    """

    def __init__(self, database: str, holidays: DataFrame):
        self.database = database
        self.holidays = holidays

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def of_trading_days(self, pieces: DataFrame) -> DataFrame:
        """Only the pieces of files of days on which the exchange trades."""
        keyed = with_file_keys(pieces)
        return cal.on_trading_days(keyed, cal.trading_days(cal.file_dates(keyed), self.holidays)).select(*pieces.columns)

    def __call__(self, pieces: DataFrame, batch_id: int) -> None:
        spark, ends = pieces.sparkSession, self.table("file_ends")
        pieces = self.of_trading_days(pieces.select("source_file", "piece_no", "piece"))
        if tb.table_exists(spark, ends):
            before = spark.table(ends).where(F.col("batch_id") == batch_id - 1).select(*END_COLUMNS)
        else:
            before = spark.createDataFrame([], "source_file string, piece_no long, piece string, last_line long, waiting boolean")
        used = before.where("NOT waiting")
        pieces = pieces.unionByName(before.where("waiting").select(*pieces.columns)).dropDuplicates(["source_file", "piece_no"])
        pieces = pieces.join(F.broadcast(used.select("source_file", F.col("piece_no").alias("done"))), "source_file", "left")
        pieces = pieces.withColumn("done", F.coalesce("done", F.lit(0))).where("piece_no > done").persist()
        # A piece's turn has come if all numbers from the last used one up to it are there.  One row per file.
        place = F.row_number().over(Window.partitionBy("source_file").orderBy("piece_no"))
        ready = pieces.select("source_file", "piece_no", "done", place.alias("place")).where("piece_no = done + place")
        ready = ready.groupBy("source_file").agg(F.max("piece_no").alias("upto"))
        turned = pieces.join(F.broadcast(ready), "source_file", "left").withColumn("waiting", F.col("upto").isNull() | (F.col("piece_no") > F.col("upto")))
        seen = used.join(F.broadcast(ready), "source_file", "left")
        new = turned.where("NOT waiting").select("source_file", "piece_no", "piece", F.lit(False).alias("carried"))
        new = new.unionByName(seen.where("upto IS NOT NULL").select("source_file", "piece_no", "piece", F.lit(True).alias("carried")))
        lines, left = split_pieces(new)
        lines = parse_raw_lines(lines).persist()
        try:
            self._store_lines(spark, lines, batch_id)
            complete = lines.where("readable").select("source_file", F.col("src_seq").alias("last_line")).unionByName(used.select("source_file", "last_line"))
            left = left.join(F.broadcast(complete.groupBy("source_file").agg(F.max("last_line").alias("last_line"))), "source_file", "left")
            state = left.withColumn("waiting", F.lit(False)).select(*END_COLUMNS)
            state = state.unionByName(seen.where("upto IS NULL").select(*END_COLUMNS))
            state = state.unionByName(turned.where("waiting").withColumn("last_line", F.lit(None).cast("long")).select(*END_COLUMNS))
            tb.overwrite_partitions(tb.with_batch_id(state, batch_id), ends, ["batch_id"])
        finally:
            lines.unpersist()
            pieces.unpersist()

    def _stored_keys(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys of stored lines within the ranges of numbers that ``lines`` has in each file: few files are read for it."""
        if not tb.table_exists(spark, self.table("raw_replica")):
            return None
        ranges = lines.groupBy("trade_date", "source_file").agg(F.min("src_seq").alias("low"), F.max("src_seq").alias("high")).collect()
        near = F.lit(False)
        for file in ranges:  # one row per dump file that the micro-batch adds to
            near = near | ((F.col("trade_date") == file.trade_date) & (F.col("source_file") == file.source_file) & F.col("src_seq").between(file.low, file.high))
        return spark.table(self.table("raw_replica")).where((F.col("batch_id") < batch_id) & near).select("source_file", "src_seq")

    def _store_lines(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> None:
        unreadable = with_file_keys(lines.where("NOT readable").select("source_file", "piece_no", "place", "line"))
        tb.overwrite_partitions(tb.with_batch_id(unreadable, batch_id), self.table("unreadable_lines"), LINE_PARTITIONS)
        raw = with_file_keys(first_lines(lines))
        known = self._stored_keys(spark, raw, batch_id)
        if known is not None:
            raw = raw.join(known, ["source_file", "src_seq"], "left_anti")
        tb.overwrite_partitions(tb.with_batch_id(raw.select(*jobs.RAW_REPLICA_COLUMNS), batch_id), self.table("raw_replica"), LINE_PARTITIONS)
        fresh = spark.table(self.table("raw_replica")).where(F.col("batch_id") == batch_id)
        clean = fresh.where(~F.col("msg_type").eqNullSafe("M")).withColumn("ts", decode_ns_since_1980("ts_ns"))
        tb.overwrite_partitions(clean.select(*jobs.CLEAN_TABLE_COLUMNS, "batch_id"), self.table("clean_ticks"), LINE_PARTITIONS)


class LiveWatch:
    """``foreachBatch`` sink that replicates growing dumps, closes their bars and raises alerts.

    Bars of all ``widths`` are kept side by side, in tables of their own.  A line is late, and counts nowhere, when
    an earlier line of its file lies in a later bucket.
    """

    def __init__(self, database: str, holidays: DataFrame, master: DataFrame, baseline: DataFrame, widths: tuple[int, ...] = (1, 5)):
        self.widths = tuple(check_width(width) for width in widths)
        self.database = database
        self.master = master
        self.baseline = baseline
        self.replicate = DumpReplicator(database, holidays)

    def __call__(self, pieces: DataFrame, batch_id: int) -> None:
        self.replicate(pieces, batch_id)
        for width in self.widths:
            self._advance(pieces.sparkSession, width, batch_id)

    def _advance(self, spark: SparkSession, width: int, batch_id: int) -> None:
        suffix = jobs.width_suffix(width)
        lines = spark.table(f"{self.database}.clean_ticks").where(F.col("batch_id") == batch_id)
        ticks = lines.withColumns({"token": tick_token(), "side": tick_side()}).drop("batch_id")
        closed = advance_bars(ticks, self.database, width, batch_id, order="src_seq", suffix=suffix)
        history = jobs.append_bar_history(br.complete_bars(closed, self.master), self.database, batch_id, suffix)
        bars = spark.table(history).where(F.col("batch_id") == batch_id)
        alerts = al.surge_alerts(bars, dm.scaled_baseline(self.baseline, width))
        jobs.append_alert_log(alerts, self.database, batch_id, suffix)
        days = jobs.days_of(spark.table(f"{self.database}.alert_log{suffix}").where(F.col("batch_id") == batch_id))
        jobs.refresh_day_reports(spark, self.database, days, suffix)


def watched_bars(bars: DataFrame, baseline: DataFrame, width: int) -> DataFrame:
    """Closed bars of one width with their baseline, and whether each is an alert and on the watchlist."""
    known = dm.scaled_baseline(baseline, width).select("symbol", "normean_quantity", "normean_trd")
    alert = (F.col("normean_trd") > 0) & (F.col("row_count") > 3 * F.col("normean_trd"))
    marked = join_dimension(bars, known, "symbol", "left").withColumn("is_alert", F.coalesce(alert, F.lit(False)))
    # One instrument's closed bars of one day.
    so_far = Window.partitionBy("trade_date", "token").orderBy("bucket").rangeBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn("repeat", F.when(F.col("is_alert"), F.count(F.when(F.col("is_alert"), F.lit(1))).over(so_far)))
    return counted.select(
        F.lit(width).alias("width"), "trade_date", "stream_id", "bucket", "token", "symbol", "row_count", "sum_qty", "qty_weighted_price",
        "row_count_buy", "row_count_sell", "normean_quantity", "normean_trd", "is_alert", "repeat",
        F.coalesce(F.col("is_alert") & al.on_watchlist(), F.lit(False)).alias("on_watchlist"),
    )


def start_live_job(
    spark: SparkSession, pieces_path: str, checkpoint_dir: str, sink: DumpReplicator | LiveWatch,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Follow the Parquet files of pieces under ``pieces_path``; a stopped job resumes from ``checkpoint_dir``."""
    require_utc(spark)
    reader = spark.readStream.schema(PIECE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(pieces_path).writeStream.foreachBatch(planned_by_size(sink)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
