"""Job runs over a folder of stored tables, writing into a fresh database.

Each function reads the input tables, runs one job into a new catalog
database located under the session's shared folder (``spark.checkpoint.dir``),
and returns the job's result read back from the tables it wrote.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import check_width
from tickwatch.operators import bars as br
from tickwatch.operators import calendar as cal
from tickwatch.operators import dimensions as dm
from tickwatch.operators import history as hs
from tickwatch.operators import quality as qa
from tickwatch.operators.dump_lines import clean_dump_lines
from tickwatch.operators.lines import normalise_clean_lines, normalise_raw_lines
from tickwatch.plans import jobs
from tickwatch.plans.audits import EXPIRE_AS_OF, KEEP_DAYS, SNAPSHOT_DAY
from tickwatch.plans.day_close import close_days
from tickwatch.schemas import ALERT_LOG_COLUMNS, BAR_COLUMNS, BAR_LOG_COLUMNS
from tickwatch.session import fresh_dir, setting, shared_dir
from tickwatch.sinks import tables as tb
from tickwatch.sinks.text_files import write_text_files
from tickwatch.sinks.versions import DayView, publish_report
from tickwatch.sources.tables import read_table, table_path
from tickwatch.streaming import live
from tickwatch.streaming.monitor import FeedMonitor, feed_windows


def fresh_database(spark: SparkSession, job: str) -> str:
    """A new catalog database for one run, stored under the shared folder."""
    name = f"tickwatch_{job}_{uuid.uuid4().hex[:10]}"
    return tb.ensure_database(spark, name, os.path.join(shared_dir(spark), "tickwatch", name))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def trade_watch_batch(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """The analysis job over every cleansed tick file; returns the watchlist."""
    check_width(width)
    database = fresh_database(spark, "trade_watch")
    ticks = normalise_clean_lines(_t(spark, tables_dir, "clean_ticks"))
    return jobs.trade_watch(
        spark, ticks, _t(spark, tables_dir, "token_master"), _t(spark, tables_dir, "norm_baseline"), database, width
    )


def trade_watch_2x_variant(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """The variant analysis job; returns the doubled-baseline alerts."""
    check_width(width)
    database = fresh_database(spark, "trade_watch_2x")
    ticks = normalise_clean_lines(_t(spark, tables_dir, "clean_ticks"))
    return jobs.trade_watch_2x(
        spark, ticks, _t(spark, tables_dir, "token_master"), _t(spark, tables_dir, "norm_baseline"), database, width
    )


def trade_watch_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the raw replica, then the one-minute analysis; returns the watchlist."""
    database = fresh_database(spark, "trade_watch_raw")
    return jobs.trade_watch_from_raw(
        spark,
        _t(spark, tables_dir, "raw_ticks"),
        _t(spark, tables_dir, "token_master"),
        _t(spark, tables_dir, "norm_baseline"),
        database,
    )


def replicate_and_cleanse(spark: SparkSession, tables_dir: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Replicate and cleanse the raw lines; returns the clean tick table."""
    database = fresh_database(spark, "replicate")
    return jobs.replicate_and_cleanse(
        spark, _t(spark, tables_dir, "raw_ticks"), database, keep_days
    )


def export_clean_dumps(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the cleansed lines of every trading day's dump files as headerless text files into ``folder``; returns the lines as exported.

    The files have the layout that scripts outside Spark read, and replace those of an earlier run.
    """
    database = fresh_database(spark, "export")
    raw = _t(spark, tables_dir, "raw_ticks").withColumn("trade_date", jobs.file_trade_date("source_file"))
    days = cal.trading_days(cal.file_dates(raw), _t(spark, tables_dir, "holiday_list"))
    tb.replace_table(clean_dump_lines(cal.on_trading_days(raw, days)), f"{database}.dump_lines")
    lines = spark.table(f"{database}.dump_lines")
    write_text_files(lines, folder or fresh_dir(spark, "clean-dumps"))
    return lines


def replica_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw lines to a partitioned replica; returns its contents."""
    database = fresh_database(spark, "replica")
    table = f"{database}.raw_replica"
    raw = _t(spark, tables_dir, "raw_ticks")
    keyed = raw.withColumns({"trade_date": jobs.file_trade_date("source_file"), "stream_id": jobs.file_stream_id("source_file")})
    tb.append_lines(keyed.select(*jobs.RAW_REPLICA_COLUMNS), table, ["source_file", "src_seq"], ["trade_date", "stream_id"])
    return spark.table(table).select(*jobs.RAW_REPLICA_COLUMNS)


def expire_raw_partitions(
    spark: SparkSession, tables_dir: str, as_of: str = EXPIRE_AS_OF, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Load the replica, then drop its partitions older than the retention window; returns what was dropped."""
    database = fresh_database(spark, "expire")
    table = f"{database}.raw_replica"
    raw = _t(spark, tables_dir, "raw_ticks")
    keyed = raw.withColumns({"trade_date": jobs.file_trade_date("source_file"), "stream_id": jobs.file_stream_id("source_file")})
    tb.append_lines(keyed.select(*jobs.RAW_REPLICA_COLUMNS), table, ["source_file", "src_seq"], ["trade_date", "stream_id"])
    return jobs.expire_raw_partitions(spark, table, keep_days, as_of)


def closed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append closed one-minute bars to a bar history; returns them as stored."""
    database = fresh_database(spark, "bars")
    ticks = normalise_clean_lines(_t(spark, tables_dir, "clean_ticks"))
    closed = br.closed_bars(br.bar_groups(ticks, 1), _t(spark, tables_dir, "token_master"))
    history = jobs.append_bar_history(closed, database, batch_id=0)
    return spark.table(history).select(*BAR_COLUMNS)


def daily_alert_snapshot(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Publish one day's alerts as a snapshot report that replaces the previous one."""
    database = fresh_database(spark, "snapshot")
    return publish_report(hs.day_alerts(_t(spark, tables_dir, "alert_log"), day), f"{database}.alert_snapshot")


def compact_live_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the many small files of each finished day in the bar history and the alert log; returns both tables as readers find them.

    Both are stored first as the live job leaves them, one partition per day, stream and micro-batch.
    """
    database = fresh_database(spark, "compact")
    found = []
    for name, columns in (("bar_log", BAR_LOG_COLUMNS), ("alert_log", ALERT_LOG_COLUMNS)):
        rows = hs.distinct_log_rows(_t(spark, tables_dir, name).select(*columns))
        # Thousands of folders: by default Spark starts a task for each of them when it lists them.
        with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism)):
            tb.overwrite_partitions(rows, f"{database}.{name}", ["trade_date", "stream_id", "batch_id"], small=True)
            view = DayView(spark, f"{database}.{name}")
            view.compact()
        found.append(view.read().withColumn("table_name", F.lit(name)))
    return found[0].unionByName(found[1], allowMissingColumns=True).select("table_name", *ALERT_LOG_COLUMNS)


def load_token_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned instrument master and quarantine its problem tokens."""
    database = fresh_database(spark, "master")
    master = _t(spark, tables_dir, "token_master")
    tb.replace_table(dm.token_master_conflicts(master), f"{database}.token_master_quarantine")
    tb.replace_table(dm.usable_token_master(master), f"{database}.token_master_clean")
    return spark.table(f"{database}.token_master_clean")


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the holiday calendar and quarantine rows that are not dates."""
    database = fresh_database(spark, "calendar")
    holidays = _t(spark, tables_dir, "holiday_list")
    tb.replace_table(cal.unparsed_holidays(holidays), f"{database}.holiday_quarantine")
    tb.replace_table(cal.holiday_calendar(holidays), f"{database}.holiday_calendar")
    return spark.table(f"{database}.holiday_calendar")


def malformed_tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed cleansed raw lines, with their reason, to a quarantine table."""
    database = fresh_database(spark, "malformed")
    table = f"{database}.malformed_lines"
    tb.replace_table(qa.malformed_lines(_t(spark, tables_dir, "raw_ticks")), table)
    return spark.table(table)


def unknown_token_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine lines of unnamed instruments; returns the per-day summary."""
    database = fresh_database(spark, "unknown_tokens")
    table = f"{database}.unknown_token_lines"
    ticks = normalise_raw_lines(_t(spark, tables_dir, "raw_ticks"))
    lines = qa.unknown_token_lines(ticks, _t(spark, tables_dir, "token_master"))
    tb.overwrite_partitions(lines, table, ["trade_date"])
    return qa.unknown_token_summary(spark.table(table))


def trading_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading-day calendar of the tick files; also registers trading-day views of both tick tables.

    The views ``clean_ticks_trading_days`` and ``raw_ticks_trading_days`` hold
    only lines of trading days.
    """
    clean = _t(spark, tables_dir, "clean_ticks")
    raw = _t(spark, tables_dir, "raw_ticks")
    days = cal.trading_days(cal.file_dates(clean, raw), _t(spark, tables_dir, "holiday_list"))
    for name, table in (("clean_ticks", clean), ("raw_ticks", raw)):
        keyed = table.withColumn("trade_date", jobs.file_trade_date("source_file"))
        cal.on_trading_days(keyed, days).drop("trade_date").createOrReplaceTempView(f"{name}_trading_days")
    return days


def _pieces(tables_dir: str) -> str:
    """The table of pieces as a pattern: a stream reads a folder or what a pattern matches, and a table may be a single file."""
    return table_path(tables_dir, "dump_pieces") + "*"


def replicate_growing_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow dump files that arrive in pieces, and store each complete line once; returns the clean ticks."""
    database = fresh_database(spark, "growing_dumps")
    sink = live.DumpReplicator(database, _t(spark, tables_dir, "holiday_list"))
    live.start_live_job(spark, _pieces(tables_dir), fresh_dir(spark, "live-checkpoint"), sink).awaitTermination()
    return spark.table(f"{database}.clean_ticks").select(
        "source_file", "trade_date", "stream_id", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "ts", "src_seq"
    )


def live_feed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow growing dump files and report on each, in five-minute windows: lines, faults, delay and silence."""
    database = fresh_database(spark, "feed_monitor")
    sink = FeedMonitor(database, _t(spark, tables_dir, "holiday_list"))
    live.start_live_job(spark, _pieces(tables_dir), fresh_dir(spark, "live-checkpoint"), sink).awaitTermination()
    return feed_windows(spark, database)


def live_trade_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyse dump files while they grow; returns the closed bars of both widths, marked as alerts and watchlist entries."""
    database = fresh_database(spark, "live_watch")
    baseline = _t(spark, tables_dir, "norm_baseline")
    sink = live.LiveWatch(database, _t(spark, tables_dir, "holiday_list"), _t(spark, tables_dir, "token_master"), baseline)
    live.start_live_job(spark, _pieces(tables_dir), fresh_dir(spark, "live-checkpoint"), sink).awaitTermination()
    history = {width: spark.table(f"{database}.bar_history{jobs.width_suffix(width)}") for width in sink.widths}
    return reduce(DataFrame.unionByName, [live.watched_bars(bars, baseline, width) for width, bars in history.items()])


def end_of_day_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the growing dumps of some days, then close them: final one-minute bars and alerts, and how the live ones differ."""
    database = fresh_database(spark, "day_close")
    master, baseline = _t(spark, tables_dir, "token_master"), _t(spark, tables_dir, "norm_baseline")
    sink = live.LiveWatch(database, _t(spark, tables_dir, "holiday_list"), master, baseline, widths=(1,))
    live.start_live_job(spark, _pieces(tables_dir), fresh_dir(spark, "live-checkpoint"), sink).awaitTermination()
    return close_days(spark, database, master, baseline)


__all__ = [
    "closed_bars",
    "compact_live_tables",
    "daily_alert_snapshot",
    "end_of_day_close",
    "expire_raw_partitions",
    "export_clean_dumps",
    "holiday_calendar",
    "live_feed_monitor",
    "live_trade_watch",
    "load_token_master",
    "malformed_tick_rows",
    "replica_append",
    "replicate_and_cleanse",
    "replicate_growing_dumps",
    "trade_watch_2x_variant",
    "trade_watch_batch",
    "trade_watch_from_raw",
    "trading_day_filter",
    "unknown_token_ticks",
]
