"""Whole jobs: replication and cleansing, and the bar / alert / watchlist analysis.

A job reads input DataFrames, writes its tables into one catalog database, and
returns its main result read back from what it wrote.  Intermediate results
that feed several outputs (closed bars, alerts) are written first and read
back, which both publishes them and cuts the lineage, so nothing upstream is
computed twice.  Every write replaces whole partitions keyed by day, stream
and batch, so running a job again with the same input leaves every table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import check_width, file_stream_id, file_trade_date, tick_side, tick_token
from tickwatch.operators import alerts as al
from tickwatch.operators import bars as br
from tickwatch.operators import dimensions as dm
from tickwatch.operators import replication as rp
from tickwatch.operators.history import alert_rows
from tickwatch.operators.lines import cleanse_raw_lines
from tickwatch.schemas import ALERT_LOG_COLUMNS, TICK_COLUMNS
from tickwatch.sinks import tables as tb
from tickwatch.sinks.versions import current_rows

BAR_HISTORY_COLUMNS = [
    "bucket", "token", "row_count", "sum_qty", "qty_weighted_price", "symbol",
    "row_count_buy", "row_count_sell", "notional", "trade_date", "stream_id", "batch_id",
]
CLEAN_TABLE_COLUMNS = [
    "source_file", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "ts", "src_seq", "trade_date", "stream_id",
]
RAW_REPLICA_COLUMNS = [
    "source_file", "src_seq", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "r1", "r2", "r3", "ts_ns",
    "trade_date", "stream_id",
]


def width_suffix(width: int) -> str:
    return "" if width == 1 else f"_{width}min"


def publish_dimensions(spark: SparkSession, master: DataFrame, baseline: DataFrame, database: str) -> tuple[DataFrame, DataFrame]:
    """Validate and publish the instrument master and baseline; quarantine what cannot be used."""
    tb.replace_table(dm.usable_token_master(master), f"{database}.token_master_clean")
    tb.replace_table(dm.token_master_conflicts(master), f"{database}.token_master_quarantine")
    tb.replace_table(dm.usable_baseline(baseline), f"{database}.baseline_clean")
    return spark.table(f"{database}.token_master_clean"), spark.table(f"{database}.baseline_clean")


def append_bar_history(
    bars: DataFrame, database: str, batch_id: int, suffix: str = "", fmt: str = "parquet", days: list | None = None
) -> str:
    """Append closed bars (with exact notional) to the bar history, idempotent per batch.

    With ``days``, what the batch stored for them before is dropped first.
    """
    table = f"{database}.bar_history{suffix}"
    tb.clear_partitions(bars.sparkSession, table, days or [], batch_id)
    rows = tb.with_batch_id(bars, batch_id).select(*BAR_HISTORY_COLUMNS)
    options = {"header": "true", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"} if fmt == "csv" else None
    tb.overwrite_partitions(rows, table, ["trade_date", "stream_id", "batch_id"], fmt=fmt, options=options)
    return table


def append_alert_log(alerts: DataFrame, database: str, batch_id: int, suffix: str = "", days: list | None = None) -> str:
    """Append alerts to the per-day alert log, idempotent per batch; ``days`` as for the bar history."""
    table = f"{database}.alert_log{suffix}"
    tb.clear_partitions(alerts.sparkSession, table, days or [], batch_id)
    rows = tb.with_batch_id(alerts, batch_id).select(*ALERT_LOG_COLUMNS)
    tb.overwrite_partitions(rows, table, ["trade_date", "batch_id"])
    return table


def days_of(ticks: DataFrame) -> list:
    """The trading days that ``ticks`` covers: one value per day."""
    return [row.trade_date for row in ticks.select("trade_date").where("trade_date IS NOT NULL").distinct().collect()]


def refresh_day_reports(spark: SparkSession, database: str, days: list, suffix: str = "") -> DataFrame:
    """Re-derive the snapshot and watchlist of the given days from the whole alert log.

    The alert log is pruned to those days; a day holds at most one alert per
    instrument, bucket and stream, so this stays small.  Returns the
    watchlist rows of those days.
    """
    day_alerts = alert_rows(current_rows(spark, f"{database}.alert_log{suffix}").where(F.col("trade_date").isin(days)))
    tb.clear_partitions(spark, f"{database}.alert_snapshot{suffix}", days)
    tb.overwrite_partitions(day_alerts, f"{database}.alert_snapshot{suffix}", ["trade_date"])
    rows = day_alerts.drop("batch_id")
    counted = al.with_repeat(rows).withColumn("ratio_qty", al.ratio_qty())
    listed = counted.where(al.on_watchlist()).select(
        "trade_date", "stream_id", "bucket", "token", "symbol", "row_count", "sum_qty", "qty_weighted_price",
        "row_count_buy", "row_count_sell", "normean_quantity", "normean_trd", "repeat", "ratio_qty",
    )
    table = f"{database}.watchlist{suffix}"
    tb.clear_partitions(spark, table, days)
    tb.overwrite_partitions(listed, table, ["trade_date"])
    return spark.table(table).where(F.col("trade_date").isin(days)).select(*listed.columns)


def trade_watch(
    spark: SparkSession,
    ticks: DataFrame,
    master: DataFrame,
    baseline: DataFrame,
    database: str,
    width: int = 1,
    batch_id: int = 0,
) -> DataFrame:
    """Closed bars, three-times alerts, daily snapshot and watchlist over normalised ticks.

    Each stream file is handled on its own.  Side outputs: bar history,
    alert log (by day), per-day alert snapshot, watchlist.  Returns the
    watchlist of the days processed.
    """
    check_width(width)
    suffix, days = width_suffix(width), days_of(ticks)
    clean_master, clean_baseline = publish_dimensions(spark, master, baseline, database)
    groups = br.bar_groups(ticks, width)
    history = append_bar_history(br.closed_bars(groups, clean_master), database, batch_id, suffix, days=days)
    bars = spark.table(history).where((F.col("batch_id") == batch_id) & F.col("trade_date").isin(days))
    per_bar = dm.scaled_baseline(baseline, width)
    alerts = al.surge_alerts(bars, per_bar)
    append_alert_log(alerts, database, batch_id, suffix, days)
    return refresh_day_reports(spark, database, days, suffix)


def trade_watch_2x(
    spark: SparkSession,
    ticks: DataFrame,
    master: DataFrame,
    baseline: DataFrame,
    database: str,
    width: int = 1,
    batch_id: int = 0,
    history_format: str = "csv",
) -> DataFrame:
    """Variant analysis: per-class hold-back, bar history as text with a header, doubled-baseline alerts."""
    check_width(width)
    suffix, days = f"_per_class{width_suffix(width)}", days_of(ticks)
    clean_master, _ = publish_dimensions(spark, master, baseline, database)
    groups = br.bar_groups(ticks, width)
    history = append_bar_history(
        br.closed_bars_per_class(groups, clean_master), database, batch_id, suffix, fmt=history_format, days=days
    )
    bars = spark.table(history).where((F.col("batch_id") == batch_id) & F.col("trade_date").isin(days))
    doubled = dm.scaled_baseline(baseline, width, doubled=True)
    return al.surge_alerts(bars, doubled, multiple=1, zero_guard=False)


def written_clean_ticks(clean_table: DataFrame) -> DataFrame:
    """Normalised ticks from a clean tick table written by ``cleanse_into``."""
    return clean_table.select(
        "source_file", "trade_date", "stream_id", "seq", "msg_type",
        tick_token().alias("token"), tick_side().alias("side"), "price", "qty", "ts",
    ).select(*TICK_COLUMNS)


def cleanse_into(raw: DataFrame, database: str) -> str:
    """Cleanse raw lines and write them to the clean tick table by day and stream."""
    clean = cleanse_raw_lines(raw).withColumns(
        {"trade_date": file_trade_date("source_file"), "stream_id": file_stream_id("source_file")}
    )
    table = f"{database}.clean_ticks"
    tb.overwrite_partitions(clean.select(*CLEAN_TABLE_COLUMNS), table, ["trade_date", "stream_id"])
    return table


def trade_watch_from_raw(
    spark: SparkSession, raw: DataFrame, master: DataFrame, baseline: DataFrame, database: str
) -> DataFrame:
    """End to end from the raw replica: cleanse, write clean ticks, then the one-minute analysis."""
    clean = spark.table(cleanse_into(raw, database))
    return trade_watch(spark, written_clean_ticks(clean), master, baseline, database, width=1)


def replicate_and_cleanse(
    spark: SparkSession, raw: DataFrame, database: str, keep_days: int = 3
) -> DataFrame:
    """Replicate raw lines, cleanse them into the clean tick table, record marks, expire old raw data.

    Steps: append new lines to the raw replica and their cleansed form to the
    clean tick table (a line already stored is not stored again unless it was half written, so a run
    only adds what is new); merge per-file high-water marks of complete lines
    into the marks table; drop raw partitions more than ``keep_days`` days
    older than the newest day.  Clean ticks are kept.  Returns the clean tick
    table.
    """
    replica = f"{database}.raw_replica"
    keyed = raw.withColumns({"trade_date": file_trade_date("source_file"), "stream_id": file_stream_id("source_file")})
    tb.append_lines(keyed.select(*RAW_REPLICA_COLUMNS), replica, ["source_file", "src_seq"], ["trade_date", "stream_id"])
    clean = cleanse_raw_lines(keyed).withColumns(
        {"trade_date": file_trade_date("source_file"), "stream_id": file_stream_id("source_file")}
    )
    clean_table = f"{database}.clean_ticks"
    tb.append_lines(
        clean.select(*CLEAN_TABLE_COLUMNS), clean_table, ["source_file", "src_seq"], ["trade_date", "stream_id"],
        buckets=tb.line_buckets(spark, replica),
    )
    record_marks(spark, keyed, f"{database}.replica_marks")
    expire_raw_partitions(spark, replica, keep_days)
    return spark.table(clean_table).select(
        "source_file", "trade_date", "stream_id", "seq", "msg_type", "c2", "c3", "c4", "price", "qty", "ts", "src_seq"
    )


MARK_COLUMNS = ["source_file", "max_src_seq", "max_seq", "trade_date", "stream_id"]


def record_marks(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Merge this run's high-water marks (last complete line, last sequence) into the marks table.

    Marks are maxima, so the marks of the lines of this run, merged with the
    stored marks of their days, equal marks over everything stored, without
    reading stored lines again.  The marks table has one row per dump file.
    """
    fresh = rp.high_water_marks(lines).select(*MARK_COLUMNS)
    if tb.table_exists(spark, table):
        days = [row.trade_date for row in fresh.select("trade_date").distinct().collect()]
        # The stored marks of those days: one row per dump file of the day.
        stored = [tuple(row) for row in spark.table(table).where(F.col("trade_date").isin(days)).select(*MARK_COLUMNS).collect()]
        fresh = fresh.unionByName(spark.createDataFrame(stored, fresh.schema))
    merged = fresh.groupBy("source_file", "trade_date", "stream_id").agg(
        F.max("max_src_seq").alias("max_src_seq"), F.max("max_seq").alias("max_seq")
    )
    tb.overwrite_partitions(merged.select(*MARK_COLUMNS), table, ["trade_date"])


def expire_raw_partitions(spark: SparkSession, replica: str, keep_days: int, as_of: str | None = None) -> DataFrame:
    """Drop replica partitions older than ``as_of`` (default: the newest stored day) minus ``keep_days``.

    Returns the dropped partitions with their line counts, computed before the drop.
    """
    stored = spark.table(replica)
    newest = F.lit(as_of).cast("date") if as_of else stored.select(F.max("trade_date")).scalar()
    expired = (
        stored.where(F.col("trade_date") < F.date_sub(newest, keep_days))
        .groupBy("trade_date", "stream_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    # One row per expired (day, stream) partition: a bounded handful.
    summary = [row.asDict() for row in expired.collect()]
    specs = [{"trade_date": r["trade_date"], "stream_id": r["stream_id"]} for r in summary]
    tb.drop_partitions(spark, replica, [r | {"complete": c} for r in specs for c in ("true", "false")])
    return spark.createDataFrame(
        [(r["trade_date"], r["stream_id"], r["n_lines"]) for r in summary],
        "trade_date date, stream_id int, n_lines bigint",
    )
