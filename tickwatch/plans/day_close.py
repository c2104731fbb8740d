"""Close the days of the live job: restate their bars and alerts from all lines.

While a day runs, late lines are left out and each file's newest minute is held back.  Once the day is over nothing speaks against counting them.
The final bars are first stored with what changed, then take the place of the day's live bars and alerts, each in one step, so readers see
the old day or the new one.  A run that stops half-way is finished by the next; one with nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import tick_side, tick_token
from tickwatch.operators import bars as br
from tickwatch.operators import dimensions as dm
from tickwatch.operators.joins import join_dimension
from tickwatch.plans import jobs
from tickwatch.schemas import ALERT_LOG_COLUMNS, BAR_COLUMNS, BAR_MEASURES
from tickwatch.sinks import tables as tb
from tickwatch.sinks.versions import DayView

BAR_KEY = ["trade_date", "stream_id", "bucket", "token"]
FINAL = "final"


def _surges(row_count: str) -> Column:
    return F.coalesce((F.col("normean_trd") > 0) & (F.col(row_count) > 3 * F.col("normean_trd")), F.lit(False))


def restated_bars(ticks: DataFrame, live: DataFrame, master: DataFrame, baseline: DataFrame) -> DataFrame:
    """Final one-minute bars over all ``ticks``, held against the ``live`` ones.

    ``status`` is ``new`` without a live bar, ``same`` if all measures agree, and ``changed`` otherwise; ``is_alert`` and ``was_alert`` tell
    whether the final and the live bar surge.
    """
    final = br.complete_bars(br.bar_groups(ticks, 1), master)
    before = live.select(*BAR_KEY, F.lit(True).alias("was_live"), *[F.col(name).alias(f"live_{name}") for name in BAR_MEASURES])
    normal = dm.scaled_baseline(baseline, 1).select("symbol", "normean_quantity", "normean_trd")
    both = join_dimension(final.join(before, BAR_KEY, "left"), normal, "symbol", "left")
    same = F.lit(True)
    for name in BAR_MEASURES:
        same = same & F.col(name).eqNullSafe(F.col(f"live_{name}"))
    status = F.when(F.col("was_live").isNull(), "new").when(same, "same").otherwise("changed")
    return both.select(*BAR_COLUMNS, status.alias("status"), _surges("row_count").alias("is_alert"), _surges("live_row_count").alias("was_alert"), "notional", "normean_quantity", "normean_trd")


def close_days(spark: SparkSession, database: str, master: DataFrame, baseline: DataFrame) -> DataFrame:
    """Close every day that the live job has lines of, in its ``database``; returns the final bars of all closed days and what changed.

    The bars are stored in ``day_close``.  Days on which the exchange is closed have no lines.
    """
    table, lines = f"{database}.day_close", spark.table(f"{database}.clean_ticks")
    history, alert_log = DayView(spark, f"{database}.bar_history"), DayView(spark, f"{database}.alert_log")
    newest = {row.trade_date: row.upto for row in lines.groupBy("trade_date").agg(F.max("batch_id").alias("upto")).collect()}  # one row per day
    stored = {}
    if tb.table_exists(spark, table):
        stored = {row.trade_date: row.upto for row in spark.table(table).groupBy("trade_date").agg(F.max("batch_id").alias("upto")).collect()}
    restate = [day for day, upto in newest.items() if stored.get(day, -1) < upto]
    if restate:
        of_days = F.col("trade_date").isin(restate)
        upto = spark.createDataFrame([(day, newest[day]) for day in restate], "trade_date date, batch_id long")
        ticks = lines.where(of_days).withColumns({"token": tick_token(), "side": tick_side()}).drop("batch_id")
        final = restated_bars(ticks, history.read().where(of_days), master, baseline).join(F.broadcast(upto), "trade_date")
        tb.overwrite_partitions(final, table, ["trade_date"])
    closed = spark.table(table)
    for view, rows, columns in ((history, closed, jobs.BAR_HISTORY_COLUMNS), (alert_log, closed.where("is_alert"), ALERT_LOG_COLUMNS)):
        shown = view.replaced()
        behind = {day: upto for day, upto in newest.items() if shown.get(str(day), [0, -1, ""])[1:] != [upto, FINAL]}
        if behind:
            view.replace(rows.where(F.col("trade_date").isin(list(behind))).select(*columns), behind, FINAL)
            jobs.refresh_day_reports(spark, database, list(behind))
    return closed.select(*BAR_COLUMNS, "status", "is_alert", "was_alert")
