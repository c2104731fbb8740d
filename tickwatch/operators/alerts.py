"""Surge alerts and the daily watchlist.

A closed bar is compared with its symbol's normal activity scaled to one bar.
The standard rule alerts when the bar has more than three times the normal
trade count (a zero baseline never alerts); the variant rule compares with the
doubled baseline and has no zero guard.  The watchlist keeps the alerts of
instruments that surged repeatedly the same day with enough trades and
quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import floor_div
from tickwatch.operators.joins import join_dimension
from tickwatch.schemas import ALERT_COLUMNS, BAR_COLUMNS, WATCHLIST_COLUMNS

# Watchlist thresholds: alerts of the day so far, trades in the bar, and
# quantity as a multiple of the per-bar baseline.
MIN_REPEAT = 4
MIN_TRADES = 20
QTY_MULTIPLE = 2


def with_baseline(bars: DataFrame, per_bar_baseline: DataFrame) -> DataFrame:
    """Attach the per-bar baseline of each bar's symbol; bars without one are dropped."""
    baseline = per_bar_baseline.select("symbol", "normean_quantity", "normean_trd")
    return join_dimension(bars.where(F.col("symbol").isNotNull()), baseline, "symbol")


def surge_alerts(bars: DataFrame, per_bar_baseline: DataFrame, multiple: int = 3, zero_guard: bool = True) -> DataFrame:
    """Bars whose trade count exceeds ``multiple`` times the per-bar baseline.

    The standard rule is ``multiple=3`` with the zero guard (``normean_trd > 0``);
    the variant compares with a doubled baseline, ``multiple=1`` and no guard.
    A NULL baseline never alerts.
    """
    joined = with_baseline(bars, per_bar_baseline)
    rule = F.col("row_count") > F.lit(multiple) * F.col("normean_trd")
    if zero_guard:
        rule = rule & (F.col("normean_trd") > 0)
    return joined.where(rule).select(*ALERT_COLUMNS)


def with_repeat(alerts: DataFrame, day_col: str = "trade_date", apart: tuple[str, ...] = ()) -> DataFrame:
    """Running count of the day's alerts per token over all streams, as of each alert's bucket.

    Alerts that differ in a column of ``apart`` are counted apart.

    Alerts sharing a bucket all count.  The window holds one token's alerts of
    one day, at most one per bucket and stream, so it stays small however
    large the tick volume.
    """
    running = Window.partitionBy(day_col, "token", *apart).orderBy("bucket").rangeBetween(Window.unboundedPreceding, 0)
    return alerts.withColumn("repeat", F.count(F.lit(1)).over(running))


def ratio_qty() -> F.Column:
    """Quantity of the bar as a floored multiple of the per-bar baseline; NULL for a 0 or NULL baseline."""
    return floor_div("sum_qty", "normean_quantity")


def on_watchlist(
    min_repeat: int = MIN_REPEAT, min_trades: int | F.Column = MIN_TRADES, qty_multiple: int = QTY_MULTIPLE
) -> F.Column:
    """The watchlist rule; false when the quantity baseline is unknown."""
    return (
        (F.col("repeat") >= min_repeat)
        & (F.col("row_count") >= min_trades)
        & F.coalesce(F.col("sum_qty") >= F.lit(qty_multiple) * F.col("normean_quantity"), F.lit(False))
    )


def watchlist(
    alerts: DataFrame,
    min_repeat: int = MIN_REPEAT,
    min_trades: int = MIN_TRADES,
    qty_multiple: int = QTY_MULTIPLE,
) -> DataFrame:
    """Alerts of instruments that surged at least ``min_repeat`` times that day, with enough trades and quantity."""
    counted = with_repeat(alerts).withColumn("ratio_qty", ratio_qty())
    return counted.where(on_watchlist(min_repeat, min_trades, qty_multiple)).select(*WATCHLIST_COLUMNS)


def count_under_settings(
    bars: DataFrame, per_bar_baseline: DataFrame, multipliers: tuple[int, ...], min_trades: tuple[int, ...]
) -> DataFrame:
    """Alerts and watchlist entries, and their instruments, per day under every pair of settings.

    Days on which a setting gives no alert have no row.
    """
    known = with_baseline(bars, per_bar_baseline).where(F.col("normean_trd") > 0)
    tried = known.withColumn("multiplier", F.explode(F.array(*[F.lit(m) for m in multipliers])))
    alerts = tried.where(F.col("row_count") > F.col("multiplier") * F.col("normean_trd"))
    counted = with_repeat(alerts, apart=("multiplier",)).withColumn("min_trades", F.explode(F.array(*[F.lit(n) for n in min_trades])))
    listed = on_watchlist(min_trades=F.col("min_trades"))
    return counted.groupBy("trade_date", "multiplier", "min_trades").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.countDistinct("token").alias("n_alert_tokens"),
        F.count(F.when(listed, F.lit(1))).alias("n_watchlist"),
        F.countDistinct(F.when(listed, F.col("token"))).alias("n_watchlist_tokens"),
    )


def time_of_day_surges(bars: DataFrame, past_ticks: DataFrame, per_bar_baseline: DataFrame, multiple: int = 3, min_trades: int = MIN_TRADES) -> DataFrame:
    """Bars with far more trades than their instrument usually has at that time of the day.

    What is usual comes from ``past_ticks``: trades per minute of an instrument in each quarter hour of the day, over all their days.
    ``in_surge_alerts_3x`` tells whether the bar also surges against the baseline of the whole day.
    """
    quarter = lambda ts: F.hour(ts) * 4 + F.floor(F.minute(ts) / 15)
    n_days = past_ticks.agg(F.countDistinct("trade_date").alias("n_days"))
    trades = past_ticks.where((F.col("msg_type") == "T") & F.col("ts").isNotNull() & F.col("token").isNotNull())
    usual = trades.groupBy("token", quarter("ts").alias("quarter")).agg(F.count(F.lit(1)).alias("past_trades"))
    usual = usual.join(F.broadcast(n_days)).withColumn("past_minutes", 15 * F.col("n_days")).drop("n_days")  # a single row
    held = bars.withColumn("quarter", quarter("bucket")).join(usual, ["token", "quarter"])
    # Whole numbers are compared, so no rounding decides.
    surging = held.where((F.col("row_count") * F.col("past_minutes") > multiple * F.col("past_trades")) & (F.col("row_count") >= min_trades))
    known = join_dimension(surging, per_bar_baseline.select("symbol", "normean_trd"), "symbol", "left")
    by_day = (F.col("normean_trd") > 0) & (F.col("row_count") > 3 * F.col("normean_trd"))
    return known.select(*BAR_COLUMNS, (F.col("past_trades") / F.col("past_minutes")).alias("usual_trades"), F.coalesce(by_day, F.lit(False)).alias("in_surge_alerts_3x"))
