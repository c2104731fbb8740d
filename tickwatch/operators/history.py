"""Operators over the stored bar history and alert log.

Both logs are appended by micro-batches.  A replayed batch writes the same rows
again, so a row is identified by ``(bucket, token, stream_id, batch_id)`` and
copies count once.  A bar that received late ticks has a second, partial row
from a later batch; merging re-weights the stored (already floored) prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import canonical_symbol, floor_div
from tickwatch.operators import alerts as al
from tickwatch.schemas import ALERT_LOG_COLUMNS, BAR_LOG_COLUMNS

def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per ``(bucket, token, stream_id, batch_id)``; replayed copies count once.

    Rows sharing that key are exact copies, so a hash ``distinct`` removes them.
    """
    return log.distinct()


def merge_bar_log(bar_log: DataFrame) -> DataFrame:
    """Merge partial bar rows into one bar per day, stream, bucket and token.

    Counts and quantity are summed.  The price is re-weighted from the stored
    floored prices, over parts that have one, so it can be one lower than an
    exact merge.  The symbol is the common canonical symbol of the parts, NULL
    if they have none or disagree.
    """
    rows = distinct_log_rows(bar_log.select(*BAR_LOG_COLUMNS))
    priced = F.col("qty_weighted_price").isNotNull()
    merged = rows.groupBy("trade_date", "stream_id", "bucket", "token").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("sum_qty").alias("sum_qty"),
        F.sum(F.when(priced, F.col("sum_qty").cast("decimal(38,0)") * F.col("qty_weighted_price"))).alias("_weighted"),
        F.sum(F.when(priced, F.col("sum_qty"))).alias("_priced_qty"),
        F.sum("row_count_buy").alias("row_count_buy"),
        F.sum("row_count_sell").alias("row_count_sell"),
        F.countDistinct(canonical_symbol("symbol")).alias("_n_symbols"),
        F.min(canonical_symbol("symbol")).alias("_symbol"),
        F.count(F.lit(1)).alias("n_parts"),
    )
    return merged.select(
        "trade_date",
        "stream_id",
        "bucket",
        "token",
        F.when(F.col("_n_symbols") == 1, F.col("_symbol")).alias("symbol"),
        "row_count",
        "sum_qty",
        floor_div("_weighted", "_priced_qty").alias("qty_weighted_price"),
        "row_count_buy",
        "row_count_sell",
        "n_parts",
    )


def bar_log_replays(bar_log: DataFrame) -> DataFrame:
    """Per day and stream: rows, distinct rows, bars, and bars split over several batches."""
    per_row = bar_log.groupBy("trade_date", "stream_id", "bucket", "token", "batch_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_bar = per_row.groupBy("trade_date", "stream_id", "bucket", "token").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_bar.groupBy("trade_date", "stream_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("distinct_rows").cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(F.col("distinct_rows") >= 2, F.lit(1))).alias("n_split_bars"),
    )


def alert_rows(alert_log: DataFrame) -> DataFrame:
    """Distinct alert rows in the stored layout."""
    return distinct_log_rows(alert_log.select(*ALERT_LOG_COLUMNS))


def daily_repeats(alert_log: DataFrame) -> DataFrame:
    """Alerts per token and day over all streams, with the first and last bucket."""
    return alert_rows(alert_log).groupBy("trade_date", "token").agg(
        F.count(F.lit(1)).alias("repeat"),
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
    )


def running_repeats(alert_log: DataFrame) -> DataFrame:
    """Running repeat count as of each stored alert, restarting every day."""
    counted = al.with_repeat(alert_rows(alert_log))
    return counted.select("trade_date", "stream_id", "batch_id", "bucket", "token", "repeat")


def _factor(buys: Column, sells: Column) -> Column:
    """True division; null when nothing was sold."""
    return F.try_divide(buys.cast("double"), F.nullif(sells, F.lit(0)).cast("double"))


def buy_sell_factor(alert_log: DataFrame) -> DataFrame:
    """New buys over new sells across a token's alerts of the day (true division)."""
    per_token = alert_rows(alert_log).groupBy("trade_date", "token").agg(
        F.sum("row_count_buy").alias("buys"), F.sum("row_count_sell").alias("sells")
    )
    return per_token.select("trade_date", "token", _factor(F.col("buys"), F.col("sells")).alias("factor_buy"))


def watchlist_from_alert_log(
    alert_log: DataFrame,
    min_repeat: int = al.MIN_REPEAT,
    min_trades: int = al.MIN_TRADES,
    qty_multiple: int = al.QTY_MULTIPLE,
) -> DataFrame:
    """Rebuild the watchlist from stored alerts (whose baseline is already per bar)."""
    counted = al.with_repeat(alert_rows(alert_log)).withColumn("ratio_qty", al.ratio_qty())
    return counted.where(al.on_watchlist(min_repeat, min_trades, qty_multiple)).select(
        *ALERT_LOG_COLUMNS, "repeat", "ratio_qty"
    )


def watchlist_buy_sell(alert_log: DataFrame) -> DataFrame:
    """The watchlist with each instrument's buys over sells: of the whole day, and as known when the alert was raised."""
    day = Window.partitionBy("trade_date", "token")
    so_far = day.orderBy("bucket").rangeBetween(Window.unboundedPreceding, 0)
    over = lambda window: _factor(F.sum("row_count_buy").over(window), F.sum("row_count_sell").over(window))
    counted = al.with_repeat(alert_rows(alert_log)).withColumns(
        {"ratio_qty": al.ratio_qty(), "factor_buy": over(day), "factor_buy_so_far": over(so_far)}
    )
    return counted.where(al.on_watchlist()).select(
        *ALERT_LOG_COLUMNS, "repeat", "ratio_qty", "factor_buy", "factor_buy_so_far"
    )


def alert_lead_time(alert_log: DataFrame) -> DataFrame:
    """Whole minutes from each alert back to its instrument's first alert of the day, and to the one before.

    Alerts sharing a bucket get the same values; the first has 0 minutes and no alert before it.
    """
    day = Window.partitionBy("trade_date", "token")
    earlier = day.orderBy(F.unix_micros("bucket")).rangeBetween(Window.unboundedPreceding, -1)
    since = lambda start: F.timestamp_diff("MINUTE", start, F.col("bucket"))
    return alert_rows(alert_log).select(
        "trade_date", "stream_id", "batch_id", "bucket", "token", "symbol",
        since(F.min("bucket").over(day)).alias("minutes_since_first"),
        since(F.max("bucket").over(earlier)).alias("minutes_since_previous"),
    )


BAR_KEYS = ["trade_date", "stream_id", "bucket", "token"]
BAR_VALUES = {
    "row_count": "row_count", "sum_qty": "sum_qty", "qty_weighted_price": "price",
    "row_count_buy": "row_count_buy", "row_count_sell": "row_count_sell",
}


def reconcile_bars(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Bars on which the stored history (as merged by ``merge_bar_log``) and bars rebuilt from ticks disagree.

    Status is ``missing`` (rebuilt only), ``extra`` (stored only) or ``changed``.  The price of a bar stored in
    several parts was floored part by part, so it may be one lower.
    """
    named = lambda side: [F.col(column).alias(f"{side}_{name}") for column, name in BAR_VALUES.items()]
    both = stored.select(*BAR_KEYS, "n_parts", *named("stored")).join(
        rebuilt.select(*BAR_KEYS, *named("rebuilt")), BAR_KEYS, "full_outer"
    )
    one_lower = (F.col("n_parts") > 1) & (F.col("stored_price") == F.col("rebuilt_price") - 1)
    agree = F.col("stored_price").eqNullSafe(F.col("rebuilt_price")) | F.coalesce(one_lower, F.lit(False))
    for name in BAR_VALUES.values():
        if name != "price":
            agree = agree & F.col(f"stored_{name}").eqNullSafe(F.col(f"rebuilt_{name}"))
    status = (
        F.when(F.col("stored_row_count").isNull(), F.lit("missing"))
        .when(F.col("rebuilt_row_count").isNull(), F.lit("extra"))
        .when(~agree, F.lit("changed"))
    )
    values = [f"{side}_{name}" for side in ("stored", "rebuilt") for name in BAR_VALUES.values()]
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(*BAR_KEYS, "status", *values)


def day_alerts(alert_log: DataFrame, day: str) -> DataFrame:
    """Distinct alerts of one day, as published in the daily snapshot."""
    return alert_rows(alert_log.where(F.col("trade_date") == F.lit(day).cast("date")))


# Alerts of an instrument that lie further apart than this belong to different episodes.
EPISODE_GAP = "5 minutes"


def surge_episodes(alert_log: DataFrame) -> DataFrame:
    """An instrument's alerts of a day, over all streams, joined into episodes: when, how much, the peak, and the price at both ends.

    Alerts are first summed per minute, so the windows see at most the minutes of one instrument's day.
    """
    priced = F.col("qty_weighted_price").isNotNull()
    sums = ("row_count", "sum_qty", "row_count_buy", "row_count_sell")
    minutes = alert_rows(alert_log).groupBy("trade_date", "token", "bucket").agg(
        F.count(F.lit(1)).alias("n_alerts"), *[F.sum(name).alias(name) for name in sums],
        F.sum(F.when(priced, F.col("sum_qty").cast("decimal(38,0)") * F.col("qty_weighted_price"))).alias("_weighted"),
        F.sum(F.when(priced, F.col("sum_qty"))).alias("_priced_qty"),
        F.min(canonical_symbol("symbol")).alias("_first_symbol"), F.max(canonical_symbol("symbol")).alias("_last_symbol"),
    ).withColumn("_price", floor_div("_weighted", "_priced_qty"))
    in_time = Window.partitionBy("trade_date", "token").orderBy("bucket")
    apart = F.col("bucket") > F.lag("bucket").over(in_time) + F.expr(f"INTERVAL {EPISODE_GAP}")
    begins = minutes.withColumn("_begins", F.coalesce(apart, F.lit(True)).cast("long"))
    numbered = begins.withColumn("episode_no", F.sum("_begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = numbered.groupBy("trade_date", "token", "episode_no").agg(
        F.min("_first_symbol").alias("_first_symbol"), F.max("_last_symbol").alias("_last_symbol"),
        F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"), F.sum("n_alerts").alias("n_alerts"),
        *[F.sum(name).alias(f"_{name}") for name in sums],
        # The most trades; of equals the earliest.
        F.max_by("bucket", F.struct("row_count", -F.unix_micros("bucket"))).alias("peak_bucket"),
        F.min_by("_price", "bucket").alias("first_price"), F.max_by("_price", "bucket").alias("last_price"),
    )
    return episodes.select(
        "trade_date", "token", "episode_no", F.when(F.col("_first_symbol") == F.col("_last_symbol"), F.col("_first_symbol")).alias("symbol"),
        "first_bucket", "last_bucket", "n_alerts", *[F.col(f"_{name}").alias(name) for name in sums], "peak_bucket", "first_price", "last_price",
    )
