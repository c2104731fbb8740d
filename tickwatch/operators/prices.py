"""Prices per instrument: the day's price sheet, and what followed each surge alert.

Trades are reduced to one row per instrument and day, or minute, before anything else looks at
them, so later joins and windows see at most the minutes of a session, however much an instrument trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import bucket_start, floor_div, notional
from tickwatch.functions.numeric import NOTIONAL_TYPE
from tickwatch.operators.bars import is_trade
from tickwatch.operators.dimensions import usable_token_master
from tickwatch.operators.joins import join_dimension
from tickwatch.operators.lines import timed

# Minutes after an alert at which its instrument is looked at again.
HORIZONS = (5, 15, 30)


def _trades(ticks: DataFrame) -> DataFrame:
    return timed(ticks).where(is_trade() & F.col("token").isNotNull())


def _trade_order() -> Column:
    """Order of trades over all streams; null, and so left out, for a trade without a price."""
    return F.when(F.col("price").isNotNull(), F.struct("ts", "stream_id", "seq"))


def _change(now: str, before: str) -> Column:
    """Relative change of a price; null when either price is unknown or the earlier one is 0."""
    return F.col(now) / F.nullif(F.col(before), F.lit(0)) - 1


def daily_price_summary(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """Open, high, low, close, average price, quantity, turnover and change, per day and usable token.

    A day whose trades all lack a price has null prices, and the close before it stays the previous one.
    """
    per_day = _trades(ticks).groupBy("trade_date", "token").agg(
        F.min_by("price", _trade_order()).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", _trade_order()).alias("close_price"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("sum_qty"),
        F.coalesce(F.sum(notional("price", "qty")), F.lit(0)).cast(NOTIONAL_TYPE).alias("turnover"),
    )
    named = join_dimension(per_day, usable_token_master(master).select("token", "symbol"), "token")
    earlier_days = Window.partitionBy("token").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    priced = named.withColumn("previous_close", F.last("close_price", ignorenulls=True).over(earlier_days))
    return priced.select(
        "trade_date", "token", "symbol", "open_price", "high_price", "low_price", "close_price",
        floor_div("turnover", "sum_qty").alias("qty_weighted_price"), "row_count", "sum_qty", "turnover",
        "previous_close", _change("close_price", "previous_close").alias("price_change"),
    )


# The session runs from 09:15 to 15:30.
SESSION_START, SESSION_MINUTES = "09:15:00", 375


def minute_price_series(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """Prices of every minute of the session, for each day and usable token with a priced trade in it; quiet minutes repeat the last price.

    Minutes before the day's first trade have no price.
    """
    opens = F.to_timestamp(F.concat_ws(" ", "trade_date", F.lit(SESSION_START)))
    minute = F.floor((F.unix_micros("ts") - F.unix_micros(opens)) / 60_000_000)
    traded = _trades(ticks).where(F.col("price").isNotNull()).withColumn("minute", minute).where(F.col("minute").between(0, SESSION_MINUTES - 1))
    minutes = traded.groupBy("trade_date", "token", "minute").agg(
        F.min_by("price", _trade_order()).alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", _trade_order()).alias("close_price"), F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("qty"), F.lit(0)).alias("sum_qty"),
    )
    # One row per instrument and day, with its minutes, is opened into the whole session; no second look at the trades is needed.
    row = F.struct("minute", "open_price", "high_price", "low_price", "close_price", "row_count", "sum_qty")
    days = minutes.groupBy("trade_date", "token").agg(F.map_from_entries(F.collect_list(F.struct("minute", row.alias("row")))).alias("rows"))
    named = join_dimension(days, usable_token_master(master).select("token", "symbol"), "token")
    session = named.withColumn("minute", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SESSION_MINUTES - 1).cast("long")))).withColumn("row", F.try_element_at("rows", "minute"))
    so_far = Window.partitionBy("trade_date", "token").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    filled = session.withColumn("last_close", F.last("row.close_price", ignorenulls=True).over(so_far))
    price = lambda name: F.coalesce(F.col(f"row.{name}"), "last_close").alias(name)
    return filled.select(
        "trade_date", "token", F.timestamp_micros(F.unix_micros(opens) + F.col("minute") * 60_000_000).alias("bucket"), "symbol",
        *[price(name) for name in ("open_price", "high_price", "low_price", "close_price")],
        *[F.coalesce(F.col(f"row.{name}"), F.lit(0)).alias(name) for name in ("row_count", "sum_qty")],
    )


def alert_follow_through(alerts: DataFrame, ticks: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Price and trading of an alert's instrument in the minutes after it, one row per alert and horizon.

    ``alerts`` are on one-minute bars.  They end on a whole minute, so the last price and the sums of each
    minute tell all that is asked; alerts are put among those minutes and look back and ahead from there.
    """
    minutes = _trades(ticks).where(F.col("price").isNotNull()).withColumn("at", F.unix_seconds(bucket_start("ts", 1)))
    minutes = minutes.groupBy("trade_date", "token", "at").agg(
        F.max_by("price", _trade_order()).alias("price"), F.count(F.lit(1)).alias("trades"), F.sum("qty").alias("traded")
    )
    asked = alerts.select("trade_date", "token", "stream_id", "bucket", "symbol", F.unix_seconds("bucket").alias("at"))
    in_time = Window.partitionBy("trade_date", "token").orderBy("at")

    def price_after(n: int) -> Column:
        return F.last("price", ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, 60 * n))

    def total(column: str, n: int) -> Column:
        return F.coalesce(F.sum(column).over(in_time.rangeBetween(60, 60 * n)), F.lit(0))

    outcomes = [
        F.struct(
            F.lit(n).alias("horizon"), price_after(n).alias("price_after"),
            total("trades", n).alias("trades_after"), total("traded", n).alias("qty_after"),
        )
        for n in horizons
    ]
    seen = minutes.unionByName(asked, allowMissingColumns=True).withColumns({"price_at": price_after(0), "outcomes": F.array(*outcomes)})
    rows = seen.where(F.col("bucket").isNotNull()).select("*", F.inline("outcomes"))
    return rows.select(
        "trade_date", "stream_id", "bucket", "token", "horizon", "symbol", "price_at", "price_after",
        _change("price_after", "price_at").alias("price_change"), "trades_after", "qty_after",
    )
