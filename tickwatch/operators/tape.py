"""The consolidated tape: every trade of a day, of all streams and instruments, in one order of time.

Positions and running totals depend on all trades before, of the day or of the instrument.  A window over a whole day would be one
task, and one instrument may hold much of a day's trading.  So each running value is worked out within
a second of the day, or a minute of an instrument, and what earlier seconds or minutes add to it comes from a small table
with one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import floor_div, notional
from tickwatch.functions.numeric import NOTIONAL_TYPE
from tickwatch.operators.bars import is_trade
from tickwatch.operators.dimensions import usable_token_master
from tickwatch.operators.joins import join_dimension
from tickwatch.operators.lines import timed

TAPE_ORDER = ["ts", "stream_id", "seq"]
INSTRUMENT, MINUTE, SECOND = ["trade_date", "token"], ["trade_date", "token", "minute"], ["trade_date", "second"]


def _direction(now: Column | str, before: Column | str) -> Column:
    """1 for a higher price, -1 for a lower one, null for the same or an unknown one."""
    now, before = (F.col(c) if isinstance(c, str) else c for c in (now, before))
    return F.when(now > before, 1).when(now < before, -1)


def _with_running_values(trades: DataFrame) -> DataFrame:
    """Add the day's quantity and turnover of the instrument so far, and where its price last went."""
    inside = Window.partitionBy(*MINUTE).orderBy(*TAPE_ORDER)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    moved = trades.withColumn("moved", _direction("price", F.lag("price").over(inside)))
    moved = moved.withColumns({
        "qty_inside": F.sum("qty").over(so_far),
        "turnover_inside": F.sum(notional("price", "qty")).over(so_far),
        "moved": F.last("moved", ignorenulls=True).over(so_far),
    })
    at = F.struct(*TAPE_ORDER)
    minutes = moved.groupBy(*MINUTE).agg(
        F.sum("qty").alias("qty"), F.sum(notional("price", "qty")).alias("turnover"),
        F.min_by("price", at).alias("first_price"), F.max_by("price", at).alias("last_price"), F.max_by("moved", at).alias("moved"),
    )
    in_time = Window.partitionBy(*INSTRUMENT).orderBy("minute")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("price_before", F.lag("last_price").over(in_time))
    # A minute at one price moves only against the minute before.
    minutes = minutes.withColumn("moved", F.coalesce("moved", _direction("first_price", "price_before")))
    carried = minutes.select(
        *MINUTE, "price_before", F.last("moved", ignorenulls=True).over(earlier).alias("moved_before"),
        F.coalesce(F.sum("qty").over(earlier), F.lit(0)).alias("qty_before"),
        F.coalesce(F.sum("turnover").over(earlier), F.lit(0)).alias("turnover_before"),
    )
    return moved.join(carried, MINUTE).withColumns({
        "direction": F.coalesce("moved", _direction("price", "price_before"), "moved_before", F.lit(0)),
        "day_qty": F.col("qty_before") + F.col("qty_inside"),
        "day_turnover": (F.col("turnover_before") + F.col("turnover_inside")).cast(NOTIONAL_TYPE),
    })


def _with_position(rows: DataFrame, trades: DataFrame) -> DataFrame:
    """Add each row's place among all ``trades`` of the day; ``rows`` are the same trades with more columns."""
    seconds = trades.groupBy(*SECOND).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("trade_date").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.select(*SECOND, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*SECOND).orderBy(*TAPE_ORDER))
    return rows.withColumn("inside", inside).join(before, SECOND).withColumn("position", F.col("before") + F.col("inside"))


def consolidated_tape(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """One row per trade with a time, a price, a quantity and a usable token.

    ``position`` numbers a day's trades by ``ts``, ``stream_id`` and ``seq``.  ``day_qty`` and ``day_price`` (floored) are the instrument's
    quantity and average price so far; ``direction`` is 1 or -1 as the last different price before was lower or higher, 0 if
    there was none.
    """
    trades = timed(ticks).where(is_trade() & F.col("price").isNotNull() & F.col("qty").isNotNull())
    trades = join_dimension(trades, usable_token_master(master).select("token", "symbol"), "token")
    trades = trades.select("trade_date", "stream_id", "seq", "ts", "token", "symbol", "price", "qty")
    trades = trades.withColumns({"second": F.unix_seconds("ts"), "minute": F.floor(F.unix_seconds("ts") / 60)})
    return _with_position(_with_running_values(trades), trades).select(
        "trade_date", "position", "stream_id", "seq", "ts", "token", "symbol", "price", "qty", "direction",
        "day_qty", floor_div("day_turnover", "day_qty").alias("day_price"),
    )
