"""One- and five-minute bars per stream file and instrument.

Every bar measure comes out of a single conditional aggregation over the
ticks, grouped by ``(source_file, bucket, token)``: trades, traded quantity,
exact notional, new buy orders and new sell orders.  Spark combines it
map-side before the shuffle, so only one row per group and task crosses the
network, however skewed the instruments are.  The per-file "newest bucket"
that decides which bars are closed is a second, tiny aggregate over those
groups; its exchange is shared with the bars.

A bar exists only when it has at least one trade, one new buy and one new sell
order, and its token names exactly one instrument.  The volume-weighted price
is floored: ``notional // sum_qty``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import bucket_start, check_width, floor_div, notional
from tickwatch.functions.numeric import NOTIONAL_TYPE
from tickwatch.operators.dimensions import usable_token_master
from tickwatch.operators.joins import join_dimension, join_per_file
from tickwatch.operators.lines import timed
from tickwatch.schemas import BAR_COLUMNS

FILE_KEYS = ["source_file", "trade_date", "stream_id"]
GROUP_KEYS = [*FILE_KEYS, "bucket", "token"]



def is_trade() -> Column:
    return F.col("msg_type") == F.lit("T")


def is_new_order(side: str) -> Column:
    return (F.col("msg_type") == F.lit("N")) & (F.col("side") == F.lit(side))


def bar_groups(ticks: DataFrame, width: int = 1) -> DataFrame:
    """Measures of every ``(file, bucket, token)`` seen among timed lines.

    Groups of every message type and of unreadable tokens are kept (with zero
    counts) because any timed line moves its file's newest bucket.
    """
    check_width(width)
    lines = timed(ticks).withColumn("bucket", bucket_start("ts", width))
    return lines.groupBy(*GROUP_KEYS).agg(
        F.count(F.when(is_trade(), F.lit(1))).alias("row_count"),
        F.coalesce(F.sum(F.when(is_trade(), F.col("qty"))), F.lit(0)).alias("sum_qty"),
        F.sum(F.when(is_trade(), notional("price", "qty"))).cast(NOTIONAL_TYPE).alias("notional"),
        F.count(F.when(is_new_order("B"), F.lit(1))).alias("row_count_buy"),
        F.count(F.when(is_new_order("S"), F.lit(1))).alias("row_count_sell"),
    )


def with_vwap(bars: DataFrame) -> DataFrame:
    """Add the floored volume-weighted price; NULL when no quantity traded."""
    return bars.withColumn("qty_weighted_price", floor_div("notional", "sum_qty"))


def name_tokens(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Keep groups of usable tokens and attach their canonical symbol."""
    usable = usable_token_master(master).select("token", "symbol")
    return join_dimension(groups.where(F.col("token").isNotNull()), usable, "token")


def complete_bars(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Bars with at least one trade, one new buy and one new sell, of a usable token."""
    complete = groups.where(
        (F.col("row_count") >= 1) & (F.col("row_count_buy") >= 1) & (F.col("row_count_sell") >= 1)
    )
    return with_vwap(name_tokens(complete, master))


def latest_buckets(groups: DataFrame) -> DataFrame:
    """Newest bucket of each file, overall and per class (trades, new buys, new sells)."""
    return groups.groupBy(*FILE_KEYS).agg(
        F.max("bucket").alias("latest_bucket"),
        F.max(F.when(F.col("row_count") > 0, F.col("bucket"))).alias("latest_trade_bucket"),
        F.max(F.when(F.col("row_count_buy") > 0, F.col("bucket"))).alias("latest_buy_bucket"),
        F.max(F.when(F.col("row_count_sell") > 0, F.col("bucket"))).alias("latest_sell_bucket"),
    )


def latest_buckets_of_lines(ticks: DataFrame, width: int = 1) -> DataFrame:
    """``latest_buckets`` straight from the lines: copies cannot change a maximum, so they need not be removed."""
    bucket = F.col("bucket")
    of = lambda condition: F.max(F.when(condition, bucket))
    return timed(ticks).withColumn("bucket", bucket_start("ts", width)).groupBy(*FILE_KEYS).agg(
        F.max(bucket).alias("latest_bucket"), of(is_trade()).alias("latest_trade_bucket"),
        of(is_new_order("B")).alias("latest_buy_bucket"), of(is_new_order("S")).alias("latest_sell_bucket"),
    )


def closed_bars(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Bars older than their file's newest bucket, which may still be filling."""
    latest = latest_buckets(groups).select("source_file", "latest_bucket")
    bars = join_per_file(complete_bars(groups, master), latest, "source_file")
    return bars.where(F.col("bucket") < F.col("latest_bucket")).drop("latest_bucket")


def closed_bars_per_class(groups: DataFrame, master: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Bars older than the newest bucket of each class in their file; the slowest class decides.

    ``latest`` may hold the files' newest buckets if they are known, or cheaper to find than from ``groups``.
    """
    latest = (latest or latest_buckets(groups)).select(
        "source_file", "latest_trade_bucket", "latest_buy_bucket", "latest_sell_bucket"
    )
    bars = join_per_file(complete_bars(groups, master), latest, "source_file")
    closed = (
        (F.col("bucket") < F.col("latest_trade_bucket"))
        & (F.col("bucket") < F.col("latest_buy_bucket"))
        & (F.col("bucket") < F.col("latest_sell_bucket"))
    )
    return bars.where(closed).drop("latest_trade_bucket", "latest_buy_bucket", "latest_sell_bucket")


def report_bars(bars: DataFrame) -> DataFrame:
    """Bars in their reported column order."""
    return bars.select(*BAR_COLUMNS)


def trade_bars(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Trade statistics per file, bucket and usable token, with the exact notional."""
    trades = with_vwap(name_tokens(groups.where(F.col("row_count") >= 1), master))
    return trades.select(
        "trade_date", "stream_id", "bucket", "token", "symbol", "row_count", "sum_qty", "qty_weighted_price", "notional"
    )


def order_counts(groups: DataFrame, master: DataFrame, side: str) -> DataFrame:
    """New orders of one side (``B`` or ``S``) per file, bucket and usable token."""
    column = {"B": "row_count_buy", "S": "row_count_sell"}[side]
    orders = name_tokens(groups.where(F.col(column) >= 1), master)
    return orders.select("trade_date", "stream_id", "bucket", "token", "symbol", column)


MERGED_COLUMNS = [
    "trade_date", "bucket", "token", "symbol", "row_count", "sum_qty", "qty_weighted_price",
    "row_count_buy", "row_count_sell", "n_streams",
]


def merge_streams(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Merge partial bars of one day, bucket and token over every stream file.

    Counts, quantity and notional are summed exactly; the three-count rule
    applies to the totals; ``n_streams`` counts the files that contributed.
    """
    contributes = (F.col("row_count") + F.col("row_count_buy") + F.col("row_count_sell")) > 0
    merged = groups.where(F.col("token").isNotNull()).groupBy("trade_date", "bucket", "token").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("sum_qty").alias("sum_qty"),
        F.sum("notional").cast(NOTIONAL_TYPE).alias("notional"),
        F.sum("row_count_buy").alias("row_count_buy"),
        F.sum("row_count_sell").alias("row_count_sell"),
        F.count(F.when(contributes, F.lit(1))).alias("n_streams"),
    )
    complete = merged.where(
        (F.col("row_count") >= 1) & (F.col("row_count_buy") >= 1) & (F.col("row_count_sell") >= 1)
    )
    return with_vwap(name_tokens(complete, master)).select(*MERGED_COLUMNS)


def cross_stream_bars(groups: DataFrame, master: DataFrame) -> DataFrame:
    """Bars per day, bucket and token merged over every stream file of the day.

    A merged bar is closed only when every file of the day has moved past its
    bucket.
    """
    day_front = latest_buckets(groups).groupBy("trade_date").agg(F.min("latest_bucket").alias("day_front"))
    bars = join_per_file(merge_streams(groups, master), day_front, "trade_date")
    return bars.where(F.col("bucket") < F.col("day_front")).select(*MERGED_COLUMNS)


def first_bars(bars: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` bars of each stream file in bucket, then token, order.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per file in each task
    before the shuffle, so a large file never lands whole in one task.
    """
    order = Window.partitionBy("trade_date", "stream_id").orderBy("bucket", "token")
    ranked = bars.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(*BAR_COLUMNS, F.col("rank").cast("int").alias("rank"))
