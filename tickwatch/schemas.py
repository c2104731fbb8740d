"""Explicit schemas of the tick layouts and the stored results.

Dump files have no header and are addressed by position, so every reader
declares its schema instead of inferring one per file.
"""

from pyspark.sql import types as T

# Raw dump line: 12 fields, positions 0-11.
RAW_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("r1", T.StringType()),
        T.StructField("r2", T.StringType()),
        T.StructField("r3", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("msg_type", T.StringType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("c2", T.StringType()),
        T.StructField("c3", T.StringType()),
        T.StructField("c4", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("qty", T.LongType()),
    ]
)

# Cleansed dump line: 8 fields; the time is text with up to nanosecond digits.
CLEAN_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_type", T.StringType()),
        T.StructField("c2", T.StringType()),
        T.StructField("c3", T.StringType()),
        T.StructField("c4", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("ts", T.StringType()),
    ]
)

# Columns of a normalised tick, the input of every bar operator.
TICK_COLUMNS = [
    "source_file",
    "trade_date",
    "stream_id",
    "seq",
    "msg_type",
    "token",
    "side",
    "price",
    "qty",
    "ts",
]

# Measures of a bar, in the order the bar history stores them.
BAR_MEASURES = ["row_count", "sum_qty", "qty_weighted_price", "row_count_buy", "row_count_sell"]

# A bar as reported: keys, symbol, measures.
BAR_COLUMNS = ["trade_date", "stream_id", "bucket", "token", "symbol", *BAR_MEASURES]

# An alert: the bar plus the per-bar baseline it was compared with.
ALERT_COLUMNS = [*BAR_COLUMNS, "normean_quantity", "normean_trd"]

# A watchlist row: the alert plus its running repeat count and quantity ratio.
WATCHLIST_COLUMNS = [*ALERT_COLUMNS, "repeat", "ratio_qty"]

# Layout of the stored bar history (one row per bar and batch).
BAR_LOG_COLUMNS = [
    "bucket",
    "token",
    "row_count",
    "sum_qty",
    "qty_weighted_price",
    "symbol",
    "row_count_buy",
    "row_count_sell",
    "trade_date",
    "stream_id",
    "batch_id",
]

# Layout of the stored alert log.
ALERT_LOG_COLUMNS = [
    "bucket",
    "token",
    "row_count",
    "sum_qty",
    "qty_weighted_price",
    "symbol",
    "row_count_buy",
    "row_count_sell",
    "normean_quantity",
    "normean_trd",
    "trade_date",
    "stream_id",
    "batch_id",
]
