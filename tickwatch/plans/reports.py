"""Bar, alert and watchlist reports over a folder of stored tick tables.

Each function takes a session and the folder holding the tables
(``clean_ticks``, ``token_master``, ``norm_baseline`` ...) and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import file_trade_date
from tickwatch.operators import alerts as al
from tickwatch.operators import bars as br
from tickwatch.operators import calendar as cal
from tickwatch.operators import dimensions as dm
from tickwatch.operators import prices, tape
from tickwatch.operators.lines import normalise_clean_lines, typed_clean_lines
from tickwatch.sources.tables import read_table


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_clean_lines(read_table(spark, tables_dir, "clean_ticks"))


def _groups(spark: SparkSession, tables_dir: str, width: int = 1, msg_type: str | None = None) -> DataFrame:
    """Bar measures, of one message type only if it is given; the scan then leaves out the others."""
    lines = read_table(spark, tables_dir, "clean_ticks")
    if msg_type:
        lines = lines.where(F.col("msg_type") == msg_type)
    return br.bar_groups(normalise_clean_lines(lines), width)


def _latest(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    return br.latest_buckets_of_lines(typed_clean_lines(read_table(spark, tables_dir, "clean_ticks")), width)


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_master")


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "norm_baseline")


def trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute trade count, quantity, notional and floored VWAP per file and instrument."""
    return br.trade_bars(_groups(spark, tables_dir, msg_type="T"), _master(spark, tables_dir))


def buy_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buy orders per file, one-minute bucket and instrument."""
    return br.order_counts(_groups(spark, tables_dir, msg_type="N"), _master(spark, tables_dir), "B")


def sell_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sell orders per file, one-minute bucket and instrument."""
    return br.order_counts(_groups(spark, tables_dir, msg_type="N"), _master(spark, tables_dir), "S")


def bars(spark: SparkSession, tables_dir: str, width: int) -> DataFrame:
    """Complete bars of the given width, open or closed."""
    return br.report_bars(br.complete_bars(_groups(spark, tables_dir, width), _master(spark, tables_dir)))


def bars_1min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete one-minute bars per file and instrument."""
    return bars(spark, tables_dir, 1)


def bars_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete five-minute bars per file and instrument."""
    return bars(spark, tables_dir, 5)


def bars_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three one-minute bars of each stream file."""
    return br.first_bars(bars_1min(spark, tables_dir), 3)


def closed_bars(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """Bars with each file's newest, still-open bucket held back."""
    groups = _groups(spark, tables_dir, width)
    return br.report_bars(br.closed_bars(groups, _master(spark, tables_dir)))


def closed_bars_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars older than the newest bucket of every class in their file."""
    groups = _groups(spark, tables_dir, 1)
    return br.report_bars(br.closed_bars_per_class(groups, _master(spark, tables_dir), _latest(spark, tables_dir)))


def cross_stream_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per day and instrument merged across streams."""
    return br.cross_stream_bars(_groups(spark, tables_dir, 1), _master(spark, tables_dir))


def latest_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest one-minute bucket per file, overall and per class."""
    return _latest(spark, tables_dir)


def surge_alerts_3x(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """Closed bars with more than three times the normal per-bar trade count."""
    closed = br.closed_bars(_groups(spark, tables_dir, width), _master(spark, tables_dir))
    return al.surge_alerts(closed, dm.scaled_baseline(_baseline(spark, tables_dir), width))


def surge_alerts_3x_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-times surge alerts on closed five-minute bars."""
    return surge_alerts_3x(spark, tables_dir, 5)


def surge_alerts_2x(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """Variant alerts: per-class hold-back, doubled baseline, no zero guard."""
    closed = br.closed_bars_per_class(_groups(spark, tables_dir, width), _master(spark, tables_dir), _latest(spark, tables_dir, width))
    doubled = dm.scaled_baseline(_baseline(spark, tables_dir), width, doubled=True)
    return al.surge_alerts(closed, doubled, multiple=1, zero_guard=False)


def watchlist(spark: SparkSession, tables_dir: str, width: int = 1) -> DataFrame:
    """Daily watchlist on three-times alerts of the given width."""
    return al.watchlist(surge_alerts_3x(spark, tables_dir, width))


def watchlist_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily watchlist on five-minute alerts."""
    return watchlist(spark, tables_dir, 5)


def load_token_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable tokens with their canonical symbol and series."""
    return dm.usable_token_master(_master(spark, tables_dir))


def token_master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with no symbol, several symbols, or repeated rows."""
    return dm.token_master_conflicts(_master(spark, tables_dir))


def scaled_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar baseline for one- and five-minute bars."""
    return dm.scaled_baselines(_baseline(spark, tables_dir), (1, 5))


def doubled_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubled per-bar baseline of the variant rule, for both widths."""
    return dm.scaled_baselines(_baseline(spark, tables_dir), (1, 5), doubled=True)


def baseline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each instrument has a usable, non-zero baseline."""
    return dm.baseline_coverage(_master(spark, tables_dir), _baseline(spark, tables_dir))


def _trades_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_clean_lines(read_table(spark, tables_dir, "clean_ticks").where(F.col("msg_type") == "T"))


def daily_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day price sheet per instrument."""
    return prices.daily_price_summary(_trades_only(spark, tables_dir), _master(spark, tables_dir))


def alert_follow_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and trading 5, 15 and 30 minutes after each three-times surge alert."""
    return prices.alert_follow_through(surge_alerts_3x(spark, tables_dir), _trades_only(spark, tables_dir))


def _on_trading_days(spark: SparkSession, tables_dir: str, table: DataFrame) -> DataFrame:
    """Cleansed lines of days on which the exchange trades, as typed ticks."""
    days = cal.trading_days(cal.file_dates(table), read_table(spark, tables_dir, "holiday_list"))
    return cal.on_trading_days(normalise_clean_lines(table), days)


def minute_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even one-minute prices of every instrument, for charts and indicators."""
    trades = read_table(spark, tables_dir, "clean_ticks").where(F.col("msg_type") == "T")
    return prices.minute_price_series(_on_trading_days(spark, tables_dir, trades), _master(spark, tables_dir))


def consolidated_tape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trading day's trades of all streams in one order of time, with the instrument's running figures."""
    trades = read_table(spark, tables_dir, "clean_ticks").where(F.col("msg_type") == "T")
    return tape.consolidated_tape(_on_trading_days(spark, tables_dir, trades), _master(spark, tables_dir))


def time_of_day_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute bars that surge against the instrument's usual trading at that time of the day."""
    ticks, past = (_on_trading_days(spark, tables_dir, read_table(spark, tables_dir, name)) for name in ("clean_ticks", "bar_log_ticks"))
    bars = br.closed_bars(br.bar_groups(ticks, 1), _master(spark, tables_dir))
    return al.time_of_day_surges(bars, past, dm.scaled_baseline(read_table(spark, tables_dir, "norm_baseline"), 1))


# Alert settings that the backtest tries, in every combination.
TRIED_WIDTHS = (1, 5)
TRIED_MULTIPLIERS = (2, 3, 4, 5)
TRIED_MIN_TRADES = (20, 30)


def alert_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and watchlist entries that other alert settings would have given, per day and setting."""
    counts = None
    for width in TRIED_WIDTHS:
        closed = br.closed_bars(_groups(spark, tables_dir, width), _master(spark, tables_dir))
        per_bar = dm.scaled_baseline(_baseline(spark, tables_dir), width)
        part = al.count_under_settings(closed, per_bar, TRIED_MULTIPLIERS, TRIED_MIN_TRADES).withColumn("width", F.lit(width))
        counts = part if counts is None else counts.unionByName(part)
    settings = read_table(spark, tables_dir, "clean_ticks").select(file_trade_date("source_file").alias("trade_date")).distinct()
    for name, values in (("width", TRIED_WIDTHS), ("multiplier", TRIED_MULTIPLIERS), ("min_trades", TRIED_MIN_TRADES)):
        settings = settings.withColumn(name, F.explode(F.array(*[F.lit(value) for value in values])))
    figures = ["n_alerts", "n_alert_tokens", "n_watchlist", "n_watchlist_tokens"]
    return settings.join(counts, settings.columns, "left").select(*settings.columns, *figures).fillna(0, figures)
