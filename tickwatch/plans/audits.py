"""Calendar, history-log, replication and data-quality reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import bars as br
from tickwatch.operators import calendar as cal
from tickwatch.operators import dimensions as dm
from tickwatch.operators import history as hs
from tickwatch.operators import lateness
from tickwatch.operators import quality as qa
from tickwatch.operators import replication as rp
from tickwatch.operators.alerts import surge_alerts
from tickwatch.operators.lines import (
    cleanse_raw_lines,
    normalise_clean_lines,
    normalise_raw_lines,
    typed_raw_lines,
)
from tickwatch.sources.tables import read_table

# Defaults of the parameterised reports.
SNAPSHOT_DAY = "2023-12-13"
SCAN_DAY = "20231227"
EXTRACT_AS_OF = "2024-01-03 12:00:00"
EXPIRE_AS_OF = "2024-01-06"
KEEP_DAYS = 3


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def normalise_clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed tick files as typed ticks with token, side, day and stream."""
    return normalise_clean_lines(_t(spark, tables_dir, "clean_ticks")).select(
        "source_file", "trade_date", "stream_id", "seq", "msg_type", "token", "side", "price", "qty", "ts"
    )


def normalise_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed raw dump lines as typed ticks."""
    return normalise_raw_lines(_t(spark, tables_dir, "raw_ticks"))


def cleanse_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump lines with copies, modify messages and unused fields removed."""
    return cleanse_raw_lines(_t(spark, tables_dir, "raw_ticks"))


def day_file_scan(spark: SparkSession, tables_dir: str, day: str = SCAN_DAY) -> DataFrame:
    """Ticks of one day's cleansed files only, all streams together."""
    pattern = rf"^DUMP_{day}_\d{{6}}\.csv_Clean$"
    clean = _t(spark, tables_dir, "clean_ticks").where(
        # The plain beginning reaches the Parquet scan, which then skips the other days.
        F.col("source_file").startswith(f"DUMP_{day}_") & F.col("source_file").rlike(pattern)
    )
    return normalise_clean_lines(clean).select(
        "source_file", "trade_date", "stream_id", "seq", "msg_type", "token", "side", "price", "qty", "ts"
    )


def malformed_tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed raw lines that cannot feed bars, with the reason."""
    return qa.malformed_lines(_t(spark, tables_dir, "raw_ticks"))


def unknown_token_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and token: lines of instruments the master cannot name."""
    ticks = normalise_raw_lines(_t(spark, tables_dir, "raw_ticks"))
    return qa.unknown_token_summary(qa.unknown_token_lines(ticks, _t(spark, tables_dir, "token_master")))


def token_stream_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams carrying each instrument per day."""
    return qa.token_stream_map(normalise_clean_lines(_t(spark, tables_dir, "clean_ticks")))


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday dates parsed from the free-text list."""
    return cal.holiday_calendar(_t(spark, tables_dir, "holiday_list"))


def trading_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each tick file date is a trading day."""
    dates = cal.file_dates(_t(spark, tables_dir, "clean_ticks"), _t(spark, tables_dir, "raw_ticks"))
    return cal.trading_days(dates, _t(spark, tables_dir, "holiday_list"))


def derive_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal daily trades and quantity per symbol from the cleansed tick history."""
    clean = _t(spark, tables_dir, "clean_ticks")
    days = cal.trading_days(cal.file_dates(clean), _t(spark, tables_dir, "holiday_list"))
    return dm.derive_baseline(normalise_clean_lines(clean), _t(spark, tables_dir, "token_master"), days)


def merge_bar_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial bars merged into one bar each."""
    return hs.merge_bar_log(_t(spark, tables_dir, "bar_log"))


def alerts_from_bar_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-times surge rule re-run over the merged bar history."""
    merged = hs.merge_bar_log(_t(spark, tables_dir, "bar_log"))
    baseline = dm.scaled_baseline(_t(spark, tables_dir, "norm_baseline"), 1)
    return surge_alerts(merged, baseline)


def bar_log_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed rows and split bars in the bar history per day and stream."""
    return hs.bar_log_replays(_t(spark, tables_dir, "bar_log"))


def daily_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per instrument and day from the alert log."""
    return hs.daily_repeats(_t(spark, tables_dir, "alert_log"))


def running_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running repeat count as of each stored alert."""
    return hs.running_repeats(_t(spark, tables_dir, "alert_log"))


def buy_sell_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy/sell pressure over each instrument's alerts of the day."""
    return hs.buy_sell_factor(_t(spark, tables_dir, "alert_log"))


def watchlist_from_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily watchlist rebuilt from the stored alert log."""
    return hs.watchlist_from_alert_log(_t(spark, tables_dir, "alert_log"))


def duplicate_replica_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines in the raw replica per file."""
    return rp.duplicate_replica_rows(_t(spark, tables_dir, "raw_ticks"))


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last complete line and last sequence number per dump file."""
    return rp.high_water_marks(_t(spark, tables_dir, "raw_ticks"))


def incremental_extract(spark: SparkSession, tables_dir: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Lines of each dump file past its replication cursor."""
    return rp.incremental_extract(_t(spark, tables_dir, "raw_ticks"), _t(spark, tables_dir, "replica_increments"), as_of)


def replication_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing line ranges per dump file, and whether a failed fetch explains them."""
    return rp.replication_gaps(_t(spark, tables_dir, "raw_ticks"), _t(spark, tables_dir, "replica_increments"))


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between event time and fetch per dump file."""
    return rp.replication_lag(_t(spark, tables_dir, "raw_ticks"), _t(spark, tables_dir, "replica_increments"))


def sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps in exchange sequence numbers per dump file."""
    return rp.sequence_gaps(_t(spark, tables_dir, "raw_ticks"))


def feed_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts, instruments and time range per day and stream."""
    return rp.feed_daily_summary(typed_raw_lines(_t(spark, tables_dir, "raw_ticks")))


def expired_partitions(spark: SparkSession, tables_dir: str, as_of: str = EXPIRE_AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Replica partitions older than the retention window, with their lines."""
    return rp.partitions_to_expire(_t(spark, tables_dir, "raw_ticks"), as_of, keep_days)



def late_ticks_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines a per-file streaming clock drops as late, found in one batch pass."""
    return lateness.late_lines(normalise_clean_lines(_t(spark, tables_dir, "clean_ticks")), 1)


def closed_bars_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job's closed one-minute bars, rebuilt in one batch pass (late lines left out)."""
    ticks = lateness.on_time_lines(normalise_clean_lines(_t(spark, tables_dir, "clean_ticks")), 1)
    closed = br.closed_bars(br.bar_groups(ticks, 1), _t(spark, tables_dir, "token_master"))
    return br.report_bars(closed)


def bar_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that are missing, extra or changed against bars rebuilt from the ticks of their days."""
    ticks = normalise_clean_lines(_t(spark, tables_dir, "bar_log_ticks"))
    rebuilt = br.closed_bars(br.bar_groups(ticks, 1), _t(spark, tables_dir, "token_master"))
    return hs.reconcile_bars(hs.merge_bar_log(_t(spark, tables_dir, "bar_log")), rebuilt)


def watchlist_buy_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist of the stored alerts with each instrument's buy/sell factor."""
    return hs.watchlist_buy_sell(_t(spark, tables_dir, "alert_log"))


def alert_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes since the first and the previous alert of the instrument that day."""
    return hs.alert_lead_time(_t(spark, tables_dir, "alert_log"))


def surge_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts of each instrument joined into episodes."""
    return hs.surge_episodes(_t(spark, tables_dir, "alert_log"))
