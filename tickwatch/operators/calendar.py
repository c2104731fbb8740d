"""Exchange calendar: holidays from free text, and trading days of the tick files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import file_trade_date, parse_holiday_text, weekday_monday0


def parsed_holidays(holidays: DataFrame) -> DataFrame:
    """Every holiday row with its parsed date (NULL when the text is not a date)."""
    return holidays.withColumn("holiday_date", parse_holiday_text("holiday"))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per holiday date with the number of rows naming it (spellings of one day count together)."""
    parsed = parsed_holidays(holidays).where(F.col("holiday_date").isNotNull())
    return parsed.groupBy("holiday_date").agg(F.count(F.lit(1)).alias("n_entries"))


def unparsed_holidays(holidays: DataFrame) -> DataFrame:
    """Holiday rows that are not dates (``TBD`` and the like), kept aside for review."""
    return parsed_holidays(holidays).where(F.col("holiday_date").isNull()).drop("holiday_date")


def file_dates(*tick_tables: DataFrame) -> DataFrame:
    """Distinct trading dates named by the files of one or more tick tables.

    File names are de-duplicated before they are parsed, so the tick rows are
    only scanned for one column and combined map-side.
    """
    names = None
    for table in tick_tables:
        files = table.select("source_file").distinct()
        names = files if names is None else names.unionByName(files)
    return names.select(file_trade_date("source_file").alias("trade_date")).where(
        F.col("trade_date").isNotNull()
    ).distinct()


def trading_days(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each date: weekday (Monday 0), holiday flag, and whether the exchange trades."""
    holiday_dates = holiday_calendar(holidays).select(F.col("holiday_date").alias("trade_date"))
    flagged = dates.join(
        # A holiday list is a few dozen rows a year.
        F.broadcast(holiday_dates.withColumn("is_holiday", F.lit(True))),
        "trade_date",
        "left",
    )
    weekday = weekday_monday0("trade_date")
    is_holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    return flagged.select(
        "trade_date",
        weekday.alias("weekday"),
        is_holiday.alias("is_holiday"),
        ((weekday < 5) & ~is_holiday).alias("is_trading_day"),
    )


def on_trading_days(ticks: DataFrame, days: DataFrame) -> DataFrame:
    """Only the tick rows of trading days (ticks need ``trade_date``)."""
    trading = days.where(F.col("is_trading_day")).select("trade_date")
    return ticks.join(F.broadcast(trading), "trade_date", "left_semi")
