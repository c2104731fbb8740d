"""Hand-computed cases: price sheet, what follows an alert, lead times, factors, stored against rebuilt bars.

All instruments, prices and times are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import alerts as al
from tickwatch.operators import history as hs
from tickwatch.operators import prices
from tickwatch.schemas import ALERT_LOG_COLUMNS

TICKS = "source_file string, trade_date date, stream_id int, seq long, msg_type string, token long, side string, price long, qty long, ts timestamp"
ALERTS = "trade_date date, stream_id int, bucket timestamp, token long, symbol string"
DAY, NEXT = dt.date(2020, 10, 29), dt.date(2020, 10, 30)


def at(day, clock):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def trade(day, clock, seq, price, qty, stream=1, token=101):
    return (f"{day}-{stream}", day, stream, seq, "T", token, None, price, qty, at(day, clock))


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [
        trade(DAY, "09:15:10", 1, 100, 2),
        trade(DAY, "09:15:10", 1, 90, 1, stream=2),  # same time: the higher stream is later
        trade(DAY, "09:16:00", 2, 120, None),
        trade(DAY, "09:20:59", 3, 110, 4),
        trade(DAY, "09:21:00", 4, 130, 1),
        trade(DAY, "09:50:00", 5, None, 9),  # no price
        trade(NEXT, "09:15:00", 1, 143, 1),
        trade(NEXT, "09:15:00", 2, 7, 1, token=999),  # not in the master
    ]
    return spark.createDataFrame(rows, TICKS)


def test_price_sheet(spark, ticks):
    master = spark.createDataFrame([(101, " aaa", "EQ")], "token long, symbol string, series string")
    got = [tuple(r) for r in prices.daily_price_summary(ticks, master).orderBy("trade_date").collect()]
    # Turnover 200 + 90 + 440 + 130 over 17 shares.
    assert got[0] == (DAY, 101, "AAA", 100, 130, 90, 130, 50, 6, 17, 860, None, None)
    assert got[1][:12] == (NEXT, 101, "AAA", 143, 143, 143, 143, 143, 1, 1, 143, 130)
    assert got[1][12] == pytest.approx(0.1) and len(got) == 2


def test_what_follows_an_alert(spark, ticks):
    alerts = spark.createDataFrame([(DAY, 1, at(DAY, "09:15"), 101, "AAA"), (DAY, 1, at(DAY, "09:15"), 555, "ZZZ")], ALERTS)
    rows = prices.alert_follow_through(alerts, ticks).collect()
    got = {(r.token, r.horizon): (r.price_at, r.price_after, r.trades_after, r.qty_after) for r in rows}
    # Five minutes from 09:16:00 end before 09:21:00.
    assert got[101, 5] == (90, 110, 2, 4)
    assert got[101, 15] == got[101, 30] == (90, 130, 3, 5)
    assert got[555, 5] == (None, None, 0, 0) and len(rows) == 6


def log_row(clock, batch=1, stream=1, buys=3, sells=2, day=DAY):
    values = {
        "bucket": at(day, clock), "token": 101, "row_count": 30, "sum_qty": 100, "qty_weighted_price": 5, "symbol": "AAA",
        "row_count_buy": buys, "row_count_sell": sells, "normean_quantity": 10, "normean_trd": 1,
        "trade_date": day, "stream_id": stream, "batch_id": batch,
    }
    return tuple(values[c] for c in ALERT_LOG_COLUMNS)


@pytest.fixture(scope="module")
def log(spark):
    kinds = {"bucket": "timestamp", "symbol": "string", "trade_date": "date", "stream_id": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in ALERT_LOG_COLUMNS)
    rows = [log_row("09:15"), log_row("09:15"), log_row("09:20", stream=2), log_row("09:20"), log_row("09:31"), log_row("09:40", buys=8, sells=0),
            log_row("09:15", day=NEXT)]
    return spark.createDataFrame(rows, schema)


def test_lead_times(log):
    rows = hs.alert_lead_time(log).orderBy("bucket", "stream_id").collect()
    assert [(r.minutes_since_first, r.minutes_since_previous) for r in rows] == [(0, None), (5, 5), (5, 5), (16, 11), (25, 9), (0, None)]


def test_factors_on_the_watchlist(log):
    rows = hs.watchlist_buy_sell(log).orderBy("bucket").collect()
    assert [(r.repeat, r.factor_buy, r.factor_buy_so_far) for r in rows] == [(4, 2.5, 1.5), (5, 2.5, 2.5)]


def test_stored_and_rebuilt_bars(spark):
    columns = "trade_date date, stream_id int, bucket timestamp, token long, row_count long, sum_qty long, qty_weighted_price long, row_count_buy long, row_count_sell long"
    bar = lambda token, price, trades=1: (DAY, 1, at(DAY, "09:15"), token, trades, 5, price, 1, 1)
    stored = [(*bar(1, 10), 1), (*bar(2, 9), 2), (*bar(3, 9), 1), (*bar(4, None), 1), (*bar(5, None), 2), (*bar(6, 10), 1), (*bar(8, 10, 2), 1)]
    rebuilt = [bar(1, 10), bar(2, 10), bar(3, 10), bar(4, None), bar(5, 10), bar(7, 10), bar(8, 10)]
    got = hs.reconcile_bars(spark.createDataFrame(stored, columns + ", n_parts long"), spark.createDataFrame(rebuilt, columns))
    assert {r.token: r.status for r in got.collect()} == {3: "changed", 5: "changed", 6: "extra", 7: "missing", 8: "changed"}


def test_counts_under_other_settings(spark):
    columns = "trade_date date, bucket timestamp, token long, symbol string, row_count long, sum_qty long"
    bars = spark.createDataFrame([(DAY, at(DAY, f"09:1{n}"), 101, "AAA", 25, 100) for n in range(5)], columns)
    baseline = spark.createDataFrame([("AAA", 10, 10)], "symbol string, normean_quantity long, normean_trd long")
    rows = al.count_under_settings(bars, baseline, (2, 3), (20, 30)).orderBy(F.col("min_trades")).collect()
    # Twice the normal 10 trades is passed, three times is not; only the fourth and fifth alerts are listed.
    assert [tuple(r) for r in rows] == [(DAY, 2, 20, 5, 1, 2, 1), (DAY, 2, 30, 5, 1, 0, 0)]
