"""Hand-computed cases: bars, hold-back, cleansing, alerts, watchlist, merges, calendar.

All instruments, symbols, prices and times below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwatch.functions import decode_ns_since_1980, parse_holiday_text, parse_tick_text_time, parse_token
from tickwatch.operators import alerts as al
from tickwatch.operators import bars as br
from tickwatch.operators import calendar as cal
from tickwatch.operators import dimensions as dm
from tickwatch.operators import history as hs
from tickwatch.operators import replication as rp
from tickwatch.operators.lines import cleanse_raw_lines, normalise_clean_lines
from tickwatch.schemas import ALERT_LOG_COLUMNS, BAR_LOG_COLUMNS

CLEAN = "seq long, msg_type string, c2 string, c3 string, c4 string, price long, qty long, ts string, source_file string"
FILE = "DUMP_20201030_073001.csv_Clean"

# Cleansed lines of one file: orders and trades of tokens 101 and 102, then a cancel.
BOOK_LINES = [
    (1, "N", "9001", "101", "B", 1000, 10, "2020-10-30 09:15:01"),
    (2, "N", "9002", "101", "S", 1010, 5, "2020-10-30 09:15:02"),
    (3, "T", "9001", "9002", "101", 1000, 3, "2020-10-30 09:15:10"),
    (4, "N", "9003", "102", "B", 500, 7, "2020-10-30 09:15:20"),
    (5, "T", "9003", "9004", "102", 500, 7, "2020-10-30 09:15:30"),
    (7, "N", "9005", "101", "B", 1002, 4, "2020-10-30 09:15:40"),
    (8, "T", "9005", "9002", "101", 1003, 4, "2020-10-30 09:15:59.999999999"),
    (9, "T", "9001", "9006", "101", 1005, 2, "2020-10-30 09:16:00"),
    (10, "N", "9007", "101", "B", 1004, 1, "2020-10-30 09:16:10"),
    (11, "N", "9008", "101", "S", 1006, 1, "2020-10-30 09:16:20"),
    (12, "X", "9008", "101", "S", 1006, 1, "2020-10-30 09:17:00"),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([(101, "AAA", "EQ"), (102, "BBB", "EQ")], "token long, symbol string, series string")


@pytest.fixture(scope="module")
def g1(spark):
    return normalise_clean_lines(spark.createDataFrame([(*r, FILE) for r in BOOK_LINES], CLEAN))


def bar_rows(df):
    return sorted(
        (r.bucket, r.token, r.row_count, r.sum_qty, r.qty_weighted_price, r.row_count_buy, r.row_count_sell)
        for r in df.collect()
    )


def test_one_minute_bars_and_hold_back(g1, master):
    groups = br.bar_groups(g1, 1)
    expected_all = [
        (ts("2020-10-30 09:15:00"), 101, 2, 7, 1001, 2, 1),
        (ts("2020-10-30 09:16:00"), 101, 1, 2, 1005, 1, 1),
    ]
    assert bar_rows(br.complete_bars(groups, master)) == expected_all
    # The X line at 09:17 moves the file's clock, so both bars are closed.
    assert bar_rows(br.closed_bars(groups, master)) == expected_all
    # Per class, the newest sell bucket is 09:16, so only 09:15 is closed.
    assert bar_rows(br.closed_bars_per_class(groups, master)) == expected_all[:1]


def test_five_minute_bar_is_still_open(g1, master):
    groups = br.bar_groups(g1, 5)
    assert bar_rows(br.complete_bars(groups, master)) == [(ts("2020-10-30 09:15:00"), 101, 3, 9, 1002, 3, 2)]
    assert br.closed_bars(groups, master).count() == 0


def test_token_without_sell_order_has_no_bar(g1, master):
    assert br.complete_bars(br.bar_groups(g1, 1), master).where(F.col("token") == 102).count() == 0
    trades = br.trade_bars(br.bar_groups(g1, 1), master).where(F.col("token") == 102).collect()
    assert [(t.row_count, t.sum_qty, int(t.notional)) for t in trades] == [(1, 7, 3500)]


def test_copies_and_bad_lines(spark, master):
    rows = [(*r, FILE) for r in BOOK_LINES]
    # A cleansed block written twice, a line with unreadable time, an empty token, a glued field.
    rows += [rows[2], rows[2]]
    rows += [(20, "T", "1", "2", "101", 1000, 1, "not a time", FILE)]
    rows += [(21, "N", "3", "", "B", 1000, 1, "2020-10-30 09:15:30", FILE)]
    rows += [(22, "T", "4", "5", "101,1100,B,99,1", 99, 1, "2020-10-30 09:15:31", FILE)]
    ticks = normalise_clean_lines(spark.createDataFrame(rows, CLEAN))
    assert ticks.count() == len(BOOK_LINES) + 3
    groups = br.bar_groups(ticks, 1)
    assert bar_rows(br.closed_bars(groups, master))[0] == (ts("2020-10-30 09:15:00"), 101, 2, 7, 1001, 2, 1)


def test_decimal_tokens_and_text_times(spark):
    df = spark.createDataFrame(
        [(" 23418.0 ",), ("1100123456789012.0",), ("12a",), ("",), (None,), ("7.5",)], "t string"
    )
    assert [r[0] for r in df.select(parse_token("t")).collect()] == [23418, 1100123456789012, None, None, None, None]
    times = spark.createDataFrame(
        [("2023-12-25 09:16:11.520490004",), ("2023-12-25 09:16:11",), ("2023-02-30 09:00:00",), ("25/12/2023",)],
        "t string",
    )
    assert [r[0] for r in times.select(parse_tick_text_time("t")).collect()] == [
        dt.datetime(2023, 12, 25, 9, 16, 11, 520490),
        dt.datetime(2023, 12, 25, 9, 16, 11),
        None,
        None,
    ]


RAW = (
    "src_seq long, r1 string, r2 string, r3 string, seq long, msg_type string, ts_ns long, c2 string, c3 string, "
    "c4 string, price long, qty long, source_file string"
)
RAW_FILE = "DUMP_20201030_073001.DAT"
RAW_LINES = [
    (1, "0", "0", "0", 1, "N", 1288516501000000000, "9001", "101", "B", 1000, 10, RAW_FILE),
    (2, "0", "0", "0", 2, "M", 1288516502000000000, "9001", "101", "B", 1001, 10, RAW_FILE),
    (3, "0", "0", "0", 3, "T", 1288516559999999999, "9001", "9002", "101", 1000, 3, RAW_FILE),
    (4, "0", "0", "0", 4, None, 1288516560000000000, "9001", "101", "B", 1000, 1, RAW_FILE),
]


def test_cleansing_raw_lines(spark):
    raw = spark.createDataFrame(RAW_LINES + [RAW_LINES[0]], RAW)
    clean = cleanse_raw_lines(raw).orderBy("src_seq").collect()
    assert [(r.src_seq, r.ts) for r in clean] == [
        (1, dt.datetime(2020, 10, 30, 9, 15, 1)),
        (3, dt.datetime(2020, 10, 30, 9, 15, 59, 999999)),
        (4, dt.datetime(2020, 10, 30, 9, 16, 0)),
    ]
    one = spark.createDataFrame([(1388653237258846977,)], "n long").select(decode_ns_since_1980("n")).first()[0]
    assert one == dt.datetime(2024, 1, 2, 9, 0, 37, 258846)


def test_incremental_extract_past_cursor(spark):
    raw = spark.createDataFrame(RAW_LINES, RAW)
    increments = spark.createDataFrame(
        [(RAW_FILE, 1, 0, 1, ts("2020-10-30 09:20:00"), "ok"), (RAW_FILE, 2, 1, 4, ts("2020-10-30 10:00:00"), "ok")],
        "source_file string, increment_no int, start_seq long, end_seq long, fetched_at timestamp, status string",
    )
    early = rp.incremental_extract(raw, increments, "2020-10-30 09:30:00")
    assert sorted(r.src_seq for r in early.collect()) == [2, 3, 4]
    assert rp.incremental_extract(raw, increments, "2020-10-30 12:00:00").count() == 0
    # A half-written last line (no quantity yet) stays for the next fetch.
    torn = spark.createDataFrame(RAW_LINES + [(5, "0", "0", "0", 5, "T", 1288516561000000000, "1", "2", None, None, None, RAW_FILE)], RAW)
    whole = rp.incremental_extract(torn, increments, "2020-10-30 09:30:00", complete_only=True)
    assert sorted(r.src_seq for r in whole.collect()) == [2, 3, 4]


def test_gaps_and_failed_fetches(spark):
    lines = [(s, "0", "0", "0", 10 * s, "N", 1288516501000000000, "1", "101", "B", 1, 1, RAW_FILE) for s in (3, 4, 8, 9, 12)]
    raw = spark.createDataFrame(lines, RAW)
    increments = spark.createDataFrame(
        [
            (RAW_FILE, 1, 0, 2, ts("2020-10-30 09:20:00"), "failed"),
            (RAW_FILE, 2, 4, 6, ts("2020-10-30 09:21:00"), "failed"),
            (RAW_FILE, 3, 6, 7, ts("2020-10-30 09:22:00"), "failed"),
        ],
        "source_file string, increment_no int, start_seq long, end_seq long, fetched_at timestamp, status string",
    )
    gaps = sorted((g.gap_start, g.gap_end, g.n_missing, g.in_failed) for g in rp.replication_gaps(raw, increments).collect())
    # 1-2 and 5-7 are covered by failed fetches (5-7 by two touching ones); 10-11 is not.
    assert gaps == [(1, 2, 2, True), (5, 7, 3, True), (10, 11, 2, False)]
    seq_gaps = sorted((g.prev_seq, g.next_seq, g.n_skipped) for g in rp.sequence_gaps(raw).collect())
    assert seq_gaps == [(30, 40, 9), (40, 80, 39), (80, 90, 9), (90, 120, 29)]


def test_alert_and_watchlist_boundaries(spark):
    day = dt.date(2020, 10, 30)
    counts = [(15, 12, 500), (16, 18, 500), (17, 19, 500), (18, 25, 500), (19, 25, 500), (20, 20, 200), (21, 19, 500), (22, 25, 199)]
    bars = [(day, 1, dt.datetime(2020, 10, 30, 9, m), 101, "AAA", n, q, 1000, 3, 2) for m, n, q in counts]
    bars.append((dt.date(2020, 11, 2), 1, dt.datetime(2020, 11, 2, 9, 15), 101, "AAA", 25, 500, 1000, 3, 2))
    schema = (
        "trade_date date, stream_id int, bucket timestamp, token long, symbol string, row_count long, sum_qty long, "
        "qty_weighted_price long, row_count_buy long, row_count_sell long"
    )
    bars_df = spark.createDataFrame(bars, schema)
    baseline = spark.createDataFrame([("AAA", 37500, 2250), (" bbb", 10, 374)], "stock string, normean_quantity long, normean_trd long")
    scaled = dm.scaled_baseline(baseline, 1)
    assert sorted(tuple(r) for r in scaled.select("symbol", "normean_quantity", "normean_trd").collect()) == [
        ("AAA", 100, 6),
        ("BBB", 0, 0),
    ]
    alerts = al.surge_alerts(bars_df, scaled)
    # More than 3 * 6 = 18 trades: 09:17 to 09:22, and the next day's bar.
    assert alerts.count() == 7
    watch = al.watchlist(alerts).collect()
    assert [(w.bucket.minute, w.repeat, w.ratio_qty) for w in watch] == [(20, 4, 2)]
    repeats = sorted((r.trade_date, r.bucket.minute, r.repeat) for r in al.with_repeat(alerts).collect())
    assert [r[2] for r in repeats] == [1, 2, 3, 4, 5, 6, 1]
    doubled = dm.scaled_baseline(baseline, 1, doubled=True)
    zero = bars_df.withColumn("symbol", F.lit("BBB"))
    assert al.surge_alerts(zero, doubled, multiple=1, zero_guard=False).count() == bars_df.count()
    assert al.surge_alerts(zero, scaled).count() == 0


def test_buy_sell_factor(spark):
    rows = [
        (dt.datetime(2020, 10, 30, 9, 15 + i), 101, 20, 500, 1000, "AAA", 3, 2, 100, 6, dt.date(2020, 10, 30), 1, i)
        for i in range(3)
    ]
    log = spark.createDataFrame(rows + rows[:1], ",".join(f"{c} {t}" for c, t in zip(ALERT_LOG_COLUMNS, [
        "timestamp", "long", "long", "long", "long", "string", "long", "long", "long", "long", "date", "int", "long"])))
    assert [r.factor_buy for r in hs.buy_sell_factor(log).collect()] == [1.5]


def test_merging_partial_bars(spark):
    # Part A traded (10, 1) and (11, 9): floored price 10; part B (11, 1) and (12, 9): 11.
    rows = [
        (dt.datetime(2020, 10, 30, 9, 15), 101, 2, 10, 10, "AAA", 1, 1, dt.date(2020, 10, 30), 1, 1),
        (dt.datetime(2020, 10, 30, 9, 15), 101, 2, 10, 11, "aaa ", 1, 1, dt.date(2020, 10, 30), 1, 2),
    ]
    types = ["timestamp", "long", "long", "long", "long", "string", "long", "long", "date", "int", "long"]
    log = spark.createDataFrame(rows + rows[:1], ",".join(f"{c} {t}" for c, t in zip(BAR_LOG_COLUMNS, types)))
    merged = hs.merge_bar_log(log).first()
    assert (merged.qty_weighted_price, merged.row_count, merged.sum_qty, merged.symbol, merged.n_parts) == (10, 4, 20, "AAA", 2)
    # Carrying exact notional instead gives 228 // 20 = 11.
    groups = spark.createDataFrame(
        [
            ("a", dt.date(2020, 10, 30), 1, dt.datetime(2020, 10, 30, 9, 15), 101, 2, 10, Decimal(100), 1, 1),
            ("b", dt.date(2020, 10, 30), 2, dt.datetime(2020, 10, 30, 9, 15), 101, 2, 10, Decimal(128), 1, 1),
            ("a", dt.date(2020, 10, 30), 1, dt.datetime(2020, 10, 30, 9, 16), None, 0, 0, None, 0, 0),
            ("b", dt.date(2020, 10, 30), 2, dt.datetime(2020, 10, 30, 9, 16), None, 0, 0, None, 0, 0),
        ],
        "source_file string, trade_date date, stream_id int, bucket timestamp, token long, row_count long, "
        "sum_qty long, notional decimal(38,0), row_count_buy long, row_count_sell long",
    )
    master = spark.createDataFrame([(101, "AAA", "EQ")], "token long, symbol string, series string")
    exact = br.cross_stream_bars(groups, master).collect()
    assert [(r.qty_weighted_price, r.n_streams) for r in exact] == [(11, 2)]


def test_trading_days(spark):
    holidays = spark.createDataFrame([(" 16-nov-2020 ", "x"), ("TBD", None), ("2020-11-16", "again")], "holiday string, description string")
    dates = spark.createDataFrame(
        [(dt.date(2020, 10, 30),), (dt.date(2020, 10, 31),), (dt.date(2020, 11, 1),), (dt.date(2020, 11, 16),), (dt.date(2020, 11, 17),)],
        "trade_date date",
    )
    days = {r.trade_date: r.is_trading_day for r in cal.trading_days(dates, holidays).collect()}
    assert days == {
        dt.date(2020, 10, 30): True,
        dt.date(2020, 10, 31): False,
        dt.date(2020, 11, 1): False,
        dt.date(2020, 11, 16): False,
        dt.date(2020, 11, 17): True,
    }
    assert [tuple(r) for r in cal.holiday_calendar(holidays).collect()] == [(dt.date(2020, 11, 16), 2)]
    assert cal.unparsed_holidays(holidays).count() == 1
    spellings = spark.createDataFrame([("Jan 26, 2024",), ("01/26/2024",), ("26-JAN-2024",), ("2024-1-26",)], "h string")
    assert [r[0] for r in spellings.select(parse_holiday_text("h")).collect()] == [dt.date(2024, 1, 26)] * 3 + [None]


def test_master_and_baseline_validation(spark):
    master = spark.createDataFrame(
        [(1, "AAA", "EQ"), (1, "AAA", "EQ"), (2, "bbb ", "EQ"), (3, None, "EQ"), (4, "DDD", "EQ"), (4, "DDDOLD", "EQ"), (5, "EEE", None), (5, "eee", "BE")],
        "token long, symbol string, series string",
    )
    usable = sorted(tuple(r) for r in dm.usable_token_master(master).collect())
    assert usable == [(1, "AAA", "EQ"), (2, "BBB", "EQ"), (5, "EEE", None)]
    problems = {r.token: (r.problem, r.n_rows) for r in dm.token_master_conflicts(master).collect()}
    assert problems == {1: ("repeated", 2), 3: ("no_symbol", 1), 4: ("ambiguous", 2), 5: ("repeated", 2)}
    baseline = spark.createDataFrame(
        [("AAA", 10, 750), ("AAA", 10, 750), ("bbb", 5, 0), ("CCC", 1, 2), (" ccc", 1, 3), ("ZZZ", None, 800)],
        "stock string, normean_quantity long, normean_trd long",
    )
    status = {r.symbol: (r.in_master, r.status) for r in dm.baseline_coverage(master, baseline).collect()}
    assert status == {
        "AAA": (True, "ok"),
        "BBB": (True, "zero_trades"),
        "CCC": (False, "no_master"),
        "EEE": (True, "missing"),
        "ZZZ": (False, "no_master"),
    }


def test_width_refused_before_work(spark):
    with pytest.raises(ValueError):
        br.bar_groups(spark.createDataFrame([], CLEAN), 3)
