"""Headerless dump files and header CSV files, read by position and by name.

The dump lines, instruments and baseline are made up for the tests.
"""

import csv

from pyspark.sql import functions as F

from tickwatch.__main__ import main
from tickwatch.operators.lines import normalise_clean_lines, normalise_raw_lines
from tickwatch.sources.dimension_files import read_baseline_csv, read_holiday_csv, read_token_master_csv
from tickwatch.sources.dumps import day_glob, read_clean_dumps, read_raw_dumps

from test_cases import BOOK_LINES, RAW_LINES


def write_rows(path, rows):
    with open(path, "w", newline="") as handle:
        csv.writer(handle).writerows(rows)


def test_clean_dumps_by_position_and_day(spark, tmp_path):
    folder = tmp_path / "clean"
    folder.mkdir()
    write_rows(folder / "DUMP_20201030_073001.csv_Clean", BOOK_LINES)
    write_rows(folder / "DUMP_20201031_073002.csv_Clean", BOOK_LINES[:2])
    write_rows(folder / "notes.txt", [("not", "a", "dump")])
    day = read_clean_dumps(spark, str(folder), day_glob("20201030"))
    ticks = normalise_clean_lines(day)
    assert ticks.count() == len(BOOK_LINES)
    assert {(r.trade_date.isoformat(), r.stream_id) for r in ticks.select("trade_date", "stream_id").distinct().collect()} == {
        ("2020-10-30", 1)
    }
    everything = normalise_clean_lines(read_clean_dumps(spark, str(folder)))
    assert everything.count() == len(BOOK_LINES) + 2


def test_raw_dumps_by_position(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    write_rows(folder / "DUMP_20201030_073001.DAT", [r[:12] for r in RAW_LINES])
    ticks = normalise_raw_lines(read_raw_dumps(spark, str(folder)))
    assert sorted(r.src_seq for r in ticks.collect()) == [1, 3, 4]


def test_header_files_by_name(spark, tmp_path):
    write_rows(tmp_path / "master.csv", [("Symbol", "token"), ("AAA", "101"), ("BBB", "102"), ("CCC", "x")])
    write_rows(tmp_path / "baseline.csv", [("normean_trd", "Stock", "normean_quantity"), ("2250", "AAA", "37500")])
    write_rows(tmp_path / "holidays.csv", [("Holiday",), ("16-Nov-2020",)])
    master = read_token_master_csv(spark, str(tmp_path / "master.csv"))
    assert sorted((r.token, r.symbol) for r in master.collect()) == [(101, "AAA"), (102, "BBB")]
    baseline = read_baseline_csv(spark, str(tmp_path / "baseline.csv")).first()
    assert (baseline.stock, baseline.normean_quantity, baseline.normean_trd) == ("AAA", 37500, 2250)
    assert read_holiday_csv(spark, str(tmp_path / "holidays.csv")).first().holiday == "16-Nov-2020"


def test_command_line_trade_watch(spark, tmp_path):
    folder = tmp_path / "clean"
    folder.mkdir()
    write_rows(folder / "DUMP_20201030_073001.csv_Clean", BOOK_LINES)
    write_rows(tmp_path / "master.csv", [("token", "Symbol"), ("101", "AAA"), ("102", "BBB")])
    write_rows(tmp_path / "baseline.csv", [("Stock", "normean_quantity", "normean_trd"), ("AAA", "375", "375")])
    args = [
        "trade-watch", "--clean-dumps", str(folder), "--day", "20201030",
        "--master", str(tmp_path / "master.csv"), "--baseline", str(tmp_path / "baseline.csv"),
        "--database", "cli_watch", "--location", str(tmp_path / "db"),
    ]
    main(args)
    main(args)
    # Running twice leaves one copy of each closed bar.
    history = spark.table("cli_watch.bar_history")
    assert sorted(r.row_count for r in history.collect()) == [1, 2]
    # A per-bar baseline of 1 trade needs more than 3 trades to alert.
    assert spark.table("cli_watch.alert_log").count() == 0
    main(args[:-4] + ["--variant", "2x", "--database", "cli_watch", "--location", str(tmp_path / "db")])
    variant = spark.table("cli_watch.bar_history_per_class")
    assert [r.row_count for r in variant.where(F.col("trade_date") == "2020-10-30").collect()] == [2]


def test_command_line_stream_from_csv_dumps(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    write_rows(landing / "DUMP_20201030_073001.csv_Clean", BOOK_LINES)
    write_rows(tmp_path / "master.csv", [("token", "Symbol"), ("101", "AAA"), ("102", "BBB")])
    write_rows(tmp_path / "baseline.csv", [("Stock", "normean_quantity", "normean_trd"), ("AAA", "375", "375")])
    main([
        "stream-bars", "--landing", str(landing), "--csv", "--once", "--merge-streams", "--streams-per-day", "1",
        "--checkpoint", str(tmp_path / "checkpoint"),
        "--master", str(tmp_path / "master.csv"), "--baseline", str(tmp_path / "baseline.csv"),
        "--database", "cli_stream", "--location", str(tmp_path / "db"),
    ])
    bars = spark.table("cli_stream.bar_history").collect()
    assert sorted((r.bucket.minute, r.row_count, r.qty_weighted_price) for r in bars) == [(15, 2, 1001), (16, 1, 1005)]
    merged = spark.table("cli_stream.merged_bars").collect()
    assert sorted((r.bucket.minute, r.n_streams) for r in merged) == [(15, 1), (16, 1)]


def test_command_line_replicate(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    write_rows(folder / "DUMP_20201030_073001.DAT", [r[:12] for r in RAW_LINES] + [RAW_LINES[0][:12]])
    args = ["replicate", "--raw-dumps", str(folder), "--database", "cli_replica", "--location", str(tmp_path / "db")]
    main(args)
    main(args)
    assert spark.table("cli_replica.raw_replica").count() == 4
    assert sorted(r.src_seq for r in spark.table("cli_replica.clean_ticks").collect()) == [1, 3, 4]
