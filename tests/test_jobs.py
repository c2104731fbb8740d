"""Whole jobs: re-running with the same input leaves every written table unchanged."""

import os

from pyspark.sql import functions as F

from tickwatch.operators.lines import normalise_clean_lines
from tickwatch.plans import jobs
from tickwatch.plans.runs import fresh_database
from tickwatch.sources.tables import read_table


def counts(spark, database, tables):
    return {t: spark.table(f"{database}.{t}").count() for t in tables}


def test_replication_rerun_adds_nothing_and_expires_old_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, folder, "raw_ticks")
    database = fresh_database(spark, "test_replicate")
    jobs.replicate_and_cleanse(spark, raw, database, keep_days=3)
    first = counts(spark, database, ["raw_replica", "clean_ticks", "replica_marks"])
    jobs.replicate_and_cleanse(spark, raw, database, keep_days=3)
    assert counts(spark, database, ["raw_replica", "clean_ticks", "replica_marks"]) == first
    newest = raw.select(jobs.file_trade_date("source_file").alias("d")).agg(F.max("d")).first()[0]
    stored_days = {r.trade_date for r in spark.table(f"{database}.raw_replica").select("trade_date").distinct().collect()}
    assert stored_days and all((newest - day).days <= 3 for day in stored_days)
    clean_days = {r.trade_date for r in spark.table(f"{database}.clean_ticks").select("trade_date").distinct().collect()}
    assert clean_days > stored_days
    distinct_lines = raw.where(~F.col("msg_type").eqNullSafe("M")).select("source_file", "src_seq").distinct().count()
    assert first["clean_ticks"] == distinct_lines


def test_analysis_rerun_leaves_tables_unchanged(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ticks = normalise_clean_lines(read_table(spark, folder, "clean_ticks"))
    master, baseline = read_table(spark, folder, "token_master"), read_table(spark, folder, "norm_baseline")
    database = fresh_database(spark, "test_watch")
    tables = ["bar_history", "alert_log", "alert_snapshot", "watchlist", "token_master_clean", "baseline_clean"]
    first_watch = jobs.trade_watch(spark, ticks, master, baseline, database).count()
    first = counts(spark, database, tables)
    assert jobs.trade_watch(spark, ticks, master, baseline, database).count() == first_watch
    assert counts(spark, database, tables) == first
    assert first["bar_history"] > 0


def test_partition_overwrite_keeps_other_partitions_in_a_static_session(spark):
    from tickwatch.sinks import tables as tb

    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        database = fresh_database(spark, "test_overwrite")
        first = spark.createDataFrame([(1, "x"), (2, "y")], "v int, p string")
        tb.overwrite_partitions(first, f"{database}.t", ["p"])
        tb.overwrite_partitions(spark.createDataFrame([(3, "x")], "v int, p string"), f"{database}.t", ["p"])
        assert sorted(tuple(r) for r in spark.table(f"{database}.t").collect()) == [(2, "y"), (3, "x")]
        assert spark.conf.get(key) == "static"
    finally:
        spark.conf.set(key, before)


def test_marks_merge_across_runs(spark):
    from test_cases import RAW

    def line(src_seq, seq, complete=True):
        price, qty = (100, 1) if complete else (None, None)
        return (src_seq, "0", "0", "0", seq, "T", 1288516501000000000, "1", "2", "101", price, qty, "DUMP_20201030_073001.DAT")

    def keyed(rows):
        df = spark.createDataFrame(rows, RAW)
        return df.withColumns({"trade_date": jobs.file_trade_date("source_file"), "stream_id": jobs.file_stream_id("source_file")})

    database = fresh_database(spark, "test_marks")
    table = f"{database}.replica_marks"
    # The third line is still half written in the first run.
    jobs.record_marks(spark, keyed([line(1, 10), line(2, 11), line(3, 12, complete=False)]), table)
    assert [(r.max_src_seq, r.max_seq) for r in spark.table(table).collect()] == [(2, 12)]
    later = [line(3, 12), line(4, 13, complete=False)]
    jobs.record_marks(spark, keyed(later), table)
    jobs.record_marks(spark, keyed(later), table)
    assert [(r.source_file, r.max_src_seq, r.max_seq) for r in spark.table(table).collect()] == [
        ("DUMP_20201030_073001.DAT", 3, 13)
    ]


def dump_line(src_seq, seq, torn=False):
    """A made-up trade; a torn one lacks the fields that were not yet written."""
    c4, price, qty = (None, None, None) if torn else ("101", 100, 1)
    return (src_seq, "0", "0", "0", seq, "T", 1288516501000000000, "1", "2", c4, price, qty, "DUMP_20201030_073001.DAT")


def test_complete_line_replaces_its_half_written_version(spark):
    from test_cases import RAW

    database = fresh_database(spark, "test_torn")
    run = lambda *lines: jobs.replicate_and_cleanse(spark, spark.createDataFrame(list(lines), RAW), database)
    stored = lambda table: sorted((r.src_seq, r.price, r.c4) for r in spark.table(f"{database}.{table}").collect())
    run(dump_line(1, 10), dump_line(2, 11, torn=True))
    assert stored("raw_replica") == stored("clean_ticks") == [(1, 100, "101"), (2, None, None)]
    for _ in range(2):
        run(dump_line(2, 11), dump_line(2, 11, torn=True), dump_line(3, 12, torn=True))
        assert stored("raw_replica") == stored("clean_ticks") == [(1, 100, "101"), (2, 100, "101"), (3, None, None)]
    # An old torn version that comes again changes nothing, and a line once complete stays so.
    run(dump_line(2, 11, torn=True), dump_line(3, 12))
    assert stored("raw_replica") == stored("clean_ticks") == [(1, 100, "101"), (2, 100, "101"), (3, 100, "101")]
    assert [r.max_src_seq for r in spark.table(f"{database}.replica_marks").collect()] == [3]


def test_runs_touch_only_their_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ticks = normalise_clean_lines(read_table(spark, folder, "clean_ticks"))
    master, baseline = read_table(spark, folder, "token_master"), read_table(spark, folder, "norm_baseline")
    low = baseline.select("stock", F.lit(375).cast("long").alias("normean_quantity"), F.lit(375).cast("long").alias("normean_trd"))
    high = low.withColumn("normean_trd", F.lit(10**12).cast("long"))
    days = sorted(jobs.days_of(ticks))[-2:]
    first, second = (ticks.where(F.col("trade_date") == day) for day in days)
    database = fresh_database(spark, "test_days")
    rows = lambda table: sorted(map(str, spark.table(f"{database}.{table}").where(F.col("trade_date") == days[0]).collect()))
    jobs.trade_watch(spark, first, master, low, database)
    before = {table: rows(table) for table in ("bar_history", "alert_log", "alert_snapshot")}
    assert all(before.values())
    jobs.trade_watch(spark, second, master, high, database)
    assert {table: rows(table) for table in before} == before
    # The first day again, with a baseline that nothing exceeds: its alerts go.
    assert jobs.trade_watch(spark, first, master, high, database).count() == 0
    assert rows("bar_history") == before["bar_history"]
    assert rows("alert_log") == rows("alert_snapshot") == rows("watchlist") == []


def test_refused_width_leaves_no_database(spark, data_root):
    import pytest

    from tickwatch.plans import runs

    names = lambda: {d.name for d in spark.catalog.listDatabases()}
    before = names()
    for job in (runs.trade_watch_batch, runs.trade_watch_2x_variant):
        with pytest.raises(ValueError):
            job(spark, os.path.join(data_root, "sf0.001"), width=3)
    assert names() == before


def test_small_partitions_get_one_file(spark):
    from tickwatch.sinks import tables as tb

    database = fresh_database(spark, "test_layout")
    rows = spark.range(4000, numPartitions=16).selectExpr("id", "CAST(id % 5 AS int) AS p")
    tb.overwrite_partitions(rows, f"{database}.t", ["p"])
    files = spark.table(f"{database}.t").select("p", F.input_file_name().alias("f")).distinct().groupBy("p").count().collect()
    assert [r["count"] for r in files] == [1] * 5


def test_header_files_accept_whole_numbers_written_as_decimals(spark, tmp_path):
    from tickwatch.sources.dimension_files import read_baseline_csv, read_token_master_csv

    (tmp_path / "baseline.csv").write_text("Stock,normean_quantity,normean_trd\nABC,2250.0,375.0\nXYZ,,1\nODD,1.5,x\n")
    (tmp_path / "master.csv").write_text("token,Symbol\n101.0,ABC\n102,XYZ\n")
    assert [tuple(r) for r in read_baseline_csv(spark, str(tmp_path / "baseline.csv")).collect()] == [("ABC", 2250, 375), ("XYZ", None, 1), ("ODD", None, None)]
    assert [r.token for r in read_token_master_csv(spark, str(tmp_path / "master.csv")).collect()] == [101, 102]
