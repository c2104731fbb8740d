"""Physical plans: one shuffle of ticks for bars, pruned scans, broadcast dimensions, no Python."""

from random import Random

from tickwatch.operators import bars as br
from tickwatch.operators.joins import join_ranges
from tickwatch.operators.lines import normalise_clean_lines
from tickwatch.plans import reports
from tickwatch.plans.runs import fresh_database
from tickwatch.sinks import tables as tb
from tickwatch.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_scan_only_needed_columns_and_stay_in_the_jvm(spark, sf001):
    plan = plan_text(reports.closed_bars(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "clean_ticks" in line]
    assert scans
    for scan in scans:
        assert "c2" not in scan.split("ReadSchema:")[1]


def test_dimensions_are_broadcast(spark, sf001):
    plan = plan_text(reports.surge_alerts_3x(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_bars_shuffle_ticks_once_per_key(spark, sf001):
    plan = reports.bars_1min(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One exchange removes copies of a line, one combines the partial bar aggregates.
    assert len([h for h in hashed if "seq" in h]) == 1
    assert len([h for h in hashed if "bucket" in h]) == 1


def test_building_a_query_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    try:
        spark.range(1).count()
        before = len(tracker.getJobIdsForGroup("building"))
        ticks = normalise_clean_lines(read_table(spark, sf001, "clean_ticks"))
        started = len(tracker.getJobIdsForGroup("building"))  # Parquet schemas are read by jobs
        master = spark.createDataFrame([(1, "A", "EQ")], "token long, symbol string, series string")
        br.closed_bars(br.bar_groups(ticks, 1), master)
        assert before and len(tracker.getJobIdsForGroup("building")) == started
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_appending_moves_no_stored_lines(spark):
    table = f"{fresh_database(spark, 'test_buckets')}.lines"
    lines = lambda first: spark.range(first, first + 200).selectExpr("'DUMP_20240102_073001.DAT' AS source_file", "id AS src_seq", "id AS price", "id AS qty", "1 AS stream_id")
    key = ["source_file", "src_seq"]
    tb.append_lines(lines(0), table, key, ["stream_id"])
    tb.append_lines(lines(100), table, key, ["stream_id"])
    assert sorted(r.src_seq for r in spark.table(table).collect()) == list(range(300))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(tb.new_lines(spark.table(table), spark.table(table), key))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" in plan and "Exchange" not in plan


def test_a_larger_first_write_gets_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(tb, "LINES_PER_BUCKET", 10)
    table = f"{fresh_database(spark, 'test_more_buckets')}.lines"
    lines = spark.range(200).selectExpr("'DUMP_20240102_073001.DAT' AS source_file", "id AS src_seq", "id AS price", "id AS qty", "1 AS stream_id")
    tb.append_lines(lines.union(lines), table, ["source_file", "src_seq"], ["stream_id"])
    assert tb.line_buckets(spark, table) == 40
    assert sorted(r.src_seq for r in spark.table(table).collect()) == list(range(200))


def test_points_are_looked_up_in_ranges(spark):
    random = Random(3)
    points = [("ab"[random.random() < 0.2], random.randint(0, 300)) for _ in range(200)]
    ranges = [("ab"[random.random() < 0.5], n, start := random.randint(0, 300), start + random.randint(0, 90)) for n in range(40)]
    met = join_ranges(
        spark.createDataFrame(points, "file string, at long"), spark.createDataFrame(ranges, "file string, n long, low long, high long"),
        ["file"], "at", "low", "high", block=16,
    )
    expected = sorted((file, at, n) for file, at in points for other, n, low, high in ranges if file == other and low < at <= high)
    assert sorted((r.file, r.at, r.n) for r in met.collect()) == expected
