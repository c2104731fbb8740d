"""The feed monitor on pieces made up for the test."""

import datetime as dt

from tickwatch.plans.runs import fresh_database
from tickwatch.session import fresh_dir
from tickwatch.streaming.live import PIECE_SCHEMA, start_live_job
from tickwatch.streaming.monitor import FeedMonitor, feed_windows

QUIET, BUSY = "DUMP_20240124_073001.DAT", "DUMP_20240124_073002.DAT"
OPENS = dt.datetime(2024, 1, 24, 9, 15, tzinfo=dt.UTC)
SINCE = dt.datetime(1980, 1, 1, tzinfo=dt.UTC)


def _line(number, second):
    ns = int((OPENS - SINCE).total_seconds() + second) * 1_000_000_000
    return f"{number},,,,{number},N,{ns},1,101,B,5,6\n"


def _at(second):
    return OPENS + dt.timedelta(seconds=second)


def test_windows_over_stops_and_early_pieces(spark):
    """A piece that comes before its turn, a line over two windows, a late line across a stop, and a file that falls silent."""
    cut = _line(2, 130)
    batches = [
        [(QUIET, 1, _at(10), _line(1, 3)), (BUSY, 1, _at(200), _line(1, 120) + cut[:9]), (BUSY, 3, _at(610), _line(3, 100) + "torn\n")],
        [(BUSY, 2, _at(320), cut[9:]), (QUIET, 1, _at(10), _line(1, 3))],
    ]
    database = fresh_database(spark, "test_monitor")
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    sink = FeedMonitor(database, spark.createDataFrame([], "holiday string, description string"))
    for rows in batches:
        spark.createDataFrame(rows, PIECE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_live_job(spark, landing, checkpoint, sink).awaitTermination()
    windows = feed_windows(spark, database)
    assert windows.count() == 2 * 75
    found = [tuple(r)[4:] for r in feed_windows(spark, database, so_far=True).orderBy("source_file", "window_start").collect()]
    assert found == [
        (1, 0, 0, 7, False), (0, 0, 0, None, True), (0, 0, 0, None, True),
        (1, 0, 0, 80, False), (1, 0, 0, 190, False), (2, 1, 1, 510, False),
    ]
