"""Command line: run the tickwatch jobs over dump folders and header CSV files.

    python -m tickwatch trade-watch --clean-dumps DIR [--day yyyyMMdd] --master FILE --baseline FILE \\
        --database NAME --location PATH [--width 1|5] [--variant 3x|2x]
    python -m tickwatch replicate --raw-dumps DIR --database NAME --location PATH [--keep-days 3]
    python -m tickwatch stream-bars --landing DIR --checkpoint PATH --master FILE --baseline FILE \\
        --database NAME --location PATH [--width 1|5] [--merge-streams [--streams-per-day N]] [--once] [--csv]
    python -m tickwatch live --pieces DIR --checkpoint PATH --holidays FILE --master FILE --baseline FILE \\
        --database NAME --location PATH [--width 1|5 ...] [--once]
    python -m tickwatch monitor --pieces DIR --checkpoint PATH --holidays FILE --database NAME --location PATH [--once]
    python -m tickwatch close-days --master FILE --baseline FILE --database NAME --location PATH
    python -m tickwatch compact --database NAME --location PATH

Dump folders hold headerless ``DUMP_<yyyyMMdd>_<stream code>`` files; the
master, baseline and holiday files are CSV with a header.  Results go to
catalog tables in the database ``NAME`` stored at ``PATH``.
"""

from __future__ import annotations

import argparse
import re

from tickwatch.functions import check_width
from tickwatch.operators.dimensions import usable_token_master
from tickwatch.operators.lines import normalise_clean_lines
from tickwatch.plans import jobs
from tickwatch.plans.day_close import close_days
from tickwatch.session import build_session
from tickwatch.sinks.tables import ensure_database
from tickwatch.sinks.versions import DayView
from tickwatch.sources.dimension_files import read_baseline_csv, read_holiday_csv, read_token_master_csv
from tickwatch.sources.dumps import day_glob, read_clean_dumps, read_raw_dumps
from tickwatch.streaming import jobs as streaming
from tickwatch.streaming import live
from tickwatch.streaming.monitor import FeedMonitor, feed_windows


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tickwatch")
    sub = parser.add_subparsers(dest="command", required=True)

    watch = sub.add_parser("trade-watch", help="closed bars, surge alerts, snapshot and watchlist")
    watch.add_argument("--clean-dumps", required=True)
    watch.add_argument("--day", help="only the files of this day (yyyyMMdd)")
    watch.add_argument("--master", required=True)
    watch.add_argument("--baseline", required=True)
    watch.add_argument("--width", type=int, default=1)
    watch.add_argument("--variant", choices=["3x", "2x"], default="3x")

    replicate = sub.add_parser("replicate", help="raw replica, clean ticks, marks and retention")
    replicate.add_argument("--raw-dumps", required=True)
    replicate.add_argument("--keep-days", type=int, default=3)

    stream = sub.add_parser("stream-bars", help="streaming bars, alerts and watchlist")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--master", required=True)
    stream.add_argument("--baseline", required=True)
    stream.add_argument("--width", type=int, default=1)
    stream.add_argument("--merge-streams", action="store_true")
    stream.add_argument("--streams-per-day", type=int, help="merged bars wait until this many streams of the day are seen")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--csv", action="store_true", help="landing files are headerless cleansed dumps")

    follow = sub.add_parser("live", help="follow dump files that still grow: replica, bars, alerts and watchlists")
    follow.add_argument("--pieces", required=True, help="folder of Parquet files with the text added to each dump file")
    follow.add_argument("--checkpoint", required=True)
    follow.add_argument("--holidays", required=True)
    follow.add_argument("--master", required=True)
    follow.add_argument("--baseline", required=True)
    follow.add_argument("--width", type=int, nargs="+", default=[1, 5])
    follow.add_argument("--once", action="store_true", help="process what has arrived, then stop")

    monitor = sub.add_parser("monitor", help="follow dump files that still grow: replica, and each file's lines, faults, delay and silence")
    monitor.add_argument("--pieces", required=True, help="folder of Parquet files with the text added to each dump file")
    monitor.add_argument("--checkpoint", required=True)
    monitor.add_argument("--holidays", required=True)
    monitor.add_argument("--once", action="store_true", help="process what has arrived, show the windows so far, then stop")

    close = sub.add_parser("close-days", help="restate the live job's days with late lines and their last minute")
    close.add_argument("--master", required=True)
    close.add_argument("--baseline", required=True)

    compact = sub.add_parser("compact", help="merge the small files of the live job's finished days")

    for command in (watch, replicate, stream, follow, monitor, close, compact):
        command.add_argument("--database", required=True)
        command.add_argument("--location", required=True)
        command.add_argument("--master-url", dest="spark_master")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command in ("trade-watch", "stream-bars"):
        check_width(args.width)
    spark = build_session(app_name=f"tickwatch-{args.command}", master=args.spark_master)
    database = ensure_database(spark, args.database, args.location)

    if args.command == "trade-watch":
        glob = day_glob(args.day) if args.day else "DUMP_*.csv_Clean"
        ticks = normalise_clean_lines(read_clean_dumps(spark, args.clean_dumps, glob))
        master = read_token_master_csv(spark, args.master)
        baseline = read_baseline_csv(spark, args.baseline)
        if args.variant == "3x":
            result = jobs.trade_watch(spark, ticks, master, baseline, database, args.width)
        else:
            result = jobs.trade_watch_2x(spark, ticks, master, baseline, database, args.width)
        result.orderBy("trade_date", "bucket", "token").show(truncate=False)
    elif args.command == "replicate":
        raw = read_raw_dumps(spark, args.raw_dumps)
        jobs.replicate_and_cleanse(spark, raw, database, args.keep_days)
    elif args.command == "stream-bars":
        master = usable_token_master(read_token_master_csv(spark, args.master))
        baseline = read_baseline_csv(spark, args.baseline)
        sink = streaming.BarBatchSink(
            database,
            master,
            baseline,
            width=args.width,
            alerts=True,
            merge_streams=args.merge_streams,
            expected_streams=args.streams_per_day,
        )
        query = streaming.start_bar_stream(
            spark,
            args.landing,
            args.checkpoint,
            sink,
            max_files_per_trigger=None,
            available_now=args.once,
            fmt="csv" if args.csv else "parquet",
        )
        query.awaitTermination()
    elif args.command == "live":
        master, baseline = read_token_master_csv(spark, args.master), read_baseline_csv(spark, args.baseline)
        sink = live.LiveWatch(database, read_holiday_csv(spark, args.holidays), master, baseline, tuple(args.width))
        live.start_live_job(spark, args.pieces, args.checkpoint, sink, available_now=args.once).awaitTermination()
    elif args.command == "monitor":
        sink = FeedMonitor(database, read_holiday_csv(spark, args.holidays))
        live.start_live_job(spark, args.pieces, args.checkpoint, sink, available_now=args.once).awaitTermination()
        feed_windows(spark, database, so_far=True).orderBy("window_start", "source_file").show(truncate=False)
    elif args.command == "close-days":
        close_days(spark, database, read_token_master_csv(spark, args.master), read_baseline_csv(spark, args.baseline))
    elif args.command == "compact":
        for row in spark.catalog.listTables(database):
            if re.fullmatch(r"(bar_history|alert_log)(_\d+min)?", row.name):
                DayView(spark, f"{database}.{row.name}").compact()


if __name__ == "__main__":
    main()
