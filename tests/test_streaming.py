"""Streaming bars equal batch bars, whatever the batch splits, restarts and replays.

The ticks are the made-up lines of the hand-computed cases.
"""

import datetime as dt
import os
import uuid

import pytest

from tickwatch.operators.dimensions import usable_token_master
from tickwatch.session import planned_by_size, setting

from test_cases import CLEAN, FILE

EXPECTED = [
    (dt.datetime(2020, 10, 30, 9, 15), 101, 2, 7, 1001, 2, 1),
    (dt.datetime(2020, 10, 30, 9, 16), 101, 1, 2, 1005, 1, 1),
]


@pytest.fixture(scope="module")
def master(spark):
    rows = [(101, "AAA", "EQ"), (102, "BBB", "EQ"), (2**53, "EVEN", "EQ"), (2**53 + 1, "ODD", "EQ")]
    return spark.createDataFrame(rows, "token long, symbol string, series string")


def numbered_file(number):
    return f"DUMP_20201030_07{3000 + number}.csv_Clean"


def history(spark, database):
    out = {}
    for r in spark.table(f"{database}.bar_history").collect():
        out.setdefault(r.stream_id, []).append((r.bucket, r.token, r.row_count, r.sum_qty, r.qty_weighted_price, r.row_count_buy, r.row_count_sell))
    return {stream: sorted(bars) for stream, bars in out.items()}


def land(spark, folder, rows):
    df = spark.createDataFrame([(*r, FILE) for r in rows], CLEAN)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_is_planned_by_its_size_and_the_stream_is_not(spark):
    key, seen = "spark.sql.adaptive.enabled", []
    with setting(spark, key, "false"):
        planned_by_size(lambda batch, batch_id: seen.append((batch_id, batch.sparkSession.conf.get(key))))(spark.range(1), 7)
        assert seen == [(7, "true")] and spark.conf.get(key) == "false"
