"""Days and reports that change at once, while readers go on.  The bars are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwatch.plans.runs import fresh_database
from tickwatch.sinks import tables as tb

DAYS = [dt.date(2024, 1, day) for day in (2, 3, 4)]


def add_batch(spark, table, batch_id, days=DAYS, price=100):
    rows = [(token, price + batch_id, day) for day in days for token in range(3)]
    bars = spark.createDataFrame(rows, "token long, price long, trade_date date").withColumn("batch_id", F.lit(batch_id).cast("long"))
    tb.overwrite_partitions(bars, table, ["trade_date", "batch_id"])


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def files_of(df, day):
    return {row[0] for row in df.where(F.col("trade_date") == day).select(F.input_file_name()).collect()}


def test_many_small_partitions_are_written_by_all_tasks(spark):
    table = f"{fresh_database(spark, 'test_small')}.bars"
    rows = spark.range(600).selectExpr("id AS price", "id % 60 AS batch_id")
    tb.overwrite_partitions(rows, table, ["batch_id"], small=True)
    files = [row[0] for row in spark.table(table).select(F.input_file_name()).distinct().collect()]
    assert len(files) == 60 and len({name.rsplit("/", 1)[1][:10] for name in files}) > 1
    assert rows_of(spark.table(table)) == rows_of(rows)
