"""Read the stored tables tickwatch works on.

Each table is a Parquet dataset named after the table inside one folder
(``<folder>/raw_ticks.parquet`` and so on).  Reading through the DataFrame API
keeps column pruning and filter pushdown down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwatch.session import require_utc

TABLES = (
    "raw_ticks",
    "clean_ticks",
    "token_master",
    "norm_baseline",
    "holiday_list",
    "replica_increments",
    "bar_log",
    "bar_log_ticks",
    "alert_log",
    "dump_pieces",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    require_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
