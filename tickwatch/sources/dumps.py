"""Headerless dump files read by position.

Raw dumps have 12 fields and cleansed dumps 8; both are plain CSV without a
header, one file per trading day and stream.  The file name is kept as
``source_file`` because the day and stream are only found there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.schemas import CLEAN_DUMP_SCHEMA, RAW_DUMP_SCHEMA
from tickwatch.session import require_utc


def _read(spark: SparkSession, paths: str | list[str], schema, glob: str | None) -> DataFrame:
    require_utc(spark)
    reader = spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_raw_dumps(spark: SparkSession, paths: str | list[str], glob: str | None = "DUMP_*") -> DataFrame:
    """Read raw 12-field dump files."""
    return _read(spark, paths, RAW_DUMP_SCHEMA, glob)


def read_clean_dumps(spark: SparkSession, paths: str | list[str], glob: str | None = "DUMP_*.csv_Clean") -> DataFrame:
    """Read cleansed 8-field dump files."""
    return _read(spark, paths, CLEAN_DUMP_SCHEMA, glob)


def day_glob(day: str, suffix: str = ".csv_Clean") -> str:
    """File-name filter selecting every stream file of one day (``yyyyMMdd``)."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return f"DUMP_{day}_[0-9][0-9][0-9][0-9][0-9][0-9]{suffix}"
