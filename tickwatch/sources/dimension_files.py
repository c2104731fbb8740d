"""Small CSV files with a header: instrument master, baseline, holiday list.

Columns are selected by name (case-insensitively, as Spark resolves them), so
extra columns and a different column order do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def _optional(df: DataFrame, name: str) -> F.Column:
    lowered = {c.lower(): c for c in df.columns}
    return F.col(lowered[name]) if name in lowered else F.lit(None).cast("string")


def _whole(name: str) -> F.Column:
    """A whole number that may be written as a decimal (``2250.0``), as files with a missing value are; else NULL."""
    digits = F.regexp_extract(F.trim(name), r"^([+-]?\d+)(\.0*)?$", 1)
    return digits.try_cast("long").alias(name)


def read_token_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Instrument master: ``token`` and ``Symbol`` (``series`` when present)."""
    df = _read(spark, path)
    return df.select(
        _whole("token"),
        F.col("symbol").alias("symbol"),
        _optional(df, "series").alias("series"),
    ).where(F.col("token").isNotNull())


def read_baseline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Baseline: ``Stock``, ``normean_quantity``, ``normean_trd`` in any column order."""
    df = _read(spark, path)
    return df.select(
        F.col("stock").alias("stock"),
        _whole("normean_quantity"),
        _whole("normean_trd"),
    )


def read_holiday_csv(spark: SparkSession, path: str) -> DataFrame:
    """Holiday list: ``Holiday`` as free text (``description`` when present)."""
    df = _read(spark, path)
    return df.select(F.col("holiday").alias("holiday"), _optional(df, "description").alias("description"))
