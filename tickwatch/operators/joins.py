"""Joins to small tables.

Spark decides how to join from what it knows of a table's size: it sends a side to every task only if that side's files, or what a finished
stage has written, are below its broadcast threshold.  Building a query therefore starts no job, and a dimension that
outgrows the threshold is shuffled instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers in a block when points are looked up in ranges.
RANGE_BLOCK = 1 << 16


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a fact table to an instrument master, baseline or calendar; its size decides how."""
    return fact.join(dim, on=on, how=how)


def join_per_file(fact: DataFrame, per_file: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a table with one row per dump file (or per day), broadcast without a check.

    Dump files are one per stream and trading day, so such a table has a few
    rows per day of history: its bound is proven by construction, and checking
    it would cost a scan of the ticks it is derived from.
    """
    return fact.join(F.broadcast(per_file), on=on, how=how)


def join_ranges(points: DataFrame, ranges: DataFrame, on: list[str], point: str, start: str, end: str, block: int = RANGE_BLOCK) -> DataFrame:
    """Points (``point``) with every range ``(start, end]`` of the same ``on`` that holds them.

    Numbers are cut into blocks.  A range is repeated once for each block it touches, not for each number in it, and points meet only the
    ranges of their block, so a file with very many points is spread over many tasks.
    """
    touched = F.explode(F.sequence(F.floor((F.col(start) + 1) / block), F.floor(F.col(end) / block)))
    by_block = ranges.where(F.col(end) > F.col(start)).withColumn("_block", touched)
    placed = points.withColumn("_block", F.floor(F.col(point) / block))
    met = placed.join(by_block, [*on, "_block"])
    return met.where((F.col(point) > F.col(start)) & (F.col(point) <= F.col(end))).drop("_block")
