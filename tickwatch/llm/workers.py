"""What every operator with Python stages needs from the session."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from tickwatch.session import ship_package

# Most bytes of texts that a Python worker gets at once.
BATCH_BYTES = 8 << 20

# Most bytes of a table of remembered results, and the longest text whose result is remembered.
REMEMBERED_BYTES, REMEMBERED_LENGTH = 96 << 20, 64

# A dictionary's own bytes for an entry, at most.
ENTRY_BYTES = 100


def prepare(spark: SparkSession) -> None:
    """Let executors import the package, and hand them long texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Remembered(dict):
    """Results of ``make``, worked out on demand, in at most ``REMEMBERED_BYTES`` of memory.

    A full table starts again from nothing.  Long texts seldom recur, so their results are not kept.
    """

    def __init__(self, make: Callable) -> None:
        self.make = make
        self.bytes = 0

    def __missing__(self, key: str | int) -> bytes | bool:
        value = self.make(key)
        if isinstance(key, str) and len(key) > REMEMBERED_LENGTH:
            return value
        size = sys.getsizeof(key) + sys.getsizeof(value) + ENTRY_BYTES
        if self.bytes + size > REMEMBERED_BYTES:
            self.clear()
            self.bytes = 0
        self[key] = value
        self.bytes += size
        return value
