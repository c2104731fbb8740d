"""Stream dump files that keep growing during the day.

Spark's file source reads a file once, when it appears; bytes appended later
are never seen.  Dump files are appended to all day, and the last line may be
half written when a poll happens.  This source keeps, per file, the byte
offset just past the last complete line.  Each micro-batch reads the bytes
between the previous and the new offset, so every complete line is read once,
and a half-written line is read when its newline arrives.

The byte ranges are cut into chunks that executors read in parallel; a chunk
starts at the first line beginning inside it.  The source yields raw lines,
and Spark parses them with ``from_csv`` so that parsing stays in the JVM.

The folder must be readable at the same path by the driver and every
executor (a shared mount).
"""

from __future__ import annotations

import fnmatch
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LINE_SCHEMA = "source_file string, line_offset long, line string"
DEFAULT_CHUNK_BYTES = 64 * 1024 * 1024
TAIL_BLOCK = 1 << 16


def complete_length(path: str) -> int:
    """Bytes of ``path`` up to and including its last newline."""
    size = os.path.getsize(path)
    with open(path, "rb") as handle:
        end = size
        while end > 0:
            start = max(0, end - TAIL_BLOCK)
            handle.seek(start)
            block = handle.read(end - start)
            cut = block.rfind(b"\n")
            if cut >= 0:
                return start + cut + 1
            end = start
    return 0


class ByteRange(InputPartition):
    def __init__(self, path: str, name: str, range_start: int, chunk_start: int, chunk_end: int):
        self.path = path
        self.name = name
        self.range_start = range_start
        self.chunk_start = chunk_start
        self.chunk_end = chunk_end


class GrowingFileReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.pattern = options.get("pattern", "DUMP_*")
        self.chunk_bytes = int(options.get("chunkBytes", DEFAULT_CHUNK_BYTES))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        files = {}
        for name in sorted(os.listdir(self.folder)):
            if fnmatch.fnmatch(name, self.pattern):
                files[name] = complete_length(os.path.join(self.folder, name))
        return {"files": files}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        parts = []
        before = start.get("files", {})
        for name, stop in end["files"].items():
            begin = before.get(name, 0)
            chunk = begin
            while chunk < stop:
                parts.append(
                    ByteRange(os.path.join(self.folder, name), name, begin, chunk, min(chunk + self.chunk_bytes, stop))
                )
                chunk += self.chunk_bytes
        return parts

    def read(self, partition: ByteRange):
        with open(partition.path, "rb") as handle:
            position = partition.chunk_start
            handle.seek(position)
            if position > partition.range_start:
                handle.seek(position - 1)
                if handle.read(1) != b"\n":
                    skipped = handle.readline()
                    position += len(skipped)
                else:
                    handle.seek(position)
            while position < partition.chunk_end:
                raw = handle.readline()
                if not raw:
                    break
                yield (partition.name, position, raw.rstrip(b"\r\n").decode("utf-8"))
                position += len(raw)

    def commit(self, end: dict) -> None:
        pass


class GrowingFileSource(DataSource):
    """``spark.readStream.format("growing_lines")``: complete lines of growing files in a folder."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema) -> GrowingFileReader:
        return GrowingFileReader(self.options)


def register_growing_source(spark: SparkSession) -> None:
    """Register the source; its classes travel by value, so planner processes need not import tickwatch."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(GrowingFileSource)


def read_growing_dumps(
    spark: SparkSession,
    folder: str,
    field_schema: str,
    pattern: str = "DUMP_*",
    chunk_bytes: int | None = None,
    null_value: str = "",
) -> DataFrame:
    """Stream the complete lines of growing headerless CSV dumps, parsed into ``field_schema``.

    ``null_value`` is the text of a missing field; with the default, an empty
    field is missing, as in dumps written by pandas.
    """
    from tickwatch.session import ship_package

    ship_package(spark)
    register_growing_source(spark)
    reader = spark.readStream.format("growing_lines").option("path", folder).option("pattern", pattern)
    if chunk_bytes:
        reader = reader.option("chunkBytes", str(chunk_bytes))
    lines = reader.load()
    parsed = lines.select(
        "source_file", "line_offset", F.from_csv("line", field_schema, {"mode": "PERMISSIVE", "nullValue": null_value}).alias("f")
    )
    return parsed.select("f.*", "source_file", "line_offset")
