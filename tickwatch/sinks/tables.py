"""Partitioned catalog tables written idempotently.

Every stored table (raw replica, clean ticks, bar history, alert log, reports)
is a Parquet table in a Spark catalog database whose location is shared
storage.  Writes replace whole partitions (``partitionOverwriteMode=dynamic``)
so re-running a job, or replaying a micro-batch, rewrites the same partitions
with the same rows instead of adding copies.  Expired partitions are dropped
through the catalog, which removes their data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets that a new table of dump lines is divided into.  Without the setting, the lines of its first write decide: a task sorts and
# writes one bucket, so its memory stays the same however many lines there are.
BUCKETS_SETTING, LEAST_BUCKETS, LINES_PER_BUCKET = "spark.tickwatch.lineBuckets", 8, 1_000_000

NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str, location: str) -> str:
    """Create the database at ``location`` unless it exists; return its name."""
    _check_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def gathered(df: DataFrame, partition_cols: list[str], small: bool = False) -> DataFrame:
    """Bring the rows of each partition together, so that it gets few files; large partitions are split again.

    Partitions known to be ``small`` are dealt to all tasks: with thousands of them, the files take the time and not the rows.
    """
    if small:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols)
    return df.hint("rebalance", *partition_cols)


def clear_partitions(spark: SparkSession, table: str, days: list, batch_id: int | None = None) -> None:
    """Drop what an earlier run stored for ``days`` (and its batch), so that a run without rows leaves none."""
    if not table_exists(spark, table):
        return
    stored = [dict(part.split("=", 1) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    of_run = {str(day) for day in days}
    drop_partitions(spark, table, [p for p in stored if p["trade_date"] in of_run and batch_id in (None, int(p.get("batch_id", 0)))])


def overwrite_partitions(
    df: DataFrame, table: str, partition_cols: list[str], fmt: str = "parquet", options=None, small: bool = False
) -> None:
    """Write ``df`` into ``table``, replacing exactly the partitions it has rows for.

    The first write creates the table.  Later writes align columns by name and
    replace only the partitions present in ``df``, so a repeated write leaves
    the table unchanged.  ``small`` says that there may be very many partitions of few rows each.
    """
    spark, df = df.sparkSession, gathered(df, partition_cols, small)
    if not table_exists(spark, table):
        writer = df.write.format(fmt).partitionBy(*partition_cols)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.saveAsTable(table)
        return
    columns = spark.table(table).columns
    # insertInto follows the session setting (a write option is ignored), so
    # dynamic mode is set for this write and the caller's value restored.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def replace_table(df: DataFrame, table: str, partition_cols: list[str] | None = None) -> None:
    """Replace a report table's whole content with ``df``."""
    writer = df.write.format("parquet").mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.saveAsTable(table)


def touched_partitions(df: DataFrame, partition_cols: list[str]) -> F.Column:
    """A filter selecting the stored partitions that ``df`` has rows for.

    The list of partitions is one row per day and stream, a bounded handful,
    so it is brought to the driver and written into the filter, which prunes
    the stored table's scan to those partitions.
    """
    keys = [tuple(row) for row in df.select(*partition_cols).distinct().collect()]
    if not keys:
        return F.lit(False)
    condition = None
    for key in keys:
        match = None
        for col, value in zip(partition_cols, key):
            term = F.col(col).isNull() if value is None else F.col(col) == F.lit(value)
            match = term if match is None else match & term
        condition = match if condition is None else condition | match
    return condition


def line_buckets(spark: SparkSession, table: str, lines: DataFrame | None = None) -> int:
    """Buckets of a stored table of lines; for a new one, what the session sets or what its first ``lines`` need."""
    if table_exists(spark, table):
        described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        return int(described["Num Buckets"])
    chosen = spark.conf.get(BUCKETS_SETTING, None)
    if chosen or lines is None:
        return int(chosen or LEAST_BUCKETS)
    return max(LEAST_BUCKETS, -(-lines.count() // LINES_PER_BUCKET))


def _write_lines(lines: DataFrame, table: str, parts: list[str], key: list[str], buckets: int) -> None:
    """Create a table of lines whose files are divided by ``key``."""
    lines.write.format("parquet").partitionBy(*parts).bucketBy(buckets, *key).saveAsTable(table)


def append_lines(df: DataFrame, table: str, key: list[str], partition_cols: list[str], buckets: int | None = None) -> None:
    """Append dump lines that are not stored yet, each once; a complete line replaces its half-written version.

    Versions of a line are exact copies, or half-written ones without price or quantity.  Complete lines are
    appended and never rewritten.  Incomplete ones lie in partitions of their own (``complete=false``), a few
    lines per dump file, and only these are written again.

    The table is bucketed by ``key``.  New lines are shuffled once, into the same buckets, and written to a table of their own; from there on
    each bucket is compared with the stored one where it lies, so stored lines never move however many there are.  The key must determine the
    partition, so only the key columns of the partitions that ``df`` touches are read.  A new table gets ``buckets`` if given, else as many
    as its lines need.
    """
    spark, parts = df.sparkSession, [*partition_cols, "complete"]
    is_new = not table_exists(spark, table)
    buckets = buckets if is_new and buckets else line_buckets(spark, table, df)
    # Copies have one key, so they meet in its bucket and need no shuffle of their own.
    fresh = df.repartition(buckets, *key).withColumn("complete", F.col("price").isNotNull() & F.col("qty").isNotNull())
    if is_new:
        # Of a line's versions and copies one stays, the complete one if there is any.
        row = F.struct(*[name for name in fresh.columns if name not in key])
        best = fresh.groupBy(*key).agg(F.max_by(row, "complete").alias("row")).select(*key, "row.*")
        _write_lines(best.select(*fresh.columns), table, parts, key, buckets)
        return
    arrivals = f"{table}_arrivals_{uuid.uuid4().hex[:10]}"
    _write_lines(fresh.distinct(), arrivals, parts, key, buckets)
    try:
        fresh = spark.table(arrivals)
        torn = fresh.where("NOT complete").join(fresh.where("complete").select(*key), key, "left_anti").dropDuplicates(key)
        touched, columns = touched_partitions(fresh, partition_cols), spark.table(table).columns
        stored = spark.table(table).where(touched)
        new_lines(fresh, stored, key).select(*columns).write.insertInto(table, overwrite=False)
        # Complete lines are stored by now; what is still torn is what none of them completes.
        spark.catalog.refreshTable(table)
        stored = spark.table(table).where(touched)
        before = stored.where("NOT complete")
        torn = before.unionByName(torn.select(*columns)).dropDuplicates(key)
        torn = torn.join(stored.where("complete").select(*key), key, "left_anti").persist()  # a few lines per dump file
        try:
            left = {tuple(row) for row in torn.select(*partition_cols).distinct().collect()}
            emptied = {tuple(row) for row in before.select(*partition_cols).distinct().collect()} - left
            if left:
                overwrite_partitions(torn, table, parts)
            drop_partitions(spark, table, [dict(zip(parts, [*values, "false"], strict=True)) for values in emptied])
        finally:
            torn.unpersist()
    finally:
        spark.sql(f"DROP TABLE {arrivals}")  # made above


def new_lines(fresh: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Complete lines of ``fresh`` whose ``key`` is not stored; neither side moves if both are bucketed by it."""
    return fresh.where("complete").join(stored.where("complete").select(*key), key, "left_anti")


def drop_partitions(spark: SparkSession, table: str, partitions: list[dict]) -> int:
    """Drop the listed partitions (one dict of partition values each) through the catalog."""
    for spec in partitions:
        clause = ", ".join(f"{_check_name(col)} = '{value}'" for col, value in spec.items())
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
    return len(partitions)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))
