"""Spark session settings and the shared working folder.

Ticks carry exchange-local wall-clock times stored as UTC timestamps, so every
session runs with the UTC time zone.  Jobs that write side tables or
checkpoints put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every tickwatch session relies on.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings tickwatch needs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a runtime setting for a while; the caller's value comes back."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


# A stream's state in RocksDB: on the executors' disks, with only each micro-batch's changes written to the checkpoint.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state on disk, in about two partitions per core.

    Spark's default store holds all keys in memory and copies its map for every micro-batch, so each takes longer than the one before.
    Every partition of the state costs a task and a commit per micro-batch, however few lines it gets.  A stream that
    resumes from its checkpoint keeps the store and the partitions that it began with.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, 2 * spark.sparkContext.defaultParallelism))
    with ExitStack() as held:
        for key, value in (STATE_CONF | {"spark.sql.shuffle.partitions": str(partitions)}).items():
            held.enter_context(setting(spark, key, value))
        yield


def planned_by_size(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink whose own queries get as many tasks as their rows need.

    A stream turns adaptive planning off, as the number of its state's partitions is fixed.  The sink's queries start from rows that the
    state has passed on; without adaptive planning each of their shuffles, and each table written, would be dealt to all shuffle partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            sink(batch, batch_id)

    return write


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  A
    local session without it (tests, a laptop) gets a fresh folder of its own;
    a cluster session without it is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="tickwatch-")
    sc.setCheckpointDir(local)
    log.warning("spark.checkpoint.dir was unset; using %s for this local session", local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), "tickwatch", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tickwatch`` importable by Python workers (needed by its pandas functions).

    The package is zipped once per application into the shared folder and
    added with ``addPyFile``, which distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    # The archive is written where the driver can write files directly; Spark
    # then serves it to the executors.
    base = shared[len("file:"):] if shared.startswith("file:") else tempfile.mkdtemp(prefix="tickwatch-code-")
    target = os.path.join(base, "tickwatch", f"package-{uuid.uuid4().hex[:12]}", "tickwatch.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def require_utc(spark: SparkSession) -> None:
    """Make the session read and write times in UTC.

    Tick times are exchange wall-clock values stored as UTC timestamps; parsing
    text times or showing results in another zone would shift them.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        log.warning("setting spark.sql.session.timeZone to UTC (tick times are stored as UTC wall-clock values)")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
