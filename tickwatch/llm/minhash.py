"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  128 minima of the set are
banded by fours to find candidates; of every minimum only the low four bits are
kept, packed into 64 bytes, and the share of equal groups, corrected for those that
agree by chance, estimates the similarity of two candidates.  Pairs that may reach
the threshold are confirmed on their full sets.

Documents with equal sets form one class first, and only one of them is compared.
Groups of near copies are not compared pair by pair: every document is first
linked with its likeliest partners, and what is one component by then needs no more
links.  Only candidates in different components are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.blocks import block_bounds, dealt, whole_blocks
from tickwatch.llm.components import connected_components
from tickwatch.llm.shingles import mixed, shingle_hashes, shingle_sets, text_slices
from tickwatch.llm.workers import prepare
from tickwatch.session import fresh_dir

PERCENT = 75
MINIMA, ROWS, BITS = 128, 4, 4
BANDS = MINIMA // ROWS

# An estimate this many standard deviations below the threshold still counts as a candidate.
MARGIN = 4.5
_CHANCE = 2.0**-BITS
_EXPECTED = PERCENT / 100 + (1 - PERCENT / 100) * _CHANCE
LEAST_EQUAL = int(MINIMA * _EXPECTED - MARGIN * np.sqrt(MINIMA * _EXPECTED * (1 - _EXPECTED)))

# Documents of one bucket compared in one task.
BLOCK = 512

# A pair that meets in many bands is looked at in the first of them.  Bands are told by 16 bits of
# their keys, which may agree by chance, so one more band is allowed.
MEETINGS = 2

# Bits of the table that marks wanted documents by a hash: 2 MB, whatever their number.
MARKED_BITS = 1 << 24

_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_BAND = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def sketch(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: size of its set, two sums that identify the set, signature (packed minima, then 16 bits of each band key) and band keys."""
    hashes, bounds = shingle_hashes(data, offsets)
    n = len(bounds) - 1
    sizes, sums = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = np.unique(hashes[a:b])
        sizes[i], sums[i, 0], sums[i, 1] = len(own), own.sum(), mixed(own + np.uint64(1)).sum()
    full = np.flatnonzero(sizes)
    minima = np.zeros((n, MINIMA), dtype=np.uint32)
    if len(full):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(MINIMA):
            minima[full, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], bounds[full])
    # The multipliers leave the lowest bits of a minimum dependent on few bits of the hash.
    low = (mixed(minima.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
    keys = np.tile(_BAND, (n, 1))
    for r in range(ROWS):
        keys = mixed(keys ^ minima[:, r::ROWS].astype(np.uint64)) + keys
    checks = keys.astype(np.uint16).view(np.uint8)
    signature = np.concatenate([low[:, ::2] | low[:, 1::2] << 4, checks], axis=1)
    return {"sizes": sizes, "sums": sums.view(np.int64), "signature": signature, "bands": keys.view(np.int64)}


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            s = sketch(data, offsets)
            n = len(s["sizes"])
            signature = pa.FixedSizeBinaryArray.from_buffers(pa.binary(s["signature"].shape[1]), n, [None, pa.py_buffer(s["signature"].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n), pa.array(s["sizes"]), pa.array(s["sums"][:, 0]), pa.array(s["sums"][:, 1]),
                    signature.cast(pa.binary()), pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(s["bands"].ravel())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )


def equal_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of minima whose low bits agree, of packed signatures in 8-byte words."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return MINIMA - np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)


def _likely(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the number of equal minima and the row of its likeliest partner.

    Only rows of the same block and of different components are compared; 0 where no partner may reach the threshold.
    """
    bounds, component = block_bounds(table), table.column("component").to_numpy()
    packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8).reshape(len(component), -1)
    words, groups = (np.ascontiguousarray(part) for part in np.split(packed, [MINIMA * BITS // 8], axis=1))
    words, groups, band = words.view(np.uint64), groups.view(np.uint16), table.column("band").to_numpy()
    best, partner = np.zeros((2, len(component)), dtype=np.int64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(component)) - 1  # rows after this one in its block
    row = np.flatnonzero(left)
    for step in range(1, int(np.diff(bounds).max())):
        row = row[left[row] >= step]
        open_ = row[component[row] != component[row + step]]
        equal = equal_groups(words[open_], words[open_ + step])
        near = np.flatnonzero(equal >= LEAST_EQUAL)
        earlier = (groups[open_[near]] == groups[open_[near] + step]) & (np.arange(BANDS) < band[open_[near], None])
        near = near[earlier.sum(axis=1) < MEETINGS]
        one, equal = open_[near], equal[near]
        for a, b in ((one, one + step), (one + step, one)):
            better = equal > best[a]
            best[a[better]], partner[a[better]] = equal[better], b[better]
    return best, partner


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_blocks(batches):
        best, partner = _likely(table)
        ids, one = table.column("doc_id").to_numpy(), np.flatnonzero(best)
        a, b = ids[one], ids[partner[one]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that may have a link into another component."""
    for table in whole_blocks(batches):
        yield from table.select(["doc_id", "component", "place"]).filter(pa.array(_likely(table)[0] > 0)).combine_chunks().to_batches()


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    shingles, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    number = np.cumsum(times > 1) - 1  # only shared shingles matter
    row, which = row[times[which] > 1], number[which[times[which] > 1]]
    order = np.argsort(which, kind="stable")
    row, which = row[order], which[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(which, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[row[a:b], which[a:b] - start] = 1
        common += has @ has.T
    return common


def _open_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links between components, one for each two components of a block."""
    for table in whole_blocks(batches):
        ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        for start, stop in zip((bounds := block_bounds(table))[:-1], bounds[1:], strict=True):
            sets = [values[ends[i] : ends[i + 1]] for i in range(start, stop)]
            size, common = np.array([len(s) for s in sets]), common_shingles(sets)
            own = component[start:stop]
            linked = (common * 100 >= (size[:, None] + size - common) * PERCENT) & (own[:, None] < own)
            a, b = np.nonzero(linked)
            _, first = np.unique(np.stack([own[a], own[b]]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids[start:stop][a[first]]), pa.array(ids[start:stop][b[first]])], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, sets in shingle_sets(batch.column("text")):
            values = pa.array(np.concatenate(sets).view(np.int64))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(sets)), pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "shingles"])


def _write_sets(spark: SparkSession, documents: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """Full shingle sets of the documents named in ``ids``."""
    ids = ids.select("doc_id").distinct()
    # Texts that nobody asks for are left out before the join moves any.
    spot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKED_BITS))
    marks = ids.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("marks"))
    marked = documents.select("doc_id", "text", F.bitmap_bucket_number(spot).alias("part"), F.bitmap_bit_position(spot).alias("at")).join(F.broadcast(marks), "part")
    byte = F.conv(F.hex(F.expr("substring(marks, cast(at div 8 as int) + 1, 1)")), 16, 10).cast("long")
    texts = marked.where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1).select("doc_id", "text").join(ids, "doc_id")
    texts.mapInArrow(_sets, "doc_id long, shingles array<long>").write.parquet(path)
    return spark.read.parquet(path)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full sets are similar enough."""
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return both.where((F.col("common") * 100 >= (F.col("total") - F.col("common")) * PERCENT)).select("a", "b")


def _first_blocks(rows: DataFrame) -> DataFrame:
    """Split every bucket into blocks of about ``BLOCK`` documents."""
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK))
    return rows.select("doc_id", "component", "band", F.xxhash64("bucket", block).alias("place"))


def _open_blocks(rows: DataFrame) -> DataFrame:
    """Blocks in which all documents of a bucket meet that are in different components.

    The documents of a bucket's largest component need not meet each other: they stay in
    blocks of their own, and the bucket's other documents visit all of its blocks.
    """
    parts = rows.groupBy("bucket", "component").agg(F.count("*").alias("n_part"))
    buckets = parts.groupBy("bucket").agg(
        F.max(F.struct("n_part", "component")).alias("top"), F.sum("n_part").alias("n_all"), F.count("*").alias("n_parts")
    ).where("n_parts > 1").select(
        "bucket", F.col("top.component").alias("major"),
        F.ceil((F.col("n_all") - F.col("top.n_part")) / BLOCK).alias("others"), F.ceil(F.col("top.n_part") / BLOCK).alias("majors"),
    )
    rows = rows.join(buckets, "bucket")
    is_major = F.col("component") == F.col("major")
    own = F.when(is_major, F.col("others") + F.pmod(F.xxhash64("doc_id"), "majors")).otherwise(F.pmod(F.xxhash64("doc_id"), "others"))
    last = F.when(is_major, F.col("others")).otherwise(F.col("others") + F.col("majors"))
    met = rows.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), last - 1)))
    return met.select("doc_id", "component", "band", F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias("place"))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents``.

    ``documents`` has unique ``doc_id`` and ``text``; other columns are ignored.  A text that is null or has no
    word has an empty set and is alone.  Rows with a null ``doc_id`` come back as they are, kept and linked
    with nothing; repeated rows form one component.  ``kept`` marks the smallest id of each component.
    """
    prepare(spark)
    out = fresh_dir(spark, "minhash")
    documents.select("doc_id", "text").mapInArrow(_sketches, SKETCH).write.parquet(f"{out}/sketches")
    sketches = spark.read.parquet(f"{out}/sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    identity = ["n_shingles", "set_a", "set_b"]
    copied = usable.groupBy(*identity).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    usable.select("doc_id", *identity).join(copied, identity).select("doc_id", "first_id").distinct().write.parquet(f"{out}/classes")
    classes = spark.read.parquet(f"{out}/classes")

    singles = usable.join(classes.where("doc_id <> first_id").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    buckets = singles.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets.join(shared, "bucket").write.parquet(f"{out}/buckets")
    buckets = spark.read.parquet(f"{out}/buckets")
    signatures = usable.select("doc_id", "signature").dropDuplicates(["doc_id"])

    alone = _first_blocks(buckets.withColumn("component", F.col("doc_id")))
    dealt(alone.join(signatures, "doc_id")).mapInArrow(_likely_pairs, "a long, b long").distinct().write.parquet(f"{out}/likely")
    likely = spark.read.parquet(f"{out}/likely")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    _confirmed(likely, _write_sets(spark, documents, ids, f"{out}/likely-sets")).write.parquet(f"{out}/likely-links")
    links = spark.read.parquet(f"{out}/likely-links")
    so_far = connected_components(spark, links, f"{out}/first").withColumnRenamed("id", "doc_id")

    rows = buckets.join(so_far, "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id"))
    dealt(_open_blocks(rows).join(signatures, "doc_id")).mapInArrow(_open_rows, "doc_id long, component long, place long").write.parquet(f"{out}/open")
    rows = spark.read.parquet(f"{out}/open")
    sets = _write_sets(spark, documents, rows, f"{out}/open-sets")
    dealt(rows.join(sets, "doc_id")).mapInArrow(_open_links, "a long, b long").distinct().write.parquet(f"{out}/open-links")
    # The components so far are enough of their links.
    links = so_far.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).unionByName(spark.read.parquet(f"{out}/open-links"))
    links = links.unionByName(classes.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    components = connected_components(spark, links, f"{out}/all")
    return (
        sketches.select("doc_id", "n_shingles").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
