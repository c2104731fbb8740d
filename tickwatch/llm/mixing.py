"""Mix sources to target weights by pivotal dependent rounding.

A mixture asks for a fraction of each source, so every document starts with the
same fractional number of copies.  Its whole part is certain.  What remains is
rounded in pairs: two documents pass probability to and fro, keeping both
their expected copies and the expected number of words, until one of them is
settled.  The other goes on to the next pair.  Documents are folded in blocks, the
blocks' unsettled documents in blocks again, so a source of any size needs a few
levels, and all but one document of each source is settled without changing the
source's words at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"

# Documents folded together in one step.
BLOCK = 64


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source, source_size, n_items, target``.

    ``sizes`` has ``source, size`` per document.  Sources take ``weights`` in turn,
    in code-point order with null last, and split ``share`` times all words by them.  No
    source gives more than ``cap`` times its own words; what it cannot give goes to
    the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_items"))
    ranked = per_source.withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    ranked = ranked.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") - 1) % len(weights) + 1)
    ).withColumn("most", F.col("source_size") * cap)
    # Sources fill up in the order of most / weight: the level at which each would be full.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(after))
    levelled = levelled.withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    common = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everywhere)
    return levelled.select(
        "source", "source_size", "n_items",
        F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"),
    )


def _draw(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def _settle(held: Column, item: Column, seed: int) -> Column:
    """One pair: settle ``held`` or ``item`` and hold the other.

    Raising one document's probability lowers the other's so that probability times
    size stays the same in sum.  Each way is as likely as makes both expectations stay.
    """
    held_mass, item_mass = held["p"] * held["size"], item["p"] * item["size"]
    held_room, item_room = (1 - held["p"]) * held["size"], (1 - item["p"]) * item["size"]
    raise_by, lower_by = F.least(held_room, item_mass), F.least(held_mass, item_room)
    rises = _draw(F.lit(seed), held["key"], item["key"]) * (raise_by + lower_by) <= lower_by

    def moved(rises: Column) -> Column:
        held_done = F.when(rises, held_room <= item_mass).otherwise(held_mass <= item_room)
        change = F.when(rises, raise_by).otherwise(-lower_by)
        within = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        hold = lambda x, p: F.struct(x["key"].alias("key"), x["size"].alias("size"), x["n"].alias("n"), within(p).alias("p"))
        done = lambda x, up: F.struct(x["key"].alias("key"), x["size"].alias("size"), x["n"].alias("n"), up.cast("int").alias("up"))
        return F.when(
            held_done,
            F.struct(hold(item, item["p"] - change / item["size"]).alias("held"), done(held, rises).alias("done")),
        ).otherwise(F.struct(hold(held, held["p"] + change / held["size"]).alias("held"), done(item, ~rises).alias("done")))

    return F.transform(F.array(rises), moved)[0]


def _fold(items: Column, seed: int) -> Column:
    """Settle a block's documents, largest first, down to the one that is still held."""
    start = F.struct(
        items[0].alias("held"),
        F.slice(F.transform(items, lambda x: F.struct(x["key"].alias("key"), x["size"].alias("size"), x["n"].alias("n"), F.lit(0).alias("up"))), 1, 0).alias("done"),
    )

    def step(state: Column, item: Column) -> Column:
        return F.transform(
            F.array(_settle(state["held"], item, seed)),
            lambda pair: F.struct(pair["held"].alias("held"), F.concat(state["done"], F.array(pair["done"])).alias("done")),
        )[0]

    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def mix_sources(
    spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 17
) -> DataFrame:
    """Whole copies of each document: ``key, source, size, source_size, target, copies``.

    ``sizes`` has ``key, source, size``; other columns are ignored.  One row comes back
    per row given.  Rows equal in all three share one decision.  Null keys and sources are values like
    others.  A document without words has no words to balance and is rounded
    by its own draw.  An empty table gives an empty result.
    """
    out = fresh_dir(spark, "mixing")
    sizes.select("key", "source", F.col("size").cast("long").alias("size")).write.parquet(f"{out}/sizes")
    sizes = spark.read.parquet(f"{out}/sizes")
    source_targets(sizes, weights, share, cap).write.parquet(f"{out}/targets")
    targets = spark.read.parquet(f"{out}/targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select(F.col("source").alias("of"), "n_items", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("p"))
    items = (
        sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n"))
        .join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    )
    certain = (F.col("p") == 0) | (F.col("size") == 0)
    settled = [
        items.where(certain).select(
            "source", "key", "size", "n", (_draw(F.lit(seed), F.col("key")) < F.col("p")).cast("int").alias("up")
        )
    ]
    # The fold weighs a document by its words, counting repeated rows.
    held = items.where(~certain).select(
        "source", F.ceil(F.col("n_items") / BLOCK).alias("blocks"),
        F.struct("key", (F.col("size") * F.col("n")).cast("double").alias("size"), "n", "p").alias("item"),
    )
    blocks = (targets.agg(F.max("n_items")).first()[0] or 0) / BLOCK
    level = 0
    while True:
        last = blocks <= 1
        block = F.lit(0) if last else F.pmod(F.xxhash64(F.lit(seed + level), "item.key", "item.size"), F.col("blocks"))
        folded = held.groupBy("source", "blocks", block.alias("block")).agg(
            F.sort_array(F.collect_list(F.struct((-F.col("item.size")).alias("order"), "item"))).alias("items")
        )
        folded.select("source", "blocks", _fold(F.transform("items", lambda x: x["item"]), seed).alias("state")).write.parquet(f"{out}/level{level}")
        folded = spark.read.parquet(f"{out}/level{level}")
        one = lambda c: [F.col(f"{c}.key").alias("key"), (F.col(f"{c}.size") / F.col(f"{c}.n")).cast("long").alias("size"), F.col(f"{c}.n").alias("n")]
        settled.append(folded.select("source", F.explode("state.done").alias("x")).select("source", *one("x"), "x.up"))
        if last:
            # The one document left of each source goes to the nearer side.
            settled.append(folded.select("source", *one("state.held"), (F.col("state.held.p") >= 0.5).cast("int").alias("up")))
            break
        held = folded.select("source", F.ceil(F.col("blocks") / BLOCK).alias("blocks"), F.col("state.held").alias("item"))
        blocks, level = blocks / BLOCK, level + 1
    decided = settled[0]
    for part in settled[1:]:
        decided = decided.unionByName(part)
    about = targets.select(F.col("source").alias("of"), "source_size", "target", F.when(F.col("source_size") > 0, F.floor(rate)).otherwise(0).alias("whole"))
    return (
        decided.join(about, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("key", "source", "size", "source_size", "target", (F.col("whole") + F.col("up")).cast("long").alias("copies"))
    )


def mix_documents(spark: SparkSession, documents: DataFrame, **mixture) -> DataFrame:
    """The mixture itself: each document as often as it is taken, in the columns given."""
    sizes = documents.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    copies = mix_sources(spark, sizes, **mixture).where("copies > 0").select(F.col("key").alias("taken_id"), "copies").distinct()
    kept = documents.join(copies, documents["doc_id"].eqNullSafe(copies["taken_id"]))
    return kept.withColumn("taken_id", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[documents[c] for c in documents.columns])
