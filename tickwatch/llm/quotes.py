"""Conversations rebuilt from messages that quote each other.

Mail programs put ``>`` before quoted lines, once more for every level.  A message's own
lines are indexed by a hash of their normalised text; quoted passages are looked up there, which tells
what messages they can come from.  The message that says most of the outermost quotation is the one
replied to, and of several such the nearest.  Messages come back without quotations, in an order in which
every reply follows what it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.session import fresh_dir

MARKS = r"^((?:[ \t]*>)*)[ \t]?"

# Turns of a conversation numbered, or searched for a passage, in one task.
TURNS = 1000


def quote_level(line: Column) -> Column:
    """How many quotation marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without its marks, case and spacing; null if it has no letter or digit."""
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.xxhash64(plain))


def without_quotes(text: Column) -> Column:
    """The text's own lines."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.trim(F.array_join(own, "\n"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, of_turn, n_passages``: what each message quotes at each level, and from where.

    Lines recur, so a quotation is held against several earlier messages: for each of its passages and for the
    quotation as a whole, the nearest one that says it.  ``n_passages`` counts all passages that the two have in common.
    """
    spark = messages.sparkSession
    out = fresh_dir(spark, "passages")
    lines = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage")).where("passage IS NOT NULL")
    lines.groupBy("conv_id", "turn", "level").agg(F.array_sort(F.collect_set("passage")).alias("passages")).write.parquet(out)
    parts = spark.read.parquet(out).withColumn("stretch", F.floor(F.col("turn") / TURNS))

    key = F.explode(F.array_union("passages", F.array(F.xxhash64("passages")))).alias("key")
    keys = parts.select("conv_id", "turn", "level", "stretch", key)
    place = ["conv_id", "key", "stretch"]
    said = F.when(F.col("level") == 0, F.col("turn"))
    nearest = F.max(said).over(Window.partitionBy(*place).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1))
    quoted = keys.withColumn("nearest", nearest).where("level > 0")
    # Only long conversations have earlier stretches to look at.
    long = parts.where(F.col("stretch") != 0).select("conv_id").distinct()
    ends = keys.join(F.broadcast(long), "conv_id", "left_semi").groupBy(*place).agg(F.max(said).alias("last"))
    earlier = Window.partitionBy("conv_id", "key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*place, F.max("last").over(earlier).alias("before")).where("before IS NOT NULL")
    origins = quoted.join(before, place, "left").select("conv_id", "turn", "level", F.coalesce("nearest", "before").alias("of_turn"))
    origins = origins.where("of_turn IS NOT NULL").distinct()

    quotations = parts.where("level > 0").select("conv_id", "turn", "level", F.col("passages").alias("quoted"))
    sayings = parts.where("level = 0").select("conv_id", F.col("turn").alias("of_turn"), F.col("passages").alias("said"))
    both = origins.join(quotations, ["conv_id", "turn", "level"]).join(sayings, ["conv_id", "of_turn"])
    return both.select("conv_id", "turn", "level", "of_turn", F.size(F.array_intersect("quoted", "said")).alias("n_passages"))


def rebuild_conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, reply_to, thread, position`` for each row of ``messages``.

    ``text`` has no quotations left; a null text stays null.  ``reply_to`` is the turn answered, null for a message that quotes nothing
    known.  ``thread`` is the turn that the chain of replies began with, and ``position`` counts the messages of
    the thread from 1.  A message without conversation or turn is a thread of its own, with null ``thread``.  Other columns are ignored.
    """
    out = fresh_dir(spark, "quotes")
    best = quotation_links(messages).where("level = 1").groupBy("conv_id", "turn").agg(F.max(F.struct("n_passages", "of_turn")).alias("best"))
    best.select("conv_id", "turn", F.col("best.of_turn").alias("reply_to"), F.col("best.of_turn").alias("up")).write.parquet(f"{out}/up0")
    replies = ups = spark.read.parquet(f"{out}/up0")
    # Each step doubles how far a message looks back, until all see the first of their thread.
    step = 0
    while True:
        above = ups.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("further"))
        # A message that found no further turn once has arrived, and is not looked up again.
        under_way, arrived = (ups, None) if step == 0 else (ups.where("moved"), ups.where("NOT moved"))
        step += 1
        moved = under_way.join(above, ["conv_id", "up"], "left")
        moved = moved.select("conv_id", "turn", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved"))
        (moved if arrived is None else moved.unionByName(arrived)).write.parquet(f"{out}/up{step}")
        ups = spark.read.parquet(f"{out}/up{step}")
        if not ups.where("moved").limit(1).count():
            break
    found = replies.select("conv_id", "turn", "reply_to").join(ups.select("conv_id", "turn", "up"), ["conv_id", "turn"])
    rows = messages.select("conv_id", "turn", "role", without_quotes(F.col("text")).alias("text")).join(found, ["conv_id", "turn"], "left")
    rows = rows.withColumn("thread", F.when(F.col("conv_id").isNotNull(), F.coalesce("up", "turn"))).withColumn("stretch", F.floor(F.col("turn") / TURNS))
    known = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    stretch = ["conv_id", "thread", "stretch"]
    counts = known.groupBy(*stretch).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id", "thread").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*stretch, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*stretch).orderBy("turn", "role", "text"))
    placed = known.withColumn("within", within).join(before, stretch).withColumn("position", F.col("before") + F.col("within"))
    columns = ["conv_id", "turn", "role", "text", "reply_to", "thread", "position"]
    alone = rows.where("conv_id IS NULL OR turn IS NULL").withColumn("thread", F.lit(None).cast(rows.schema["thread"].dataType)).withColumn("position", F.lit(1).cast("long"))
    return placed.select(columns).unionByName(alone.select(columns))
