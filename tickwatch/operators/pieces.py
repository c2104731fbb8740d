"""Lines of dump files that arrive in pieces, as they are read while they grow.

A piece may end anywhere, so a line can span two or more of them.  Only the two ends of
each piece are brought together, per line; whole lines inside a piece never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.ordering import prior_max

# Fields of a raw dump line, in order; the numbers among them, and which of those may be missing.
RAW_FIELDS = ("src_seq", "r1", "r2", "r3", "seq", "msg_type", "ts_ns", "c2", "c3", "c4", "price", "qty")
NUMBERS = {"src_seq": False, "seq": False, "ts_ns": False, "price": True, "qty": True}


def split_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete lines, and what each file has after its last line feed.

    ``pieces`` has ``source_file, piece_no, piece, carried``: one row per piece, where ``carried`` marks text
    that an earlier run left over.  The first result is ``source_file, piece_no, place, line``, where
    ``piece_no`` and ``place`` tell where the line ends; the second ``source_file, piece_no, piece`` has
    one row per file, with the newest piece's number.
    """
    parts = F.split(F.coalesce("piece", F.lit("")), "\n", -1)
    cut = pieces.select("source_file", "piece_no", "carried", parts.alias("parts"))
    inner = cut.where(F.size("parts") > 2).select(
        "source_file", "piece_no", F.posexplode(F.expr("slice(parts, 2, size(parts) - 2)")).alias("place", "line")
    ).withColumn("place", F.col("place") + 1)
    ends_line = F.size("parts") > 1
    ends = cut.select(
        "source_file", "piece_no", "carried", F.element_at("parts", 1).alias("head"),
        F.when(ends_line, F.element_at("parts", -1)).alias("tail"),
        F.when(ends_line | F.col("carried"), F.col("piece_no")).alias("opens"),
    )
    # A piece's head continues the line that the newest earlier piece with a line feed has opened.
    ends = prior_max(ends, ["source_file"], "piece_no", "opens", out="opened")
    heads = ends.select(
        "source_file",
        F.when(F.col("carried"), F.col("piece_no")).otherwise(F.coalesce("opened", F.lit(-1))).alias("opened"),
        "piece_no", F.col("head").alias("text"), F.col("tail").isNotNull().alias("ended"),
    )
    tails = ends.where(F.col("tail").isNotNull()).select(
        "source_file", F.col("piece_no").alias("opened"), "piece_no", F.col("tail").alias("text"), F.lit(False).alias("ended")
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("piece_no", "text"))), lambda part: part["text"])
    joined = heads.unionByName(tails).groupBy("source_file", "opened").agg(
        F.array_join(in_order, "").alias("line"), F.max("piece_no").alias("piece_no"), F.max("ended").alias("ended")
    )
    whole = joined.where("ended").select("source_file", "piece_no", F.lit(0).alias("place"), "line")
    return inner.unionByName(whole), joined.where("NOT ended").select("source_file", "piece_no", F.col("line").alias("piece"))


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Add the raw fields to ``lines`` (``line``), and ``readable``.

    A readable line has exactly the twelve fields, and digits within 64 bits where numbers belong; price and
    quantity may be missing.  An empty field is null.
    """
    fields = F.split("line", ",", -1)
    split = lines.withColumn("fields", fields)

    def text(name: str) -> Column:
        return F.nullif(F.get("fields", F.lit(RAW_FIELDS.index(name))), F.lit(""))

    def number(name: str) -> Column:
        return F.when(text(name).rlike(r"^[0-9]+\z"), text(name).try_cast("long"))

    readable = F.size("fields") == len(RAW_FIELDS)
    for name, optional in NUMBERS.items():
        readable = readable & ((text(name).isNull() & F.lit(optional)) | number(name).isNotNull())
    columns = {name: number(name) if name in NUMBERS else text(name) for name in RAW_FIELDS}
    return split.withColumns(columns | {"readable": readable}).drop("fields")


def first_lines(lines: DataFrame) -> DataFrame:
    """Of readable lines with the same file and number, the one that ends first."""
    row = F.struct(*RAW_FIELDS[1:])
    first = lines.where("readable").groupBy("source_file", "src_seq").agg(F.min_by(row, F.struct("piece_no", "place")).alias("row"))
    return first.select("source_file", "src_seq", "row.*")
