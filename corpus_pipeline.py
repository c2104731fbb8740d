"""From raw documents to a tokenized training mixture, in stages.

Every stage takes ``(spark, docs, sf_dir)``, works on all that the one before it
kept, and is written as Parquet and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import languages, minhash, mixing, quality, queries
from tickwatch.session import fresh_dir
from tickwatch.sources.tables import table_path


def _row_id() -> Column:
    """Tells documents apart that have no id or share one."""
    return F.xxhash64("doc_id", "text")


def _known_id() -> Column:
    """The document's id; one without an id goes by its text, in numbers above those that ids have."""
    return F.coalesce(F.col("doc_id"), F.shiftrightunsigned(F.xxhash64(F.lit(0), "text"), 1))


def _only(docs: DataFrame, own_id: Column, ids: DataFrame) -> DataFrame:
    """The documents whose ``own_id`` is a ``doc_id`` of ``ids``, with their columns."""
    wanted = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.withColumn("own_id", own_id).join(wanted, F.col("own_id") == F.col("kept_id"), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; those without text or letters go.

    Every row is judged by its own text, also without a ``doc_id`` or with one that others have.
    """
    model = languages.train_languages(spark, docs)
    found = languages.identify_languages(spark, docs.withColumn("doc_id", _row_id()), model)
    return _only(docs, _row_id(), found.where(F.col("lang_pred") != languages.UNKNOWN)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the rules learned from the labels find good.

    Every row is judged by its own text, also without a ``doc_id`` or with one that others have.
    """
    out = fresh_dir(spark, "quality")
    quality.text_statistics(spark, docs.withColumn("doc_id", _row_id())).write.parquet(out)
    statistics = spark.read.parquet(out)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    labels = docs.select("doc_id", _row_id().alias("row_id")).distinct().join(labels, "doc_id").select(F.col("row_id").alias("doc_id"), "quality")
    rules = quality.train_quality(spark, statistics.join(labels, "doc_id"))
    return _only(docs, _row_id(), statistics.where(rules.score() >= 0.3)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Of rows with the same ``doc_id`` a single one stays.  Documents without one are compared like others, and
    stay if no document with an id is a near copy.
    """
    groups = minhash.near_duplicates(spark, docs.withColumn("doc_id", _known_id()))
    kept = _only(docs, _known_id(), groups.where("kept"))
    return kept.groupBy("own_id").agg(F.min(F.struct(*docs.columns)).alias("doc")).select("doc.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice and some not at all, so that sources have their target weights.

    Documents without a ``doc_id`` are taken or left one by one, like others.
    """
    known = docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", _known_id())
    return mixing.mix_documents(spark, known).withColumn("doc_id", F.col("given_id")).drop("given_id")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mixture, and check it by decoding.

    ``token_ids`` has little-endian unsigned 32-bit integers.  ``same_text`` tells whether they decode to the document's text.
    """
    given = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    # The digest of the text travels with the id, as ids need not be unique in a mixture.
    known = docs.withColumn("doc_id", F.struct("doc_id", given.alias("given_sha256")))
    encoded = queries.documents_with_ids(spark, known, fresh_dir(spark, "token-ids"))
    same = F.col("doc_id.given_sha256") == F.col("decoded_sha256")
    return encoded.withColumn("same_text", same).withColumn("doc_id", F.col("doc_id.doc_id"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("mixture", weighted_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
