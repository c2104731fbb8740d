"""The corpus operators applied to a folder of tables, with the settings used in production.

Each function takes ``(spark, tables_dir)`` and covers every row of its table.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import bpe, caps, hard_negatives, languages, minhash, mixing, nearest, periodic, quality, quotes, token_files, toxicity, warc
from tickwatch.session import fresh_dir
from tickwatch.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """True for the fifth (or another part) of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % parts == part


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of the sources takes from each document."""
    documents = _table(spark, tables_dir, "documents")
    sizes = documents.select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(spark, sizes)
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return minhash.near_duplicates(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models that saw four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    model = languages.train_languages(spark, documents.where(~held_out(F.col("doc_id"))))
    found = languages.identify_languages(spark, documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def conversations_without_quotes(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Conversations in reply order, from messages that quote what they answer."""
    return quotes.rebuild_conversations(spark, messages)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, made seekable, and read back."""
    out = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), f"{out}/streams")
    records = warc.read_archives(spark, warc.normalise_archives(spark, f"{out}/streams", f"{out}/seekable"))
    read = F.col("payload").isNotNull()
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.when(read, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(read, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    out = fresh_dir(spark, "quality")
    quality.text_statistics(spark, documents).write.parquet(out)
    statistics = spark.read.parquet(out)
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    rules = quality.train_quality(spark, statistics.join(known, "doc_id"))
    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the stored token stream, and their checksum."""
    out = fresh_dir(spark, "tokens")
    token_files.write_token_files(spark, _table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), f"{out}/ids")
    stored = token_files.map_documents(spark, f"{out}/ids", "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    stored.write.parquet(f"{out}/read")
    return token_files.document_starts(spark.read.parquet(f"{out}/read")).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly parallel vectors of its label that each vector belongs to."""
    return caps.near_vectors(spark, _table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest.nearest_vectors(spark, _table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_with_ids(spark: SparkSession, documents: DataFrame, folder: str | None = None) -> DataFrame:
    """The token ids of each document and their number, with digests of the ids and of the text decoded from them.

    With a new ``folder`` the ids are stored there before they are decoded.  A task then needs one Python worker at a time, not one that
    encodes and one that decodes, which takes less memory.
    """
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(spark, documents, path)
    if folder:
        encoded.write.parquet(folder)
        encoded = spark.read.parquet(folder)
    decoded = bpe.decode_ids(spark, encoded, path)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"), "token_ids",
    )


def encoded_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    return documents_with_ids(spark, documents).drop("token_ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded."""
    return encoded_documents(spark, _table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be toxic, with its toxic passages."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    unseen = held_out(F.col("doc_id"), 3, 1)
    model = toxicity.train_toxicity(spark, documents, labels.where(~unseen))
    scored = toxicity.score_toxicity(spark, documents, model)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The runs of repeating words in each document: their number, the one with most periods, and digests of all runs and of the text without them."""
    found = periodic.periodic_runs(spark, documents)
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    strongest = F.reduce("runs", F.lit(None).cast(periodic.RUN), lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mined_negatives(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its positives."""
    return hard_negatives.hard_negatives(spark, embeddings, F.col("vec_id") % 100 == 0)
