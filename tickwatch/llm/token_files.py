"""Token ids in ORC files, ordered by document.

ORC keeps integers run-length encoded in stripes that are read in parallel, with the
range of ``doc_id`` in every stripe and row group and Bloom filters on it, so that a reader of some
documents skips the rest by metadata.  Files hold consecutive ranges of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm.bpe import byte_characters
from tickwatch.llm.workers import Remembered, prepare

END_ID = 1

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


# How the vocabulary splits lower-case texts of ASCII and Latin letters; the library splits all others.
_LATIN = "a-zß-öø-ʯ"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\s{_LATIN}0-9]+")
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ʯ]|<\|")


class ChunkEncoder:
    """Encodes texts chunk by chunk, for a tokenizer that lower-cases, drops white space and splits at it.

    Texts are cut at spaces and line feeds.  The tokenizers library encodes each different chunk, or each different
    word in it, once.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks, self.words = Remembered(self._chunk), Remembered(self._word)
        self.shown = dict(enumerate(byte_characters()))

    def _word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.shown)
        return np.array([token.id for token in self.tokenizer.model.tokenize(shown)], dtype="<i4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if _OTHER.search(chunk):
            return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<i4").tobytes()
        return b"".join(map(self.words.__getitem__, PIECES.findall(chunk.lower())))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        text = text if _OTHER.search(text) else text.lower()
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, ChunkEncoder] = {}


def _encoder(model: str) -> ChunkEncoder:
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = ChunkEncoder(model)
    return _loaded[model]


def write_token_files(spark: SparkSession, documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Write ``doc_id, part, ids`` in ascending order of ``doc_id`` to a new folder ``path``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Each document's ids end with ``end_id``; a null text
    has that one only.  Null ids come first, repeated rows are written each.  ``part`` numbers the files' ranges of documents.
    """
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())  # a vocabulary file of a few MB
    end = np.array([end_id], dtype="<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                ids = [encoder.encode(text) + end for text in part.column("text").fill_null("").to_pylist()]
                ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "part", "ids"]
                )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    numbered = ordered.withColumn("part", F.spark_partition_id())
    kind = documents.schema["doc_id"].dataType.simpleString()
    numbered.mapInArrow(encode, f"doc_id {kind}, part int, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def document_starts(lengths: DataFrame) -> DataFrame:
    """``lengths`` (``doc_id, part, n_tokens`` and others) with ``start``: the tokens of all documents before.

    Sums run within each part and over the parts' totals, so no task sees all documents.
    """
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = lengths.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    own = lengths.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return own.join(totals, "part").withColumn("start", F.col("before") + F.col("within")).drop("before", "within")


def map_documents(spark: SparkSession, path: str, column: str, kind: str, value) -> DataFrame:
    """Read the files back: ``doc_id, part, n_tokens`` and ``column``, which is ``value`` of the document's ids as an array."""
    prepare(spark)
    arrow_kind = {"long": pa.int64()}[kind]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            found = pa.array([value(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], arrow_kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(ends).astype(np.int64)), found], names=["doc_id", "part", "n_tokens", column]
            )

    stored = spark.read.orc(path)
    return stored.mapInArrow(read, f"doc_id {stored.schema['doc_id'].dataType.simpleString()}, part int, n_tokens long, {column} {kind}")
