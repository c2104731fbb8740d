"""Web archives: write pages as WARC records, make them seekable, and read them back.

Crawlers often leave archives that are one gzip stream from end to end, in which no
record can be reached without inflating all before it.  The normaliser inflates such a
stream once, rewrites every record as a gzip member of its own and keeps an index of where
each member lies, so that records can then be read in any order and in parallel.

Archives lie in a folder that all executors share, named by a URI that Arrow's file systems know (a
local path, ``file:``, ``hdfs:``, ``s3:`` or ``gs:``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.workers import prepare

# Smallest payload worth a reference to an equal one, in bytes.
LEAST_REVISIT = 1000

# Records in one archive file.
FILE_RECORDS = 20_000

END = "\r\n"
INDEX = "path string, offset long, length long, record_id string, record_type string"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_length long, payload binary"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, payload_digest, refers_to`` for each page.

    Of equal payloads of 1000 bytes or more, that with the largest ``page_id`` is kept and the others refer to it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("size"))
    long = hashed.where(F.col("size") >= LEAST_REVISIT).select("page_id", "payload_digest")
    latest = long.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = long.join(latest, "payload_digest").where("page_id <> refers_to").distinct()
    return hashed.drop("size").join(revisits, ["page_id", "payload_digest"], "left")


def record_text(page: DataFrame) -> Column:
    """A page's WARC record but for the two line ends that close it."""
    html = F.coalesce("html", F.lit(""))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    urn = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), line("Content-Length", F.octet_length(html).cast("string")), F.lit(END))
    again = F.col("refers_to").isNotNull()
    block = F.when(again, response).otherwise(F.concat(response, html))
    return F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("page_id"))),
        F.when(again, line("WARC-Refers-To", urn(F.col("refers_to")))).otherwise(""),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block,
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id, url, html``) to a new folder of archives, each one gzip stream.

    A null ``html`` is an empty payload, a null ``url`` an empty address.  Other columns are ignored; repeated rows are records each.
    """
    marked = mark_revisits(pages)
    records = marked.select(record_text(marked).alias("value"))
    records.write.options(compression="gzip", lineSep=END * 2, maxRecordsPerFile=FILE_RECORDS).text(path)


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers (names in lower case), block and raw bytes of the next record; None at the end."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"no WARC record where one should begin: {first[:40]!r}")
    lines, headers = [first], {}
    while (line := stream.readline()).strip():
        lines.append(line)
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {size} bytes")
    return headers, block, b"".join([*lines, line, block, b"\r\n\r\n"])


def _own_members(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for source in frame["path"]:
            files, source = _open(source)
            out_files, out_folder = _open(folder)
            # A task that runs again writes another file; only what the index names is read.
            name = f"{posixpath.basename(source).split('.')[0]}-{uuid.uuid4().hex[:12]}.warc.gz"
            rows, at = [], 0
            with files.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, out_files.open_output_stream(posixpath.join(out_folder, name), compression=None) as out:
                while record := read_record(stream):
                    member = gzip.compress(record[2], compresslevel=6, mtime=0)
                    out.write(member)
                    rows.append((posixpath.join(folder, name), at, len(member), record[0]["warc-record-id"], record[0]["warc-type"]))
                    at += len(member)
            yield pd.DataFrame(rows, columns=["path", "offset", "length", "record_id", "record_type"])


def normalise_archives(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Rewrite the archives in ``path`` with a gzip member per record, and return the index.

    ``out`` is a new folder: ``records`` holds the archives, ``index`` the offsets as Parquet.  Each archive is inflated once, as a stream.  An
    archive that is cut off or holds something else is an error.  No archives give an empty index.
    """
    prepare(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    files, folder = _open(f"{out}/records")
    files.create_dir(folder, recursive=True)
    spread = archives.repartition(max(1, spark.sparkContext.defaultParallelism * 2), "path")
    spread.mapInPandas(lambda frames: _own_members(frames, f"{out}/records"), INDEX).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 digest in hex; many archives write it in base 32."""
    digest = (value or "").rpartition(":")[2]
    return base64.b32decode(digest).hex() if re.fullmatch(r"[A-Z2-7]{32}", digest) else digest.lower() or None


def _parsed(member: bytes) -> tuple:
    headers, block, _ = read_record(_Lines(zlib.decompress(member, wbits=31)))
    kind, payload, stated = headers["warc-type"], block, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    digest = _hex_digest(headers.get("warc-payload-digest"))
    if kind == "revisit":
        payload, length = None, int(stated[1]) if stated else None
    else:
        digest, length = digest or hashlib.sha1(payload).hexdigest(), len(payload)
    return headers["warc-record-id"], kind, headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest, length, payload


class _Lines:
    """Bytes read as a stream."""

    def __init__(self, data: bytes) -> None:
        self.data, self.at = data, 0

    def readline(self) -> bytes:
        end = self.data.find(b"\n", self.at) + 1 or len(self.data)
        return self.read(end - self.at)

    def read(self, size: int) -> bytes:
        self.at += size
        return self.data[self.at - size : self.at]


def read_archives(spark: SparkSession, index: DataFrame) -> DataFrame:
    """The records that ``index`` names, each reached by its offset.

    Returns ``record_id, record_type, refers_to, target_uri, payload_digest, payload_length, payload``; the payload of a revisit is null.
    The payload of a request or response is what follows its HTTP headers, that of any other record all of its content.  A digest that a
    record does not state is worked out from its payload.
    """
    prepare(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, rows in frame.groupby("path", sort=False):
                files, name = _open(path)
                with files.open_input_file(name) as file:
                    for start in range(0, len(rows), 500):
                        part = rows.iloc[start : start + 500]
                        records = [_parsed(file.read_at(int(n), int(at))) for at, n in zip(part["offset"], part["length"], strict=True)]
                        yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"payload_length": "Int64"})

    return index.select("path", "offset", "length").mapInPandas(read, RECORDS)


def page_of(urn: Column) -> Column:
    """The page id in a record's name."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
