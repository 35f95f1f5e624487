"""Deduplicated web archives: repeated payloads are stored once and revisited.

The headers of all records are grouped by payload digest. Of equal payloads, the record with the
smallest id stays a response; the others become revisits that refer to it. Archives are written
anew with headers made for these roles, one compressed member per record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import map_batches, read_table
from clickcredit.session import new_run_dir

SUFFIX = ".warc.gz"
FILE_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    """A record's name, from which its page can be told again."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(name: str) -> int:
    number = uuid.UUID(name.removeprefix("<urn:uuid:").removesuffix(">")).int
    return number - (1 << 64) if number >> 63 else number


def headers(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *[f"{name}: {value}" for name, value in fields.items() if value is not None], "", ""]
    return "\r\n".join(lines).encode()


def write_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``original``."""
    block = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if original is None:
        block += payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if original is None else PROFILE,
        "WARC-Refers-To": None if original is None else record_id(original),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def read_headers(file: io.BufferedIOBase) -> dict[str, str]:
    """The fields up to the next empty line, by name in lower case; {} at the end of a file."""
    found = {}
    if not file.readline():
        return found
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(content: bytes) -> Iterator[tuple]:
    """Rows of RECORDS from one archive; a response's payload must match its digest."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while fields := read_headers(file):
            block = io.BytesIO(file.read(int(fields["content-length"])))
            file.read(4)
            size = int(read_headers(block)["content-length"])
            digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
            if kind == "response" and digest != payload_digest(block.read()):
                raise ValueError(f"damaged payload in {fields['warc-record-id']}")
            original = fields.get("warc-refers-to")
            yield page_of(fields["warc-record-id"]), size, digest, kind, page_of(original) if original else None


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, original) of payloads that an earlier page has, from ``least_bytes`` on.

    ``pages`` has page_id, size and digest. A page_id with several payloads is judged by each.
    """
    described = pages.select("page_id", "digest", "size").where(F.col("size") >= least_bytes)
    first = described.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    # Only payloads that occur again go on, so that the join stays small.
    again = first.where("copies > 1").drop("copies")
    return described.join(again, "digest").where("page_id > original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> int:
    """Write all ``pages`` (page_id, url, html) as archives into ``folder``; returns their number.

    A null html is an empty payload; a page without url gets no target. Repeated rows are all
    written: as page_id orders the copies, rows with the same id and payload share their role.
    Files appear whole or not at all. A task writes its rows in one order, so that a repeated one
    makes the same files again and replaces its own.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html"))
    payload = F.coalesce("html", F.lit("").cast("binary"))
    own = own.withColumn("digest", F.sha1(payload)).withColumn("size", F.length(payload))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        task, number, members, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> None:
            unfinished = f"{root}/_{uuid.uuid4().hex}"
            with storage.open_output_stream(unfinished) as file:
                file.write(b"".join(members))
            storage.move(unfinished, f"{root}/{task}-{number}{SUFFIX}")

        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "original"))):
                page_id, url, html, original = (value.as_py() for value in row)
                members.append(gzip.compress(write_record(page_id, url, html or b"", original, date), 3, mtime=0))
                size += len(members[-1])
                if size >= file_bytes:
                    close()
                    members, size, number = [], 0, number + 1
        if members:
            close()
            number += 1
        yield pa.RecordBatch.from_pydict({"files": [number]})

    joined = own.join(find_revisits(own, least_bytes), ["page_id", "digest"], "left")
    joined = joined.sortWithinPartitions("page_id", "digest", "url").select("page_id", "url", "html", "original")
    return map_batches(joined, write, "files long").agg(F.sum("files")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder`` (RECORDS)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        for batch in batches:
            for content in batch.column("content"):
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*read_records(content.as_py())), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
    return map_batches(files.select("content"), read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives and read their records back."""
    folder = new_run_dir(spark, "archives")
    if not write_archives(read_table(spark, data_dir, "pages"), folder):
        return spark.createDataFrame([], RECORDS)
    return read_archives(spark, folder)
