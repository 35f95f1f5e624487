"""Token ids stored as wavelet matrices: one compressed file per shard that answers questions.

A wavelet matrix holds one plane of bits per binary digit of the ids, most significant first. After
each plane, the ids are parted by their digit, zeros first. With the number of ones before each
block of a plane, any token can be read, counted or located from a few blocks, while the planes
compress as well as the ids do.

Layout of a file: the magic bytes, the header's length (32 bits), the header as JSON, then the
sections that it lists: document ids and starts, and per plane the ones before each block, the
blocks' ends, and the zstandard blocks.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import map_batches, read_table
from clickcredit.llm.tokens import END_ID, ID_BYTES, read_tokenizer, worker_encoder
from clickcredit.session import new_run_dir

MAGIC = b"WVMX"
SUFFIX = ".wavelet"
BLOCK_BITS = 1 << 17
SHARD_TOKENS = 1 << 21


def write_shard(ids: np.ndarray, doc_ids: list[int], starts: list[int]) -> bytes:
    """The file of one shard: ``ids`` of all its documents, which begin at ``starts``."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
    compressor = zstandard.ZstdCompressor(level=1)
    sections = [np.array(doc_ids, np.int64).tobytes(), np.array(starts, np.int64).tobytes()]
    zeros = []
    for shift in range(width - 1, -1, -1):
        bits = (rest >> shift & 1).astype(bool)
        blocks = [bits[at : at + BLOCK_BITS] for at in range(0, len(bits), BLOCK_BITS)]
        packed = [compressor.compress(np.packbits(block).tobytes()) for block in blocks]
        ones = np.cumsum([0, *[np.count_nonzero(block) for block in blocks]], dtype=np.int64)
        sections += [ones.tobytes(), np.cumsum([0, *map(len, packed)], dtype=np.int64).tobytes(), b"".join(packed)]
        zeros.append(len(bits) - int(ones[-1]))
        rest = np.concatenate((rest[~bits], rest[bits]))
    header = {"tokens": len(ids), "width": width, "zeros": zeros, "sections": [len(section) for section in sections]}
    text = json.dumps(header).encode()
    return b"".join([MAGIC, len(text).to_bytes(4, "little"), text, *sections])


class Shard:
    """A shard's file, opened from its bytes."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet shard")
        begin = 8 + int.from_bytes(content[4:8], "little")
        header = json.loads(content[8:begin])
        self.tokens, self.width, self.zeros = header["tokens"], header["width"], header["zeros"]
        ends = begin + np.cumsum([0, *header["sections"]])
        sections = [memoryview(content)[start:end] for start, end in zip(ends, ends[1:])]
        self.doc_ids, self.starts = (np.frombuffer(section, np.int64) for section in sections[:2])
        self.ones = [np.frombuffer(section, np.int64) for section in sections[2::3]]
        self.ends = [np.frombuffer(section, np.int64) for section in sections[3::3]]
        self.blocks = sections[4::3]
        self.decompressor = zstandard.ZstdDecompressor()

    def bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self.ends[plane][block : block + 2]
        size = min(BLOCK_BITS, self.tokens - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(self.decompressor.decompress(self.blocks[plane][start:end]), np.uint8), count=size)

    def ones_before(self, plane: int, position: int) -> int:
        block, rest = divmod(position, BLOCK_BITS)
        return int(self.ones[plane][block]) + (int(np.count_nonzero(self.bits(plane, block)[:rest])) if rest else 0)

    def token(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for plane in range(self.width):
            block, rest = divmod(position, BLOCK_BITS)
            bits = self.bits(plane, block)
            ones = int(self.ones[plane][block]) + int(np.count_nonzero(bits[:rest]))
            digit = int(bits[rest])
            position = self.zeros[plane] + ones if digit else position - ones
            found = found << 1 | digit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two positions stand after the last plane."""
        if token >> self.width:
            return 0, 0
        for plane in range(self.width):
            digit = token >> (self.width - 1 - plane) & 1
            before = [self.ones_before(plane, start), self.ones_before(plane, end)]
            start, end = (self.zeros[plane] + ones if digit else at - ones for at, ones in zip((start, end), before))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two positions."""
        first, last = self._range(token, start, self.tokens if end is None else end)
        return last - first

    def locate(self, token: int, number: int) -> int:
        """The position of an id's occurrence, counted from 0."""
        first, last = self._range(token, 0, self.tokens)
        if not 0 <= number < last - first:
            raise IndexError(number)
        position = first + number
        for plane in range(self.width - 1, -1, -1):
            digit = token >> (self.width - 1 - plane) & 1
            rank = position - self.zeros[plane] * digit
            before = self.ones[plane] if digit else np.minimum(np.arange(len(self.ones[plane])) * BLOCK_BITS, self.tokens) - self.ones[plane]
            block = int(np.searchsorted(before, rank, "right")) - 1
            position = block * BLOCK_BITS + int(np.flatnonzero(self.bits(plane, block) == digit)[rank - before[block]])
        return position

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane to the first."""
        found = np.zeros(self.tokens, np.uint16 if self.width <= 16 else np.uint32)
        for plane in range(self.width - 1, -1, -1):
            blocks = [self.bits(plane, block) for block in range(len(self.ones[plane]) - 1)]
            ones = np.concatenate(blocks).view(bool) if blocks else np.zeros(0, bool)
            above = np.empty_like(found)
            above[~ones] = found[: self.zeros[plane]]
            above[ones] = found[self.zeros[plane] :] | found.dtype.type(1 << (self.width - 1 - plane))
            found = above
        return found


def write_token_shards(documents: DataFrame, definition: str, folder: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and write shards in ascending order of doc_id.

    Each document ends with an end id; a null text is an empty one. Returns one row per file: its
    first document and its number of tokens. A shard is closed after the document that fills it.
    Files appear whole or not at all and are named by their first document and their place in the
    task, so a repeated task replaces its own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        end = END_ID.to_bytes(ID_BYTES, "little")
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        keys: list[int] = []
        starts, parts, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            content = write_shard(np.frombuffer(b"".join(parts), "<u4"), keys, starts)
            name = f"{root}/{keys[0]}-{number}{SUFFIX}"
            unfinished = f"{root}/_{uuid.uuid4().hex}"
            with storage.open_output_stream(unfinished) as file:
                file.write(content)
            storage.move(unfinished, name)
            return pa.RecordBatch.from_pydict({"first_doc": keys[:1], "number": [number], "n_tokens": [size]})

        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                keys.append(key)
                starts.append(size)
                parts.append(ids)
                size += len(ids) // ID_BYTES
                if size >= shard_tokens:
                    yield close()
                    keys, starts, parts, size, number = [], [], [], 0, number + 1
        if keys:
            yield close()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(ordered, write, "first_doc long, number long, n_tokens long")


def read_token_shards(spark: SparkSession, folder: str, shards: list[tuple[int, int, int]]) -> DataFrame:
    """Every document of the written shards: doc_id, start, n_tokens and the checksum of its ids.

    ``shards`` are the rows that the writer returned. ``start`` counts the ids of all documents
    before, over all shards.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)
    before, total = {}, 0
    for first, number, tokens in sorted(shards):
        before[f"{first}-{number}{SUFFIX}"] = total
        total += tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                shard = Shard(content.as_py())
                ids = shard.ids().astype("<u4")
                ends = np.append(shard.starts[1:], shard.tokens)
                sums = [zlib.crc32(ids[start:end]) for start, end in zip(shard.starts, ends)]
                starts = shard.starts + before[path.rpartition("/")[2]]
                arrays = [pa.array(column, pa.int64()) for column in (shard.doc_ids, starts, ends - shard.starts, sums)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
    return map_batches(files.select("path", "content"), read, schema)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as wavelet shards and read them back."""
    folder = new_run_dir(spark, "tokens")
    written = write_token_shards(read_table(spark, data_dir, "documents"), read_tokenizer(), folder)
    return read_token_shards(spark, folder, [tuple(row) for row in written.collect()])
