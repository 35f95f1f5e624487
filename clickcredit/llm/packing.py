"""Best-two-fit packing of tokenized documents into sequences of equal room.

Packing depends on lengths alone, and there are no more lengths than a sequence has places. So the
packing is planned on the number of pieces of each length: a bin is filled greedily, then its
smallest piece gives way to two others if they fit the gap more tightly, and the same bin is made
again for as long as its lengths last. The plan stays small however many documents there are.
Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.texts import map_batches, read_table
from clickcredit.llm.tokens import END_ID, ID_BYTES, read_tokenizer, worker_encoder
from clickcredit.session import new_run_dir

ROOM = 2048
#: Pieces of one length that are ranked together in one task, about.
RANKED_TOGETHER = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def cut(length: int, room: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one with what is over."""
    first = length % room
    bounds = [*([0] if first else []), *range(first, length + 1, room)]
    return [(start, end - start) for start, end in zip(bounds, bounds[1:])]


def tokenized_pieces(documents: DataFrame, definition: str, room: int = ROOM) -> DataFrame:
    """Pieces of at most ``room`` token ids of every document, each document with an end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        end = END_ID.to_bytes(ID_BYTES, "little")
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for number, (start, length) in enumerate(cut(len(ids) // ID_BYTES, room)):
                    own = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((key, number, start, length, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[] for _ in kinds]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), encode, PIECES)


def fill_bin(counts: np.ndarray, room: int) -> Counter:
    """The lengths of one bin: filled greedily, then with two pieces in place of the smallest."""
    left, gap, chosen = counts.copy(), room, Counter()
    while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
        length = int(fitting[-1])
        times = min(int(left[length]), gap // length)
        chosen[length] += times
        left[length] -= times
        gap -= times * length
    while gap:
        smallest = min(chosen)
        limit, best = gap + smallest, (smallest, 0, 0)
        for longer in np.flatnonzero(left[: limit + 1])[::-1]:
            if 2 * longer <= best[0]:
                break
            left[longer] -= 1
            shorter = np.flatnonzero(left[: min(longer, limit - longer) + 1])
            left[longer] += 1
            if len(shorter) and longer + shorter[-1] > best[0]:
                best = (int(longer + shorter[-1]), int(longer), int(shorter[-1]))
        if best[0] == smallest:
            break
        chosen[smallest] -= 1
        left[smallest] += 1
        chosen += Counter(best[1:])
        left[best[1]] -= 1
        left[best[2]] -= 1
        gap = limit - best[0]
    return +chosen


def plan_bins(counts: dict[int, int], room: int = ROOM) -> dict[int, np.ndarray]:
    """Places by length: rows of (first rank, first sequence, offset, pieces in each sequence)."""
    left = np.zeros(room + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    places, given, sequences = defaultdict(list), Counter(), 0
    while left.any():
        chosen = fill_bin(left, room)
        times = min(int(left[length]) // each for length, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            places[length].append((given[length], sequences, offset, each))
            given[length] += times * each
            left[length] -= times * each
            offset += each * length
        sequences += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def place(lengths: np.ndarray, ranks: np.ndarray, places: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of the pieces with these lengths and ranks among equal lengths."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for length in np.unique(lengths):
        own = lengths == length
        rows = places[int(length)]
        rows = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1]
        further = ranks[own] - rows[:, 0]
        sequences[own] = rows[:, 1] + further // rows[:, 3]
        offsets[own] = rows[:, 2] + further % rows[:, 3] * length
    return sequences, offsets


def pack(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (PIECES).

    A length can have any share of the pieces: each is split by a hash of the document, and a
    part's ranks begin where those of the parts before it end.
    """
    parts = 1 + pieces.count() // RANKED_TOGETHER
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part")
    starts = sizes.withColumn("first", F.sum("size").over(before) - F.col("size"))
    counts = {row["length"]: row["size"] for row in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect()}
    places = plan_bins(counts, room)
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        split.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts.select("length", "part", "first"), ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("first")).alias("rank"))
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = place(batch.column("length").to_numpy(), batch.column("rank").to_numpy(), places)
            arrays = [*batch.columns[:5], *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:5], "sequence_id", "offset"])

    return map_batches(ranked, assign, PLACED)


def pack_documents(documents: DataFrame, definition: str, room: int = ROOM) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them: one row per piece.

    A null text is an empty one: its end id alone is packed. Repeated rows are packed as often as
    they occur; other columns are ignored. The pieces are stored once in the shared work folder.
    """
    spark = documents.sparkSession
    stored = f"{new_run_dir(spark, 'pieces')}/pieces"
    tokenized_pieces(documents, definition, room).write.parquet(stored)
    return pack(spark.read.parquet(stored), room)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
