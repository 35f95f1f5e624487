"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words: some positions count, the others may differ. Hashes
of all masked benchmark positions are joined with those of the documents. Around every hit, the
item and the document are laid over each other, and the longest stretch of words that agree but for
a few decides, so that passages are found although words in them were replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.hashing import combine, word_hashes
from clickcredit.llm.texts import map_batches, read_table

#: Offsets of the words that count. Each mask leaves out other positions, so that one of them fits
#: between replaced words wherever these stand: of 13 words or more, a fifth may be replaced.
SEEDS = ((0, 1, 3, 4, 6, 7), (0, 1, 2, 5, 6, 7), (0, 2, 3, 4, 5, 7), (0, 1, 2, 4, 9, 10), (0, 1, 6, 8, 9, 10))
#: Items too short for a seed are looked up as a whole, from this many words on. Fewer words, such
#: as a bare "yes", occur everywhere and tell nothing of a benchmark.
SHORTEST_ITEM = 4
#: Benchmark words that one pass over the documents holds in memory. Larger benchmarks take more passes.
WORDS_PER_PASS = 1_000_000
LEAST_WORDS = 13
LEAST_EQUAL = 0.8

_PUNCTUATION = bytes(code for code in range(33, 127) if not chr(code).isalnum())
_FILTER_BITS = 22

OVERLAPS = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long"


def plain(text: Column) -> Column:
    """Lower-case text as bytes."""
    return F.lower(text).cast("binary")


def words_of(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words without ASCII punctuation."""
    return word_hashes((text or b"").translate(None, _PUNCTUATION))


@dataclass(frozen=True)
class SeedIndex:
    """Benchmark items by the hashes of their masked positions, sorted by hash for each seed."""

    seeds: list[tuple[int, ...]]
    item_ids: list[int]
    items: list[np.ndarray]
    hashes: list[np.ndarray]
    owners: list[np.ndarray]
    positions: list[np.ndarray]
    filters: list[np.ndarray]


def index_items(rows: list[tuple[int, bytes | None]]) -> SeedIndex:
    items = [words_of(text) for _, text in rows]
    hashes, owners, positions, filters = [], [], [], []
    span = 1 + min(seed[-1] for seed in SEEDS)
    short = sorted({len(item) for item in items if SHORTEST_ITEM <= len(item) < span})
    seeds = [*SEEDS, *[tuple(range(size)) for size in short]]
    for seed in seeds:
        # A short item has a seed of its own length, which no longer one needs.
        own = [combine(item, seed) if seed in SEEDS or len(item) == len(seed) else np.zeros(0, np.uint64) for item in items]
        joined = np.concatenate([np.zeros(0, np.uint64), *own])
        order = np.argsort(joined, kind="stable")
        hashes.append(joined[order])
        owners.append(np.repeat(np.arange(len(own)), [len(part) for part in own])[order])
        positions.append(np.concatenate([np.zeros(0, np.int64), *[np.arange(len(part)) for part in own]])[order])
        there = np.zeros(1 << _FILTER_BITS, bool)
        there[joined >> np.uint64(64 - _FILTER_BITS)] = True
        filters.append(there)
    return SeedIndex(seeds, [key for key, _ in rows], items, hashes, owners, positions, filters)


def best_stretch(equal: np.ndarray, least_equal: float) -> tuple[int, int]:
    """(start, end) of the longest stretch in which at least ``least_equal`` of the words agree."""
    gains = np.where(equal, 1 - least_equal, -least_equal)
    # Rounding must not decide about a share that is met exactly.
    sums = np.round(np.concatenate(([0.0], np.cumsum(gains))), 6)
    highest_after = np.maximum.accumulate(sums[::-1])
    ends = len(equal) - np.searchsorted(highest_after, sums, "left")
    start = int(np.argmax(ends - np.arange(len(sums))))
    return start, int(ends[start])


def find_overlaps(words: np.ndarray, index: SeedIndex, least_words: int, least_equal: float) -> dict[int, tuple[int, int, int, int]]:
    """Best overlap by item number: word in the document, word in the item, length, equal words."""
    shifts: set[tuple[int, int]] = set()
    for number, seed in enumerate(index.seeds):
        own = combine(words, seed)
        near = np.flatnonzero(index.filters[number][own >> np.uint64(64 - _FILTER_BITS)])
        if not len(near):
            continue
        first, last = (np.searchsorted(index.hashes[number], own[near], side) for side in ("left", "right"))
        for at, start, end in zip(near[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
            shifts.update(zip(index.owners[number][start:end].tolist(), (at - index.positions[number][start:end]).tolist()))
    found: dict[int, tuple[int, int, int, int]] = {}
    for item, shift in sorted(shifts):
        whole = index.items[item]
        begin = max(0, -shift)
        equal = whole[begin : len(words) - shift] == words[shift + begin : shift + len(whole)]
        start, end = best_stretch(equal, least_equal)
        if end - start >= min(least_words, len(whole)) and end - start > found.get(item, (0, 0, 0))[2]:
            found[item] = (shift + begin + start, begin + start, end - start, int(equal[start:end].sum()))
    return found


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, least_equal: float = LEAST_EQUAL, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """The best overlap of each document (doc_id, text) with each benchmark item (item_id, text).

    An overlap has at least ``least_words`` words, or the whole item if that is shorter, and
    ``least_equal`` of them agree, case and ASCII punctuation aside. Items of 4 to 7 words are found
    where all their words agree; shorter ones, and null texts, match nothing. Rows are answered as often as they occur; other
    columns are ignored. The benchmark is taken in parts of bounded size, each against all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain(F.col("text")).alias("text"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), plain(F.col("text")).alias("text"))
    # A word and the space after it take two bytes at least.
    size = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    passes = 1 + int(size // words_per_pass)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))

    def search(index: SeedIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (key, index.item_ids[item], *overlap)
                    for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item, overlap in find_overlaps(words_of(text.as_py()), index, least_words, least_equal).items()
                ]
                columns = zip(*rows) if rows else [[]] * 6
                names = [field.split()[0] for field in OVERLAPS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

        return map_batches(texts, find, OVERLAPS)

    found = None
    for number in range(passes):
        rows = sorted(items.where(part == number).collect(), key=lambda row: (row["item_id"] is None, row["item_id"]))
        own = search(index_items([(row["item_id"], row["text"]) for row in rows]))
        found = own if found is None else found.unionByName(own)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
