"""Spelling variants: words of a corpus that differ by one letter, and the form that most texts use.

All words form two tries: one of their beginnings and one of their ends. Each node has a number, so a
word with one place left out is a pair of integers: the node before the place and the one behind it.
Two words that share such a pair differ there alone, and a pair with nothing left out is a word with
a letter missing. So an ordinary join of integers finds all neighbours and no others. A pair leaves
one letter open: no more words can share it than there are letters.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.places import sorted_parts
from clickcredit.llm.texts import map_batches
from clickcredit.session import new_run_dir

#: Letters are A to Z and the Latin-1 characters from U+00C0 on. In Latin-1, each is one byte.
_LETTERS = bytes(code if chr(code).isascii() and chr(code).isalpha() or code >= 0xC0 else 32 for code in range(256)).lower()
SHORTEST = 5
RAREST = 3
#: Distinct words that a task counts before it hands them on.
COUNTED_TOGETHER = 1_000_000


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, A to Z in lower case; none for null."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all words in the column ``text`` of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update(split_words(text.as_py()))
            if len(found) > COUNTED_TOGETHER:
                yield rows()
                found.clear()
        yield rows()

    return map_batches(documents.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_nodes(words: DataFrame) -> DataFrame:
    """(word, nodes, rank) of distinct ``words``: the number of the trie node after 0, 1, ... letters.

    Words are sorted in parts, and a part numbers the beginnings of its words as they appear. Only
    those that two parts share must be known to both: they are beginnings of a part's first word.
    ``rank`` orders words by code points.
    """
    parts = sorted_parts(words.select("word"), "word").withColumnRenamed("in_range", "part")
    bounds = parts.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("part").collect()
    shared: dict[str, int] = {}
    for before, after in zip(bounds, bounds[1:]):
        common = os.path.commonprefix([before["last"], after["first"]])
        for size in range(len(common) + 1):
            shared.setdefault(common[:size], -1 - len(shared))

    def number(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, path, last, own = [], [], "", 0
        base = int(key[0]) << 40
        for word in sorted(rows["word"]):
            path = path[: len(os.path.commonprefix([last, word])) + 1]
            for size in range(len(path), len(word) + 1):
                node = shared.get(word[:size]) if shared else None
                path.append(base + own if node is None else node)
                own += node is None
            found.append((word, list(path), base + len(found)))
            last = word
        return pd.DataFrame(found, columns=["word", "nodes", "rank"])

    return parts.groupBy("part").applyInPandas(number, "word string, nodes array<long>, rank long")


def _open_places(words: DataFrame) -> DataFrame:
    """Pairs of nodes (before, behind) of each word (rank, n, nodes, ends).

    ``whole`` pairs leave nothing out; the others leave out one letter. Within a run of equal letters
    it makes no difference which one is missing: ``once`` marks the last of them.
    """
    size = F.size("nodes") - 1
    pair = lambda at, behind, whole, once: F.struct(
        F.get("nodes", at).alias("before"), F.get("ends", behind).alias("behind"), F.lit(whole).alias("whole"), once.alias("once")
    )
    letter = lambda at: F.substring(F.col("word"), at + 1, F.lit(1))
    places = F.sequence(F.lit(0), size)
    split = F.transform(places, lambda at: pair(at, size - at, True, F.lit(False)))
    skipped = F.transform(places, lambda at: pair(at, size - at - 1, False, letter(at) != letter(at + 1)))
    return words.select("rank", "n", F.explode(F.concat(F.slice(skipped, 1, size), split)).alias("pair")).select("rank", "n", "pair.*")


def find_neighbours(words: DataFrame) -> DataFrame:
    """(rank, n_near, best) of the words (word, n, rank, nodes, ends) that have near ones.

    Near words differ by exactly one inserted, deleted or replaced letter. ``best`` is the most
    frequent one, the first in order of code points among equals, as a struct (less, rank): less is
    its number of occurrences below zero.
    """
    own = F.struct((-F.col("n")).alias("less"), F.col("rank").alias("rank"))
    place = Window.partitionBy("before", "behind")
    others = place.orderBy("whole", "rank")
    open_here, once_here = ~F.col("whole"), F.col("once")
    beside = F.least(
        F.min(F.when(open_here, own)).over(others.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(F.when(open_here, own)).over(others.rowsBetween(1, Window.unboundedFollowing)),
    )
    seen = _open_places(words).select(
        "rank",
        "whole",
        "once",
        beside.alias("replaced"),
        F.count_if(open_here).over(place).alias("n_open"),
        F.min(F.when(F.col("whole"), own)).over(place).alias("shorter"),
        F.min(F.when(once_here, own)).over(place).alias("longer"),
        F.count_if(once_here).over(place).alias("n_longer"),
    )
    shorter = F.when(once_here, F.col("shorter"))
    near = seen.select(
        "rank",
        F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("n_open") - 1 + shorter.isNotNull().cast("long")).alias("near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least("replaced", shorter)).alias("best"),
    )
    return near.where("near > 0").groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """(rank, root) from (rank, form): the last form of each chain. Every round doubles the way."""
    spark, number = forms.sparkSession, 0
    roots = forms.select("rank", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left")
        joined.select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(f"{folder}/{number}")
        stored = spark.read.parquet(f"{folder}/{number}")
        roots, number = stored.select("rank", "root"), number + 1
        if not stored.where("moved").limit(1).count():
            return roots


def group_spellings(counts: DataFrame) -> DataFrame:
    """The usual form of each word in ``counts`` (word, n), which must be distinct and not null.

    A word's form is its most frequent near word, if that is at least twice as frequent. Returns
    word, form, root (the last of the forms that follow each other from the word; itself without a
    form), n, n_near and form_n. Words without a near word have 0 of them and no form.
    """
    spark, folder = counts.sparkSession, new_run_dir(counts.sparkSession, "spellings")
    counts.select("word", "n").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    ends = number_nodes(counts.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    counts.join(number_nodes(counts), "word").join(ends, "word").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = words.select("word", "n", "rank").join(find_neighbours(words), "rank", "left")
    formed = -F.col("best.less") >= 2 * F.col("n")
    near = near.select("word", "n", "rank", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best")).alias("best"))
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = _follow(near.where("best is not null").select("rank", F.col("best.rank").alias("form")), f"{folder}/roots")
    names = words.select("rank", "word")
    return (
        near.join(roots, "rank", "left")
        .join(names.toDF("form_rank", "form"), F.col("best.rank") == F.col("form_rank"), "left")
        .join(names.toDF("root_rank", "root_word"), F.col("root") == F.col("root_rank"), "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", (-F.col("best.less")).alias("form_n"))
    )


def document_spellings(documents: DataFrame) -> DataFrame:
    """The usual form of each word in ``documents`` that isn't too short or too rare to tell."""
    return group_spellings(count_words(documents).where((F.length("word") >= SHORTEST) & (F.col("n") >= RAREST)))
