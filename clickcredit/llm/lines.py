"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

A line fails when it is navigation, boilerplate, shouting, mostly symbols, a repetition of an
earlier line, or when it is short and doesn't end like a sentence. A document is rejected when it loses more
than half of its words that way. Word repetition and length are judged on the whole document
first. All counts are taken over bytes of UTF-8, which Python handles faster than text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import map_batches, read_table

SYMBOLS = b"#*$%&|<>"
#: Ends of a sentence, also inside closing quotes and brackets.
ENDS = tuple(mark.encode() for mark in ".!?:;…\"')]”’»。！？।؟")
#: Words that separate entries of a menu or a breadcrumb trail.
SEPARATORS = {mark.encode() for mark in ("|", "/", ">", "»", "›", "·", "•", "::", "-")}
BOILERPLATE = re.compile(
    rb"licen[sc]ed under|all rights reserved|creative commons|terms of (?:use|service)|privacy policy"
    rb"|cookie policy|uses? cookies|enable javascript|sign up for|subscribe to|powered by|copyright \d{4}",
    re.IGNORECASE,
)
#: Longer lines are prose that happens to hold a boilerplate phrase.
BOILERPLATE_WORDS = 40
#: Lines from this length on are prose even if they are cut off before their full stop.
PROSE_WORDS = 20

_FOLLOWING_BYTES_AND_SPACE = bytes(range(128, 192)) + b"\x20\t\n\x0b\x0c\r"

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, lines_removed long, words_kept long, text string"""


@dataclass(frozen=True)
class Rules:
    """min_words and max_repeated judge the document, the next three a line, max_lost the rest."""

    min_words: int = 50
    max_repeated: float = 0.5
    max_separators: float = 0.2
    max_symbols: float = 0.5
    max_capitals: float = 0.5
    max_lost: float = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, their first occurrence included."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for step in range(3):
            again[found + step] = True
    return int(again.sum())


def line_fails(line: bytes, words: list[bytes], rules: Rules) -> bool:
    """Whether a line with words is navigation, shouting, symbols, boilerplate or unfinished."""
    if len(words) < PROSE_WORDS and not line.rstrip().endswith(ENDS):
        return True
    if sum(word in SEPARATORS for word in words) > rules.max_separators * len(words):
        return True
    if len(line) - len(line.translate(None, SYMBOLS)) > rules.max_symbols * len(words):
        return True
    if len(words) > 4 and sum(word.isupper() for word in words) > rules.max_capitals * len(words):
        return True
    return len(words) <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None


def judge(text: bytes, rules: Rules) -> tuple:
    """The columns after doc_id in SCHEMA for one text."""
    words = text.split()
    seen: set[bytes] = set()
    left, left_words, duplicates, removed = [], 0, 0, 0
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            left.append(line)
            continue
        repeated = line in seen
        duplicates += repeated
        if repeated or line_fails(line, own, rules):
            removed += 1
        else:
            left.append(line)
            left_words += len(own)
        seen.add(line)
    again = repeated_words(words)
    failed = len(words) < rules.min_words or again > rules.max_repeated * len(words)
    return (
        len(words),
        len(text.translate(None, _FOLLOWING_BYTES_AND_SPACE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        duplicates,
        again,
        failed,
        not failed and left_words >= (1 - rules.max_lost) * len(words),
        removed,
        left_words,
        b"\n".join(left),
    )


def clean_lines(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts, verdict and cleaned text of every row of ``documents`` (doc_id, text).

    A null text counts as an empty one: no words, hence not kept. Repeated rows are answered as
    often as they occur; other columns are ignored.
    """
    schema = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lines_removed", "words_kept", "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = [judge(text.as_py() or b"", rules) for text in batch.column("text")]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            arrays[-1] = arrays[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_batches(texts, clean, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the cleaning verdict of every document."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("text")
