"""Toxicity by compression distance: which dictionary makes a passage shorter?

Zstandard compresses short passages well if a dictionary already holds their words. Two are made
from labelled documents: one of common words, and one that has the words of toxic text as well. A
window of a document that gets shorter with the second one speaks like the toxic documents. What
all windows save together, above what ordinary windows do, is calibrated to a score from 0 to 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import is_held_out, map_batches, read_table, sample_per_class

WINDOW = 64
#: Bytes that a window shares with the next, so that no word is split in both.
OVERLAP = 16
#: Bytes of common words in both dictionaries; the words of toxic text come on top, all of them.
COMMON_BYTES = 4096
#: A toxic word follows so many different words in toxic text, and is so many times as frequent
#: there. Counting pairs of words keeps copies of one passage from adding up. The more toxic texts
#: there are, the more words reach a fixed number by chance, so it grows with them: contexts for each
#: text. Cross-validation on documents that aren't held out chose all three numbers.
LEAST_CONTEXTS = 8
CONTEXTS_PER_TEXT = 0.03
LEAST_RATIO = 5
ROWS_PER_CLASS = 1500

_PUNCTUATION = b".,;:!?\"'()[]{}#*$%&|<>-_"
_LETTERS = bytes(32 if chr(code) in "\t\n\r" or code in _PUNCTUATION else code for code in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, savings of a window that don't count, and the calibration."""

    ordinary: bytes
    toxic: bytes
    margin: int
    weights: tuple[float, ...]


def plain(text: str | None) -> bytes:
    """The words between single spaces, without punctuation. Their case is kept: it tells names apart."""
    return b" %b " % b" ".join((text or "").encode("utf-8", "replace").translate(_LETTERS).split())


def place_letters(text: bytes) -> bytes:
    """Shift each letter by its place in the word, so that only beginnings of words can match."""
    codes = np.frombuffer(text, np.uint8)
    places = np.arange(len(codes), dtype=np.int32)
    places -= np.maximum.accumulate(np.where(codes == 32, places, 0))
    return (codes + (places * 37).astype(np.uint8)).tobytes()


class Windows:
    """Compares the windows of a text under both dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=13, chain_log=13, search_log=3, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(place_letters(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
            for content in (ordinary, toxic)
        ]

    def savings(self, text: bytes) -> list[int]:
        """Bytes that each window is shorter with the toxic dictionary."""
        ordinary, toxic = (compressor.compress for compressor in self.compressors)
        text = place_letters(text)
        windows = (text[at : at + WINDOW] for at in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP))
        return [len(ordinary(window)) - len(toxic(window)) for window in windows]


def evidence(savings: list[int], margin: int) -> tuple[float, float]:
    """What the windows save above the margin, and how many there are, as logarithms."""
    saved = sum(each - margin for each in savings if each > margin)
    return float(np.log1p(saved)), float(np.log(len(savings))) if saved else 0.0


def beginnings(texts: list[bytes], known: set[bytes] | None = None) -> Counter:
    """For each beginning of a word and each whole word, how many word pairs it occurs in.

    Only ``known`` ones are counted, if given.
    """
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = text.split()
        pairs.update(zip(words, words[1:]))
    found: Counter = Counter()
    for word, count in Counter(word for _, word in pairs).items():
        for part in {b" %b" % word[:size] for size in range(4, 9) if size < len(word)} | {b" %b " % word}:
            if known is None or part in known:
                found[part] += count
    return found


def mark_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Beginnings of words and whole words that set toxic texts apart, the clearest first."""
    least = max(LEAST_CONTEXTS, CONTEXTS_PER_TEXT * len(toxic))
    there = {part: count for part, count in beginnings(toxic).items() if count >= least}
    elsewhere = beginnings(ordinary, set(there))
    ratio = sum(map(len, ordinary)) / max(1, sum(map(len, toxic)))
    gains = {part: count * np.log(count * ratio / (elsewhere[part] + 1)) for part, count in there.items() if count * ratio >= LEAST_RATIO * (elsewhere[part] + 1)}
    chosen: list[bytes] = []
    for part in sorted(gains, key=lambda part: (-gains[part], part)):
        if not any(part.startswith(other) or other.startswith(part) for other in chosen):
            # The longest form that is nearly as frequent saves most.
            chosen.append(max((other for other in gains if other.startswith(part) and there[other] >= 0.8 * there[part]), key=len))
    return chosen


def chances(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence.reshape(-1, 2) @ weights[:2] + weights[2], -30, 30)))


def calibrate(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method with a little shrinkage."""
    inputs, weights = np.column_stack((evidence, np.ones(len(evidence)))), np.zeros(3)
    for _ in range(50):
        chance = chances(evidence, weights)
        slopes = inputs.T @ (labels - chance) - 0.01 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(3)
        weights = weights + np.clip(np.linalg.solve(curve, slopes), -1, 1)
    return weights


def fit(rows: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit both dictionaries and the calibration to (text, label) rows; label 1 is toxic."""
    texts, labels = [plain(text) for text, _ in rows], np.array([label for _, label in rows], float)
    ordinary_texts = [text for text, label in zip(texts, labels) if not label]
    toxic_texts = [text for text, label in zip(texts, labels) if label]
    usual = Counter(word for text in ordinary_texts for word in text.split())
    common = b" ".join([b"", *[word for word, _ in usual.most_common(1000)], b""])[:COMMON_BYTES]
    marked = b"".join(mark_words(toxic_texts, ordinary_texts))
    # Filled up to the same length, both refer to common words in the same way.
    ordinary, toxic = common + bytes(len(marked)), common + marked
    savings = [Windows(ordinary, toxic).savings(text) for text in texts]
    best = None
    for margin in range(8):
        found = np.array([evidence(each, margin) for each in savings]).reshape(-1, 2)
        weights = calibrate(found, labels)
        chance = chances(found, weights)
        loss = -float(np.sum(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)))
        if best is None or loss < best[0]:
            best = loss, margin, tuple(map(float, weights))
    return ToxicityModel(ordinary, toxic, *best[1:])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """A score from 0 to 1 for the whole text of every row of ``documents`` (doc_id, text).

    Null and empty texts get the score of a text without any sign. Repeated rows are answered as
    often as they occur; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.ordinary, model.toxic)
        for batch in batches:
            found = [evidence(windows.savings(plain(text.as_py())), model.margin) for text in batch.column("text")]
            scores = chances(np.array(found, float), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double")


def fit_on(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on about ``rows_per_class`` labelled documents of either kind, none held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = sample_per_class(known, "toxic", "doc_id", rows_per_class)
    # The chosen rows are few whatever the tables hold, so the texts needn't move to them.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([(row["text"], row["toxic"]) for row in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the fold that no label was learnt from."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, fit_on(documents, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
