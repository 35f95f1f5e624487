"""Language identification with averaged subword embeddings.

A text becomes the bag of its hashed three- and four-byte subwords. The model averages their
embeddings and applies a linear softmax; both are trained together by stochastic gradient descent
in numpy, on a bounded sample of labelled documents. Averaging and the linear layer commute, so
scoring needs only one number per subword and language, which keeps the model small and fast.

Scores are calibrated: a temperature is fitted on validation passages of many lengths, so that a
score is the chance of being right. A text is rejected when that chance is below one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import is_held_out, map_batches, read_table, sample_per_class

UNDETERMINED = "und"
BUCKET_BITS = 16
DIMENSIONS = 12
#: Bytes that are taken at once from a text, so that memory doesn't grow with its length.
BLOCK = 1 << 20

SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"

_SPACE = 32
# ASCII characters other than letters become spaces; bytes of other scripts stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """languages: names by class; weights: one row per class over all buckets, already divided by
    the temperature; bias: one number per class."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def letters_of(text: str) -> bytes:
    """The text in lower case, with one space at each end and in place of ASCII non-letters."""
    return b" %b " % text.lower().encode("utf-8", "replace").translate(_LETTERS)


def subwords(letters: bytes) -> np.ndarray:
    """Hash buckets of all three- and four-byte subwords; none reaches over a space."""
    codes = np.frombuffer(letters, np.uint8)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    inside = codes != _SPACE
    wide = codes.astype(np.uint32)
    three = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    four = three[:-1] | wide[3:] << np.uint32(24)
    grams = np.concatenate((three[inside[1:-1]], four[inside[1:-2] & inside[2:-1]]))
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def logits(letters: bytes, weights: np.ndarray, bias: np.ndarray) -> np.ndarray | None:
    """One logit per language, or None if the text has no subword."""
    total, count = np.zeros(len(bias)), 0
    for start in range(0, len(letters), BLOCK):
        buckets = subwords(letters[start : start + BLOCK + 3])
        count += len(buckets)
        total += [row.take(buckets).sum(dtype=np.float64) for row in weights]
    return total / count + bias if count else None


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max())
    return powers / powers.sum()


def passages(text: str, random: np.random.Generator, count: int) -> list[bytes]:
    """``count`` passages of a text, from a few words to a few hundred."""
    letters, found = letters_of(text), []
    for _ in range(count):
        length = int(2 ** random.uniform(4, 11))
        start = int(random.integers(0, max(1, len(letters) - length)))
        found.append(letters[start : start + length])
    return found


def fit(rows: list[tuple[str, str]], epochs: int = 3, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Fit a model to (text, language) rows; a fifth of them serves for calibration."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1, 1 << BUCKET_BITS), np.float32), np.zeros(1))
    examples: list[tuple[np.ndarray, int]] = []
    checks: list[tuple[np.ndarray, int]] = []
    for at, (text, language) in enumerate(rows):
        kept = checks if at % 5 == 4 else examples
        for passage in passages(text, random, 4):
            if len(buckets := subwords(passage)):
                kept.append((buckets, languages.index(language)))
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    # Untrained buckets must not speak for any language.
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for buckets, _ in examples:
        seen[buckets] = True
    embeddings[~seen] = 0
    layer, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, truth = examples[order[step % len(examples)]]
        pace = np.float32(rate * (1 - step / steps))
        mean = embeddings.take(buckets, 0).mean(0)
        error = softmax(mean @ layer + bias)
        error[truth] -= 1
        np.subtract.at(embeddings, buckets, pace / len(buckets) * (layer @ error))
        layer -= pace * 0.1 * np.outer(mean, error)
        bias -= pace * 0.01 * error
    weights = np.ascontiguousarray((embeddings @ layer).T)
    checks = checks or examples
    raw = np.array([weights.take(buckets, 1).mean(1) + bias for buckets, _ in checks]) if checks else np.zeros((1, len(languages)))
    truths = np.array([truth for _, truth in checks] or [0])

    def loss(temperature: float) -> float:
        scaled = raw / temperature
        peak = scaled.max(1)
        return float(np.mean(peak + np.log(np.exp(scaled - peak[:, None]).sum(1)) - scaled[np.arange(len(truths)), truths]))

    temperature = min((2.0 ** (power / 4) for power in range(-16, 17)), key=loss)
    return LanguageModel(languages, (weights / temperature).astype(np.float32), bias / temperature)


def identify(documents: DataFrame, model: LanguageModel, accepted: float = 0.5) -> DataFrame:
    """Language, score and rejection of every row of ``documents`` (doc_id, text).

    Scores below ``accepted`` are rejected. Null texts and texts without a letter get ``und``,
    score 0 and are rejected. Repeated rows are answered as often as they occur; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                values = None
                if text and any(map(str.isalpha, text)):
                    values = logits(letters_of(text), model.weights, model.bias)
                    values = softmax(model.bias if values is None else values)
                best = 0 if values is None else int(values.argmax())
                names.append(UNDETERMINED if values is None else model.languages[best])
                scores.append(0.0 if values is None else float(values[best]))
                rejected.append(values is None or scores[-1] < accepted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, SCHEMA)


def fit_on(documents: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit on about ``rows_per_language`` labelled documents of each language, none held out."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = sample_per_class(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", rows_per_language)
    rows = chosen.select("doc_id", F.substring("text", 1, BLOCK).alias("text"), "lang").collect()
    return fit([(row["text"], row["lang"]) for row in sorted(rows, key=lambda row: row["doc_id"])])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the fold that the model did not see marked."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents, fit_on(documents))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
