"""Near words and their forms against all pairs compared one by one."""

import random
import re
from collections import Counter

import pytest

from clickcredit.llm import spellings


def is_near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:at] + b[at + 1 :] for at in range(len(b)))


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = sorted((other for other in counts if is_near(word, other)), key=lambda other: (-counts[other], other))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        found[word] = (row[0], root, *row[1:])
    return found


def check(spark, counts):
    rows = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(row)[0]: tuple(row)[1:] for row in rows} == expected(counts) and len(rows) == len(counts)


@pytest.fixture()
def many_parts(spark):
    """Keep small parts apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equals_all_pairs(spark, many_parts):
    draw = random.Random(4)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randint(1, 7))) for _ in range(500)}
    check(spark, {word: draw.choice([1, 2, 3, 5, 8, 20, 50, 200]) for word in words})


def test_long_words_runs_and_chains(spark):
    check(spark, {"a" * 3000: 9, "a" * 3001: 3, "a" * 2999 + "b": 30, "book": 5, "bok": 5, "boook": 1, "boot": 10, "boat": 20, "coat": 80, "alone": 1, "": 4, "a": 9})


def test_counts(spark, clashing):
    texts = {1: "Émile ÉMILE the The THE x2y ab÷cd škoda don't", 2: None, 3: "", 4: "naïve word " * 50_000, 5: "the"}
    rows = spellings.count_words(clashing(texts)).collect()
    runs = [run for text in texts.values() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    want = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for run in runs)
    assert {row["word"]: row["n"] for row in rows} == want and len(rows) == len(want)


def test_words_that_are_too_short_or_rare_have_no_say(documents):
    texts = {1: "colour colour colour color word word word", 2: "colours " * 6 + "colour colours"}
    rows = spellings.document_spellings(documents(texts)).collect()
    assert {tuple(row) for row in rows} == {("colour", None, "colour", 4, 1, None), ("colours", None, "colours", 7, 1, None)}


def test_empty_table(spark, documents):
    assert spellings.group_spellings(spellings.count_words(documents({}))).count() == 0
