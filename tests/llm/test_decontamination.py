"""Decontamination: planted passages with replaced words, against a plain comparison."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from clickcredit.llm import decontamination, hashing

VOCABULARY = [f"w{number}" for number in range(3000)]


def test_word_hashes_are_those_of_single_words(monkeypatch):
    monkeypatch.setattr(hashing, "BLOCK", 50)
    draw = random.Random(1)
    for _ in range(200):
        words = ["".join(draw.choice("abé漢") for _ in range(draw.choice([1, 3, 5, 80]))) for _ in range(draw.randint(0, 40))]
        text = "".join(word + draw.choice([" ", "\n", "\t \r"]) for word in words).encode()
        single = [int(hashing.word_hashes(word.encode())[0]) for word in words]
        assert hashing.word_hashes(text).tolist() == single
    assert len({int(hashing.word_hashes(word.encode())[0]) for word in VOCABULARY}) == len(VOCABULARY)


def test_planted_passages_are_found(spark, documents):
    draw = random.Random(2)
    text = lambda size: [draw.choice(VOCABULARY) for _ in range(size)]
    items = {key: text(draw.randint(15, 50)) for key in range(40)} | {90: text(9), 91: text(4), 92: [], 94: text(3)}
    bodies, planted = {}, set()
    for key in range(300):
        words = text(draw.randint(5, 300))
        if key % 3 == 0:
            item = draw.randrange(40)
            passage = list(items[item])
            for at in range(draw.randrange(5), len(passage), 7):
                passage[at] = "other"
            at = draw.randint(0, len(words))
            words[at:at] = [word.upper() + draw.choice(["", ",", "."]) for word in passage]
            planted.add((key, item))
        bodies[key] = " ".join(words)
    bodies |= {900: None, 901: "", 902: " ".join(items[90]), 903: " ".join(items[91]), 904: " ".join(items[94])}
    benchmark = spark.createDataFrame([(key, " ".join(words)) for key, words in items.items()] + [(93, None)], "item_id long, text string")
    for size in (1_000_000, 1000):
        rows = decontamination.find_contamination(documents(bodies), benchmark.withColumn("doc_id", F.lit("clash")), words_per_pass=size).collect()
        assert {(row["doc_id"], row["item_id"]) for row in rows} == planted | {(902, 90), (903, 91)}
        assert all(row["n_equal"] >= 0.8 * row["n_words"] for row in rows)


def test_a_seed_fits_whatever_fifth_of_the_words_is_replaced():
    for size in range(13, 22):
        for places in combinations(range(size), size // 5):
            left = set(range(size)) - set(places)
            assert any(left.issuperset(at + offset for offset in seed) for seed in decontamination.SEEDS for at in range(size - seed[-1])), (size, places)


def test_half_of_the_words_do_not_suffice():
    equal = np.array([True, False] * 20)
    start, end = decontamination.best_stretch(equal, 0.8)
    assert end - start < 13


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(documents({1: "a b c"}), none).count() == 0
    assert decontamination.find_contamination(documents({}), none).count() == 0
