"""The training order against schedules worked out by hand and by small steps."""

import random

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import curriculum

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = "source string, weights array<double>"


def make(spark, sizes):
    """Documents from {source: sizes}, numbered on."""
    rows = [(source, size) for source, own in sizes.items() for size in own]
    return spark.createDataFrame([(key, source, "w " * size) for key, (source, size) in enumerate(rows)], SCHEMA)


def test_words_due_by_each_moment(spark):
    draw = random.Random(1)
    schedules = {"a": [4.0, 0.0, 2.0], "b": [1.0, 3.0], None: [0.0, 2.0]}
    documents = make(spark, {source: [draw.randint(1, 9) for _ in range(400)] for source in schedules})
    rows = curriculum.schedule_documents(documents, spark.createDataFrame(list(schedules.items()), WEIGHTS)).collect()
    total = sum({row["source"]: row["source_size"] for row in rows}.values())
    read = [row for row in rows if row["words"]]
    assert [row["position"] for row in read] == sorted(row["position"] for row in read)

    def area(weights, until, steps=2000):
        """By small steps: the area under a schedule up to a moment."""
        found = 0.0
        for step in range(round(until * steps)):
            at, rest = divmod((step + 0.5) / steps * (len(weights) - 1), 1)
            found += (weights[int(at)] * (1 - rest) + weights[int(at) + 1] * rest) / steps
        return found

    whole = sum(area(weights, 1) for weights in schedules.values())
    for source, weights in schedules.items():
        own = [row for row in read if row["source"] == source]
        assert sum(row["words"] for row in own) == round(own[0]["target"])
        assert own[0]["target"] == pytest.approx(total * area(weights, 1) / whole)
        for moment in (0.1, 0.25, 0.5, 0.75, 0.9):
            due = total * area(weights, moment) / whole
            assert abs(sum(row["words"] for row in own if row["position"] < moment) - due) < 15


def test_targets_stop_at_three_passes(spark):
    # Of 112 words, a would get 80 but has 4, so 100 are left for b and c: 4 to 1, and c has only 8 at most 24.
    documents = make(spark, {"a": [1, 3], "b": [50, 50], "c": [8]})
    schedules = spark.createDataFrame([("a", [5.0, 5.0]), ("b", [1.0, 1.0]), ("c", [1.0, 1.0])], WEIGHTS)
    rows = curriculum.schedule_documents(documents, schedules).collect()
    assert {row["source"]: row["target"] for row in rows} == {"a": 12.0, "b": 76.0, "c": 24.0}
    taken = {}
    for row in rows:
        taken[row["doc_id"]] = taken.get(row["doc_id"], 0) + row["words"]
    assert (taken[0], taken[1], taken[4]) == (3, 9, 24) and sorted((taken[2], taken[3])) == [26, 50]


def test_odd_rows(spark):
    odd = [(1, None, None), (2, None, ""), (3, "a", "x y"), (3, "a", "x y"), (None, "a", "z" * 100_000), (5, "b", "w " * 50_000), (6, "none", "q")]
    schedules = spark.createDataFrame([(None, [1.0, 1.0]), ("a", [1.0, 0.0]), ("b", [0.0, 0.0])], WEIGHTS)
    rows = curriculum.schedule_documents(spark.createDataFrame(odd, SCHEMA), schedules).collect()
    words = {}
    for row in rows:
        words.setdefault((row["doc_id"], row["first"]), []).append(row["words"])
    assert sorted(map(sum, words.values())) == [0, 0, 0, 0, 3, 6, 6]
    empty = curriculum.schedule_documents(spark.createDataFrame([], SCHEMA), schedules)
    assert empty.count() == 0


def test_mix_of_a_folder_is_repeatable(spark, clashing, work_dir):
    documents = clashing({key: "word " * (key % 7) for key in range(300)})
    documents.withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 4)).write.parquet(f"{work_dir}/documents.parquet")
    first, again = (sorted(curriculum.mixed_documents(spark, work_dir).collect()) for _ in range(2))
    assert first == again and len(first) == 300
    assert all(row["taken"] <= 3 * row["size"] for row in first)
