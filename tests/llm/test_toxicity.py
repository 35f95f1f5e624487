"""Compression distance: made-up insults in made-up text, on unseen documents."""

import random

from clickcredit.llm import toxicity

INSULTS = ["grubbler", "snorkwit", "vilepot"]


def text(draw, toxic, words=60):
    found = ["".join(draw.choice(["tion", "ther", "and", "ing", "wh", "es"]) for _ in range(draw.randint(1, 3))) for _ in range(words)]
    for _ in range(max(3, words // 15) * toxic):
        found[draw.randrange(words)] = draw.choice(INSULTS)
    return " ".join(found)


def test_unseen_texts_and_odd_ones(clashing):
    draw = random.Random(1)
    model = toxicity.fit([(text(draw, key % 3 == 0, draw.choice([30, 60, 400, 3000])), int(key % 3 == 0)) for key in range(240)])
    texts = {key: text(draw, key % 2) for key in range(100)} | {200: None, 201: "", 202: text(draw, False, 30_000)}
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(clashing(texts), model).collect()}
    right = sum((scores[key] >= 0.5) == bool(key % 2) for key in range(100))
    assert right >= 95 and all(0 <= score <= 1 for score in scores.values())
    assert scores[200] == scores[201] < 0.5 and scores[202] < 0.5


def test_words_that_are_rare_in_many_toxic_texts_are_no_marks():
    # Made-up texts: each toxic one has an insult, and a few share a word by chance.
    toxic = [f" so{key} {INSULTS[key % 3]} to{key} {'chance' if key < 12 else 'other'} ".encode() for key in range(900)]
    ordinary = [f" so{key} to{key} other ".encode() for key in range(900)]
    marks = b"".join(toxicity.mark_words(toxic, ordinary)).decode()
    assert all(insult[:4] in marks for insult in INSULTS) and "chan" not in marks


def test_no_rows(documents):
    assert toxicity.score_toxicity(documents({}), toxicity.fit([])).count() == 0
