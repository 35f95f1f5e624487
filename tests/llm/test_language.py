"""Language identification: held-out accuracy on made-up word lists, and odd texts."""

import numpy as np

from clickcredit.llm import language

# Syllables of two invented languages.
VOCABULARIES = {"aa": ["tion", "ther", "and", "ing", "wh"], "bb": ["üng", "schl", "kei", "öß", "ich"]}


def sentence(random, name, words):
    parts = VOCABULARIES[name]
    return " ".join("".join(random.choice(parts, random.integers(1, 4))) for _ in range(words))


def model():
    random = np.random.default_rng(1)
    return language.fit([(sentence(random, name, 60), name) for _ in range(60) for name in VOCABULARIES])


def test_recognises_unseen_texts(documents):
    random = np.random.default_rng(2)
    texts = {key: sentence(random, "aa" if key % 2 else "bb", 1 + key % 30) for key in range(200)}
    rows = language.identify(documents(texts), model()).collect()
    right = [row["lang_pred"] == ("aa" if row["doc_id"] % 2 else "bb") for row in rows]
    assert len(rows) == 200 and sum(right) >= 190


def test_odd_texts(clashing):
    texts = {1: None, 2: "", 3: "123 .. !?", 4: "это русский текст о погоде", 5: "thering and whing " * 100_000}
    rows = {row["doc_id"]: row for row in language.identify(clashing(texts), model()).collect()}
    assert [rows[key]["lang_pred"] for key in (1, 2, 3)] == ["und"] * 3
    assert all(rows[key]["rejected"] and rows[key]["score"] == 0 for key in (1, 2, 3))
    assert rows[5]["lang_pred"] == "aa" and not rows[5]["rejected"]
    assert 0 <= rows[4]["score"] <= 1


def test_long_text_scores_like_its_blocks():
    fitted = model()
    text = language.letters_of("thering and whing schlich " * 60_000)
    assert len(text) > language.BLOCK
    buckets = language.subwords(text)
    whole = fitted.weights.take(buckets, 1).mean(1, dtype=float) + fitted.bias
    assert np.allclose(language.logits(text, fitted.weights, fitted.bias), whole, atol=1e-3)


def test_empty_table_and_repeated_rows(documents):
    assert language.identify(documents({}), model()).count() == 0
    twice = documents({1: "thering and"}).union(documents({1: "thering and"}))
    assert language.identify(twice, model()).count() == 2


def test_no_labelled_rows():
    assert language.fit([]).languages == ["und"]
