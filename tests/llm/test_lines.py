"""Line-first cleaning against a plain recount, and its rules on made-up lines."""

import random
import re
from collections import Counter

from clickcredit.llm import lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "Alpha{0} beta{0} gamma{0} delta{0} epsilon{0} zeta{0} eta{0} theta{0} iota{0} kappa{0}."


def recount(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {at + step for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for step in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again)


def counted(row):
    return row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]


def test_counts_match_a_plain_recount(documents):
    draw = random.Random(3)
    pieces = ["a", "bé", "漢字", " ", " x", "#$", "\n", "\n", "\t", " ", "  ", "\x1c", "\x85", "a b a b", "\r"]
    texts = {key: "".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randint(0, 60))) for key in range(300)}
    rows = lines.clean_lines(documents(texts)).collect()
    assert {row["doc_id"]: counted(row) for row in rows} == {key: recount(text) for key, text in texts.items()}


def test_lines_are_judged_one_by_one(clashing):
    prose = [PROSE.format(number) for number in range(8)]
    menu = "Home | News | Sport | About"
    texts = {
        1: "\n".join(prose),
        2: "\n".join([menu, *prose, "All rights reserved."]),
        3: "\n".join([*prose[:3], *[f"Item {n} | x{n} | y{n} | z{n} | a{n} | b{n} | c{n}" for n in range(9)]]),
        4: None,
        5: "",
    }
    rows = {row["doc_id"]: row for row in lines.clean_lines(clashing(texts)).collect()}
    assert rows[1]["kept"] and rows[1]["text"] == texts[1]
    assert rows[2]["kept"] and rows[2]["text"] == texts[1] and rows[2]["lines_removed"] == 2
    assert not rows[3]["kept"] and not rows[3]["base_failed"]
    assert not rows[4]["kept"] and not rows[5]["kept"] and rows[4]["n_words"] == 0


def test_long_text_and_empty_table(documents):
    text = "\n".join(PROSE.format(number) for number in range(20_000))
    assert lines.clean_lines(documents({1: text})).first()["kept"]
    assert lines.clean_lines(documents({})).count() == 0
