"""Token ids against the tokenizers library itself."""

import random

import numpy as np
import pytest

from clickcredit.llm.tokens import TokenEncoder, read_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(read_tokenizer(), most_words=1000)


def test_ids_equal_those_of_the_whole_text(encoder):
    draw = random.Random(1)
    pieces = ["a", "foo", "Bar", "'s", ".", ",", " ", "  ", "\n", "\t", "é", "漢", "12", "#$", "<|endoftext|>", "ß", "\r\n", "　", "ª", "\x85", "\x1c"]
    for _ in range(20_000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 12)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert len(encoder) <= 1000
