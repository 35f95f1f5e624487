"""Fast exact token ids of long texts from a byte-level BPE tokenizer.

The tokenizer never merges over a space between two words, so a text's ids are the ids of its
words in turn. Words repeat far more often than texts do: each is encoded once and remembered.
"""

from __future__ import annotations

import json
import os
import re

import tokenizers
from tokenizers import Tokenizer
from tokenizers.models import BPE

END_ID = 0
ID_BYTES = 4
TOKENIZER_FILE = "byte_bpe_50k.json"

#: A space between two words. Longer runs of white space stay inside a piece.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Letters below this one are letters in every version of Unicode.
_AFTER_LATIN = "ɐ"
# Byte-level tokenizers write a byte as a printable character: itself, or one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPACE = chr(256 + 32)
_BYTE_CHARACTERS = {byte: 256 + at for at, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class _Unusual(Exception):
    """White space on both sides of a split."""


class TokenEncoder(dict):
    """Ids of texts as little-endian 32-bit integers; as a dict, those of words after a space.

    Words that begin a line are in ``begun``. It forgets all words when it holds ``most_words``, so that its memory stays bounded.
    """

    def __init__(self, definition: str, most_words: int = 800_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(definition)["model"]
        # The words are remembered here; the model's own memory would only cost time.
        self.model = BPE(model["vocab"], [tuple(pair) for pair in model["merges"]], cache_capacity=0)
        self.id_bytes = [token.to_bytes(ID_BYTES, "little") for token in range(self.tokenizer.get_vocab_size())]
        self.most_words = most_words
        self.begun: dict[str, bytes] = {}
        self.marks = {mark: self.whole(mark) for mark in ".,\n"}

    def whole(self, text: str) -> bytes:
        return b"".join([self.id_bytes[token] for token in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def word(self, word: str, before: str) -> bytes:
        """Ids of a word that stands after ``before``: a space or nothing."""
        if not (word.isalpha() and max(word) < _AFTER_LATIN):
            return self.whole(before + word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(_SPACE + word if before else word)])

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unusual
        ended, line_break, begun = word.partition("\n")
        if line_break and not (ended[-1].isspace() or begun[0].isspace()):
            # Two words with a line break between them hardly ever meet again.
            return self[ended] + self.marks[line_break] + self.begin(begun)
        if word[-1] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.word(word, " ")
        if len(self) >= self.most_words:
            self.clear()
        self[word] = ids
        return ids

    def begin(self, word: str) -> bytes:
        """Ids of a word that begins a text or a line."""
        ids = self.begun.get(word)
        if ids is None:
            if word[-1:] in self.marks and word[:-1].isalpha():
                ids = self.word(word[:-1], "") + self.marks[word[-1]]
            else:
                ids = self.word(word, "") if word else b""
            if len(self.begun) >= self.most_words:
                self.begun.clear()
            self.begun[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, without an end id."""
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace() or not first and words:
                raise _Unusual
            return self.begin(first) + b"".join(map(self.__getitem__, words))
        except _Unusual:
            first, *pieces = _BETWEEN_WORDS.split(text)
            return self.whole(first) + b"".join([self.get(piece) or self.whole(" " + piece) for piece in pieces])


def worker_encoder(definition: str) -> TokenEncoder:
    """The encoder of this worker process: the words that one task has met are known to the next.

    Functions of this package reach a worker by value, with globals of their own for every task, so
    the encoder is kept beside the tokenizer library, which a worker imports once.
    """
    kept = vars(tokenizers).setdefault("kept_encoders", {})
    if definition not in kept:
        kept.clear()
        kept[definition] = TokenEncoder(definition)
    return kept[definition]
