"""Packing: every id keeps its place, sequences have no gap inside, and few are needed."""

import random
import zlib
from collections import Counter

import numpy as np

from clickcredit.llm import packing
from clickcredit.llm.tokens import TokenEncoder, read_tokenizer


def filled(rows, room):
    """Ids by sequence; fails if pieces overlap or leave a gap."""
    ends = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(end <= room for end in ends.values())
    return ends


def test_pieces_hold_all_ids_in_order(documents, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 20)
    draw, room = random.Random(2), 64
    texts = {key: " ".join(draw.choice(["alpha", "beta", "gamma."]) for _ in range(draw.choice([0, 5, 5, 30, 400]))) for key in range(150)}
    texts[200] = None
    rows = packing.pack_documents(documents(texts), read_tokenizer(), room).collect()
    encoder = TokenEncoder(read_tokenizer())
    own = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        ids = np.frombuffer(encoder.encode(texts[row["doc_id"]] or "") + bytes(4), "<u4")
        piece = ids[row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes())
        assert row["start"] == own.get(row["doc_id"], 0)
        own[row["doc_id"]] = row["start"] + row["length"]
        assert row["piece"] == 0 or row["length"] == room
    assert set(own) == set(texts)
    ends = filled(rows, room)
    assert len(ends) <= -(-sum(ends.values()) // room) + 1


def test_two_pieces_replace_the_smallest():
    # Greedy filling takes 60 and 30 and leaves 10; 25 and 15 fill the room.
    chosen = packing.fill_bin(np.bincount([60, 30, 25, 15], minlength=101), 100)
    assert chosen == Counter({60: 1, 25: 1, 15: 1})


def test_plan_places_every_piece_once():
    draw = random.Random(3)
    for _ in range(30):
        lengths = np.array([draw.randint(1, 50) for _ in range(draw.randint(1, 300))])
        places = packing.plan_bins(Counter(lengths.tolist()), 50)
        ranks = np.array([int((lengths[:at] == length).sum()) for at, length in enumerate(lengths)])
        found = zip(*packing.place(lengths, ranks, places), lengths)
        filled([{"sequence_id": s, "offset": o, "length": n} for s, o, n in found], 50)


def test_empty_table_and_clashing_columns(documents, clashing):
    assert packing.pack_documents(documents({}), read_tokenizer()).count() == 0
    rows = packing.pack_documents(clashing({1: "", 2: "word"}).union(clashing({1: ""})), read_tokenizer()).collect()
    assert len(rows) == 3 and len({row["sequence_id"] for row in rows}) == 1
    filled(rows, packing.ROOM)
