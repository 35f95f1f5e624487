"""Wavelet shards: exact round trips, and questions against plain arrays."""

import zlib

import numpy as np
import pytest

from clickcredit.llm import wavelet
from clickcredit.llm.tokens import TokenEncoder, read_tokenizer


@pytest.mark.parametrize("size, largest", [(0, 0), (1, 0), (5000, 3), (300_000, 50_000), (9, 1 << 20)])
def test_answers_equal_those_of_the_array(monkeypatch, size, largest):
    monkeypatch.setattr(wavelet, "BLOCK_BITS", 1 << 12)
    random = np.random.default_rng(size)
    ids = np.minimum(random.zipf(1.4, size), largest).astype(np.uint32)
    shard = wavelet.Shard(wavelet.write_shard(ids, [3, 4], [0, size // 2]))
    assert shard.ids().tolist() == ids.tolist() and shard.doc_ids.tolist() == [3, 4]
    for position in random.integers(0, size, 20) if size else []:
        token = int(ids[position])
        assert shard.token(int(position)) == token
        assert shard.count(token) == int((ids == token).sum())
        start, end = sorted((size // 3, int(position)))
        assert shard.count(token, start, end) == int((ids[start:end] == token).sum())
        number = int((ids[:position] == token).sum())
        assert shard.locate(token, number) == position
    assert shard.count(1 << 30) == 0
    with pytest.raises(IndexError):
        shard.locate(1, size + 1)


def test_documents_come_back_in_order(spark, clashing, work_dir):
    texts = {key: f"word{key} and more. " * (key % 50) for key in range(400)} | {999: None, -5: ""}
    definition = read_tokenizer()
    written = wavelet.write_token_shards(clashing(texts), definition, work_dir, shard_tokens=500).collect()
    assert len(written) > 5
    rows = {row["doc_id"]: row for row in wavelet.read_token_shards(spark, work_dir, [tuple(row) for row in written]).collect()}
    encoder, start = TokenEncoder(definition), 0
    assert set(rows) == set(texts)
    for key in sorted(texts):
        ids = encoder.encode(texts[key] or "") + bytes(4)
        assert tuple(rows[key]) == (key, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_empty_table(spark, documents, work_dir):
    written = wavelet.write_token_shards(documents({}), read_tokenizer(), work_dir).collect()
    assert wavelet.read_token_shards(spark, work_dir, written).count() == 0
