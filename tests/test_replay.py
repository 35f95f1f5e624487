"""Refused lines replayed without their unknown fields. Lines written here are made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

import compare
from clickcredit import schemas
from clickcredit.plans import common
from clickcredit.plans import live as jobs
from clickcredit.streaming import feed, live
from test_live_feed import _ingest, _write_batches, body


def without_unknown(text):
    """The line as it would be had the sender never added a field."""
    def known(pairs):
        return [pair for pair in pairs if pair[0] in feed.FIELDS]

    def refuse(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(text, object_pairs_hook=lambda pairs: ("object", pairs), parse_constant=refuse)
        if not isinstance(pairs, tuple) or any(isinstance(value, (tuple, list)) for _, value in known(pairs[1])):
            return text
        return "{" + ", ".join(f"{json.dumps(key)}: {json.dumps(value)}" for key, value in known(pairs[1])) + "}"
    except (ValueError, TypeError):
        return text


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_as_if_unknown_fields_were_never_sent(spark, name):
    lines = common.feed(spark, compare.data_dir(name))
    rows = [(row["feed_offset"], row["received_at"], without_unknown(row["body"])) for row in lines.collect()]
    accepted, _ = feed.split_rejected(spark.createDataFrame(rows, schemas.FEED))
    expected = feed.first_per_id(accepted).select(*feed.FIELDS)
    result = jobs.live_rejects_replay(spark, compare.data_dir(name))
    assert sorted(map(repr, result.collect())) == sorted(map(repr, expected.collect()))
    assert result.count() > 0


def extended(key, **fields):
    return body(key, **fields, loyalty_tier="gold")


def test_ingestion_goes_on_after_a_replay(spark, work_dir):
    source, table, quarantine = f"{work_dir}/feed", f"{work_dir}/live", f"{work_dir}/quarantine"
    os.makedirs(source)
    first = [body("x", value=10), body("y", value=11), extended("z", value=12), extended("y", value=13), "damaged", extended(None, value=14)]
    _write_batches(spark, source, [first, [extended("z", value=16)]], start_offset=10)
    _ingest(spark, source, work_dir)

    def values():
        return sorted((row["conversion_id"] or "", row["purchase_value"]) for row in live.live_rows(spark, table).collect())

    assert live.replay_rejects(spark, table, quarantine) == 4
    assert values() == [("", 14.0), ("x", 10.0), ("y", 11.0), ("z", 12.0)]
    left = live.read_quarantine(spark, quarantine, table).select("body", F.col("reason").isNotNull()).collect()
    assert [tuple(row) for row in left] == [("damaged", True)]
    assert live.replay_rejects(spark, table, quarantine) == 0
    # A refused line that is older than a stored one, and accepted lines before and after a replayed one.
    _write_batches(spark, source, [[extended("x", value=1), body("z", value=2)]], start_offset=1)
    _write_batches(spark, source, [[body("z", value=30)]], start_offset=30)
    _ingest(spark, source, work_dir)
    assert values() == [("", 14.0), ("x", 10.0), ("y", 11.0), ("z", 2.0)]
    live.compact(spark, table, f"{work_dir}/ckpt")
    assert live.replay_rejects(spark, table, quarantine) == 1
    assert values() == [("", 14.0), ("x", 1.0), ("y", 11.0), ("z", 2.0)]
