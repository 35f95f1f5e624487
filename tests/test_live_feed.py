"""The live feed stream: parsing rules, exactly-once storage across batches, restarts and retries.

Every feed line below is made up for the test.
"""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickcredit import schemas
from clickcredit.streaming import feed as lines
from clickcredit.streaming import live


def body(cid, at="2021-01-25T10:00:00+00:00", value=12.5, user="user_1", first="a / x", last="b / y", **extra):
    obj = {"conversion_id": cid, "user_pseudo_id": user, "conversion_at": at, "purchase_value": value,
           "first_click_channel": first}
    if last is not None:
        obj["last_click_channel"] = last
    obj.update(extra)
    return json.dumps(obj)


BATCHES = [
    [
        body("c1"),
        body("c1", value=99.0),  # resent id with a changed amount: still a repeat
        "{\"conversion_id\": \"c9\", \"user_pse",  # cut off
        body("c2", value="12.50"),
        body("c3", value="n/a"),
    ],
    [
        body("c4", at="2021-01-18T10:00:00Z"),  # a week old: stored
        "<html>502 Bad Gateway</html>",
        body(None, user=None),
        body("c5", last=None),
        body("c6", coupon="WINTER"),
    ],
    [
        body("c1"),  # seen in an earlier batch
        body(None),
        body("c7", at="2021-01-25T10:00:00+01:00", value=3),
        body("c8", at="2021-01-25 10:00:00"),
        body("c10", at="2021-01-25T10:00:00"),
    ],
]
EXPECTED_IDS = sorted(["c1", "c2", "c4", "c5", "c7", "c10", None, None], key=str)
EXPECTED_REJECTED = {2: "not a JSON object", 4: "bad amount", 6: "not a JSON object", 9: "unknown field",
                     13: "bad conversion time"}


def _write_batches(spark, folder, batches, start_offset=0):
    offset = start_offset
    for i, batch in enumerate(batches):
        offsets = list(range(offset, offset + len(batch)))
        offset += len(batch)
        table = pa.table(
            {
                "feed_offset": pa.array(offsets, pa.int64()),
                "received_at": pa.array(
                    [dt.datetime(2021, 1, 25, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=o) for o in offsets],
                    pa.timestamp("us", tz="UTC"),
                ),
                "body": pa.array(batch, pa.string()),
            }
        )
        path = os.path.join(folder, f"part-{offsets[0]:05d}.parquet")
        pq.write_table(table, path)
        # Files are picked up oldest first; give each delivery its own modification time.
        stamp = time.time() - 1000 + offsets[0]
        os.utime(path, (stamp, stamp))
    return offset


def _ingest(spark, src, out, writer=None, deadline_s=30.0):
    q = live.ingest_conversions(
        spark, src, f"{out}/live", f"{out}/quarantine", f"{out}/ckpt",
        writer=writer, deadline_s=deadline_s, max_files_per_trigger=1,
    )
    q.awaitTermination()


def _stored(spark, out):
    rows = live.live_rows(spark, f"{out}/live").collect()
    return rows


def test_parse_rules(spark):
    flat = [b for batch in BATCHES for b in batch]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(flat)], schemas.FEED)
    parsed = {r["feed_offset"]: r for r in lines.parse_feed_lines(df).collect()}
    rejected = {k: v["reason"] for k, v in parsed.items() if not v["accepted"]}
    assert rejected == EXPECTED_REJECTED
    assert parsed[3]["purchase_value"] == 12.5
    assert parsed[12]["purchase_value"] == 3.0
    assert parsed[12]["conversion_at"].hour == 9  # +01:00 read as UTC 09:00
    assert parsed[14]["conversion_at"].hour == 10  # no offset: UTC
    assert parsed[8]["last_click_channel"] is None


def test_stream_stores_each_id_once_across_batches_and_restart(spark, work_dir):
    src = os.path.join(work_dir, "feed")
    os.makedirs(src)
    offset = _write_batches(spark, src, BATCHES[:2])
    _ingest(spark, src, work_dir)
    _write_batches(spark, src, BATCHES[2:], start_offset=offset)
    _ingest(spark, src, work_dir)  # restart from the checkpoint
    stored = _stored(spark, work_dir)
    assert sorted((r["conversion_id"] for r in stored), key=str) == EXPECTED_IDS
    c1 = [r for r in stored if r["conversion_id"] == "c1"][0]
    assert c1["purchase_value"] == 12.5
    rejected = live.read_quarantine(spark, f"{work_dir}/quarantine").collect()
    assert {r["feed_offset"]: r["reason"] for r in rejected} == EXPECTED_REJECTED


class FlakyWriter:
    """Fails each batch once after its write succeeded, and once more before writing."""

    def __init__(self, inner):
        self.inner = inner
        self.calls = {}

    def __call__(self, batch, batch_id):
        n = self.calls.get(batch_id, 0)
        self.calls[batch_id] = n + 1
        if n == 1:
            raise RuntimeError("transient failure before the write")
        self.inner(batch, batch_id)
        if n == 0:
            raise RuntimeError("write succeeded but the call reported a failure")


def test_retried_writes_add_nothing_twice(spark, work_dir):
    src = os.path.join(work_dir, "feed")
    os.makedirs(src)
    _write_batches(spark, src, BATCHES)
    inner = live.store_batch(spark, f"{work_dir}/live", f"{work_dir}/quarantine", f"{work_dir}/ckpt/_batches")
    flaky = FlakyWriter(inner)
    _ingest(spark, src, work_dir, writer=flaky)
    assert all(n == 3 for n in flaky.calls.values())
    stored = _stored(spark, work_dir)
    assert sorted((r["conversion_id"] for r in stored), key=str) == EXPECTED_IDS


def test_deadline_stops_the_stream_and_restart_recovers(spark, work_dir):
    src = os.path.join(work_dir, "feed")
    os.makedirs(src)
    _write_batches(spark, src, BATCHES)
    inner = live.store_batch(spark, f"{work_dir}/live", f"{work_dir}/quarantine", f"{work_dir}/ckpt/_batches")

    def broken(batch, batch_id):
        if batch_id >= 1:
            inner(batch, batch_id)
            raise RuntimeError("storage keeps failing")
        inner(batch, batch_id)

    with pytest.raises(Exception):
        _ingest(spark, src, work_dir, writer=broken, deadline_s=1.0)
    _ingest(spark, src, work_dir)
    stored = _stored(spark, work_dir)
    assert sorted((r["conversion_id"] for r in stored), key=str) == EXPECTED_IDS


def test_redelivered_batch_against_stored_ids(spark):
    batch = spark.createDataFrame(
        [(5, None, "a", "u", None, 1.0, None, None), (6, None, "a", "u", None, 2.0, None, None),
         (7, None, "b", "u", None, 3.0, None, None), (8, None, None, "u", None, 4.0, None, None),
         (9, None, None, "u", None, 5.0, None, None)],
        "feed_offset long, received_at timestamp, conversion_id string, user_pseudo_id string, "
        "conversion_at timestamp, purchase_value double, first_click_channel string, last_click_channel string",
    )
    stored = spark.createDataFrame([("b",)], "conversion_id string")
    got = sorted(((r["conversion_id"], r["purchase_value"]) for r in lines.drop_redelivered(batch, stored).collect()), key=str)
    assert got == sorted([("a", 1.0), (None, 4.0), (None, 5.0)], key=str)


def test_slow_writes_do_not_use_up_the_deadline():
    attempts = []

    def slow(batch, batch_id):
        attempts.append(batch_id)
        time.sleep(0.4)
        if len(attempts) < 3:
            raise RuntimeError("made up for the test")

    live.retrying(slow, deadline_s=0.5, first_wait_s=0.1)(None, 7)
    assert attempts == [7, 7, 7]
