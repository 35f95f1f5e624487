"""The live table when lines come late, files are merged, and others follow it while it grows.

Every feed line below is made up for the test.
"""

import datetime as dt
import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.streaming import health, live
from clickcredit.streaming.feed import parse_feed_lines
from test_live_feed import _ingest, _write_batches, body


@pytest.fixture()
def feed_dir(work_dir):
    folder = os.path.join(work_dir, "feed")
    os.makedirs(folder)
    return folder


def values(spark, out):
    return {row["conversion_id"]: row["purchase_value"] for row in live.live_rows(spark, f"{out}/live").collect()}


def revenue(spark, out):
    live.live_revenue(spark, f"{out}/live", f"{out}/revenue", f"{out}/ckpt_revenue").awaitTermination()
    return {(str(row["day"]), row["last_click_channel"]): (row["conversions"], row["revenue"]) for row in spark.read.parquet(f"{out}/revenue").collect()}


def test_a_smaller_offset_replaces_the_stored_row(spark, work_dir, feed_dir):
    _write_batches(spark, feed_dir, [[body("x", value=10), body("y", value=1)]], start_offset=10)
    _ingest(spark, feed_dir, work_dir)
    assert values(spark, work_dir) == {"x": 10.0, "y": 1.0}
    assert revenue(spark, work_dir) == {("2021-01-25", "b / y"): (2, 11.0)}
    # Later batches, after a restart: first another day, then a time that is missing, then a larger offset.
    for offset, line in ((5, body("x", value=5, at="2021-01-20T00:00:00Z")), (2, body("x", value=2, at=None)), (30, body("x", value=30))):
        _write_batches(spark, feed_dir, [[line]], start_offset=offset)
        os.utime(f"{feed_dir}/part-{offset:05d}.parquet")
        _ingest(spark, feed_dir, work_dir)
        assert values(spark, work_dir) == {"x": min(5.0, max(2.0, float(offset))) if offset != 30 else 2.0, "y": 1.0}
    assert live.live_rows(spark, f"{work_dir}/live").count() == 2
    assert revenue(spark, work_dir) == {("2021-01-25", "b / y"): (1, 1.0), ("None", "b / y"): (1, 2.0)}


def test_merged_files_hold_the_same_rows_and_the_stream_goes_on(spark, work_dir, feed_dir):
    merge = lambda: live.compact(spark, f"{work_dir}/live", f"{work_dir}/ckpt")
    assert merge() is None
    first = [[body("b"), body("a"), body(None), body(None)], [body("d", at="2021-01-26T00:00:00Z"), body("c"), body("e", at=None)]]
    _write_batches(spark, feed_dir, first, start_offset=10)
    _ingest(spark, feed_dir, work_dir)
    before = sorted(live.live_rows(spark, f"{work_dir}/live").collect(), key=str)
    assert merge() == 1
    files = glob.glob(f"{work_dir}/live_compacted/upto=1/*/*.parquet")
    assert len({os.path.dirname(file) for file in files}) == len(files) == 3
    assert [None, None, "a", "b", "c"] in [pq.ParquetFile(file).read(["conversion_id"]).column(0).to_pylist() for file in files]
    times = {file: os.path.getmtime(file) for file in files}
    assert merge() == 1 and {file: os.path.getmtime(file) for file in files} == times
    assert sorted(live.live_rows(spark, f"{work_dir}/live").collect(), key=str) == before
    day = live.stored(spark, f"{work_dir}/live").where(F.col(live.DAY) == F.lit(dt.date(2021, 1, 26)))
    assert [row["conversion_id"] for row in day.collect()] == ["d"]
    # A resent id and one with a smaller offset meet rows that are merged by now.
    _write_batches(spark, feed_dir, [[body("a", value=50)]], start_offset=50)
    _write_batches(spark, feed_dir, [[body("b", value=3)]], start_offset=3)
    os.utime(f"{feed_dir}/part-00003.parquet")
    _ingest(spark, feed_dir, work_dir)
    want = {"a": 12.5, "b": 3.0, "c": 12.5, "d": 12.5, "e": 12.5, None: 12.5}
    assert values(spark, work_dir) == want and live.live_rows(spark, f"{work_dir}/live").count() == 7
    assert merge() == 3
    assert values(spark, work_dir) == want and live.live_rows(spark, f"{work_dir}/live").count() == 7


def test_panel_changes_while_the_feed_runs(spark, work_dir, feed_dir):
    deliver = lambda offset, *lines: _write_batches(spark, feed_dir, [list(lines)], start_offset=offset)
    deliver(10, *[body(f"c{n}", at=f"2021-01-25T1{n}:00:00Z") for n in range(4)])
    feed = live.ingest_conversions(
        spark, feed_dir, f"{work_dir}/live", f"{work_dir}/quarantine", f"{work_dir}/ckpt", trigger={"processingTime": "1 second"}
    )
    panel = live.live_panel(spark, f"{work_dir}/live", f"{work_dir}/panel", f"{work_dir}/ckpt_panel", n=2, trigger={"processingTime": "1 second"})

    def shows(*ids):
        for _ in range(120):
            top = live.latest_panel(spark, f"{work_dir}/panel")
            if top is not None and [row["conversion_id"] for row in top.orderBy("rank").collect()] == list(ids):
                return True
            time.sleep(0.5)

    try:
        assert shows("c3", "c2")
        deliver(20, body("c5", at="2021-01-25T20:00:00Z"), body("old", at="2021-01-01T00:00:00Z"))
        assert shows("c5", "c3")
        # c5 turns out to be older than all others: c2, not on the panel any more, moves up again.
        deliver(1, body("c5", at="2021-01-02T00:00:00Z"))
        os.utime(f"{feed_dir}/part-00001.parquet")
        assert shows("c3", "c2")
        assert feed.isActive and panel.isActive
    finally:
        feed.stop()
        live.run_together(feed, panel)
    assert len(glob.glob(f"{work_dir}/panel/*")) == 2


def test_an_error_of_the_panel_stops_the_feed(spark, work_dir, feed_dir):
    _write_batches(spark, feed_dir, [[body("a")]])
    endless = {"processingTime": "1 second"}
    feed = live.ingest_conversions(spark, feed_dir, f"{work_dir}/live", f"{work_dir}/quarantine", f"{work_dir}/ckpt", trigger=endless)

    def broken(batch, batch_id):
        raise ValueError("no panel")

    lines = live.stream_source(spark, f"{work_dir}/live", live.LIVE_TABLE)
    panel = lines.writeStream.foreachBatch(broken).option("checkpointLocation", f"{work_dir}/ckpt_panel").start()
    with pytest.raises(Exception, match="no panel"):
        live.run_together(feed, panel)
    assert not feed.isActive


def test_hours_correct_themselves_when_a_smaller_offset_comes_later(spark, work_dir, feed_dir):
    def report():
        health.count_hours(spark, feed_dir, f"{work_dir}/hours", f"{work_dir}/ckpt_hours", maxFilesPerTrigger="1").awaitTermination()
        _ingest(spark, feed_dir, work_dir)
        rows = health.feed_health(spark.read.parquet(f"{work_dir}/hours"), live.stored(spark, f"{work_dir}/live")).orderBy("hour").collect()
        assert sum(row["lines"] - row["rejected"] - row["resent"] for row in rows) == len(live.live_rows(spark, f"{work_dir}/live").collect())
        return [(row["hour"].hour, row["lines"], row["rejected"], row["resent"], row["max_delay_seconds"]) for row in rows]

    # Lines arrive at 10:00 and as many seconds as their offset.
    _write_batches(spark, feed_dir, [[body("a"), body(None), "no JSON", body("a", value=1)]], start_offset=7200)
    assert report() == [(12, 4, 1, 1, 7203.0)]
    _write_batches(spark, feed_dir, [[body("a", at="2021-01-25T10:00:01Z")]], start_offset=0)
    os.utime(f"{feed_dir}/part-00000.parquet")
    assert report() == [(10, 1, 0, 0, -1.0), (11, 0, 0, 0, None), (12, 4, 1, 2, 7203.0)]


def test_a_marker_in_the_line_doesnt_hide_what_follows(spark):
    bodies = ['{"conversion_id":"x1"},"end-of-line"', '{"conversion_id":"x1"},"end-of-line"],[1', '{"conversion_id":"x1"}']
    frame = spark.createDataFrame(list(enumerate(bodies)), "feed_offset long, body string").withColumn("received_at", F.current_timestamp())
    assert {row["feed_offset"] for row in parse_feed_lines(frame).where("accepted").collect()} == {2}


def test_money_of_any_size_is_added(spark):
    amounts = [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1e30), ("b", -5.0), ("c", float("nan")), ("d", None)]
    frame = spark.createDataFrame(amounts, "shop string, amount double")
    sums = {row["shop"]: row["revenue"] for row in frame.groupBy("shop").agg(C.money_sum("amount").alias("revenue")).collect()}
    assert sums["a"] == 0.3 and sums["b"] == 1e30 and sums["c"] != sums["c"] and sums["d"] == 0.0
