"""Streaming sessions and attribution end equal to the batch jobs, whatever the shard grouping."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import compare
from clickcredit.plans import attribution, events
from clickcredit.plans.common import table_path
from clickcredit.streaming import events as stream


def _deliver(folder, shards, first_stamp):
    for i, (day, table) in enumerate(shards):
        path = os.path.join(folder, f"events_{day}.parquet")
        pq.write_table(table, path)
        stamp = first_stamp + i
        os.utime(path, (stamp, stamp))


def _shards(data_dir):
    table = pq.read_table(table_path(data_dir, "web_events"))
    days = sorted(set(table.column("event_date").to_pylist()))
    return [(d, table.filter(pc.equal(table.column("event_date"), d))) for d in days]


def _run(spark, src, out, per_batch):
    q = stream.stream_models(spark, src, out, f"{out}/_ckpt", max_files_per_trigger=per_batch)
    q.awaitTermination()


@pytest.mark.parametrize("order", ["shard order", "reversed"])
def test_stream_equals_batch_build(spark, work_dir, order):
    data_dir = compare.data_dir("sf0.001")
    shards = _shards(data_dir)
    if order == "reversed":
        shards = shards[::-1]
    src = os.path.join(work_dir, "shards")
    os.makedirs(src)
    half = len(shards) // 2
    base = time.time() - 10_000
    _deliver(src, shards[:half], base)
    _run(spark, src, work_dir, per_batch=20)
    # Stop, deliver the rest, and resume from the checkpoint.
    _deliver(src, shards[half:], base + half)
    _run(spark, src, work_dir, per_batch=20)

    got_mart = compare.spark_rows(stream.current_attributed(spark, work_dir))
    want_mart = compare.spark_rows(attribution.attributed(spark, data_dir))
    assert got_mart == want_mart
    got_sessions = compare.spark_rows(stream.current_sessions(spark, work_dir))
    want_sessions = compare.spark_rows(events.sessionize(spark, data_dir))
    assert got_sessions == want_sessions


def test_stream_with_late_and_untimed_rows_equals_batch(spark, work_dir):
    # A made-up log: rows land in random shards up to three days after their time,
    # some rows have no time or no user, and some sessions are bridged late.
    import random

    import pyarrow as pa

    from clickcredit import schemas
    from clickcredit.operators import attribution as A
    from clickcredit.operators import sessions as S
    from clickcredit.operators import staging
    from rows import DAY, MIN, event, param, purchase_params, traffic

    rng = random.Random(11)
    base = 1_605_000_000_000_000
    rows = []
    for _ in range(220):
        user = rng.choice(["u1", "u2", "u3", None])
        t = None if rng.random() < 0.05 else base + rng.randrange(0, 6 * DAY, 7 * MIN)
        name = rng.choice(["page_view", "purchase", "scroll"])
        params = purchase_params(rng.choice([5.0, 20.0]), source=rng.choice([None, "a"]), medium="x") if name == "purchase" else traffic(rng.choice(["a", "b", None]), rng.choice(["x", None]))
        if not params:
            params = [param("page_title", string="t")]
        day = 0 if t is None else (t - base) // DAY
        shard = min(6, day + rng.choice([0, 0, 0, 1, 2, 3]))
        rows.append(event(user, t, name, params, shard=f"2020111{shard}"))
    src = os.path.join(work_dir, "shards")
    os.makedirs(src)
    stamp0 = time.time() - 1000
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["event_date"], []).append(r)
    for i, shard in enumerate(sorted(by_shard)):
        part = by_shard[shard]
        table = pa.Table.from_pylist(part, schema=pa.schema([
            ("event_date", pa.string()), ("event_timestamp", pa.int64()), ("event_name", pa.string()),
            ("event_params", pa.list_(pa.struct([("key", pa.string()), ("value", pa.struct([
                ("string_value", pa.string()), ("int_value", pa.int64()), ("double_value", pa.float64())]))]))),
            ("user_pseudo_id", pa.string())]))
        path = os.path.join(src, f"events_{shard}.parquet")
        pq.write_table(table, path)
        os.utime(path, (stamp0 + i, stamp0 + i))
    _run(spark, src, work_dir, per_batch=1)

    raw = spark.createDataFrame(
        [(r["event_date"], r["event_timestamp"], r["event_name"], r["event_params"], r["user_pseudo_id"]) for r in rows],
        schemas.RAW_EVENTS,
    )
    staged = staging.stage_events(raw)
    assert compare.spark_rows(stream.current_sessions(spark, work_dir)) == compare.spark_rows(S.sessionize(staged))
    assert compare.spark_rows(stream.current_attributed(spark, work_dir)) == compare.spark_rows(A.attribute(staged))


def test_stream_keeps_no_parameter_lists(spark, work_dir):
    source = table_path(compare.data_dir("odd"), "web_events")
    stream.stream_models(spark, source, work_dir, f"{work_dir}/_ckpt").awaitTermination()
    kept = spark.read.parquet(f"{work_dir}/event_log")
    assert "event_params" not in kept.columns and kept.where("source is not null").count() > 0
