"""Plans and layouts that keep jobs balanced: one shuffle for sessions, bounded and split pairs, few rewritten days.

All rows are made up for the tests.
"""

import datetime as dt
import glob
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickcredit import schemas
from clickcredit.__main__ import main
from clickcredit.operators import attribution as A
from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from clickcredit.operators.quality import QualityCheckFailed
from clickcredit.sources import tables
from clickcredit.streaming import store
from rows import DAY, HOUR, event, purchase_params, raw_frame, traffic, us

T = us(dt.datetime(2020, 12, 1, 10))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_shuffle_the_events_once(spark):
    raw = raw_frame(spark, [event("u", T + n * HOUR, "page_view", traffic("a")) for n in range(50)])
    sessions = S.sessionize(staging.stage_events_by_bucket(raw, HOUR))
    sessions.collect()
    made = re.findall(r"\+- Exchange hashpartitioning.*?(REPARTITION_BY_COL|ENSURE_REQUIREMENTS)", plan(sessions).split("== Initial Plan ==")[0])
    # The events are dealt out by column; the other shuffle carries one row per user and bucket.
    assert sorted(made) == ["ENSURE_REQUIREMENTS", "REPARTITION_BY_COL"]


@pytest.fixture()
def pair_inputs(spark):
    """One user with a third of all rows, over 200 days."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("user_pseudo_id"),
        F.col("id").alias("session_id"),
        F.lit("a / b").alias("channel"),
        F.timestamp_micros(F.lit(T) + F.col("id") * (DAY // 15)).alias("touchpoint_at"),
    )
    conversions = rows.where("id % 30 = 0").select(
        F.col("session_id").cast("string").alias("conversion_id"), "user_pseudo_id", F.col("touchpoint_at").alias("conversion_at"), F.lit(1.0).alias("purchase_value")
    )
    return rows, conversions


def test_no_task_has_all_pairs_of_a_user(spark, pair_inputs):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for days in (None, 30):
            pairs = A.pair_touchpoints(*pair_inputs, days).where("user_pseudo_id = 'hot'")
            tasks = Counter(row[0] for row in pairs.select(F.spark_partition_id()).collect())
            assert max(tasks.values()) < sum(tasks.values()) / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_pairs_of_a_user_stay_apart_when_small_partitions_are_merged(spark, pair_inputs):
    pairs = A.pair_touchpoints(*pair_inputs).where("user_pseudo_id = 'hot'")
    tasks = Counter(row[0] for row in pairs.select(F.spark_partition_id()).collect())
    assert max(tasks.values()) < sum(tasks.values()) / 2


def test_tasks_of_pairs_grow_with_a_users_conversions(spark):
    # Made-up rows of one user: eight times the conversions must not give the largest task eight times the pairs.
    largest = []
    for many in (160, 1280):
        at = F.timestamp_micros(F.lit(T) + F.col("id"))
        touches = spark.range(400).select(F.lit("hot").alias("user_pseudo_id"), F.col("id").alias("session_id"), F.concat(F.lit("a / "), "id").alias("channel"), at.alias("touchpoint_at"))
        conversions = spark.range(many).select(F.col("id").cast("string").alias("conversion_id"), F.lit("hot").alias("user_pseudo_id"), F.timestamp_micros(F.lit(T + DAY) + F.col("id")).alias("conversion_at"), F.lit(1.0).alias("purchase_value"))
        tasks = Counter(row[0] for row in A.pair_touchpoints(touches, conversions).select(F.spark_partition_id()).collect())
        assert sum(tasks.values()) == 400 * many
        largest.append(max(tasks.values()))
    assert largest[1] < 3 * largest[0]


def test_tasks_of_pairs_grow_with_a_users_touches(spark, monkeypatch):
    # Made-up rows of one user again, with 16 times the touches, and few pairs to a part.
    monkeypatch.setattr(A, "PAIRS_PER_PART", 1 << 12)
    monkeypatch.setattr(A, "CONVERSIONS_PER_GROUP", 15)
    largest = []
    for many in (500, 8000):
        at = F.timestamp_micros(F.lit(T) + F.col("id"))
        touches = spark.range(many).select(F.lit("hot").alias("user_pseudo_id"), F.col("id").alias("session_id"), F.lit("a / b").alias("channel"), at.alias("touchpoint_at"))
        conversions = spark.range(40).select(F.col("id").cast("string").alias("conversion_id"), F.lit("hot").alias("user_pseudo_id"), F.timestamp_micros(F.lit(T + DAY) + F.col("id")).alias("conversion_at"), F.lit(1.0).alias("purchase_value"))
        rows = A.pair_touchpoints(touches, conversions).select(F.spark_partition_id(), "session_id", "conversion_id").collect()
        assert len(rows) == len({row[1:] for row in rows}) == 40 * many
        largest.append(max(Counter(row[0] for row in rows).values()))
    assert largest[1] < 6 * largest[0]


@pytest.mark.parametrize("size", [7, 256])
def test_paths_and_credit_equal_those_of_pairs_without_making_any(spark, pair_inputs, monkeypatch, size):
    monkeypatch.setattr(A, "PATHS_PER_PART", size)
    touches, conversions = pair_inputs
    touches = touches.withColumn("channel", F.when(F.col("session_id") % 7 > 0, F.concat(F.lit("a / "), F.col("session_id") % 5)))
    want = defaultdict(list)
    for row in A.pair_touchpoints(touches, conversions, 30).collect():
        want[row["conversion_id"]].append((row["touchpoint_at"], row["channel"] or "", row["channel"], row["conversion_at"]))
    paths, credit = A.conversion_paths(touches, conversions, 30), A.positional_credit(touches, conversions, 30)
    assert {row["conversion_id"]: row["path"] for row in paths.collect()} == {key: [touch[2] for touch in sorted(own)] for key, own in want.items()}
    decay = defaultdict(float)
    for key, own in want.items():
        weights = [(channel, 2 ** (-(at - touched).total_seconds() / (7 * 86400))) for touched, _, channel, at in own]
        for channel, weight in weights:
            decay[key, channel] += weight / sum(each for _, each in weights)
    assert {(row["conversion_id"], row["channel"]): row["decay_weight"] for row in credit.collect()} == pytest.approx(decay)
    assert "touchpoint_at <= conversion_at" not in re.sub(r"#\d+L?", "", plan(paths) + plan(credit))


def test_old_touches_are_never_paired(spark, pair_inputs):
    bounded = A.pair_touchpoints(*pair_inputs, 30)
    assert bounded.count() == A.within_lookback(A.pair_touchpoints(*pair_inputs), 30).count()
    # Without the filters that follow the join, its keys alone keep pairs within two buckets.
    joined = re.search(r"Join \[(.*?)\], \[", plan(bounded)).group(1)
    assert "_bucket" in joined and "_part" in joined


def test_pairs_are_counted_without_a_join_of_both(spark, pair_inputs):
    touches, conversions = pair_inputs
    counted = A.count_pairs(touches, conversions, DAY)
    for is_touch, key in ((True, "session_id"), (False, "conversion_id")):
        want = {row[key]: row["count"] for row in A.pair_touchpoints(touches, conversions).groupBy(key).count().collect()}
        got = {row[key]: row["pairs"] for row in counted.where(F.col("is_touch") == is_touch).collect() if row["pairs"]}
        assert got == want


def _mart(spark, *rows):
    at = lambda days: dt.datetime(2020, 11, 10) + dt.timedelta(days=days)
    return spark.createDataFrame([(key, "u", None if days is None else at(days), value, "a", "b") for key, days, value in rows], schemas.ATTRIBUTED)


def _values(spark, path):
    return sorted(((row["conversion_id"], row["purchase_value"]) for row in tables.read_attributed(spark, path).collect()), key=str)


def test_a_merged_row_may_move_to_another_day(spark, work_dir):
    path = f"{work_dir}/mart"
    tables.upsert_by_key(spark, _mart(spark, ("a", 1, 1.0), ("b", 1, 2.0), ("c", 2, 3.0), ("d", None, 4.0)), path, f"{work_dir}/m")
    for _ in range(2):
        tables.upsert_by_key(spark, _mart(spark, ("a", 5, 10.0), ("c", 1, 30.0), ("d", 6, 40.0)), path, f"{work_dir}/m")
        assert _values(spark, path) == [("a", 10.0), ("b", 2.0), ("c", 30.0), ("d", 40.0)]


def test_a_failed_check_ends_the_run_after_its_report_is_stored(spark, work_dir):
    # A touch without a medium has no channel, which the checks don't allow.
    raw = raw_frame(spark, [event("u", T, "page_view", traffic("a")), event("u", T + 1, "purchase", purchase_params(5.0))])
    raw.write.parquet(f"{work_dir}/web_events.parquet")
    with pytest.raises(QualityCheckFailed, match="pairs.channel not_null"):
        main(["run", "quality_checks_run", work_dir, "--enforce-checks", "--output", f"{work_dir}/report"])
    report = spark.read.parquet(f"{work_dir}/report")
    assert report.count() == 16 and report.where("NOT passed").count() == 3


def test_a_large_log_is_dealt_over_more_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 10)
    raw = raw_frame(spark, [event(f"u{n}", T + n * HOUR, "page_view", traffic("a")) for n in range(400)])
    sessions = S.sessionize(staging.stage_events_by_bucket(raw, HOUR))
    tasks = Counter(row[0] for row in sessions.select(F.spark_partition_id()).collect())
    assert sum(tasks.values()) == 400 and max(tasks.values()) < 40
    store.make_folder(spark, f"{work_dir}/events")
    store.make_folder(spark, f"{work_dir}/events_untimed")
    store.store_delivery(spark, f"{work_dir}/events")(raw, 0)
    files = glob.glob(f"{work_dir}/events/*/*/*.parquet")
    assert store.read_store(spark, f"{work_dir}/events").count() == 400 and len(files) > 30
