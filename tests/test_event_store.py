"""The event store: overlapping exports, late rows, repeats and restarts. Logs are split into one file per export."""

import glob
import os

import pytest
from pyspark.sql import functions as F

import compare
from clickcredit.operators import attribution, staging
from clickcredit.plans import common, streams
from clickcredit.streaming import store


def key(row):
    return repr((row["event_timestamp"], row["event_name"], row["event_params"], row["user_pseudo_id"]))


def export(raw, folder, dates):
    """Add one file for each of ``dates`` to the folder of exports."""
    os.makedirs(f"{folder}/in", exist_ok=True)
    for date in dates:
        number = len(os.listdir(f"{folder}/in"))
        raw.where(F.col("event_date") == date).coalesce(1).write.parquet(f"{folder}/written-{number}")
        (file,) = glob.glob(f"{folder}/written-{number}/part-*.parquet")
        os.rename(file, f"{folder}/in/{number}.parquet")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_store_holds_each_event_once(spark, name):
    folder = compare.data_dir(name)
    first, untimed = {}, set()
    for row in common.raw_events(spark, folder).collect():
        if row["event_timestamp"] is None:
            untimed.add(key(row))
        else:
            first[key(row)] = min(row["event_date"], first.get(key(row), "9"))
    stored = streams.event_store_ingest(spark, folder)
    rows = stored.collect()
    assert len(rows) == len(first) and {key(row): row["first_shard"] for row in rows} == first
    assert all((row["event_day"].toordinal() - 719163) == row["event_timestamp"] // 86_400_000_000 for row in rows)
    (path,) = {os.path.dirname(os.path.dirname(os.path.dirname(file))) for file in stored.inputFiles()}
    aside = store.read_store(spark, store.untimed_path(path.removeprefix("file://"))).collect()
    assert sorted(map(key, aside)) == sorted(untimed)
    # Attribution can't tell the store from the exports.
    again = attribution.attribute(staging.stage_events(stored.withColumnRenamed("first_shard", "event_date").drop("event_day")))
    whole = attribution.attribute(staging.stage_events(common.raw_events(spark, folder)))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, whole.collect()))
