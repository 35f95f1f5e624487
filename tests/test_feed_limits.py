"""Feed lines with text after their object, old feed files, and large distinct counts."""

import os
import time

from pyspark.sql import functions as F
from clickcredit.streaming.feed import parse_feed_lines
from clickcredit.streaming.live import stream_source

# Made up for the test: a whole conversion, and the same with something behind it.
WHOLE = (
    '{"conversion_id":"x1","user_pseudo_id":"user_1","conversion_at":"2021-01-30T10:00:00Z",'
    '"purchase_value":1.5,"first_click_channel":"a / b","last_click_channel":"a / b"}'
)


def test_only_a_single_object_is_accepted(spark):
    bodies = [WHOLE, f"{WHOLE} trailing text", f"{WHOLE} {WHOLE}", f"{WHOLE},{WHOLE}", f'{WHOLE}],["x"', WHOLE[:-1]]
    lines = spark.createDataFrame(list(enumerate(bodies)), "feed_offset long, body string").withColumn("received_at", F.current_timestamp())
    accepted = {row["feed_offset"] for row in parse_feed_lines(lines).where("accepted").collect()}
    assert accepted == {0}


def test_old_files_are_read(spark, work_dir):
    folder = f"{work_dir}/feed"
    spark.range(5).write.parquet(folder)
    old = time.time() - 30 * 86_400
    for number, name in enumerate(sorted(os.listdir(folder))):
        os.utime(f"{folder}/{name}", (old, old) if number else None)
    source = stream_source(spark, folder, spark.read.parquet(folder).schema)
    query = source.writeStream.format("memory").queryName("old_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("old_files").count() == 5
