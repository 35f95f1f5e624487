"""Health of the live conversion feed: lines, refusals, resends, delays and silence by the hour.

What one line tells is counted by a stream whose state has one row per hour. Whether a line is a
resend depends on all others of its id, also on those that arrive later with a smaller offset. The
live table settles that: it keeps the one line of each id that counts, with its time of arrival. An
hour's resent lines are its accepted lines with an id, less those that the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcredit import schemas
from clickcredit.functions import columns as C
from clickcredit.streaming.feed import parse_feed_lines
from clickcredit.streaming.live import retrying, stream_source


def _hour() -> Column:
    """Hours from the epoch to the arrival of a line."""
    return C.floor_div(C.micros("received_at"), C.HOUR_US).alias("hour")


def count_hours(
    spark: SparkSession, source_path: str, out_path: str, checkpoint: str, trigger: dict | None = None, **options: str
) -> StreamingQuery:
    """Keep per-hour counts of feed lines at ``out_path``; a restart counts no line twice.

    ``named`` are accepted lines with an id. Lines without a time of arrival belong to no hour.
    """
    accepted = F.col("accepted")
    delay = (C.micros("received_at") - C.micros("conversion_at")) / F.lit(1e6)
    counts = (
        parse_feed_lines(stream_source(spark, source_path, schemas.FEED, **options))
        .where(F.col("received_at").isNotNull())
        .groupBy(_hour())
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(accepted & F.col("conversion_id").isNotNull()).alias("named"),
            F.max(F.when(accepted, delay)).alias("max_delay_seconds"),
        )
    )
    publish = retrying(lambda batch, batch_id: batch.write.mode("overwrite").parquet(out_path))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def feed_health(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per UTC hour from the first line to the last, from ``counts`` and the live table."""
    kept = stored.where(F.col("conversion_id").isNotNull()).groupBy(_hour()).agg(F.count(F.lit(1)).alias("kept"))
    hours = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    hours = hours.select(F.explode(F.sequence("first", "last")).alias("hour"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    return hours.join(counts, "hour", "left").join(kept, "hour", "left").select(
        C.event_time(F.col("hour") * C.HOUR_US).alias("hour"),
        count("lines").alias("lines"),
        count("rejected").alias("rejected"),
        (count("named") - count("kept")).alias("resent"),
        "max_delay_seconds",
    )
