"""Warnings about channels whose daily traffic breaks from their recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import columns as C

PAST_DAYS = 28
TOLERANCE = 5


def median(values: Column) -> Column:
    """The middle of an array of PAST_DAYS numbers: the mean of the middle two."""
    ordered = F.array_sort(values)
    return (ordered[PAST_DAYS // 2 - 1] + ordered[PAST_DAYS // 2]) / F.lit(2.0)


def daily_touchpoints(touches: DataFrame) -> DataFrame:
    """Rows of ``touches`` (touchpoint_at, channel) per channel and UTC day; those without a time are left out."""
    timed = touches.where(F.col("touchpoint_at").isNotNull())
    return timed.groupBy("channel", C.utc_date("touchpoint_at").alias("day")).agg(F.count(F.lit(1)).alias("touchpoints"))


def traffic_alerts(daily: DataFrame) -> DataFrame:
    """Touchpoints of each channel and day against the median of the 28 days before.

    ``daily`` is a stored table of ``daily_touchpoints``; NULL is a channel of its own. A day counts as a surge or a drop when it is off by more than five
    times the median deviation of those days, which counts as 1 at least. A channel is watched from its
    first touchpoint on, once 28 days of the whole log have passed. Later days never change a verdict.
    """
    counts = daily.select("channel", F.unix_date("day").alias("_day"), "touchpoints")
    span = counts.agg(F.min("_day").alias("first"), F.max("_day").alias("last")).first()
    if span["first"] is None:
        span = {"first": 0, "last": 0}
    # Silent days are added as rows of 0, from the channel's first day on.
    days = counts.groupBy("channel").agg(F.min("_day").alias("_first")).select(
        "channel", F.explode(F.sequence("_first", F.lit(span["last"]))).alias("_day"), F.lit(0).cast("long").alias("touchpoints")
    )
    filled = counts.unionByName(days).groupBy("channel", "_day").agg(F.sum("touchpoints").alias("touchpoints"))
    before = F.collect_list("touchpoints").over(Window.partitionBy("channel").orderBy("_day").rowsBetween(-PAST_DAYS, -1))
    # Days before the channel's first touchpoint had none.
    past = F.concat(F.col("_before"), F.array_repeat(F.lit(0).cast("long"), F.lit(PAST_DAYS) - F.size("_before")))
    watched = filled.withColumn("_before", before).where(F.col("_day") >= span["first"] + PAST_DAYS)
    judged = watched.withColumn("_past", past).withColumn("expected", median(F.col("_past")))
    judged = judged.withColumn("spread", median(F.transform("_past", lambda count: F.abs(count - F.col("expected")))))
    limit = F.greatest("spread", F.lit(1.0)) * F.lit(TOLERANCE)
    return judged.select(
        F.date_from_unix_date("_day").alias("day"),
        "channel",
        "touchpoints",
        "expected",
        "spread",
        F.when(F.col("touchpoints") > F.col("expected") + limit, "surge").when(F.col("touchpoints") < F.col("expected") - limit, "drop").alias("alert"),
    )
