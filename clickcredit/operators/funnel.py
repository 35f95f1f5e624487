"""Funnels: how many users take a series of steps in order.

A user takes the steps as early as possible: the first event of the first step, then the first one of
the next step from that time on, and so on. Whoever can take a step at all can take it this way. Each
step is one lookup of the next event, whose running minima are split by time, so that a very active
user's events are never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators.sequences import DEFAULT_BUCKET_US, next_at_or_after

USER = "user_pseudo_id"


def users_by_step(staged: DataFrame, steps: dict[str, str], bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Users per channel, and how many of them reach each of ``steps`` (column name to event name).

    A user's channel is that of the first touch by (time, channel), NULL first, and NULL without a
    touch. Simultaneous events count as in order. Events without a user or time don't count.
    """
    events = staged.where(F.col(USER).isNotNull() & F.col("event_at").isNotNull()).withColumn("t", C.micros("event_at"))
    (column, name), *further = steps.items()
    touch = F.when(F.col("source").isNotNull(), F.struct("t", C.channel("source", "medium").alias("channel")))
    users = events.groupBy(USER).agg(
        F.min(touch)["channel"].alias("channel"), F.min(F.when(F.col("event_name") == name, F.col("t"))).alias(column)
    )
    reached = users.select(USER, F.col(column).alias("t")).where("t IS NOT NULL")
    for later, name in further:
        found = next_at_or_after(events.where(F.col("event_name") == name).select(USER, "t"), reached, USER, bucket_us)
        reached = found.select(USER, F.col("next_t").alias("t")).where("t IS NOT NULL")
        users = users.join(reached.withColumnRenamed("t", later), USER, "left")
    return users.groupBy("channel").agg(F.count(F.lit(1)).alias("users"), *[F.count(step).alias(step) for step in steps])
