"""Sessions, touchpoints and conversions.

A user's staged events are ordered by time (then name). An event starts a
session when it is the user's first or when more than ``gap_minutes`` whole
minutes passed since the previous event; the session number is the running
count of starts, and simultaneous events share a number.

Scale notes: the textbook plan is one window partitioned by user, which sends
each user's whole history to one task; a single browser id can hold a third
of the log. Here the ordering work is split by (user, time bucket): each
bucket is sorted and scanned on its own, and a small per-bucket summary
(first and last time, row count, starts inside the bucket) carries the state
across bucket edges. The summary has at most one row per user and bucket, so
its per-user window is bounded by the time span, not by the event count. The
result does not depend on the bucket width; only the task sizes do.

Events are shuffled once, by a key of user and bucket; windows, summary and the
join with it all use that layout. Where a job reads further columns, the summary
is made from a second shuffle of times and names alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import staging

USER = "user_pseudo_id"
DEFAULT_GAP_MINUTES = 30
DEFAULT_BUCKET_US = C.BUCKET_US


def sessionize_detail(
    staged: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Staged events plus ``prev_event_at``, ``minutes_since_previous``,
    ``starts_session`` and ``session_number``.

    NULL users form one group. Rows with a NULL time sort first; each of them
    starts a session, so with k such rows they all get number k and the first
    timed event gets k + 1.
    """
    # Staged events laid out by (user, bucket) already carry their bucket (see
    # staging.stage_events_by_bucket); reusing it avoids a second shuffle.
    if "_b" not in staged.columns:
        staged = staged.withColumn("_b", staging.bucket_of(C.micros("event_at"), bucket_us))
    ev = staged
    in_bucket = Window.partitionBy("_b").orderBy(
        F.col("event_at").asc_nulls_first(), F.col("event_name").asc_nulls_first()
    )
    ev = ev.withColumn("_lag", F.lag("event_at").over(in_bucket)).withColumn(
        "_inner_start",
        F.when(
            F.col("_lag").isNotNull() & (C.whole_minutes("event_at", "_lag") > F.lit(gap_minutes)),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )

    by_bucket = Window.partitionBy("_user").orderBy(F.col("_bucket").asc_nulls_first())
    summary = (
        ev.groupBy("_b")
        .agg(
            F.min("event_at").alias("_first_at"),
            F.max("event_at").alias("_last_at"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum("_inner_start").alias("_inner_starts"),
        )
        .select("*", F.col("_b.user").alias("_user"), F.col("_b.bucket").alias("_bucket"))
        .withColumn("_prev_last_at", F.lag("_last_at").over(by_bucket))
    )
    first_row_starts = C.starts_session("_first_at", "_prev_last_at", gap_minutes)
    bucket_starts = F.when(F.col("_bucket").isNull(), F.col("_rows")).otherwise(
        first_row_starts + F.col("_inner_starts")
    )
    summary = summary.withColumn("_bucket_starts", bucket_starts).select(
        "_b",
        "_prev_last_at",
        F.coalesce(
            F.sum("_bucket_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        .cast("long")
        .alias("_starts_before"),
    )

    joined = ev.join(summary, "_b")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_last_at"))
    running = Window.partitionBy("_b").orderBy(F.col("event_at").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        joined.withColumn("prev_event_at", prev)
        .withColumn("minutes_since_previous", C.whole_minutes("event_at", "prev_event_at"))
        .withColumn("starts_session", C.starts_session("event_at", "prev_event_at", gap_minutes).cast("int"))
        .withColumn(
            "session_number",
            (F.col("_starts_before") + F.sum("starts_session").over(running)).cast("long"),
        )
    )
    return out.drop("_b", "_lag", "_inner_start", "_prev_last_at", "_starts_before")


def with_previous_event(staged: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each staged event with the time of the same user's previous staged event."""
    return sessionize_detail(staged, bucket_us=bucket_us).select(
        USER, "event_at", "event_name", "prev_event_at"
    )


def session_start_flags(
    staged: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Whole minutes since the previous event and whether the event starts a session."""
    return sessionize_detail(staged, gap_minutes, bucket_us).select(
        USER, "event_at", "event_name", "minutes_since_previous", "starts_session"
    )


def sessionize(
    staged: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Session number of every staged event, counted per user from 1."""
    return sessionize_detail(staged, gap_minutes, bucket_us).select(
        USER, "event_at", "event_name", "event_id", "session_number"
    )


def touchpoints(sessions: DataFrame) -> DataFrame:
    """Distinct (user, session, time, channel) of staged events that carry a source.

    Any event name qualifies, purchases included. A NULL medium gives a NULL channel.
    """
    return (
        sessions.where(F.col("source").isNotNull())
        .select(
            USER,
            F.col("session_number").alias("session_id"),
            F.col("event_at").alias("touchpoint_at"),
            C.channel("source", "medium").alias("channel"),
        )
        .distinct()
    )


def conversions(staged: DataFrame, event_name: str = C.PURCHASE) -> DataFrame:
    """Staged purchases with an amount in the money slot; zero and negative amounts count."""
    return staged.where(
        (F.col("event_name") == F.lit(event_name)) & F.col("purchase_value").isNotNull()
    ).select(
        F.col("event_id").alias("conversion_id"),
        USER,
        F.col("event_at").alias("conversion_at"),
        "purchase_value",
    )


def channel_touches(staged: DataFrame) -> DataFrame:
    """(user, touchpoint_at, channel) of every staged event with a source; no sessions needed."""
    return staged.where(F.col("source").isNotNull()).select(
        USER,
        F.col("event_at").alias("touchpoint_at"),
        C.channel("source", "medium").alias("channel"),
    )
