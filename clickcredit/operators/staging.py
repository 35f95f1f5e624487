"""Flattening the nested event log into staged events.

A raw event carries an open-ended list of key/value parameters. Five keys are
promoted to columns: ``source``, ``medium``, ``campaign`` and ``currency`` from
the string slot and ``value`` (the purchase amount) from the double slot.
Events are then merged per (user, microsecond, name): every promoted column
takes its own maximum over all parameters of all merged rows, so a resent
batch or a split event collapses into one staged row.

Events without parameters never reach the staged table: staging unnests the
list with an inner lateral join, which drops them.

Scale notes: the promoted columns are read from each row's own list with
higher-order array functions instead of exploding the list, so the rows that
reach the shuffle are one per raw event, not one per parameter, and the
merge happens after one shuffle on the event key. The key includes the
microsecond time, so even a browser id that holds a third of all rows is
spread over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import columns as C

EVENT_KEY = ["user_pseudo_id", "event_timestamp", "event_name"]
PROMOTED = ["source", "medium", "campaign", "purchase_value", "currency"]
#: Rows of the log that one task sorts and merges, on average.
ROWS_PER_TASK = 250_000


def count_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for so many rows of the log: the session's number, or more, so that their memory doesn't grow with the log."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def deal(frame: DataFrame, rows: int, *key: str) -> DataFrame:
    """``frame``, which has about so many ``rows``, by key. Spark may merge small partitions unless there are many rows."""
    usual, tasks = count_tasks(frame.sparkSession, 0), count_tasks(frame.sparkSession, rows)
    return frame.repartition(tasks, *key) if tasks > usual else frame.repartition(*key)


def explode_params(raw: DataFrame) -> DataFrame:
    """One row per parameter of each raw row; rows with a NULL or empty list vanish."""
    return raw.select(
        "user_pseudo_id", "event_timestamp", "event_name", F.explode("event_params").alias("p")
    ).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        F.col("p.key").alias("key"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.double_value").alias("double_value"),
    )


def has_params(params: str = "event_params"):
    return F.size(F.col(params)) > F.lit(0)


def param_slot_values(raw: DataFrame, **further: Column) -> DataFrame:
    """The five promoted parameters read from each raw row's own list, without merging rows.

    ``further`` columns are worked out per raw row and added.
    """
    params = F.col("event_params")
    return raw.where(has_params()).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        C.largest_param(params, "source", "string_value").alias("source"),
        C.largest_param(params, "medium", "string_value").alias("medium"),
        C.largest_param(params, "campaign", "string_value").alias("campaign"),
        C.largest_param(params, C.AMOUNT_KEY, "double_value").alias("purchase_value"),
        C.largest_param(params, "currency", "string_value").alias("currency"),
        *[column.alias(name) for name, column in further.items()],
    )


def pivot_params(raw: DataFrame) -> DataFrame:
    """Merge raw rows into one event per (user, microsecond, name), pivoting five parameters.

    Rows are shuffled by the event key first and merged after the shuffle:
    repeated rows are a few percent of the log, so a map-side partial merge
    would sort every row to save little shuffle volume.
    """
    return merge_slots(param_slot_values(raw))


def merge_slots(slots: DataFrame, *further: str) -> DataFrame:
    """One event per (user, microsecond, name) from rows of ``param_slot_values``, with the largest value of each column."""
    return slots.repartition(*EVENT_KEY).groupBy(*EVENT_KEY).agg(*[F.max(c).alias(c) for c in [*PROMOTED, *further]])


def _staged_columns(merged: DataFrame, *extra: str) -> DataFrame:
    return merged.select(
        "user_pseudo_id",
        C.event_time("event_timestamp").alias("event_at"),
        C.utc_date_of_micros("event_timestamp").alias("event_date"),
        "event_name",
        "source",
        "medium",
        "campaign",
        "purchase_value",
        "currency",
        C.is_conversion("event_name").alias("is_conversion"),
        C.event_id("user_pseudo_id", "event_timestamp", "event_name").alias("event_id"),
        *extra,
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """The flat staged event table with time, UTC day, traffic, amount, flag and id."""
    return _staged_columns(pivot_params(raw))


def stage_slots(slots: DataFrame, *further: str) -> DataFrame:
    """The staged event table from stored rows of ``param_slot_values``, with ``further`` columns of these."""
    return _staged_columns(merge_slots(slots, *further), *further)


BUCKET = "_b"


def bucket_of(time_us: Column, bucket_us: int) -> Column:
    """The key of a user's time bucket, a struct of both.

    As a single column it can be shared by an exchange, windows, aggregations and joins, and in a
    struct NULL equals NULL, so rows without a user or time keep a bucket of their own.
    """
    return F.struct(F.col("user_pseudo_id").alias("user"), C.floor_div(time_us, bucket_us).alias("bucket"))


def stage_events_by_bucket(raw: DataFrame, bucket_us: int, **further: Column) -> DataFrame:
    """Staged events laid out by (user, time bucket), with that key as column ``_b``.

    For jobs that go on to order each user's events (sessions): the raw rows are
    shuffled once by the key and merged there, so the merge, the per-bucket
    ordering and the join with the buckets' summary share one shuffle.

    ``further`` columns are worked out per raw row; a merged event has the smallest value of each.
    """
    slots = param_slot_values(raw, **further).withColumn(BUCKET, bucket_of(F.col("event_timestamp"), bucket_us))
    # Of a stored log, the number of rows is known without reading it.
    merged = (
        deal(slots, raw.count(), BUCKET)
        .groupBy(BUCKET, *EVENT_KEY)
        .agg(*[F.max(c).alias(c) for c in PROMOTED], *[F.min(c).alias(c) for c in further])
    )
    return _staged_columns(merged, BUCKET, *further)
