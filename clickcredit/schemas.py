"""Declared schemas of every stored table. Inputs are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]
)

# One row per logged event as exported, in daily shards labelled by event_date.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("user_pseudo_id", T.StringType()),
    ]
)

# The attributed-conversions table (also the live table's row shape).
ATTRIBUTED = T.StructType(
    [
        T.StructField("conversion_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("conversion_at", T.TimestampType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("first_click_channel", T.StringType()),
        T.StructField("last_click_channel", T.StringType()),
    ]
)

ATTRIBUTED_COLUMNS = [f.name for f in ATTRIBUTED.fields]

# One delivered line of the live conversion feed.
FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STAGED_COLUMNS = [
    "user_pseudo_id",
    "event_at",
    "event_date",
    "event_name",
    "source",
    "medium",
    "campaign",
    "purchase_value",
    "currency",
    "is_conversion",
    "event_id",
]

PAIR_COLUMNS = [
    "user_pseudo_id",
    "session_id",
    "channel",
    "touchpoint_at",
    "conversion_at",
    "purchase_value",
    "conversion_id",
]
