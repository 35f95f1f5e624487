"""Jobs over the event log: staging, sessions, touchpoints, conversions and pairs.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over the raw tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import attribution as A
from clickcredit.operators import alerts, funnel
from clickcredit.operators import sessions as S
from clickcredit.operators import staging, visits
from clickcredit.plans.common import STAGED_VIEW, raw_events, staged_by_bucket, staged_events
from clickcredit.session import new_run_dir
from clickcredit.sources import tables


# Column and event name of each step to a purchase.
CHECKOUT_STEPS = {
    "viewed_item": "view_item",
    "added_to_cart": "add_to_cart",
    "began_checkout": "begin_checkout",
    "purchased": "purchase",
}


def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event row, exactly as stored, under the declared nested schema."""
    return raw_events(spark, data_dir)


SCAN_EVENT_SHARDS_SQL = (
    "SELECT event_date, event_timestamp, event_name, event_params, user_pseudo_id FROM web_events"
)


def explode_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event parameter; events with no parameters give none."""
    return staging.explode_params(raw_events(spark, data_dir))


EXPLODE_EVENT_PARAMS_SQL = """
SELECT user_pseudo_id, event_timestamp, event_name, p.key AS key,
       p.value.string_value AS string_value, p.value.int_value AS int_value,
       p.value.double_value AS double_value
FROM (SELECT user_pseudo_id, event_timestamp, event_name, unnest(event_params) AS p FROM web_events)
"""


def param_slot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five promoted parameters of each raw row, read from its own list."""
    return staging.param_slot_values(raw_events(spark, data_dir))


PARAM_SLOT_VALUES_SQL = """
SELECT user_pseudo_id, event_timestamp, event_name,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'source']) AS source,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'medium']) AS medium,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'campaign']) AS campaign,
    list_max([p.value.double_value FOR p IN event_params IF p.key = 'value']) AS purchase_value,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'currency']) AS currency
FROM web_events
WHERE len(event_params) > 0
"""


def pivot_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged row per (user, microsecond, name) with five pivoted parameters."""
    return staging.pivot_params(raw_events(spark, data_dir))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged event table, also published as the ``stg_events`` view (not stored)."""
    return tables.publish_view(staged_events(spark, data_dir), STAGED_VIEW)


def previous_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged event with the time of the same user's previous staged event."""
    return S.with_previous_event(staged_by_bucket(spark, data_dir))


def session_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole minutes since the previous event and the session-start flag."""
    return S.session_start_flags(staged_by_bucket(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user session numbers, splitting at gaps of 31 or more whole minutes."""
    return S.sessionize(staged_by_bucket(spark, data_dir))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessionize_detail(staged_by_bucket(spark, data_dir))


def distinct_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, session, time, channel) of staged events carrying a source."""
    return S.touchpoints(_sessions(spark, data_dir))


def conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged purchases with an amount in the money slot."""
    return S.conversions(staged_events(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str, days: int | None = None) -> DataFrame:
    staged = staged_by_bucket(spark, data_dir)
    conversions = S.conversions(staged)
    # Touches are counted without sessions, which take longer to find.
    activity = A.count_activity(S.channel_touches(staged), conversions)
    return A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), conversions, days, activity)


def pair_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every touchpoint paired with every same-time-or-later conversion of its user."""
    return _pairs(spark, data_dir)


def pairs_within_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose touch lies within the 30-day lookback of the conversion."""
    return _pairs(spark, data_dir, A.DEFAULT_LOOKBACK_DAYS)


def days_before_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from touch to conversion per pair, and whether the lookback admits it."""
    return A.days_before_conversion(_pairs(spark, data_dir))


def session_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started, users starting one, and staged events per UTC day."""
    sessions = _sessions(spark, data_dir)
    starts = (
        sessions.where(F.col("event_at").isNotNull())
        .groupBy(S.USER, "session_number")
        .agg(F.min("event_at").alias("_start"))
        .groupBy(C.utc_date("_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct(S.USER).alias("users"),
        )
    )
    timed = sessions.where(F.col("event_date").isNotNull())
    events = timed.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    return (
        starts.join(events, starts["day"].eqNullSafe(events["day"]), "full")
        .select(
            F.coalesce(starts["day"], events["day"]).alias("day"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
            F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
            F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        )
    )


def session_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the session table, one row per visit; read it back."""
    path = f"{out_dir or new_run_dir(spark, 'sessions')}/sessions"
    tables.replace_table(visits.session_table(raw_events(spark, data_dir)), path)
    return spark.read.parquet(path)


def checkout_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users that each channel first brought, how many get from viewing an item to purchase."""
    return funnel.users_by_step(staged_events(spark, data_dir), CHECKOUT_STEPS)


def touchpoint_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoints and distinct users per UTC day and channel label."""
    tp = S.touchpoints(_sessions(spark, data_dir))
    return tp.groupBy(C.utc_date("touchpoint_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        F.count_distinct(S.USER).alias("users"),
    )


def channel_traffic_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily touchpoints of each channel against its last 28 days, with surges and drops marked."""
    # Simultaneous events share a session, so touchpoints can be told apart without session numbers.
    touches = S.channel_touches(staged_events(spark, data_dir)).distinct()
    path = f"{out_dir or new_run_dir(spark, 'traffic')}/daily_touchpoints"
    tables.replace_table(alerts.daily_touchpoints(touches), path)
    return alerts.traffic_alerts(spark.read.parquet(path))


def late_arrivals_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per shard day and how many of them belong to an earlier UTC day."""
    raw = raw_events(spark, data_dir)
    shard_day = F.to_date(F.col("event_date"), "yyyyMMdd")
    late = F.col("event_timestamp").isNotNull() & (C.utc_date_of_micros("event_timestamp") < shard_day)
    return raw.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(late & (F.col("event_name") == F.lit(C.PURCHASE))).alias("late_purchases"),
    )


LATE_ARRIVALS_BY_SHARD_SQL = """
SELECT event_date, count(*) AS raw_rows,
    count(*) FILTER (WHERE event_timestamp IS NOT NULL
        AND CAST(make_timestamp(event_timestamp) AS DATE) < strptime(event_date, '%Y%m%d')::DATE) AS late_rows,
    count(*) FILTER (WHERE event_timestamp IS NOT NULL
        AND CAST(make_timestamp(event_timestamp) AS DATE) < strptime(event_date, '%Y%m%d')::DATE
        AND event_name = 'purchase') AS late_purchases
FROM web_events GROUP BY event_date
"""
