"""Jobs on the live conversion feed.

The streaming jobs run against the feed table as their source and write below
a fresh folder of the shared work folder; each returns what it stored, read
back as a batch DataFrame once the available input is processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcredit.functions import columns as C
from clickcredit.plans.common import FEED_TABLE, feed, table_path
from clickcredit.session import new_run_dir
from clickcredit.streaming import feed as lines
from clickcredit.streaming import health, live

# Lines received before this instant count as already stored when one
# micro-batch of redelivered lines is examined on its own.
REDELIVERY_CUTOFF = dt.datetime(2021, 1, 28, tzinfo=dt.timezone.utc)

def start_ingest(spark: SparkSession, data_dir: str, out_dir: str, **kwargs) -> tuple[StreamingQuery, dict[str, str]]:
    """Start the feed-to-live-table stream over everything available; also returns the table paths."""
    paths = {
        "live": f"{out_dir}/live_conversions",
        "quarantine": f"{out_dir}/rejected_feed_lines",
        "checkpoint": f"{out_dir}/_checkpoints/ingest",
    }
    source = table_path(data_dir, FEED_TABLE)
    query = live.ingest_conversions(spark, source, paths["live"], paths["quarantine"], paths["checkpoint"], **kwargs)
    return query, paths


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str, **kwargs) -> dict[str, str]:
    """Run the feed-to-live-table stream to its end; return the table paths."""
    query, paths = start_ingest(spark, data_dir, out_dir, **kwargs)
    query.awaitTermination()
    return paths


def live_conversion_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the live table and return the stored conversions."""
    out_dir = out_dir or new_run_dir(spark, "live")
    paths = run_ingest(spark, data_dir, out_dir)
    return live.live_rows(spark, paths["live"])


def live_rejects_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed, replay refused lines without the fields that nobody knows, and return the live table."""
    paths = run_ingest(spark, data_dir, out_dir or new_run_dir(spark, "live"))
    live.replay_rejects(spark, paths["live"], paths["quarantine"])
    return live.live_rows(spark, paths["live"])


# The accepted lines of the feed in DuckDB SQL, one row per line, for the reference queries below.
ACCEPTED_LINES_CTE = r"""
WITH j AS (
    SELECT feed_offset, received_at, body, try_cast(body AS JSON) AS js FROM conversion_feed
), typed AS (
    SELECT *, json_type(js) AS jt,
        json_type(js, '$.conversion_id') AS t_id, json_type(js, '$.user_pseudo_id') AS t_user,
        json_type(js, '$.first_click_channel') AS t_first, json_type(js, '$.last_click_channel') AS t_last,
        json_type(js, '$.conversion_at') AS t_at, json_type(js, '$.purchase_value') AS t_amount,
        js ->> '$.conversion_at' AS at_text, js ->> '$.purchase_value' AS amount_text
    FROM j
), checked AS (
    SELECT *,
        CASE
          WHEN js IS NULL OR jt <> 'OBJECT' THEN 'not a JSON object'
          WHEN len(json_keys(js)) <> len(list_distinct(json_keys(js))) THEN 'repeated field'
          WHEN len(list_filter(json_keys(js), lambda k: k NOT IN ('conversion_id', 'user_pseudo_id', 'conversion_at',
               'purchase_value', 'first_click_channel', 'last_click_channel'))) > 0 THEN 'unknown field'
          WHEN coalesce(t_id, 'NULL') NOT IN ('VARCHAR', 'NULL') OR coalesce(t_user, 'NULL') NOT IN ('VARCHAR', 'NULL')
            OR coalesce(t_first, 'NULL') NOT IN ('VARCHAR', 'NULL') OR coalesce(t_last, 'NULL') NOT IN ('VARCHAR', 'NULL')
            THEN 'id or channel not text'
          WHEN coalesce(t_at, 'NULL') NOT IN ('VARCHAR', 'NULL')
            OR (t_at = 'VARCHAR' AND NOT (regexp_matches(at_text,
                '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
                AND try_cast(CASE WHEN regexp_matches(at_text, '(Z|[+-]\d{2}:\d{2})$') THEN at_text
                             ELSE at_text || 'Z' END AS TIMESTAMPTZ) IS NOT NULL))
            THEN 'bad conversion time'
          WHEN coalesce(t_amount, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'NULL')
            OR (t_amount = 'VARCHAR' AND NOT regexp_matches(amount_text, '^[+-]?(\d+(\.\d*)?|\.\d+)$'))
            THEN 'bad amount'
        END AS reason
    FROM typed
), accepted AS (
    SELECT feed_offset, received_at,
        js ->> '$.conversion_id' AS conversion_id,
        js ->> '$.user_pseudo_id' AS user_pseudo_id,
        timezone('UTC', CAST(CASE WHEN regexp_matches(at_text, '(Z|[+-]\d{2}:\d{2})$') THEN at_text
                        ELSE at_text || 'Z' END AS TIMESTAMPTZ)) AS conversion_at,
        CAST(amount_text AS DOUBLE) AS purchase_value,
        js ->> '$.first_click_channel' AS first_click_channel,
        js ->> '$.last_click_channel' AS last_click_channel
    FROM checked WHERE reason IS NULL
)
"""

_FIRST_PER_ID = """
SELECT conversion_id, user_pseudo_id, conversion_at, purchase_value, first_click_channel, last_click_channel
FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY feed_offset) AS n FROM {src}
) WHERE conversion_id IS NULL OR n = 1
"""

LIVE_CONVERSION_INGEST_SQL = ACCEPTED_LINES_CTE + _FIRST_PER_ID.format(src="accepted")


def split_rejected_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and return the quarantined lines with their reasons."""
    out_dir = out_dir or new_run_dir(spark, "live")
    paths = run_ingest(spark, data_dir, out_dir)
    return live.read_quarantine(spark, paths["quarantine"]).select("feed_offset", "received_at", "body", "reason")


SPLIT_REJECTED_FEED_LINES_SQL = ACCEPTED_LINES_CTE.replace("), accepted AS (", "), unused AS (") + (
    "SELECT feed_offset, timezone('UTC', received_at) AS received_at, body, reason "
    "FROM checked WHERE reason IS NOT NULL"
)


def drop_redelivered_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the lines received after the cutoff (one batch), the conversions not stored before it."""
    accepted, _ = lines.split_rejected(feed(spark, data_dir))
    cutoff = C.instant(REDELIVERY_CUTOFF.replace(tzinfo=None))
    stored = accepted.where(F.col("received_at") < cutoff)
    batch = accepted.where(F.col("received_at") >= cutoff)
    return lines.drop_redelivered(batch, stored).select(*lines.FIELDS)


DROP_REDELIVERED_CONVERSIONS_SQL = ACCEPTED_LINES_CTE + (
    """, stored AS (SELECT conversion_id FROM accepted
    WHERE received_at < TIMESTAMPTZ '2021-01-28 00:00:00+00' AND conversion_id IS NOT NULL),
batch AS (SELECT * FROM accepted WHERE received_at >= TIMESTAMPTZ '2021-01-28 00:00:00+00'
    AND (conversion_id IS NULL OR conversion_id NOT IN (SELECT conversion_id FROM stored)))
"""
    + _FIRST_PER_ID.format(src="batch")
)


def live_panel_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the top-50 panel current while the feed streams into the live table; return the last panel."""
    out_dir = out_dir or new_run_dir(spark, "live")
    feed_stream, paths = start_ingest(spark, data_dir, out_dir)
    panel_path = f"{out_dir}/live_panel"
    live.run_together(feed_stream, live.live_panel(spark, paths["live"], panel_path, f"{out_dir}/_checkpoints/panel"))
    panel = live.latest_panel(spark, panel_path)
    if panel is None:
        panel = lines.rank_latest(live.live_rows(spark, paths["live"]))
    return panel.select("rank", *lines.FIELDS)


LIVE_PANEL_LATEST_SQL = ACCEPTED_LINES_CTE + (
    ", stored AS (" + _FIRST_PER_ID.format(src="accepted") + ")\n"
    + """SELECT CAST(row_number() OVER (ORDER BY conversion_at DESC NULLS LAST, conversion_id ASC) AS INTEGER) AS rank, *
FROM stored ORDER BY conversion_at DESC NULLS LAST, conversion_id ASC LIMIT 50"""
)


def live_revenue_by_day_channel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the live table and keep revenue per day and last-click channel."""
    out_dir = out_dir or new_run_dir(spark, "live")
    paths = run_ingest(spark, data_dir, out_dir)
    out_path = f"{out_dir}/live_revenue"
    query = live.live_revenue(spark, paths["live"], out_path, f"{out_dir}/_checkpoints/revenue")
    query.awaitTermination()
    return spark.read.parquet(out_path)


LIVE_REVENUE_BY_DAY_CHANNEL_SQL = ACCEPTED_LINES_CTE + (
    ", stored AS (" + _FIRST_PER_ID.format(src="accepted") + ")\n"
    + """SELECT CAST(conversion_at AS DATE) AS day, last_click_channel, count(*) AS conversions,
    CAST(coalesce(sum(CAST(purchase_value AS DECIMAL(38,9))), 0) AS DOUBLE) AS revenue
FROM stored GROUP BY ALL"""
)


def live_feed_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per UTC hour of the feed: lines, refused and resent ones, and the longest delay; silent hours too."""
    out_dir = out_dir or new_run_dir(spark, "live")
    ingest, paths = start_ingest(spark, data_dir, out_dir)
    counts_path = f"{out_dir}/feed_hours"
    counting = health.count_hours(spark, table_path(data_dir, FEED_TABLE), counts_path, f"{out_dir}/_checkpoints/hours")
    for stream in (ingest, counting):
        stream.awaitTermination()
    return health.feed_health(spark.read.parquet(counts_path), live.stored(spark, paths["live"]))


LIVE_FEED_HEALTH_SQL = ACCEPTED_LINES_CTE + """
, lines AS (
    SELECT date_trunc('hour', timezone('UTC', c.received_at)) AS hour, c.reason IS NOT NULL AS refused,
        a.conversion_id IS NOT NULL AND row_number() OVER (PARTITION BY a.conversion_id ORDER BY c.feed_offset) > 1 AS again,
        epoch_us(timezone('UTC', c.received_at)) - epoch_us(a.conversion_at) AS delay
    FROM checked c LEFT JOIN accepted a USING (feed_offset)
), hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM lines)
SELECT hour, count(refused) AS lines, count(*) FILTER (refused) AS rejected, count(*) FILTER (again) AS resent,
    max(delay) / 1e6 AS max_delay_seconds
FROM hours LEFT JOIN lines USING (hour) GROUP BY hour
"""
