"""Locating the input tables of a data folder and building the shared stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from clickcredit.sources import tables

EVENTS_TABLE = "web_events"
FEED_TABLE = "conversion_feed"
STORED_MART_TABLE = "mart_prior"

STAGED_VIEW = "stg_events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_event_shards(spark, table_path(data_dir, EVENTS_TABLE))


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_events(raw_events(spark, data_dir))


def staged_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events laid out for sessionizing: merge and ordering share one shuffle."""
    return staging.stage_events_by_bucket(raw_events(spark, data_dir), S.DEFAULT_BUCKET_US)


def stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_attributed(spark, table_path(data_dir, STORED_MART_TABLE))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed(spark, table_path(data_dir, FEED_TABLE))
