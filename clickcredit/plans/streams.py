"""Streaming builds over the event log: sessions and attribution kept current as shards arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.plans.common import EVENTS_TABLE, table_path
from clickcredit.session import new_run_dir
from clickcredit.streaming import events, store


def run_event_stream(spark: SparkSession, source_path: str, out_dir: str, **kwargs) -> str:
    """Stream every available shard under ``source_path`` into the models below ``out_dir``."""
    query = events.stream_models(spark, source_path, out_dir, f"{out_dir}/_checkpoints/events", **kwargs)
    query.awaitTermination()
    return out_dir


def streaming_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attributed conversions kept current while the event log streams in."""
    out_dir = run_event_stream(spark, table_path(data_dir, EVENTS_TABLE), out_dir or new_run_dir(spark, "events"))
    return events.current_attributed(spark, out_dir)


def streaming_sessionize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session numbers kept current while the event log streams in."""
    out_dir = run_event_stream(spark, table_path(data_dir, EVENTS_TABLE), out_dir or new_run_dir(spark, "events"))
    return events.current_sessions(spark, out_dir)


def event_store_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the event exports into the event store and return all that it holds."""
    out_dir = out_dir or new_run_dir(spark, "store")
    path = f"{out_dir}/events"
    store.ingest_events(spark, table_path(data_dir, EVENTS_TABLE), path, f"{out_dir}/_checkpoints/store").awaitTermination()
    return store.read_store(spark, path)
