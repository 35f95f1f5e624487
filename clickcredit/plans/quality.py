"""Column checks and key audits over the models built from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import schemas
from clickcredit.operators import attribution as A
from clickcredit.operators import quality as Q
from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from clickcredit.plans.common import feed, raw_events
from clickcredit.streaming import feed as feed_lines


def _models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged events, the NULL counts of the pairs, and the attributed table; no pair is made."""
    staged = staging.stage_events_by_bucket(raw_events(spark, data_dir), S.DEFAULT_BUCKET_US)
    counted = A.count_pairs(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged))
    return staged.select(*schemas.STAGED_COLUMNS), Q.pair_null_counts(counted), A.attribute(staged)


def quality_checks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen column checks with their failure counts.

    A scheduled run stores this report and then ends in an error if a check
    failed (``operators.quality.enforce``); here the report itself is returned.
    """
    return Q.quality_report(*_models(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULL count of every column of the three models."""
    staged, pairs, mart = _models(spark, data_dir)
    return Q.null_counts(staged, "staged_events").unionByName(pairs).unionByName(Q.null_counts(mart, "mart"))


def duplicate_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row where they should be unique."""
    staged, _, mart = _models(spark, data_dir)
    accepted, _ = feed_lines.split_rejected(feed(spark, data_dir))
    parts = [
        ("staged_events", staged, "event_id"),
        ("mart", mart, "conversion_id"),
        ("feed", accepted, "conversion_id"),
    ]
    out = None
    for model, df, column in parts:
        dups = Q.duplicate_values(df, column).select(
            F.lit(model).alias("model"), F.col("value"), F.col("occurrences").cast("long")
        )
        out = dups if out is None else out.unionByName(dups)
    return out
