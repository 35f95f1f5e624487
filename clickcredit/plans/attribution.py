"""Attribution jobs over the event log.

``attribution_full_build`` is the nightly model build: it stages the log,
rebuilds the pair table, creates or replaces the attributed table and runs the
column checks. The other jobs expose one stage or one report of that build.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import attribution as A
from clickcredit.operators import customers, estimates, quality
from clickcredit.operators import sessions as S
from clickcredit.plans.common import (
    STAGED_VIEW,
    raw_events,
)
from clickcredit.operators import staging
from clickcredit.session import new_run_dir
from clickcredit.sources import tables

LOOKBACK_DAYS = 30
SENSITIVITY_LOOKBACKS = (1, 7, 14, 30, 60, 90)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_events(raw_events(spark, data_dir))


def attributed(spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The attributed-conversions table of the whole log, without pairs."""
    staged = _staged(spark, data_dir)
    return A.attribute(staged, lookback_days)


def first_click_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel of each conversion's earliest eligible touch, NULL channels included."""
    return attributed(spark, data_dir).select("conversion_id", "first_click_channel")


def last_click_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel of each conversion's latest eligible touch that has one."""
    return attributed(spark, data_dir).select("conversion_id", "last_click_channel")


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions that get no credit, with the reason."""
    staged = _staged(spark, data_dir)
    return A.unattributed(staged, LOOKBACK_DAYS)


def acquisition_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of first purchase, channel that won the customer, and months since."""
    staged = _staged(spark, data_dir)
    return customers.cohort_revenue(S.conversions(staged), A.attribute(staged, LOOKBACK_DAYS))


def unattributed_revenue_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and revenue that get no credit, per UTC day and reason."""
    missed = unattributed_conversions(spark, data_dir)
    return missed.groupBy(C.utc_date("conversion_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("conversions"), C.money_sum("purchase_value").alias("revenue")
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attributed conversion's ordered path of eligible touch channels."""
    staged = staging.stage_events_by_bucket(raw_events(spark, data_dir), S.DEFAULT_BUCKET_US)
    return A.conversion_paths(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged), LOOKBACK_DAYS)


def attribution_positional_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion's revenue split over the channels of all its touches, by position and by time decay."""
    staged = staging.stage_events_by_bucket(raw_events(spark, data_dir), S.DEFAULT_BUCKET_US)
    return A.positional_credit(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged), LOOKBACK_DAYS)


def first_last_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and revenue for each (first-click, last-click) channel pairing."""
    mart = attributed(spark, data_dir)
    return mart.groupBy("first_click_channel", "last_click_channel").agg(
        F.count(F.lit(1)).alias("conversions"),
        C.money_sum("purchase_value").alias("revenue"),
    )


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- and last-click revenue per channel under lookbacks of 1 to 90 days."""
    staged = _staged(spark, data_dir)
    many = A.attribute_many(staged, SENSITIVITY_LOOKBACKS)
    by_model = many.select(
        "lookback_days",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("first"), F.col("first_click_channel").alias("channel")),
                F.struct(F.lit(False).alias("first"), F.col("last_click_channel").alias("channel")),
            )
        ).alias("m"),
        "purchase_value",
    )
    return by_model.groupBy(F.col("lookback_days").cast("int").alias("lookback_days"), F.col("m.channel").alias("channel")).agg(
        C.money_sum(F.when(F.col("m.first"), F.col("purchase_value"))).alias("first_click_revenue"),
        C.money_sum(F.when(~F.col("m.first"), F.col("purchase_value"))).alias("last_click_revenue"),
    )


def attribution_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: all conversions and revenue next to what attribution credits."""
    detail = A.attribution_detail(_staged(spark, data_dir), [LOOKBACK_DAYS])
    is_credited = F.col("first").isNotNull()
    return detail.groupBy(C.utc_date("conversion_at").alias("day")).agg(
        F.count(F.lit(1)).alias("conversions"),
        C.money_sum("purchase_value").alias("revenue"),
        F.count_if(is_credited).alias("attributed_conversions"),
        C.money_sum(F.when(is_credited, F.col("purchase_value"))).alias("attributed_revenue"),
    )


def approx_distinct_converters_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct converting users per last-click channel."""
    return estimates.distinct_users_by_channel(attributed(spark, data_dir), "last_click_channel")


def approx_time_to_conversion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile hours from first eligible touch to conversion per last-click channel."""
    staged = _staged(spark, data_dir)
    detail = A.attribution_detail(staged, [LOOKBACK_DAYS])
    hours = (C.micros("conversion_at") - F.col("first.t")) / F.lit(float(C.HOUR_US))
    timed = detail.where(F.col("first").isNotNull()).select(
        F.col("last.channel").alias("last_click_channel"), hours.alias("hours")
    )
    return estimates.hour_quantiles(timed.where(F.col("last_click_channel").isNotNull()))


def _pairs(staged: DataFrame, days: int | None = None) -> DataFrame:
    conversions = S.conversions(staged)
    # Touches are counted without sessions, which take longer to find.
    activity = A.count_activity(S.channel_touches(staged), conversions)
    return A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), conversions, days, activity)


def rebuild_pairs_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the pair table in full (overwriting any earlier build) and read it back."""
    out_dir = out_dir or new_run_dir(spark, "pairs")
    path = f"{out_dir}/int_sessions"
    staged = staging.stage_events_by_bucket(raw_events(spark, data_dir), S.DEFAULT_BUCKET_US)
    tables.replace_table(_pairs(staged), path)
    return spark.read.parquet(path)


def build_models(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The full model build: staged view, pair table, attributed table, column checks.

    Writes ``int_sessions`` (replaced in full) and ``mart_conversions_attributed``
    (created, or replaced in full when it exists) below ``out_dir``, and returns
    the stored tables and the check report. The staged events are a view, not a
    table: they are kept in executor memory (spilling to local disk) while the
    pair table, the attributed table and the checks are built from them, and
    released afterwards; a lost block is recomputed from the log.
    """
    raw = raw_events(spark, data_dir)
    # Laid out by (user, time bucket), the staged events serve sessions (for the
    # pair table) without another shuffle; the view shows the staged columns only.
    staged = staging.stage_events_by_bucket(raw, S.DEFAULT_BUCKET_US)
    staged.persist(StorageLevel.MEMORY_AND_DISK)
    tables.publish_view(staged.drop(staging.BUCKET), STAGED_VIEW)
    try:
        pairs_path = f"{out_dir}/int_sessions"
        mart_path = f"{out_dir}/mart_conversions_attributed"
        tables.replace_table(_pairs(staged), pairs_path)
        mart = A.attribute(staged, LOOKBACK_DAYS)
        tables.write_partitioned(mart, mart_path, replace_all=True)
        stored_pairs = spark.read.parquet(pairs_path)
        stored_mart = tables.read_attributed(spark, mart_path)
        report = quality.quality_report(spark.table(STAGED_VIEW), quality.null_counts(stored_pairs, "pairs"), stored_mart)
        report_path = f"{out_dir}/column_checks"
        report.write.mode("overwrite").parquet(report_path)
    finally:
        staged.unpersist()
    return {"pairs": stored_pairs, "mart": stored_mart, "checks": spark.read.parquet(report_path)}


def attribution_full_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the full model build and return the stored attributed table."""
    out_dir = out_dir or new_run_dir(spark, "models")
    built = build_models(spark, data_dir, out_dir)
    quality.log_report(built["checks"])
    return built["mart"]
