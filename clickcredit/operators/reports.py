"""Dashboard figures from the stored attributed table.

The dashboard compares first-click and last-click revenue per channel over a
report window, shows a daily trend and a per-channel breakdown for each
model, and lists the latest conversions. The comparison keeps the NULL
channel as a group of its own; the trend and breakdown drop it. Revenue is
summed as decimals so the figures do not depend on row order, and a group
with no amounts shows 0.

Every figure is an aggregation on the executors; only the final figures,
one row per channel (and day), are small enough to show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import columns as C

# The dashboard's report window: both ends are included.
REPORT_START = "2020-11-15T00:00:00"
REPORT_END = "2020-11-30T00:00:00"

MODELS = {"first": "first_click_channel", "last": "last_click_channel"}
REVENUE_COLUMNS = {"first": "first_click_revenue", "last": "last_click_revenue"}


def report_window(
    mart: DataFrame,
    start: str | dt.datetime = REPORT_START,
    end: str | dt.datetime = REPORT_END,
) -> DataFrame:
    """Conversions from ``start`` to ``end`` (both included), with the five report columns."""
    return mart.where(F.col("conversion_at").between(C.instant(start), C.instant(end))).select(
        "conversion_id",
        C.utc_date("conversion_at").alias("conversion_date"),
        "first_click_channel",
        "last_click_channel",
        "purchase_value",
    )


def revenue_by_channel(report: DataFrame, model: str) -> DataFrame:
    """(channel, <model>_click_revenue) with the NULL channel kept as a group."""
    return report.groupBy(F.col(MODELS[model]).alias("channel")).agg(
        C.money_sum("purchase_value").alias(REVENUE_COLUMNS[model])
    )


def compare_models(first: DataFrame, last: DataFrame) -> DataFrame:
    """Side-by-side revenue per channel; NULL matches NULL, a missing side is 0."""
    joined = first.alias("f").join(last.alias("l"), F.col("f.channel").eqNullSafe(F.col("l.channel")), "full")
    return joined.select(
        F.coalesce(F.col("f.channel"), F.col("l.channel")).alias("channel"),
        C.zero_if_null(F.col("f.first_click_revenue")).alias("first_click_revenue"),
        C.zero_if_null(F.col("l.last_click_revenue")).alias("last_click_revenue"),
    )


def unpivot_models(comparison: DataFrame) -> DataFrame:
    """Long form: (channel, Attribution_Model, Revenue), two rows per channel."""
    return comparison.unpivot(
        "channel", ["first_click_revenue", "last_click_revenue"], "Attribution_Model", "Revenue"
    )


def daily_revenue(report: DataFrame, model: str) -> DataFrame:
    """(conversion_date, <model>_click_channel, purchase_value); NULL keys dropped, no filling."""
    channel = MODELS[model]
    return (
        report.where(F.col(channel).isNotNull() & F.col("conversion_date").isNotNull())
        .groupBy("conversion_date", channel)
        .agg(C.money_sum("purchase_value").alias("purchase_value"))
    )


def channel_breakdown(report: DataFrame, model: str) -> DataFrame:
    """(<model>_click_channel, purchase_value); NULL channel dropped."""
    channel = MODELS[model]
    return (
        report.where(F.col(channel).isNotNull())
        .groupBy(channel)
        .agg(C.money_sum("purchase_value").alias("purchase_value"))
    )


def dashboard_figures(report: DataFrame) -> DataFrame:
    """Every figure as one long table: (report, conversion_date, model, channel, revenue).

    Each window row is expanded into its two model credits. The comparison
    sums both models per channel in one aggregation and unpivots, so a channel
    seen under only one model still gets a 0 row for the other; the trend and
    breakdown aggregate the credits with NULL channels dropped.
    """
    credits = report.select(
        "conversion_date",
        "purchase_value",
        F.explode(
            F.array(
                F.struct(F.lit("first_click_revenue").alias("model"), F.col("first_click_channel").alias("channel")),
                F.struct(F.lit("last_click_revenue").alias("model"), F.col("last_click_channel").alias("channel")),
            )
        ).alias("m"),
    ).select("conversion_date", "purchase_value", "m.model", "m.channel")
    wide = credits.groupBy("channel").agg(
        *[
            C.money_sum(F.when(F.col("model") == F.lit(name), F.col("purchase_value"))).alias(name)
            for name in ("first_click_revenue", "last_click_revenue")
        ]
    )
    comparison = unpivot_models(wide).select(
        F.lit("comparison").alias("report"),
        F.lit(None).cast("date").alias("conversion_date"),
        F.col("Attribution_Model").alias("model"),
        "channel",
        F.col("Revenue").alias("revenue"),
    )
    named = credits.where(F.col("channel").isNotNull())
    trend = (
        named.where(F.col("conversion_date").isNotNull())
        .groupBy("conversion_date", "model", "channel")
        .agg(C.money_sum("purchase_value").alias("revenue"))
        .select(F.lit("trend").alias("report"), "conversion_date", "model", "channel", "revenue")
    )
    breakdown = named.groupBy("model", "channel").agg(C.money_sum("purchase_value").alias("revenue")).select(
        F.lit("breakdown").alias("report"),
        F.lit(None).cast("date").alias("conversion_date"),
        "model",
        "channel",
        "revenue",
    )
    return comparison.unionByName(trend).unionByName(breakdown)
