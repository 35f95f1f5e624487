"""What customers are worth over time, by the channel that won them, and what channels cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import sessions as S


def month_of(day: Column) -> Column:
    """The first day of a day's month."""
    return F.trunc(day, "month").cast("date")


def cohort_revenue(conversions: DataFrame, mart: DataFrame) -> DataFrame:
    """Revenue per month of first purchase, channel of that purchase's first click, and months since.

    ``conversions`` without a user or time are left out; those missing in ``mart`` have no channel.
    Purchases are summed per user and month first, so that a user with very many of them is one row a
    month in all that follows.
    """
    known = conversions.where(F.col(S.USER).isNotNull() & F.col("conversion_at").isNotNull())
    credited = known.join(mart.select("conversion_id", "first_click_channel"), "conversion_id", "left")
    monthly = credited.groupBy(S.USER, month_of(C.utc_date("conversion_at")).alias("month")).agg(
        C.money_sum("purchase_value").alias("revenue"), F.min_by("first_click_channel", "conversion_at").alias("channel")
    )
    of_user = Window.partitionBy(S.USER).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = monthly.select(
        F.first("month").over(of_user).alias("cohort_month"), F.first("channel").over(of_user).alias("channel"), "month", "revenue"
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = placed.groupBy("cohort_month", "channel", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), C.money_sum("revenue").alias("revenue")
    )
    # Every customer is active in the month that starts the cohort.
    cohort = Window.partitionBy("cohort_month", "channel").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return active.select(
        "cohort_month",
        "channel",
        "months_since",
        F.first("active_customers").over(cohort).alias("customers"),
        "active_customers",
        "revenue",
        F.sum("revenue").over(cohort).alias("cumulative_revenue"),
    )


def return_on_spend(mart: DataFrame, spend: DataFrame) -> DataFrame:
    """Last-click revenue of each month and channel against its cost.

    ``spend`` has day, channel and cost, with any number of rows a day. Both sides are stacked and
    summed in one aggregation, so a month with only one of them has 0 for the other, and the NULL
    channel stays a channel.
    """
    amounts = mart.select(
        month_of(C.utc_date("conversion_at")).alias("month"), F.col("last_click_channel").alias("channel"), "purchase_value", F.lit(None).cast("double").alias("cost"), F.lit(1).alias("sold")
    )
    costs = spend.select(month_of(F.col("day")).alias("month"), "channel", F.lit(None).cast("double").alias("purchase_value"), F.col("cost").cast("double").alias("cost"), F.lit(0).alias("sold"))
    summed = amounts.unionByName(costs).groupBy("month", "channel").agg(
        C.money_sum("cost").alias("cost"), F.sum("sold").alias("conversions"), C.money_sum("purchase_value").alias("revenue")
    )
    return summed.withColumns(
        {
            "return_on_spend": F.when(F.col("cost") != 0, F.col("revenue") / F.col("cost")),
            "cost_per_conversion": F.when(F.col("conversions") != 0, F.col("cost") / F.col("conversions")),
        }
    )
