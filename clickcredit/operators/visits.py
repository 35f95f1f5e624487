"""The session table: one row per visit, for reports on visits rather than events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import sessions as S
from clickcredit.operators import staging

PAGE_KEY = "page_location"


def page_path(params: str) -> Column:
    """The smallest page address in a parameter list, without its query and fragment."""
    pages = C.param_values(params, PAGE_KEY, "string_value")
    return F.array_min(F.transform(pages, lambda page: F.regexp_extract(page, "^[^?#]*", 0)))


def session_table(raw: DataFrame) -> DataFrame:
    """Times, first channel, landing page, purchases and revenue of each session.

    Session numbers are those of ``sessionize``. Events without a user or a time belong to no visit.
    Pages are merged along with the events they came with, so the log is shuffled once for sessions
    and its partial sums once more; no session, however long, has to fit in a task.
    """
    staged = staging.stage_events_by_bucket(raw, S.DEFAULT_BUCKET_US, page=page_path("event_params"))
    events = S.sessionize_detail(staged).where(F.col(S.USER).isNotNull() & F.col("event_at").isNotNull())
    touch = F.struct("event_at", C.channel("source", "medium").alias("channel"))
    bought = C.is_conversion("event_name") & F.col("purchase_value").isNotNull()
    return (
        events.groupBy(S.USER, "session_number")
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            # Structs compare field by field, NULL first.
            F.min(F.when(F.col("source").isNotNull(), touch))["channel"].alias("channel"),
            F.min(F.when(F.col("page").isNotNull(), F.struct("event_at", "page")))["page"].alias("landing_page"),
            F.count_if(bought).alias("conversions"),
            C.money_sum(F.when(bought, F.col("purchase_value"))).alias("revenue"),
        )
    )
