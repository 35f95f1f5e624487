"""Column checks on the built models.

Sixteen declarative checks guard the three models: not-NULL on the key
columns of each and uniqueness of the staged event id and the attributed
conversion id. Each model is scanned once for all its NULL counts (a single
aggregation), and a uniqueness check is one grouped count on the checked
column, so the cost is a pass per model plus one shuffle per unique check.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

# The checks run on every build: model name, not-NULL columns, unique columns.
CHECKS = (
    ("staged_events", ("user_pseudo_id", "event_at", "event_date", "event_name", "event_id"), ("event_id",)),
    ("pairs", ("user_pseudo_id", "session_id", "channel", "conversion_id"), ()),
    (
        "mart",
        ("conversion_id", "user_pseudo_id", "conversion_at", "first_click_channel", "last_click_channel"),
        ("conversion_id",),
    ),
)


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any check has failures."""


def null_counts(df: DataFrame, model: str, columns: Sequence[str] | None = None, times: Column | None = None) -> DataFrame:
    """(model, column_name, row_count, null_rows) for each column, from one scan.

    A row counts ``times`` times, by default once.
    """
    columns = list(columns or df.columns)
    times = F.lit(1) if times is None else times
    add = lambda value: F.coalesce(F.sum(value), F.lit(0))
    counts = df.agg(
        add(times).alias("_rows"),
        *[add(F.when(F.col(c).isNull(), times)).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("s")
    return counts.select(F.col("_rows"), stacked).select(
        F.lit(model).alias("model"),
        F.col("s.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("row_count"),
        F.col("s.null_rows").cast("long").alias("null_rows"),
    )


def pair_null_counts(counted: DataFrame) -> DataFrame:
    """The same for pairs that were counted instead of made (see ``attribution.count_pairs``)."""
    sides = [("user_pseudo_id", "session_id", "channel", "touchpoint_at"), ("conversion_at", "purchase_value", "conversion_id")]
    touches, conversions = (
        null_counts(counted.where(F.col("is_touch") == F.lit(side == 0)), "pairs", columns, F.col("pairs"))
        for side, columns in enumerate(sides)
    )
    return touches.unionByName(conversions)


def check_not_null(nulls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Failures of not-NULL checks, from a model's NULL counts: rows whose column is NULL."""
    return nulls.where(F.col("column_name").isin(*columns)).select(
        "model", "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures")
    )


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > F.lit(1))
    )


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Failures of a uniqueness check: distinct non-NULL values occurring more than once."""
    return duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
    )


def quality_report(staged: DataFrame, pair_nulls: DataFrame, mart: DataFrame) -> DataFrame:
    """All sixteen checks: (model, column_name, check_name, failures, passed).

    ``pair_nulls`` are the NULL counts of the pairs, from the stored table or from counted pairs.
    """
    frames = {"staged_events": staged, "mart": mart}
    parts = []
    for model, not_null, unique in CHECKS:
        nulls = pair_nulls if model == "pairs" else null_counts(frames[model], model, not_null)
        parts.append(check_not_null(nulls, not_null))
        parts.extend(check_unique(frames[model], model, c) for c in unique)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == F.lit(0))


def log_report(report: DataFrame) -> list:
    """Log every check; return the failed ones. The report is small (one row per check)."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    for r in rows:
        level = logging.INFO if r["passed"] else logging.WARNING
        LOG.log(level, "%s.%s %s: %d failures", r["model"], r["column_name"], r["check_name"], r["failures"])
    return failed


def enforce(report: DataFrame) -> None:
    """Log the report, then fail the run when any check failed."""
    failed = log_report(report)
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} checks failed: {names}")
