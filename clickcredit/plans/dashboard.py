"""Dashboard jobs over the stored attributed table.

All figures read the report window (2020-11-15 00:00 to 2020-11-30 00:00 UTC,
both included) of the stored table. The ``*_SQL`` constants state the same
figures in DuckDB SQL over ``mart_prior``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import reports as R
from clickcredit.plans.common import stored_mart
from clickcredit.streaming.feed import rank_latest


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_window(stored_mart(spark, data_dir))


# The report window of mart_prior in DuckDB SQL.
_WINDOW = """
WITH report AS (
    SELECT conversion_id, CAST(timezone('UTC', conversion_at) AS DATE) AS conversion_date,
           first_click_channel, last_click_channel, purchase_value
    FROM mart_prior
    WHERE conversion_at BETWEEN TIMESTAMPTZ '2020-11-15 00:00:00+00' AND TIMESTAMPTZ '2020-11-30 00:00:00+00'
)
"""


def _money(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(38,9))), 0) AS DOUBLE)"


def report_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report window of the stored table, in the five report columns."""
    return _report(spark, data_dir)


REPORT_WINDOW_SLICE_SQL = _WINDOW + "SELECT * FROM report"


def revenue_by_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per first-click channel, NULL channel kept."""
    return R.revenue_by_channel(_report(spark, data_dir), "first")


REVENUE_BY_FIRST_CLICK_SQL = (
    _WINDOW
    + f"SELECT first_click_channel AS channel, {_money('purchase_value')} AS first_click_revenue "
    "FROM report GROUP BY ALL"
)


def revenue_by_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per last-click channel, NULL channel kept."""
    return R.revenue_by_channel(_report(spark, data_dir), "last")


REVENUE_BY_LAST_CLICK_SQL = (
    _WINDOW
    + f"SELECT last_click_channel AS channel, {_money('purchase_value')} AS last_click_revenue "
    "FROM report GROUP BY ALL"
)


def first_vs_last_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side first- and last-click revenue per channel."""
    report = _report(spark, data_dir)
    return R.compare_models(R.revenue_by_channel(report, "first"), R.revenue_by_channel(report, "last"))


_COMPARISON = f"""
, f AS (SELECT first_click_channel AS channel, {_money('purchase_value')} AS r FROM report GROUP BY ALL),
l AS (SELECT last_click_channel AS channel, {_money('purchase_value')} AS r FROM report GROUP BY ALL),
comparison AS (
    SELECT coalesce(f.channel, l.channel) AS channel, coalesce(f.r, 0) AS first_click_revenue,
           coalesce(l.r, 0) AS last_click_revenue
    FROM f FULL OUTER JOIN l ON f.channel IS NOT DISTINCT FROM l.channel
)
"""

FIRST_VS_LAST_REVENUE_SQL = _WINDOW + _COMPARISON + "SELECT * FROM comparison"


def model_revenue_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison in long form: one row per channel and attribution model."""
    return R.unpivot_models(first_vs_last_revenue(spark, data_dir))


MODEL_REVENUE_LONG_SQL = (
    _WINDOW
    + _COMPARISON
    + """SELECT channel, 'first_click_revenue' AS Attribution_Model, first_click_revenue AS Revenue FROM comparison
UNION ALL
SELECT channel, 'last_click_revenue', last_click_revenue FROM comparison"""
)


def daily_revenue_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per first-click channel, NULL channels dropped."""
    return R.daily_revenue(_report(spark, data_dir), "first")


DAILY_REVENUE_FIRST_CLICK_SQL = (
    _WINDOW
    + f"SELECT conversion_date, first_click_channel, {_money('purchase_value')} AS purchase_value "
    "FROM report WHERE first_click_channel IS NOT NULL AND conversion_date IS NOT NULL GROUP BY ALL"
)


def daily_revenue_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per last-click channel, NULL channels dropped."""
    return R.daily_revenue(_report(spark, data_dir), "last")


DAILY_REVENUE_LAST_CLICK_SQL = (
    _WINDOW
    + f"SELECT conversion_date, last_click_channel, {_money('purchase_value')} AS purchase_value "
    "FROM report WHERE last_click_channel IS NOT NULL AND conversion_date IS NOT NULL GROUP BY ALL"
)


def breakdown_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per first-click channel, NULL channel dropped."""
    return R.channel_breakdown(_report(spark, data_dir), "first")


BREAKDOWN_FIRST_CLICK_SQL = (
    _WINDOW
    + f"SELECT first_click_channel, {_money('purchase_value')} AS purchase_value "
    "FROM report WHERE first_click_channel IS NOT NULL GROUP BY ALL"
)


def breakdown_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per last-click channel, NULL channel dropped."""
    return R.channel_breakdown(_report(spark, data_dir), "last")


BREAKDOWN_LAST_CLICK_SQL = (
    _WINDOW
    + f"SELECT last_click_channel, {_money('purchase_value')} AS purchase_value "
    "FROM report WHERE last_click_channel IS NOT NULL GROUP BY ALL"
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure as one long table."""
    return R.dashboard_figures(_report(spark, data_dir))


DASHBOARD_REFRESH_SQL = (
    _WINDOW
    + f""", credits AS (
    SELECT conversion_date, purchase_value, 'first_click_revenue' AS model, first_click_channel AS channel FROM report
    UNION ALL
    SELECT conversion_date, purchase_value, 'last_click_revenue', last_click_channel FROM report
), channels AS (SELECT DISTINCT channel FROM credits),
models AS (SELECT * FROM (VALUES ('first_click_revenue'), ('last_click_revenue')) m(model))
SELECT 'comparison' AS report, CAST(NULL AS DATE) AS conversion_date, m.model, c.channel,
    (SELECT {_money('purchase_value')} FROM credits x
     WHERE x.model = m.model AND x.channel IS NOT DISTINCT FROM c.channel) AS revenue
FROM channels c, models m
UNION ALL
SELECT 'trend', conversion_date, model, channel, {_money('purchase_value')}
FROM credits WHERE channel IS NOT NULL AND conversion_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'breakdown', NULL, model, channel, {_money('purchase_value')}
FROM credits WHERE channel IS NOT NULL GROUP BY ALL"""
)


def latest_mart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recent stored conversions, ranked from 1."""
    return rank_latest(stored_mart(spark, data_dir), 50)


LATEST_MART_CONVERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY conversion_at DESC NULLS LAST, conversion_id ASC) AS INTEGER) AS rank,
    conversion_id, user_pseudo_id, timezone('UTC', conversion_at) AS conversion_at, purchase_value,
    first_click_channel, last_click_channel
FROM mart_prior
ORDER BY conversion_at DESC NULLS LAST, conversion_id ASC
LIMIT 50
"""
