"""Relations that must hold between jobs, checked on the odd tables."""

from pyspark.sql import functions as F

import compare
from clickcredit.plans import attribution, dashboard, events


def test_paths_agree_with_first_and_last_click(spark):
    folder = compare.data_dir("odd")
    paths = attribution.conversion_paths(spark, folder)
    mart = attribution.attributed(spark, folder)
    joined = paths.join(mart, "conversion_id").select(
        "path", "touches", "first_click_channel", "last_click_channel"
    ).collect()
    assert joined and len(joined) == mart.count() == paths.count()
    for r in joined:
        assert r["touches"] == len(r["path"])
        assert r["path"][0] == r["first_click_channel"]
        named = [c for c in r["path"] if c is not None]
        assert (named[-1] if named else None) == r["last_click_channel"]


def test_thirty_day_sensitivity_equals_the_full_build(spark):
    folder = compare.data_dir("odd")
    sens = attribution.lookback_sensitivity(spark, folder).where(F.col("lookback_days") == 30)
    mart = attribution.attributed(spark, folder)
    first = {r["first_click_channel"]: r["v"] for r in mart.groupBy("first_click_channel").agg(F.sum("purchase_value").alias("v")).collect()}
    last = {r["last_click_channel"]: r["v"] for r in mart.groupBy("last_click_channel").agg(F.sum("purchase_value").alias("v")).collect()}
    for r in sens.collect():
        assert abs(r["first_click_revenue"] - first.get(r["channel"], 0.0)) < 1e-6
        assert abs(r["last_click_revenue"] - last.get(r["channel"], 0.0)) < 1e-6


def test_comparison_columns_have_equal_totals(spark):
    folder = compare.data_dir("odd")
    rows = dashboard.first_vs_last_revenue(spark, folder).collect()
    assert rows
    assert abs(sum(r["first_click_revenue"] for r in rows) - sum(r["last_click_revenue"] for r in rows)) < 1e-6


def test_attributed_and_unattributed_cover_every_conversion(spark):
    folder = compare.data_dir("odd")
    convs = events.conversions(spark, folder).count()
    credited = attribution.attributed(spark, folder).count()
    missed = attribution.unattributed_conversions(spark, folder).count()
    assert credited + missed == convs
