"""The command-line runner lists the jobs and runs one over a data folder."""

import compare
from clickcredit.__main__ import jobs, main


def test_lists_every_job():
    names = set(jobs())
    assert {"attribution_full_build", "sessionize", "live_conversion_ingest", "dashboard_refresh"} <= names
    assert len(names) >= 60


def test_runs_a_job_to_parquet(spark, work_dir):
    out = f"{work_dir}/comparison"
    assert main(["run", "first_vs_last_revenue", compare.data_dir("sf0.001"), "--output", out]) == 0
    con = compare.duck(compare.data_dir("sf0.001"))
    from clickcredit.plans.dashboard import FIRST_VS_LAST_REVENUE_SQL

    compare.assert_same(spark.read.parquet(out), con, FIRST_VS_LAST_REVENUE_SQL)
