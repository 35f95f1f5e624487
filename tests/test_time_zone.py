"""Days and instants are UTC whatever the session time zone."""

import pytest

import compare
from clickcredit.plans import dashboard, events, live

JOBS = (events.stage_events, events.session_summary_by_day, events.late_arrivals_by_shard, dashboard.dashboard_refresh, live.drop_redelivered_conversions)


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, job):
    def rows():
        frame = job(spark, compare.data_dir("sf0.001"))
        instants = {name: frame[name].cast("double") for name, kind in frame.dtypes if kind == "timestamp"}
        return sorted(map(repr, frame.withColumns(instants).collect() if instants else frame.collect()))

    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
