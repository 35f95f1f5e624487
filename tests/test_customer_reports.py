"""Visits, cohorts and ad costs against plain loops over the same rows."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import compare
import model
from clickcredit.operators import customers
from clickcredit.plans import attribution, events
from test_jobs_against_model import day, same


def month(us):
    return day(us).replace(day=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request):
    folder = compare.data_dir(request.param)
    rows = pq.read_table(f"{folder}/web_events.parquet").to_pylist()
    return folder, rows, model.stage(rows)


def sales(staged):
    return [e for e in staged if e["name"] == "purchase" and e["value"] is not None and None not in (e["user"], e["ts"])]


def test_session_table(spark, log):
    folder, rows, staged = log
    numbers, pages = model.sessions(staged), defaultdict(list)
    for row in rows:
        for param in row["event_params"] or []:
            page = param["value"]["string_value"] if param["key"] == "page_location" else None
            if page is not None:
                at = (row["user_pseudo_id"], row["event_timestamp"], row["event_name"])
                pages[at].append((row["event_timestamp"], page.split("?")[0].split("#")[0]))
    visits = defaultdict(list)
    for e in staged:
        if None not in (e["user"], e["ts"]):
            visits[e["user"], numbers[e["user"], e["ts"], e["name"]]].append(e)
    expected = []
    for key, own in visits.items():
        touches = [(e["ts"], e["medium"] is not None, f"{e['source']} / {e['medium']}") for e in own if e["source"] is not None]
        first = min(touches) if touches else (0, False, None)
        landing = min((page for e in own for page in pages[e["user"], e["ts"], e["name"]]), default=(0, None))
        sold, times = [e["value"] for e in sales(own)], [e["ts"] for e in own]
        expected.append((*key, min(times), max(times), len(own), first[2] if first[1] else None, landing[1], len(sold), float(sum(sold))))
    same(events.session_table_build(spark, folder), expected)


def test_cohort_revenue(spark, log):
    folder, _, staged = log
    sold, credit = sorted(sales(staged), key=lambda e: e["ts"]), model.attribute(staged)
    start, revenue, active = {}, defaultdict(float), defaultdict(set)
    for e in sold:
        cohort = start.setdefault(e["user"], (month(e["ts"]), credit.get(e["event_id"], [None] * 5)[3]))
        since = 12 * (month(e["ts"]).year - cohort[0].year) + month(e["ts"]).month - cohort[0].month
        revenue[*cohort, since] += e["value"]
        active[*cohort, since].add(e["user"])
    expected = [
        (*key, len(active[*key[:2], 0]), len(active[key]), revenue[key], sum(revenue[other] for other in revenue if other[:2] == key[:2] and other[2] <= key[2]))
        for key in revenue
    ]
    same(attribution.acquisition_cohort_revenue(spark, folder), expected)


def test_return_on_spend(spark):
    at = lambda *date: dt.datetime(*date, tzinfo=dt.timezone.utc)
    # Purchases and costs made up for the test.
    mart = spark.createDataFrame(
        [("a", at(2020, 11, 30, 23), 30.0, "x / cpc"), ("b", at(2020, 11, 1), 10.0, "x / cpc"), ("c", at(2020, 12, 1), 5.0, None)],
        "conversion_id string, conversion_at timestamp, purchase_value double, last_click_channel string",
    )
    spend = spark.createDataFrame(
        [(dt.date(2020, 11, 2), "x / cpc", 4.0), (dt.date(2020, 11, 2), "x / cpc", 4.0), (dt.date(2020, 12, 2), "y / cpc", 1.0)], "day date, channel string, cost double"
    )
    november, december = dt.date(2020, 11, 1), dt.date(2020, 12, 1)
    expected = [(november, "x / cpc", 8.0, 2, 40.0, 5.0, 4.0), (december, "y / cpc", 1.0, 0, 0.0, 0.0, None), (december, None, 0.0, 1, 5.0, None, 0.0)]
    same(customers.return_on_spend(mart, spend), expected)
