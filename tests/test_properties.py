"""Randomised checks: both attribution plans and the bucketed sessions equal a brute-force model.

The event logs are generated, not real: a few users, times that collide and
straddle the session gap and lookback edges, missing mediums, NULL users and
times, repeated rows and events without parameters.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from clickcredit.operators import attribution as A
from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from rows import DAY, MIN, event, param, raw_frame

BASE = 1_605_873_600_000_000  # 2020-11-20 12:00 UTC
OFFSETS = [0, 1, 30 * MIN, 31 * MIN - 1, 31 * MIN, 2 * 31 * MIN, DAY, 30 * DAY, 31 * DAY - 1, 31 * DAY, 33 * DAY]

users = st.sampled_from(["u1", "u2", "U1", None])
times = st.one_of(
    st.none(),
    st.lists(st.sampled_from(OFFSETS), min_size=1, max_size=3).map(lambda xs: BASE + sum(xs)),
)
names = st.sampled_from(["page_view", "purchase", "scroll", None])
sources = st.sampled_from([None, "a", "b", "Google", "google"])
mediums = st.sampled_from([None, "x", "cpc"])
amounts = st.sampled_from([None, 0.0, 10.0, -2.5, 99.99])


@st.composite
def raw_event(draw):
    params = []
    source = draw(sources)
    if source is not None:
        params.append(param("source", string=source))
    medium = draw(mediums)
    if medium is not None:
        params.append(param("medium", string=medium))
    amount = draw(amounts)
    if amount is not None:
        params.append(param("value", double=amount))
    if draw(st.booleans()):
        params.append(param("page_title", string="t"))
    return event(draw(users), draw(times), draw(names), params or draw(st.sampled_from([[], None])), shard="20201120")


logs = st.lists(raw_event(), min_size=1, max_size=25).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda repeats: rows + repeats)
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=logs, bucket=st.sampled_from([1, 17 * MIN, 3_600_000_000, DAY, 40 * DAY]))
def test_attribution_plans_match_model(spark, rows, bucket):
    want = model.attribute(model.stage(rows))
    staged = staging.stage_events(raw_frame(spark, rows))
    free = A.attribute(staged, 30, bucket)
    got = {
        r["conversion_id"]: (r["user_pseudo_id"], r["c"], r["purchase_value"], r["first_click_channel"], r["last_click_channel"])
        for r in free.withColumn("c", F.unix_micros("conversion_at")).collect()
    }
    assert got == want
    pairs = A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged))
    by_pairs = A.attribute_pairs(A.within_lookback(pairs))
    got_pairs = {
        r["conversion_id"]: (r["user_pseudo_id"], r["c"], r["purchase_value"], r["first_click_channel"], r["last_click_channel"])
        for r in by_pairs.withColumn("c", F.unix_micros("conversion_at")).collect()
    }
    assert got_pairs == want


@SETTINGS
@given(rows=logs, bucket=st.sampled_from([1, 17 * MIN, 3_600_000_000, DAY, 40 * DAY]))
def test_sessions_match_model(spark, rows, bucket):
    want = model.sessions(model.stage(rows))
    staged = staging.stage_events(raw_frame(spark, rows))
    got = {
        (r["user_pseudo_id"], r["t"], r["event_name"]): r["session_number"]
        for r in S.sessionize(staged, bucket_us=bucket).withColumn("t", F.unix_micros("event_at")).collect()
    }
    assert got == want
