"""Attribution boundary cases, each one user buying 10.0 at T, under both plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from rows import DAY, HOUR, event, purchase_params, raw_frame, traffic, us

T = us(dt.datetime(2020, 11, 20, 12, 0, 0))


def _cases():
    rows = []

    def buy(user, at=T, amount=10.0, **kw):
        rows.append(event(user, at, "purchase", purchase_params(amount, **kw)))

    def touch(user, at, source, medium=None, name="page_view"):
        rows.append(event(user, at, name, traffic(source, medium)))

    touch("basic", T - 2 * DAY, "a", "x")
    touch("basic", T - HOUR, "b", "x")
    buy("basic")
    touch("tie", T - HOUR, "a", "x")
    touch("tie", T - HOUR, "Z", "x", name="scroll")
    buy("tie")
    touch("edge_in", T - 31 * DAY + 1, "a", "x")
    buy("edge_in")
    touch("edge_out", T - 31 * DAY, "a", "x")
    buy("edge_out")
    touch("future", T + 1, "a", "x")
    buy("future")
    buy("untouched")
    buy("self", source="a", medium="x")
    touch("null_first", T - 2 * HOUR, "a")
    touch("null_first", T - HOUR, "b", "x")
    buy("null_first")
    touch("null_last", T - 2 * HOUR, "a", "x")
    touch("null_last", T - HOUR, "b")
    buy("null_last")
    touch("stale", T - 40 * DAY, "a", "x")
    touch("stale", T - HOUR, "b")
    buy("stale")
    touch("int_value", T - HOUR, "a", "x")
    rows.append(event("int_value", T, "purchase", purchase_params(None, int_amount=10)))
    touch("merged", T - HOUR, "a", "z")
    touch("merged", T - HOUR, "b", "y")
    buy("merged")
    buy("merged", amount=25.0)
    touch("repeat", T - DAY, "a", "x")
    buy("repeat")
    buy("repeat", at=T + HOUR, amount=0.0)
    return rows


EXPECTED = {
    ("basic", T): ("a / x", "b / x", 10.0),
    ("tie", T): ("Z / x", "a / x", 10.0),
    ("edge_in", T): ("a / x", "a / x", 10.0),
    ("self", T): ("a / x", "a / x", 10.0),
    ("null_first", T): (None, "b / x", 10.0),
    ("null_last", T): ("a / x", "a / x", 10.0),
    ("stale", T): (None, None, 10.0),
    ("merged", T): ("b / z", "b / z", 25.0),
    ("repeat", T): ("a / x", "a / x", 10.0),
    ("repeat", T + HOUR): ("a / x", "a / x", 0.0),
}


def _result(df):
    return {
        (r["user_pseudo_id"], r["us"]): (r["first_click_channel"], r["last_click_channel"], r["purchase_value"])
        for r in df.withColumn("us", F.unix_micros("conversion_at")).collect()
    }


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_events(raw_frame(spark, _cases())).cache()


@pytest.mark.parametrize("bucket_us", [1, 7 * 60_000_000, HOUR, DAY, 400 * DAY])
def test_pair_free_plan(staged, bucket_us):
    got = _result(A.attribute(staged, 30, bucket_us))
    assert got == EXPECTED
    assert sum(v[2] for v in got.values()) == 105.0


def test_pair_plan(staged):
    pairs = A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged))
    got = _result(A.attribute_pairs(A.within_lookback(pairs, 30)))
    assert got == EXPECTED


def test_unattributed_reasons(staged):
    got = {
        r["user_pseudo_id"]: r["reason"]
        for r in A.unattributed(staged).collect()
    }
    assert got == {"edge_out": "outside_lookback", "future": "no_touchpoint", "untouched": "no_touchpoint"}


def test_null_user_purchase_is_not_attributed(spark):
    rows = [
        event(None, T - HOUR, "page_view", traffic("a", "x")),
        event(None, T, "purchase", purchase_params(10.0, source="a", medium="x")),
    ]
    staged = staging.stage_events(raw_frame(spark, rows))
    assert staged.where(F.col("event_name") == "purchase").first()["event_id"] is None
    assert A.attribute(staged).count() == 0
    pairs = A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged))
    assert pairs.count() == 0
    reasons = [r["reason"] for r in A.unattributed(staged).collect()]
    assert reasons == ["no_touchpoint"]


def test_several_lookbacks_at_once(staged):
    many = A.attribute_many(staged, [1, 30, 60])
    by_lookback = {lb: _result(many.where(F.col("lookback_days") == lb)) for lb in (1, 30, 60)}
    assert by_lookback[30] == EXPECTED
    # With 60 days the stale touch of 40 days is eligible and comes first; edge_out is in too.
    assert by_lookback[60][("stale", T)] == ("a / x", "a / x", 10.0)
    assert by_lookback[60][("edge_out", T)] == ("a / x", "a / x", 10.0)
    # With one day only touches under 48 hours count.
    assert by_lookback[1][("basic", T)] == ("b / x", "b / x", 10.0)
    assert ("edge_in", T) not in by_lookback[1]
