"""Markov removal effects, Shapley shares and the propensity model on small made-up data."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcredit.operators import channel_models as M
from clickcredit.operators import propensity as P
from clickcredit.operators import sequences

BASE = dt.datetime(2020, 11, 1)
HOUR = dt.timedelta(hours=1)


def _touches(spark, rows):
    return spark.createDataFrame(rows, "user_pseudo_id string, touchpoint_at timestamp, channel string")


def _conversions(spark, rows):
    return spark.createDataFrame(rows, "user_pseudo_id string, conversion_at timestamp, purchase_value double")


JOURNEYS = {
    # user: ordered elements; strings are touches, numbers are purchases of that value
    "u1": ["a", "b", 10.0, "a"],
    "u2": ["b", "b", 5.0],
    "u3": ["c"],
    "u4": [None, "a", 7.0, 3.0],
    "u5": ["a", "c", "b"],
}


def _frames(spark):
    touches, conversions = [], []
    for user, elements in JOURNEYS.items():
        for i, e in enumerate(elements):
            at = BASE + i * HOUR
            if isinstance(e, float):
                conversions.append((user, at, e))
            else:
                touches.append((user, at, e))
    return _touches(spark, touches), _conversions(spark, conversions)


def _model_transitions():
    counts = Counter()
    for elements in JOURNEYS.values():
        prev = None
        for e in elements:
            label = M.UNLABELLED if e is None else e
            if isinstance(e, float):
                if prev is not None:
                    counts[(prev, M.CONVERSION)] += 1
                prev = None
            else:
                counts[(prev or M.START, label)] += 1
                prev = label
        if prev is not None:
            counts[(prev, M.NULL_STATE)] += 1
    return counts


def _iterate_probability(counts, removed=None):
    states = {s for pair in counts for s in pair} - {M.CONVERSION, M.NULL_STATE}
    p = {s: 0.0 for s in states}
    totals = Counter()
    for (src, _), k in counts.items():
        totals[src] += k
    for _ in range(2000):
        nxt = {}
        for s in states:
            if s == removed:
                nxt[s] = 0.0
                continue
            acc = 0.0
            for (src, dst), k in counts.items():
                if src != s:
                    continue
                if dst == M.CONVERSION:
                    acc += k
                elif dst in states and dst != removed:
                    acc += k * p[dst]
            nxt[s] = acc / totals[s] if totals[s] else 0.0
        p = nxt
    return p[M.START]


@pytest.mark.parametrize("bucket", [1, HOUR.seconds * 1_000_000, 10**15])
def test_journey_transitions(spark, bucket):
    touches, conversions = _frames(spark)
    got = {(r["from_state"], r["to_state"]): r["transitions"] for r in M.journey_transitions(touches, conversions, bucket).collect()}
    assert got == dict(_model_transitions())


def test_removal_effects(spark):
    touches, conversions = _frames(spark)
    credit = {r["channel"]: r for r in M.markov_credit(M.journey_transitions(touches, conversions)).collect()}
    counts = _model_transitions()
    base = _iterate_probability(counts)
    for channel, label in (("a", "a"), ("b", "b"), ("c", "c"), (None, M.UNLABELLED)):
        want = 1 - _iterate_probability(counts, label) / base
        assert credit[channel]["removal_effect"] == pytest.approx(want, abs=1e-9)
    # u4's second purchase follows another purchase with no touch between: no journey ends in it.
    assert sum(r["attributed_conversions"] for r in credit.values()) == pytest.approx(3.0)
    assert sum(r["attributed_revenue"] for r in credit.values()) == pytest.approx(22.0)


def test_shapley_closed_form_equals_enumeration(spark):
    rng = random.Random(7)
    channels = ["a", "b", "c", "d", None]
    rows = []
    sets = {}
    for i in range(12):
        chosen = rng.sample(channels, rng.randint(1, 4))
        value = float(rng.randint(1, 50))
        sets[f"c{i}"] = (frozenset(chosen), value)
        for ch in chosen:
            for _ in range(rng.randint(1, 3)):  # repeated touches of one channel
                rows.append((f"c{i}", value, ch))
    pairs = spark.createDataFrame(rows, "conversion_id string, purchase_value double, channel string")
    got = {(r["conversion_id"], r["channel"]): r["revenue_credit"] for r in M.shapley_credit(pairs).collect()}

    def v(coalition):
        return sum(val for s, val in sets.values() if s <= coalition)

    players = channels
    n = len(players)
    totals = {}
    for j in players:
        phi = 0.0
        others = [p for p in players if p != j]
        for size in range(n):
            for subset in itertools.combinations(others, size):
                s = frozenset(subset)
                weight = 1.0 / (n * _comb(n - 1, size))
                phi += weight * (v(s | {j}) - v(s))
        totals[j] = phi
    by_channel = Counter()
    for (_, ch), credit in got.items():
        by_channel[ch] += credit
    for j in players:
        assert by_channel[j] == pytest.approx(totals[j])


def _comb(n, k):
    from math import comb

    return comb(n, k)


def test_next_at_or_after(spark):
    targets = spark.createDataFrame([("u", 10), ("u", 50), ("v", 5), (None, 7)], "user_pseudo_id string, t long")
    queries = spark.createDataFrame(
        [("u", 0, "q1"), ("u", 10, "q2"), ("u", 11, "q3"), ("u", 60, "q4"), ("v", 6, "q5"), (None, 1, "q6")],
        "user_pseudo_id string, t long, q string",
    )
    for bucket in (1, 7, 1000):
        got = {r["q"]: r["next_t"] for r in sequences.next_at_or_after(targets, queries, "user_pseudo_id", bucket).collect()}
        assert got == {"q1": 10, "q2": 10, "q3": 50, "q4": None, "q5": None, "q6": 7}


def test_propensity_learns_a_planted_signal(spark):
    # Made-up sessions: carting sessions convert far more often.
    rng = random.Random(3)
    rows = []
    for u in range(400):
        carts = rng.random() < 0.5
        rows.append(
            (f"user{u}", 1, BASE + u * HOUR, 5.0, 1.0, 1.0, 2.0 if carts else 0.0, rng.random() < (0.8 if carts else 0.1))
        )
    df = spark.createDataFrame(
        rows,
        "user_pseudo_id string, session_number long, session_start timestamp, events double, touches double, "
        "channels double, n_add_to_cart double, converts boolean",
    )
    filled = df.select(
        "user_pseudo_id", "session_number", "session_start",
        *[F.lit(0.0).alias(c) for c in P.NUMERIC if c not in ("events", "touches", "channels", "n_add_to_cart")],
        "events", "touches", "channels", "n_add_to_cart",
        F.lit("(no touch)").alias("first_channel"),
        F.col("converts").cast("double").alias("converted"),
    )
    scores, auc = P.fit_and_score(filled)
    assert auc > 0.75
    assert scores.count() == 400


def test_propensity_works_out_the_sessions_once(spark):
    # Made-up sessions, counted whenever they are worked out.
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    users = spark.range(200).select(
        F.concat(F.lit("user"), "id").alias("user_pseudo_id"), F.lit(1).cast("long").alias("session_number"),
        F.lit(BASE).alias("session_start"), *[(F.col("id") % 7).cast("double").alias(c) for c in P.NUMERIC],
        F.lit("(no touch)").alias("first_channel"), (F.col("id") % 2).cast("double").alias("converted"),
    )
    scores, _ = P.fit_and_score(users.mapInArrow(count, users.schema))
    assert scores.count() == 200 and seen.value == 200


def test_propensity_scores_sessions_without_user_or_time(spark):
    rows = [(f"user{u}", 1, BASE + u * HOUR, name, "web", "cpc") for u in range(40) for name in ("page_view", "scroll")]
    rows += [(None, 1, BASE, "page_view", None, None), (None, 7, BASE + 9 * HOUR, "scroll", "web", None)]
    rows += [(None, 0, None, "scroll", None, None), ("user3", 0, None, "page_view", "web", "cpc")]
    sessions = spark.createDataFrame(
        rows, "user_pseudo_id string, session_number long, event_at timestamp, event_name string, source string, medium string"
    )
    bought = _conversions(spark, [(f"user{u}", BASE + (u + 1) * HOUR, 1.0) for u in range(0, 40, 2)] + [(None, BASE + 10 * HOUR, 1.0)])
    scores, _ = P.fit_and_score(P.label_sessions(P.session_features(sessions), bought))
    got = {(r["user_pseudo_id"], r["session_number"]): r for r in scores.collect()}
    unlabelled = {(None, 1), (None, 7), (None, 0), ("user3", 0)}
    assert set(got) == {(f"user{u}", 1) for u in range(40)} | unlabelled
    assert all(0 < r["propensity"] < 1 for r in got.values())
    assert {key for key, r in got.items() if r["converted"] is None and r["split"] == "unlabelled"} == unlabelled
    assert all(got[f"user{u}", 1]["converted"] == float(u % 2 == 0) for u in range(40))


def test_eligible_channel_sets_equal_pairs(spark):
    from clickcredit.operators import attribution as A
    from clickcredit.operators import sessions as S
    from clickcredit.operators import staging
    from clickcredit.plans.common import raw_events
    import compare

    staged = staging.stage_events(raw_events(spark, compare.data_dir("odd")))
    pairs = A.within_lookback(A.pair_touchpoints(S.touchpoints(S.sessionize_detail(staged)), S.conversions(staged)))
    want = compare.spark_rows(pairs.select("conversion_id", "purchase_value", "channel").distinct())
    for bucket in (60_000_000, 86_400_000_000):
        got = compare.spark_rows(M.eligible_channel_sets(S.channel_touches(staged), S.conversions(staged), 30, bucket))
        assert got == want
