"""Whole jobs over the small tables against plain Python loops over the same rows."""

import datetime as dt
import json
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

import compare
import model
from clickcredit.plans import attribution, events, quality
from clickcredit.streaming.feed import parse_feed_lines
from clickcredit.plans.common import feed

DAY, HOUR = model.DAY, 3_600_000_000
EPOCH = dt.datetime(1970, 1, 1)
PAIR_NAMES = ("user_pseudo_id", "session_id", "channel", "touchpoint_at", "conversion_at", "purchase_value", "conversion_id")
MART_NAMES = ("conversion_id", "user_pseudo_id", "conversion_at", "purchase_value", "first_click_channel", "last_click_channel")
STAGED_NAMES = {"user_pseudo_id": "user", "event_at": "ts", "event_date": "ts", "event_name": "name", "source": "source", "medium": "medium",
                "campaign": "campaign", "purchase_value": "value", "currency": "currency", "event_id": "event_id"}


def day(us):
    return None if us is None else dt.date(1970, 1, 1) + dt.timedelta(days=us // DAY)


def plain(value):
    if isinstance(value, dt.datetime):
        return (value.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)
    return round(value, 6) if isinstance(value, float) else value


def same(df, expected):
    """The rows of ``df``, times in microseconds, are the expected ones."""
    got = Counter(tuple(map(plain, row)) for row in df.collect())
    want = Counter(tuple(map(plain, row)) for row in expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    assert want


def text_max(rows, key):
    """The largest text of a parameter, by (user, time, name)."""
    found = {}
    for row in rows:
        for param in row["event_params"] or []:
            value = param["value"]["string_value"] if param["key"] == key else None
            at = (row["user_pseudo_id"], row["event_timestamp"], row["event_name"])
            if value is not None and value > found.get(at, ""):
                found[at] = value
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request):
    """The event log and all that follows from it, worked out row by row."""
    folder = compare.data_dir(request.param)
    rows = pq.read_table(f"{folder}/web_events.parquet").to_pylist()
    staged = model.stage(rows)
    for key in ("campaign", "currency"):
        texts = text_max(rows, key)
        for event in staged:
            event[key] = texts.get((event["user"], event["ts"], event["name"]))
    numbers = model.sessions(staged)
    touches = defaultdict(set)
    for event in staged:
        event["session"] = numbers[event["user"], event["ts"], event["name"]]
        if event["source"] is not None:
            channel = None if event["medium"] is None else f"{event['source']} / {event['medium']}"
            touches[event["user"]].add((event["session"], event["ts"], channel))
    conversions = [event for event in staged if event["name"] == "purchase" and event["value"] is not None]
    pairs = [
        (event["user"], session, channel, at, event["ts"], event["value"], event["event_id"])
        for event in conversions
        if event["user"] is not None and event["ts"] is not None
        for session, at, channel in touches[event["user"]]
        if at is not None and at <= event["ts"]
    ]
    mart = [(key, *row) for key, row in model.attribute(staged).items()]
    prior = [tuple(plain(row[name]) for name in MART_NAMES) for row in pq.read_table(f"{folder}/mart_prior.parquet").to_pylist()]
    return SimpleNamespace(folder=folder, rows=rows, staged=staged, touches=touches, conversions=conversions, pairs=pairs, mart=mart, prior=prior)


def in_order(events):
    nulls_first = lambda value: (value is not None, value or 0)
    return sorted(events, key=lambda event: (nulls_first(event["ts"]), event["name"] is not None, event["name"] or ""))


def test_merged_parameters(spark, log):
    names = ("user", "ts", "name", "source", "medium", "campaign", "value", "currency")
    same(events.pivot_event_params(spark, log.folder), [tuple(event[name] for name in names) for event in log.staged])


def test_previous_events_and_session_starts(spark, log):
    users = defaultdict(list)
    for event in log.staged:
        users[event["user"]].append(event)
    previous, flags = [], []
    for user, own in users.items():
        before = None
        for event in in_order(own):
            at, name = event["ts"], event["name"]
            minutes = None if before is None or at is None else (at - before) // model.MINUTE
            previous.append((user, at, name, before))
            flags.append((user, at, name, minutes, int(before is None or minutes > 30)))
            before = at
    same(events.previous_event_time(spark, log.folder), previous)
    same(events.session_start_flags(spark, log.folder), flags)


def test_daily_volumes(spark, log):
    starts, users, counts = {}, defaultdict(set), Counter(day(event["ts"]) for event in log.staged if event["ts"] is not None)
    for event in log.staged:
        if event["ts"] is not None:
            key = event["user"], event["session"]
            starts[key] = min(starts.get(key, event["ts"]), event["ts"])
    sessions = Counter(day(start) for start in starts.values())
    for (user, _), start in starts.items():
        users[day(start)].add(user)
    days = sessions.keys() | counts.keys()
    same(events.session_summary_by_day(spark, log.folder), [(at, sessions[at], len(users[at] - {None}), counts[at]) for at in days])

    touches, reached = Counter(), defaultdict(set)
    for user, own in log.touches.items():
        for _, at, channel in own:
            touches[day(at), channel] += 1
            reached[day(at), channel].add(user)
    same(events.touchpoint_volume_by_day(spark, log.folder), [(*key, n, len(reached[key] - {None})) for key, n in touches.items()])


def test_pairs(spark, log):
    same(attribution.rebuild_pairs_table(spark, log.folder), log.pairs)
    same(events.pairs_within_lookback(spark, log.folder), [pair for pair in log.pairs if pair[4] - pair[3] < 31 * DAY])
    same(
        events.days_before_conversion(spark, log.folder),
        [(pair[6], pair[1], pair[3], pair[2], (pair[4] - pair[3]) // DAY, (pair[4] - pair[3]) // DAY <= 30) for pair in log.pairs],
    )


def test_positional_credit(spark, log):
    touches, credit = defaultdict(list), defaultdict(lambda: [0.0, 0.0])
    for _, _, channel, touched, converted, value, key in log.pairs:
        if converted - touched < 31 * DAY:
            touches[key].append((touched, channel is not None, channel or "", 2 ** (-(converted - touched) / (7 * DAY)), value))
    for key, own in touches.items():
        own.sort()
        whole = sum(touch[3] for touch in own)
        edge, inner = {1: (1.0, 0), 2: (0.5, 0)}.get(len(own), (0.4, 0.2 / max(1, len(own) - 2)))
        for at, (_, known, channel, decay, value) in enumerate(own):
            weights = credit[key, channel if known else None, value]
            weights[0] += edge if at in (0, len(own) - 1) else inner
            weights[1] += decay / whole
    same(
        attribution.attribution_positional_credit(spark, log.folder),
        [(key, channel, by_position, by_decay, by_position * value, by_decay * value) for (key, channel, value), (by_position, by_decay) in credit.items()],
    )


def test_funnel(spark, log):
    names = ["view_item", "add_to_cart", "begin_checkout", "purchase"]
    users, found = defaultdict(list), defaultdict(lambda: [0] * 5)
    for event in log.staged:
        if event["user"] is not None and event["ts"] is not None:
            users[event["user"]].append(event)
    for user, own in users.items():
        touches = sorted((at, channel is not None, channel or "") for _, at, channel in log.touches[user] if at is not None)
        counts = found[touches[0][2] if touches and touches[0][1] else None]
        counts[0] += 1
        at = 0
        for step, name in enumerate(names, 1):
            later = [event["ts"] for event in own if event["name"] == name and event["ts"] >= at]
            if not later:
                break
            at = min(later)
            counts[step] += 1
    same(events.checkout_funnel_by_channel(spark, log.folder), [(channel, *counts) for channel, counts in found.items()])


def test_revenue_reports(spark, log):
    transitions, days = defaultdict(list), defaultdict(lambda: [0, 0.0, 0, 0.0])
    for _, _, _, value, first, last in log.mart:
        transitions[first, last].append(value)
    same(attribution.first_last_transition(spark, log.folder), [(*key, len(values), sum(values)) for key, values in transitions.items()])
    credited = {row[0] for row in log.mart}
    for event in log.conversions:
        own, known = days[day(event["ts"])], event["event_id"] in credited and event["event_id"] is not None
        for at, value in enumerate((1, event["value"], known, event["value"] * known)):
            own[at] += value
    same(attribution.attribution_coverage_by_day(spark, log.folder), [(key, *values) for key, values in days.items()])

    missed = defaultdict(list)
    for event in log.conversions:
        if event["event_id"] is None or event["event_id"] not in credited:
            timed = event["user"] is not None and event["ts"] is not None
            old = timed and any(at is not None and at <= event["ts"] for _, at, _ in log.touches[event["user"]])
            missed[day(event["ts"]), "outside_lookback" if old else "no_touchpoint"].append(event["value"])
    same(attribution.unattributed_revenue_by_reason(spark, log.folder), [(*key, len(values), sum(values)) for key, values in missed.items()])


def test_hours_to_conversion(spark, log):
    last, first, hours = {row[0]: row[5] for row in log.mart}, {}, defaultdict(list)
    for pair in log.pairs:
        if pair[4] - pair[3] < 31 * DAY:
            first[pair[6]] = max(first.get(pair[6], 0), (pair[4] - pair[3]) / HOUR)
    for key, value in first.items():
        if last[key] is not None:
            hours[last[key]].append(value)
    rows = {row[0]: row for row in attribution.approx_time_to_conversion_quantiles(spark, log.folder).collect()}
    assert rows.keys() == hours.keys()
    for channel, values in hours.items():
        exact = [sorted(values)[-(-len(values) * tenth // 10) - 1] for tenth in (5, 9)]
        assert rows[channel]["conversions"] == len(values)
        assert [rows[channel]["p50_hours"], rows[channel]["p90_hours"]] == pytest.approx(exact, rel=0.02, abs=0.01)


def test_null_counts_duplicates_and_checks(spark, log):
    models = {
        "staged_events": [{name: event[own] for name, own in STAGED_NAMES.items()} | {"is_conversion": False} for event in log.staged],
        "pairs": [dict(zip(PAIR_NAMES, pair)) for pair in log.pairs],
        "mart": [dict(zip(MART_NAMES, row)) for row in log.mart],
    }
    nulls = {(name, column): sum(row[column] is None for row in rows) for name, rows in models.items() for column in rows[0]}
    same(quality.null_counts(spark, log.folder), [(*key, len(models[key[0]]), count) for key, count in nulls.items()])

    accepted = parse_feed_lines(feed(spark, log.folder)).where("accepted").select("body").collect()
    ids = {
        "staged_events": [event["event_id"] for event in log.staged],
        "mart": [row[0] for row in log.mart],
        "feed": [json.loads(row["body"]).get("conversion_id") for row in accepted],
    }
    repeated = [(name, key, n) for name, keys in ids.items() for key, n in Counter(keys).items() if n > 1 and key is not None]
    same(quality.duplicate_key_values(spark, log.folder), repeated)

    checked = {
        "staged_events": ["user_pseudo_id", "event_at", "event_date", "event_name", "event_id"],
        "pairs": ["user_pseudo_id", "session_id", "channel", "conversion_id"],
        "mart": ["conversion_id", "user_pseudo_id", "conversion_at", "first_click_channel", "last_click_channel"],
    }
    report = [(name, column, "not_null", nulls[name, column]) for name, columns in checked.items() for column in columns]
    report += [(name, key, "unique", sum(row[0] == name for row in repeated)) for name, key in (("staged_events", "event_id"), ("mart", "conversion_id"))]
    same(quality.quality_checks_run(spark, log.folder), [(*check, check[3] == 0) for check in report])
