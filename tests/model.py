"""A plain-Python model of staging, sessions and attribution, used as a brute-force check."""

from __future__ import annotations

from collections import defaultdict

DAY = 86_400_000_000
MINUTE = 60_000_000


def _max(values):
    values = [v for v in values if v is not None]
    return max(values) if values else None


def stage(rows):
    """rows: dicts of the raw schema. Returns staged dicts keyed by (user, ts, name)."""
    groups = defaultdict(list)
    for r in rows:
        params = r["event_params"]
        if not params:
            continue
        groups[(r["user_pseudo_id"], r["event_timestamp"], r["event_name"])].extend(params)
    staged = []
    for (user, ts, name), params in groups.items():
        def pick(key, slot):
            return _max([p["value"][slot] for p in params if p is not None and p["key"] == key and p["value"]])

        staged.append(
            {
                "user": user,
                "ts": ts,
                "name": name,
                "source": pick("source", "string_value"),
                "medium": pick("medium", "string_value"),
                "value": pick("value", "double_value"),
                "event_id": None if None in (user, ts, name) else f"{user}_{ts}_{name}",
            }
        )
    return staged


def _null_first(v):
    return (v is not None, v if v is not None else 0)


def sessions(staged, gap_minutes=30):
    """{(user, ts, name): session_number}"""
    by_user = defaultdict(list)
    for e in staged:
        by_user[e["user"]].append(e)
    out = {}
    for events in by_user.values():
        events.sort(key=lambda e: (_null_first(e["ts"]), _null_first(e["name"])))
        flags = []
        prev = None
        for i, e in enumerate(events):
            prev_ts = events[i - 1]["ts"] if i else None
            start = 1 if prev_ts is None or e["ts"] is None else int((e["ts"] - prev_ts) // MINUTE > gap_minutes)
            flags.append(start)
        for e in events:
            # RANGE frame: every event up to and including this time (NULL times are peers).
            total = 0
            for other, flag in zip(events, flags):
                if e["ts"] is None:
                    if other["ts"] is None:
                        total += flag
                elif other["ts"] is None or other["ts"] <= e["ts"]:
                    total += flag
            out[(e["user"], e["ts"], e["name"])] = total
    return out


def attribute(staged, lookback_days=30):
    """{conversion_id: (user, ts, value, first_channel, last_channel)}"""
    width = (lookback_days + 1) * DAY
    touches = defaultdict(set)
    for e in staged:
        if e["source"] is not None and e["user"] is not None and e["ts"] is not None:
            channel = None if e["medium"] is None else f"{e['source']} / {e['medium']}"
            touches[e["user"]].add((e["ts"], channel))
    out = {}
    for e in staged:
        if e["name"] != "purchase" or e["value"] is None or e["user"] is None or e["ts"] is None:
            continue
        c = e["ts"]
        eligible = sorted(
            (t for t in touches[e["user"]] if t[0] <= c and c - t[0] < width),
            key=lambda t: (t[0], _null_first(t[1])),
        )
        if not eligible:
            continue
        named = [t for t in eligible if t[1] is not None]
        out[e["event_id"]] = (e["user"], c, e["value"], eligible[0][1], named[-1][1] if named else None)
    return out
