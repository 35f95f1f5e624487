"""Builders for small, hand-made event rows used by the boundary tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from clickcredit import schemas

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MIN = 60_000_000
HOUR = 60 * MIN
DAY = 24 * HOUR


def us(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return (value - EPOCH) // dt.timedelta(microseconds=1)


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def traffic(source=None, medium=None):
    params = []
    if source is not None:
        params.append(param("source", string=source))
    if medium is not None:
        params.append(param("medium", string=medium))
    return params


def purchase_params(amount=None, int_amount=None, source=None, medium=None):
    params = traffic(source, medium)
    if amount is not None:
        params.append(param("value", double=amount))
    if int_amount is not None:
        params.append(param("value", integer=int_amount))
    params.append(param("currency", string="USD"))
    return params


def event(user, ts_us, name, params, shard=None):
    if shard is None and ts_us is not None:
        day = (EPOCH + dt.timedelta(microseconds=ts_us)).strftime("%Y%m%d")
        shard = day
    return {
        "event_date": shard or "20201120",
        "event_timestamp": ts_us,
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": user,
    }


def raw_frame(spark, rows):
    ordered = [
        (r["event_date"], r["event_timestamp"], r["event_name"], r["event_params"], r["user_pseudo_id"]) for r in rows
    ]
    return spark.createDataFrame(ordered, schemas.RAW_EVENTS)
