"""Deletion requests: what is removed, what stays, and runs that are repeated."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import compare
from clickcredit.plans import attribution, erasure
from clickcredit.plans.common import feed, raw_events, stored_mart
from clickcredit.streaming.feed import parse_feed_lines

TABLES = ("web_events", "mart_prior", "conversion_feed")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_users_are_gone_and_others_stay(spark, tmp_path, size):
    folder, out = compare.data_dir(size), str(tmp_path / "cleaned")
    rows = {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES}
    accepted = {row["feed_offset"]: row["user_pseudo_id"] for row in parse_feed_lines(feed(spark, folder)).where("accepted").collect()}
    known = {row["user_pseudo_id"] for name in TABLES[:2] for row in rows[name]} | set(accepted.values())
    users = sorted(user for user in known if user and user[-1] in "15")
    listed = spark.createDataFrame([(user,) for user in users + users[:1] + [None]], "user_pseudo_id string")

    def owners(name, row):
        if name != "conversion_feed":
            return [row["user_pseudo_id"]] if row["user_pseudo_id"] in users else []
        if row["feed_offset"] in accepted:
            return [user for user in users if user == accepted[row["feed_offset"]]]
        return [user for user in users if f'"{user}"' in row["body"]]

    expected = Counter((name, user) for name in TABLES for row in rows[name] for user in owners(name, row))
    # A run that is started again after a stop gives the same.
    for _ in range(2):
        report = erasure.erase_users(spark, folder, listed, out)
    assert {(row["store"], row["user_pseudo_id"]): row["rows_removed"] for row in report.collect()} == expected
    assert len({name for name, _ in expected}) == 3
    read = {"web_events": raw_events, "mart_prior": stored_mart, "conversion_feed": feed}
    for name in TABLES:
        before, after = (Counter(map(str, read[name](spark, each).collect())) for each in (folder, out))
        assert sum(after.values()) == sum(not owners(name, row) for row in rows[name]) and not after - before
    assert erasure.erase_users(spark, out, listed, str(tmp_path / "again")).count() == 0
    left = {tuple(row) for row in attribution.attributed(spark, folder).collect() if row["user_pseudo_id"] not in users}
    assert {tuple(row) for row in attribution.attributed(spark, out).collect()} == left
