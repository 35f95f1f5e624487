"""Storage layout: one folder per UTC day, rows sorted by id, merges touch only their days.

All rows are made up for the test.
"""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from clickcredit import schemas
from clickcredit.sources import tables


def _rows(n, start, step_hours, prefix):
    return [
        (f"{prefix}{(i * 7919) % n:04d}", "u", start + dt.timedelta(hours=i * step_hours), float(i), "a", "b")
        for i in range(n)
    ]


def test_days_are_folders_sorted_by_id(spark, work_dir):
    path = f"{work_dir}/by_day"
    df = spark.createDataFrame(_rows(300, dt.datetime(2020, 11, 1), 1, "c"), schemas.ATTRIBUTED)
    tables.write_partitioned(df, path, replace_all=True)
    folders = sorted(glob.glob(f"{path}/conversion_date=*"))
    assert len(folders) == 13
    for folder in folders:
        day = folder.rsplit("=", 1)[1]
        for f in glob.glob(f"{folder}/*.parquet"):
            ids = pq.read_table(f).column("conversion_id").to_pylist()
            assert ids == sorted(ids)
            times = pq.read_table(f).column("conversion_at").to_pylist()
            assert {t.strftime("%Y-%m-%d") for t in times} == {day}


def test_merge_rewrites_only_touched_days(spark, work_dir):
    path = f"{work_dir}/mart"
    stored = spark.createDataFrame(_rows(96, dt.datetime(2020, 11, 1), 1, "s"), schemas.ATTRIBUTED)
    tables.upsert_by_key(spark, stored, path, f"{work_dir}/m0")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}
    # One replaced row on 2020-11-02 and one new row on 2020-11-03.
    first = stored.where("conversion_at >= '2020-11-02' AND conversion_at < '2020-11-03'").first()
    batch = spark.createDataFrame(
        [
            (first["conversion_id"], "u", first["conversion_at"], 999.0, "x", "y"),
            ("new", "v", dt.datetime(2020, 11, 3, 5), 1.0, None, "z"),
        ],
        schemas.ATTRIBUTED,
    )
    tables.upsert_by_key(spark, batch, path, f"{work_dir}/m1")
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}
    untouched = [f for f in before if "2020-11-01" in f or "2020-11-04" in f]
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    rows = {r["conversion_id"]: r["purchase_value"] for r in tables.read_attributed(spark, path).collect()}
    assert len(rows) == 97 and rows[first["conversion_id"]] == 999.0 and rows["new"] == 1.0
