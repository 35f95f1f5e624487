"""Archives: a round trip with repeated, empty and missing payloads."""

import base64
import hashlib

from pyspark.sql import functions as F

from clickcredit.llm import warc

SCHEMA = "page_id long, url string, html string"


def expected(rows, least):
    first = {}
    for key, _, html in sorted(rows, key=lambda row: row[0]):
        first.setdefault(html or "", key)
    found = set()
    for key, _, html in rows:
        payload = (html or "").encode()
        original = first[html or ""] if len(payload) >= least else key
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.add((key, len(payload), digest, *(("response", None) if original == key else ("revisit", original))))
    return found


def test_round_trip(spark, work_dir):
    rows = [(key, f"http://a.example/{key}?q=ü \r\nx", ["", None, "<p>é</p>", f"<p>{key}</p>\r\n\r\nWARC/1.1", "x" * 9][key % 5]) for key in range(200)]
    rows += [(-3, None, "<p>é</p>"), (1 << 40, "", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash")).withColumn("original", F.lit("clash"))
    for least in (0, 5):
        folder = f"{work_dir}/{least}"
        assert warc.write_archives(pages.repartition(3), folder, least, file_bytes=2000) > 3
        assert {tuple(row) for row in warc.read_archives(spark, folder).collect()} == expected(rows, least)


def test_empty_table_and_repeated_rows(spark, work_dir):
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), f"{work_dir}/none") == 0
    warc.write_archives(spark.createDataFrame([(1, "u", "same")] * 2 + [(2, "u", "same")], SCHEMA), f"{work_dir}/some")
    kinds = sorted((row["page_id"], row["record_type"]) for row in warc.read_archives(spark, f"{work_dir}/some").collect())
    assert kinds == [(1, "response"), (1, "response"), (2, "revisit")]


def test_one_id_with_two_payloads(spark, work_dir):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other")]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{work_dir}/two")
    found = {(row["page_id"], row["payload_bytes"], row["record_type"], row["refers_to"]) for row in warc.read_archives(spark, f"{work_dir}/two").collect()}
    assert found == {(1, 4, "response", None), (2, 4, "revisit", 1), (2, 5, "response", None)}


def test_a_repeated_task_in_another_row_order_replaces_its_files(spark, work_dir):
    rows = [(key, f"u{key}", f"{key} " * (key % 7 * 50)) for key in range(60)]
    folder = f"{work_dir}/again"
    for order in (rows, rows[::-1]):
        warc.write_archives(spark.createDataFrame(order, SCHEMA).coalesce(1), folder, file_bytes=700)
    assert sorted(row["page_id"] for row in warc.read_archives(spark, folder).collect()) == list(range(60))
