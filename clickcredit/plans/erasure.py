"""Deletion requests: every stored trace of some users removed, with a report of what it was.

The cleaned tables are written to a folder of their own, under the names that all jobs read, and the
inputs stay as they are. So a run that was stopped is simply started again, and a second run on its
result removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.plans.common import EVENTS_TABLE, FEED_TABLE, STORED_MART_TABLE, feed, raw_events, stored_mart, table_path
from clickcredit.sources import tables
from clickcredit.streaming.feed import parse_feed_lines

USER = "user_pseudo_id"


def line_owners(lines: DataFrame) -> DataFrame:
    """(feed_offset, user_pseudo_id) of all users that a feed line may belong to.

    A line that can be read belongs to the user it names. In any other, each text between two double
    quotes may be a user; ids that hold a double quote themselves aren't found there.
    """
    quoted = F.split("body", '"', -1)
    inner = F.slice(quoted, F.lit(2), F.greatest(F.size(quoted) - 2, F.lit(0)))
    owners = F.when(F.col("accepted"), F.array(USER)).otherwise(F.array_distinct(inner))
    return parse_feed_lines(lines).select("feed_offset", F.explode(owners).alias(USER))


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame, out_dir: str) -> DataFrame:
    """Store the tables of ``data_dir`` in ``out_dir`` without the rows of ``users`` (user_pseudo_id).

    Returns the stored report: rows removed per table and user. Ids compare exactly; rows without a
    user stay. The list is stored first: Spark then knows its size and, while it is short, sends it to
    the rows, so that neither the tables nor a user with very many rows are shuffled.
    """
    users.select(USER).where(F.col(USER).isNotNull()).distinct().write.mode("overwrite").parquet(f"{out_dir}/_erased/users")
    listed = spark.read.parquet(f"{out_dir}/_erased/users")
    lines, removed = feed(spark, data_dir), f"{out_dir}/_erased/lines"
    line_owners(lines).join(listed, USER, "left_semi").write.mode("overwrite").parquet(removed)
    owned = spark.read.parquet(removed)

    stores = {EVENTS_TABLE: raw_events(spark, data_dir), STORED_MART_TABLE: stored_mart(spark, data_dir)}
    report = owned.select(F.lit(FEED_TABLE).alias("store"), USER)
    for name, rows in stores.items():
        tables.replace_table(rows.join(listed, USER, "left_anti").select(rows.columns), table_path(out_dir, name))
        report = report.unionByName(rows.join(listed, USER, "left_semi").select(F.lit(name).alias("store"), USER))
    left = lines.join(owned.select("feed_offset").distinct(), "feed_offset", "left_anti").select(lines.columns)
    tables.replace_table(left, table_path(out_dir, FEED_TABLE))
    tables.replace_table(report.groupBy("store", USER).agg(F.count(F.lit(1)).alias("rows_removed")), f"{out_dir}/erasure_report")
    return spark.read.parquet(f"{out_dir}/erasure_report")
