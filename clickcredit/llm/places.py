"""Consecutive numbers for sorted rows, without sorting all of them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.session import new_run_dir


def sorted_parts(frame: DataFrame, *order: str) -> DataFrame:
    """``frame``, stored in parts that follow each other in ``order``, with the number of the part as ``in_range``."""
    folder = new_run_dir(frame.sparkSession, "parts")
    ranges = frame.repartitionByRange(*order).withColumn("in_range", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.parquet(f"{folder}/rows")


def number_rows(frame: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, from 0 in ``order`` within each value of ``group``, and ``total``, the group's rows.

    ``group`` must not be null. Rows that are equal in ``order`` get numbers in any order.
    """
    parts = sorted_parts(frame, group, *order)
    sizes = parts.groupBy(group, "in_range").agg(F.count("*").alias("size"))
    within = Window.partitionBy(group)
    sizes = sizes.select(
        group,
        "in_range",
        (F.sum("size").over(within.orderBy("in_range")) - F.col("size")).alias("before"),
        F.sum("size").over(within).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy(group, "in_range").orderBy(*order)) - 1
    numbered = parts.withColumn("place", place).join(sizes, [group, "in_range"])
    return numbered.withColumn("place", F.col("place") + F.col("before")).drop("in_range", "before")
