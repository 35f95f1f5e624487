"""Reading and writing the stored tables.

All readers declare their schema. Writers are idempotent: a full rebuild
overwrites, a keyed merge rewrites only the day partitions it touches, and a
rerun of either leaves the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit import schemas
from clickcredit.functions.columns import utc_date


def scan_event_shards(spark: SparkSession, path: str) -> DataFrame:
    """All event shards under ``path`` (a file, folder or glob) as one nested table.

    The schema is declared, so a shard with extra columns cannot change the output.
    """
    return spark.read.schema(schemas.RAW_EVENTS).parquet(path)


def read_attributed(spark: SparkSession, path: str) -> DataFrame:
    """A stored attributed-conversions table, in its six declared columns."""
    return spark.read.schema(schemas.ATTRIBUTED).parquet(path).select(*schemas.ATTRIBUTED_COLUMNS)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The live conversion feed: one row per delivered line."""
    return spark.read.schema(schemas.FEED).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier build left there."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


DAY_COLUMN = "conversion_date"


def _with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DAY_COLUMN, utc_date(ts))


def write_partitioned(
    df: DataFrame,
    path: str,
    ts: str = "conversion_at",
    cluster: str = "conversion_id",
    replace_all: bool = False,
) -> None:
    """Lay rows out as one folder per UTC day of ``ts``, sorted by ``cluster`` inside.

    Rows are range-partitioned by (day, cluster), so a busy day is spread over
    several tasks and files while every file holds one day's rows in ``cluster``
    order; Parquet min/max statistics then prune reads by ``cluster``.
    Only the days present in ``df`` are replaced, unless ``replace_all`` is set,
    in which case the whole table is replaced.
    """
    (
        _with_day(df, ts)
        .repartitionByRange(DAY_COLUMN, cluster)
        .sortWithinPartitions(DAY_COLUMN, cluster)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned attributed table with its partition column."""
    schema = T.StructType(schemas.ATTRIBUTED.fields + [T.StructField(DAY_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(path)


def _days(df: DataFrame) -> set[dt.date | None]:
    """The distinct days of ``df``: few, so they can prune reads as literals."""
    return {row[DAY_COLUMN] for row in df.select(DAY_COLUMN).distinct().collect()}


def _on_days(days: set[dt.date | None]) -> Column:
    """Whether a row is on one of these days; rows without a time have a day of their own, None."""
    on = F.coalesce(F.col(DAY_COLUMN).isin([day for day in days if day is not None]), F.lit(False))
    return on | F.col(DAY_COLUMN).isNull() if None in days else on


def _swap_days(spark: SparkSession, rows: DataFrame, days: set[dt.date | None], path: str, staging_path: str, **layout: str) -> None:
    """Put ``rows`` in place of all that the table at ``path`` has on ``days``; other days stay untouched.

    The rows are first written to ``staging_path``, since they may come from the table itself. A day
    that has no rows any more keeps a file without rows.
    """
    write_partitioned(rows, staging_path, replace_all=True, **layout)
    staged = read_partitioned(spark, staging_path)
    write_partitioned(staged.select(*schemas.ATTRIBUTED_COLUMNS), path, **layout)
    for day in days - _days(staged):
        folder = f"{path}/{DAY_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}"
        spark.createDataFrame([], schemas.ATTRIBUTED).write.mode("overwrite").parquet(folder)


def upsert_by_key(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    staging_path: str,
    key: str = "conversion_id",
    ts: str = "conversion_at",
) -> None:
    """Merge ``batch`` into the day-partitioned table at ``path`` by ``key``.

    The first call creates the table. Later calls rewrite only the UTC days that
    receive batch rows or hold a stored row with one of the batch's keys: the stored
    rows of those days whose key is not in the batch are kept, the batch rows replace
    or add the rest, also where a key moves to another day. Applying a batch twice
    gives the same table as applying it once.
    """
    cols = schemas.ATTRIBUTED_COLUMNS
    batch = batch.select(*cols)
    if not table_exists(spark, path):
        write_partitioned(batch, path, ts=ts, cluster=key)
        return
    stored = read_partitioned(spark, path)
    days = _days(_with_day(batch, ts)) | _days(stored.join(batch.select(key), key, "left_semi"))
    kept = stored.where(_on_days(days)).select(*cols).join(batch.select(key), key, "left_anti")
    _swap_days(spark, kept.unionByName(batch), days, path, staging_path, ts=ts, cluster=key)


def replace_days(
    spark: SparkSession, fresh: DataFrame, path: str, staging_path: str, first: dt.date, last: dt.date, key: str = "conversion_id"
) -> set[dt.date | None]:
    """Restate the days ``first`` to ``last`` of the day-partitioned table at ``path`` from ``fresh``.

    Afterwards those days hold the fresh rows and nothing else, and no other day has a row with a
    fresh key. Only days whose rows change are rewritten; they are returned. A repeated call with the
    same rows changes nothing.
    """
    cols = schemas.ATTRIBUTED_COLUMNS
    stored = read_partitioned(spark, path)
    fresh = _with_day(fresh.select(*cols), "conversion_at")
    restated = F.coalesce(F.col(DAY_COLUMN).between(first, last), F.lit(False))
    elsewhere = stored.where(~restated)
    moved = _days(elsewhere.join(fresh.select(key), key, "left_semi"))
    rows = fresh.unionByName(elsewhere.where(_on_days(moved)).join(fresh.select(key), key, "left_anti"))
    # A row counts up in the new days and down in the stored ones; what is left over differs.
    before = stored.where(restated | _on_days(moved))
    signed = rows.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    changed = _days(signed.groupBy(DAY_COLUMN, *cols).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
    if changed:
        _swap_days(spark, rows.where(_on_days(changed)).select(*cols), changed, path, staging_path)
    return changed
