"""The event store: daily exports taken in one after another, each event stored once.

Exports overlap, and their rows arrive late. The store has every distinct event under the UTC day it
happened, with the export that brought it first. Each delivery adds files of its own to the days it
has news for; all other files stay as they are. Rows without a time are kept in a table beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcredit import schemas
from clickcredit.functions import columns as C
from clickcredit.operators import staging
from clickcredit.streaming.live import make_folder, retrying, stream_source

DAY = "event_day"
DELIVERY = "delivery"
SHARD = "first_shard"
EVENT = ["event_timestamp", "event_name", "event_params", "user_pseudo_id"]

STORED = T.StructType(
    [T.StructField(SHARD, T.StringType())]
    + [schemas.RAW_EVENTS[name] for name in EVENT]
    + [T.StructField(DAY, T.DateType()), T.StructField(DELIVERY, T.LongType())]
)


def untimed_path(store_path: str) -> str:
    """Where the rows without a time are kept."""
    return f"{store_path}_untimed"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored events, or those without a time from their own table."""
    return spark.read.schema(STORED).parquet(path).select(DAY, SHARD, *EVENT)


def new_events(delivered: DataFrame, stored: DataFrame, rows: int) -> DataFrame:
    """The distinct events of ``delivered`` that ``stored`` lacks, with the first export that has them.

    Events are equal if all four columns are, NULL with NULL. Both have about so many ``rows``: they are
    dealt over enough tasks first, since merging sorts all that a task has, with its parameter lists.
    """
    both = delivered.select(*EVENT, F.col("event_date").alias(SHARD), F.lit(False).alias("_stored")).unionByName(
        stored.select(*EVENT, SHARD, F.lit(True).alias("_stored"))
    )
    return staging.deal(both, rows, *staging.EVENT_KEY).groupBy(*EVENT).agg(F.min(SHARD).alias(SHARD), F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")


def store_delivery(spark: SparkSession, store_path: str):
    """The body of one delivery. Repeated under the same number, it replaces what it wrote before."""

    def add(rows: DataFrame, path: str, number: int, days: list | None, delivered: int) -> None:
        earlier = spark.read.schema(STORED).parquet(path).where(F.col(DELIVERY) != number)
        if days is not None:
            earlier = earlier.where(F.col(DAY).isin(days))
        amount = delivered + earlier.count()
        new = new_events(rows, earlier, amount).withColumn(DAY, C.utc_date_of_micros("event_timestamp")).withColumn(DELIVERY, F.lit(number).cast("long"))
        usual, tasks = staging.count_tasks(spark, 0), staging.count_tasks(spark, amount)
        ordered = new.repartitionByRange(*[tasks] * (tasks > usual), DAY, "user_pseudo_id", "event_timestamp").sortWithinPartitions(DAY, "user_pseudo_id", "event_timestamp")
        writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY, DELIVERY).parquet(path)

    def write(batch: DataFrame, number: int) -> None:
        timed = batch.where(F.col("event_timestamp").isNotNull())
        # A delivery covers few days; only what is stored of these is read.
        counts = dict(batch.groupBy(C.utc_date_of_micros("event_timestamp")).count().collect())
        untimed = counts.pop(None, 0)
        add(timed, store_path, number, list(counts), sum(counts.values()))
        add(batch.where(F.col("event_timestamp").isNull()), untimed_path(store_path), number, None, untimed)

    return write


def ingest_events(
    spark: SparkSession, source_path: str, store_path: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start taking exports into the store, by default all that are there.

    Exports are read in the order they were written, ``max_files_per_trigger`` at a time. After a
    stop, the same checkpoint goes on with the delivery that wasn't finished.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    for path in (store_path, untimed_path(store_path)):
        make_folder(spark, path)
    return (
        stream_source(spark, source_path, schemas.RAW_EVENTS, **options)
        .writeStream.foreachBatch(retrying(store_delivery(spark, store_path)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
