"""The live conversions table, kept by Structured Streaming.

``ingest_conversions`` reads feed lines as a stream and maintains:

* the live table: one row per accepted conversion, each ``conversion_id``
  stored once (the line with the smallest offset wins), partitioned by the
  UTC day of ``conversion_at`` and sorted by ``conversion_id`` within a day;
* the removed rows beside it: a line may arrive after one of the same id with
  a larger offset; then its row replaces the stored one, which is listed here;
* the quarantine table: every rejected line with its offset and reason.

Exactly-once across batches, retries and restarts:

* the stream's state knows of every id its smallest offset, the number of its
  lines and their days, so a batch costs what it carries, not the table size;
* every batch first writes its lines to a staging folder named by batch id,
  then its rows into partitions named by (day, batch id) with a dynamic
  partition overwrite, so a retried or replayed batch replaces its own output
  and never adds it twice;
* the batch body is retried on any error until a deadline, after which the
  query stops; a restart from the checkpoint replays the unfinished batch.

``compact`` merges the files of finished batches into one sorted file set per
day, while the stream goes on. ``streamed`` reads the newest such set, the batches
after it, and leaves out removed rows. ``replay_rejects`` takes refused lines out of
quarantine when the sender has added fields; ``stored`` reads them too. Streams that follow the live table
read its batches and the removed rows, and drop repeats by ``feed_offset``; they
don't see replays.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcredit import schemas
from clickcredit.functions import columns as C
from clickcredit.streaming.feed import FIELDS, first_per_id, parse_feed_lines, rank_latest

LOG = logging.getLogger(__name__)


DAY = "conversion_date"
BATCH = "batch_id"
RETRY_DEADLINE_S = 30.0
PANEL_SIZE = 50
PANEL_REFRESH = "5 seconds"

LIVE_ROW = T.StructType(
    [T.StructField("feed_offset", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + list(schemas.ATTRIBUTED.fields)
)
LIVE_TABLE = T.StructType(
    list(LIVE_ROW.fields) + [T.StructField(DAY, T.DateType()), T.StructField(BATCH, T.LongType())]
)
QUARANTINE = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
LINE = T.StructType(
    list(LIVE_ROW.fields) + [T.StructField("accepted", T.BooleanType()), T.StructField("body", T.StringType()),
                             T.StructField("reason", T.StringType())]
)
# What the stream knows of an id that occurs in a batch; NULL beside a line.
KNOWN = T.StructType(
    [
        T.StructField("smallest", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("days", T.ArrayType(T.DateType())),
    ]
)


def stream_source(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A file stream over ``path``; a single file is read through its folder and a name filter.

    Files are read however old they are: by default, Spark would skip those older than a week.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    for key, value in options.items():
        reader = reader.option(key, value)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)


def retrying(
    write: Callable[[DataFrame, int], None],
    deadline_s: float = RETRY_DEADLINE_S,
    first_wait_s: float = 0.5,
) -> Callable[[DataFrame, int], None]:
    """Wrap an idempotent batch writer: retry on any error until ``deadline_s`` has passed.

    Only the time between attempts counts, not their own work: a large batch may need longer than
    the deadline for a single write. After the deadline the last error is raised, which stops the
    stream; a restart from the checkpoint replays the batch.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        waited, wait = 0.0, first_wait_s
        while True:
            try:
                write(batch, batch_id)
                return
            except Exception as err:
                if waited + wait > deadline_s:
                    LOG.error("batch %s failed after %.1fs of waiting, giving up: %s", batch_id, waited, err)
                    raise
                LOG.warning("batch %s write failed, retrying in %.1fs: %s", batch_id, wait, err)
                time.sleep(wait)
                waited += wait
                wait = min(wait * 2, 5.0)

    return run


def _lines_and_ids(lines: DataFrame) -> DataFrame:
    """The parsed lines of each batch, and a row for each of their ids with what is known of it.

    Only the ids have state: their smallest offset, the number of their lines and the days that
    these fell on, in this and all earlier batches.
    """
    parsed = parse_feed_lines(lines).select(*[f.name for f in LINE.fields])
    # All other lines share the id NULL; to filter them out here would parse every line once more.
    ids = (
        parsed.groupBy(F.when(F.col("accepted"), F.col("conversion_id")).alias("conversion_id"))
        .agg(
            F.min("feed_offset").alias("smallest"),
            F.count(F.lit(1)).alias("lines"),
            F.collect_set(C.utc_date("conversion_at")).alias("days"),
        )
    )
    return parsed.unionByName(ids, allowMissingColumns=True)


def _as_table(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.select(
        *[f.name for f in LIVE_ROW.fields], C.utc_date("conversion_at").alias(DAY), F.lit(batch_id).cast("long").alias(BATCH)
    )


def removed_path(live_path: str) -> str:
    """Where the rows are listed that a line with a smaller offset has replaced."""
    return f"{live_path}_removed"


def store_batch(spark: SparkSession, live_path: str, quarantine_path: str, staging_path: str):
    """The idempotent body of one micro-batch."""

    def write_by(rows: DataFrame, path: str, *columns: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*columns).parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = f"{staging_path}/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(T.StructType(LINE.fields + KNOWN.fields)).parquet(staged)
        lines = rows.where(F.col("smallest").isNull())
        accepted = lines.where("accepted").drop(*KNOWN.names)
        known = rows.where(F.col("smallest").isNotNull()).select("conversion_id", *KNOWN.names)
        # An id's row is new if the smallest of all its offsets came with this batch.
        won = accepted.join(known, "conversion_id").where(F.col("feed_offset") == F.col("smallest"))

        # It replaces a stored row if the id had lines in earlier batches. That is rare.
        here = accepted.groupBy("conversion_id").agg(F.count(F.lit(1)).alias("here"))
        again = won.join(here, "conversion_id").where(F.col("lines") > F.col("here")).select("conversion_id", "days")
        days = [row["day"] for row in again.select(F.explode_outer("days").alias("day")).distinct().collect()]
        if days:
            earlier = streamed(spark, live_path, before=batch_id)
            earlier = earlier.where(F.col(DAY).isNull() | F.col(DAY).isin([day for day in days if day]))
            replaced = earlier.join(again.select("conversion_id"), "conversion_id", "left_semi")
            write_by(_as_table(replaced, batch_id), removed_path(live_path), BATCH)

        new = _as_table(won, batch_id).unionByName(_as_table(accepted.where(F.col("conversion_id").isNull()), batch_id))
        write_by(new.repartition(DAY).sortWithinPartitions(DAY, "conversion_id"), live_path, DAY, BATCH)
        rejected = lines.where(~F.col("accepted")).withColumn(BATCH, F.lit(batch_id).cast("long"))
        write_by(rejected.select(*QUARANTINE.names), quarantine_path, BATCH)

    return write


def ingest_conversions(
    spark: SparkSession,
    source_path: str,
    live_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    deadline_s: float = RETRY_DEADLINE_S,
    writer: Callable | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the feed-to-live-table stream. ``trigger`` defaults to processing all available input."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    lines = stream_source(spark, source_path, schemas.FEED, **options)
    for path in (live_path, removed_path(live_path)):
        make_folder(spark, path)
    body = writer or store_batch(spark, live_path, quarantine_path, f"{checkpoint}/_batches")
    return (
        _lines_and_ids(lines)
        .writeStream.outputMode("update")
        .foreachBatch(retrying(body, deadline_s))
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that streams can follow it before it has files."""
    hadoop_path, fs = _folder(spark, path)
    fs.mkdirs(hadoop_path)


def _numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """The numbers behind ``prefix`` in the names below a folder, in order; only of finished writes."""
    hadoop_path, fs = _folder(spark, path)
    found = []
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix) :].isdigit():
            if status.isFile() or fs.exists(_folder(spark, f"{path}/{name}/_SUCCESS")[0]):
                found.append(int(name[len(prefix) :]))
    return sorted(found)


def compacted_path(live_path: str) -> str:
    """Where the merged files of finished batches are, one folder for each compaction."""
    return f"{live_path}_compacted"


def compact(spark: SparkSession, live_path: str, checkpoint: str) -> int | None:
    """Merge the live table's finished batches into one sorted file set per UTC day.

    The stream at ``checkpoint`` may go on meanwhile: readers take the new files once they are
    complete, with all batches after them. Removed rows are left out for good. Returns the last batch
    merged, None if none has finished. Without new batches, nothing is written. Files of merged
    batches are not read any more; they may be deleted when no reader started before the merge.
    """
    finished = _numbers(spark, f"{checkpoint}/state/commits")
    if not finished:
        return None
    last, path = finished[-1], compacted_path(live_path)
    if last not in _numbers(spark, path, "upto="):
        rows = streamed(spark, live_path, before=last + 1)
        ordered = rows.repartitionByRange(DAY, "conversion_id", "feed_offset").sortWithinPartitions(DAY, "conversion_id", "feed_offset")
        # A static overwrite marks the folder as complete; a dynamic one doesn't.
        writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(DAY).parquet(f"{path}/upto={last}")
    return last


def streamed(spark: SparkSession, live_path: str, before: int | None = None) -> DataFrame:
    """What the stream has stored: offset, arrival, the six columns, day and batch of each conversion.

    With ``before``, what it had stored before that batch.
    """
    merged = [upto for upto in _numbers(spark, compacted_path(live_path), "upto=") if before is None or upto < before]
    later = F.col(BATCH) > F.lit(merged[-1] if merged else -1)
    if before is not None:
        later = later & (F.col(BATCH) < F.lit(before))
    read = spark.read.schema(LIVE_TABLE)
    rows = read.parquet(live_path).where(later)
    if merged:
        rows = rows.unionByName(read.parquet(f"{compacted_path(live_path)}/upto={merged[-1]}"))
    removed = read.parquet(removed_path(live_path)).where(later).select("feed_offset")
    return rows.join(removed, "feed_offset", "left_anti").select(*LIVE_TABLE.names)


def replayed_path(live_path: str) -> str:
    """Where the rows of refused lines are that a replay accepted, one folder for each replay."""
    return f"{live_path}_replayed"


def _replayed(spark: SparkSession, live_path: str) -> DataFrame | None:
    numbers = _numbers(spark, replayed_path(live_path), "replay=")
    return spark.read.schema(LIVE_TABLE).parquet(*[f"{replayed_path(live_path)}/replay={number}" for number in numbers]) if numbers else None


def stored(spark: SparkSession, live_path: str) -> DataFrame:
    """The live table: what the stream has stored, and the lines that replays accepted.

    Of an id that both have, the row with the smaller offset counts. As this is settled on reading,
    the stream needn't know of replays, whatever it stores after them.
    """
    rows, replayed = streamed(spark, live_path), _replayed(spark, live_path)
    if replayed is None:
        return rows
    replayed = first_per_id(replayed)

    def unless_earlier(own: DataFrame, others: DataFrame) -> DataFrame:
        rivals = others.select(F.col("conversion_id").alias("_id"), F.col("feed_offset").alias("_offset"))
        return own.join(rivals, (F.col("conversion_id") == F.col("_id")) & (F.col("_offset") < F.col("feed_offset")), "left_anti")

    return unless_earlier(rows, replayed).unionByName(unless_earlier(replayed, rows))


def replay_rejects(spark: SparkSession, live_path: str, quarantine_path: str) -> int:
    """Store the refused lines that are right but for fields nobody knows; returns their number.

    They leave the quarantine table in the same step, since that is read without replayed lines. The
    stream may go on meanwhile. A repeated replay finds nothing new and writes nothing; one replay
    may run at a time.
    """
    refused = read_quarantine(spark, quarantine_path, live_path)
    accepted = parse_feed_lines(refused.select(*schemas.FEED.names), ignore_unknown=True).where("accepted")
    numbers = _numbers(spark, replayed_path(live_path), "replay=")
    number = numbers[-1] + 1 if numbers else 0
    if not accepted.limit(1).count():
        return 0
    path = f"{replayed_path(live_path)}/replay={number}"
    # The folder counts once it is complete; what a broken replay left in it is replaced.
    _as_table(accepted, -1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.parquet(path).count()


def live_rows(spark: SparkSession, live_path: str) -> DataFrame:
    """The stored conversions in the six columns."""
    return stored(spark, live_path).select(*FIELDS)


def read_quarantine(spark: SparkSession, quarantine_path: str, live_path: str | None = None) -> DataFrame:
    """The refused lines; with ``live_path``, without those that a replay has stored there."""
    lines = spark.read.schema(QUARANTINE).parquet(quarantine_path)
    replayed = _replayed(spark, live_path) if live_path else None
    return lines if replayed is None else lines.join(replayed.select("feed_offset"), "feed_offset", "left_anti").select(*QUARANTINE.names)


def live_panel(
    spark: SparkSession,
    live_path: str,
    panel_path: str,
    checkpoint: str,
    n: int = PANEL_SIZE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the newest ``n`` live rows current, refreshed every 5 seconds.

    Each refresh ranks the previous panel together with the rows that arrived
    since, so a refresh touches at most ``n`` plus the new rows; a late row
    with an old time enters only if it ranks among the ``n``. Only when a row of
    the panel was replaced is the whole table ranked, as a row outside may move up.
    Each version is written under its batch id, and the newest complete one is
    the current panel. Of the versions that this stream wrote, the last two stay.
    """
    source = stream_source(spark, live_path, LIVE_TABLE)
    written: list[int] = []

    def refresh(batch: DataFrame, batch_id: int) -> None:
        previous = latest_panel(spark, panel_path, before=batch_id)
        rows = batch.select("feed_offset", *FIELDS)
        if previous is not None:
            new = batch.select("conversion_id", F.col("feed_offset").alias("_new"))
            if previous.join(new, "conversion_id").where("_new < feed_offset").limit(1).count():
                rows = stored(spark, live_path).select("feed_offset", *FIELDS)
            rows = previous.select("feed_offset", *FIELDS).join(new, "conversion_id", "left_anti").select(rows.columns).unionByName(rows)
        top = rank_latest(first_per_id(rows.dropDuplicates(["feed_offset"])), n)
        top.write.mode("overwrite").parquet(f"{panel_path}/{BATCH}={batch_id}")
        written.append(batch_id)
        for old in written[:-2]:
            folder, fs = _folder(spark, f"{panel_path}/{BATCH}={old}")
            fs.delete(folder, True)
        del written[:-2]

    return (
        source.writeStream.foreachBatch(retrying(refresh))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": PANEL_REFRESH}))
        .start()
    )


def run_together(feed: StreamingQuery, follower: StreamingQuery) -> None:
    """Wait for the ``feed`` stream to end, and for its ``follower`` to take in what the feed stored.

    Either one's error stops both and is raised.
    """
    try:
        while not feed.awaitTermination(1):
            if not follower.isActive:
                follower.awaitTermination()
                raise RuntimeError("the following stream was stopped before the feed")
        follower.processAllAvailable()
    finally:
        feed.stop()
        follower.stop()


def latest_panel(spark: SparkSession, panel_path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete panel version (optionally older than batch ``before``), or None."""
    versions = [v for v in _numbers(spark, panel_path, f"{BATCH}=") if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{panel_path}/{BATCH}={versions[-1]}")


def live_revenue(
    spark: SparkSession,
    live_path: str,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep revenue per UTC day and last-click channel current as live rows arrive.

    A streaming aggregation whose state is checkpointed, so a restart resumes
    without counting a row twice. Stored rows count once by their feed offset, and
    once against it when they are removed. Each batch rewrites the complete, small
    result table.
    """
    added = stream_source(spark, live_path, LIVE_TABLE).withColumn("_sign", F.lit(1))
    removed = stream_source(spark, removed_path(live_path), LIVE_TABLE).withColumn("_sign", F.lit(-1))
    totals = (
        added.unionByName(removed)
        .dropDuplicates(["feed_offset", "_sign"])
        .groupBy(C.utc_date("conversion_at").alias("day"), "last_click_channel")
        .agg(
            F.sum("_sign").cast("long").alias("conversions"),
            C.money_sum(F.col("purchase_value") * F.col("_sign")).alias("revenue"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.where("conversions > 0").write.mode("overwrite").parquet(out_path)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(retrying(publish))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
