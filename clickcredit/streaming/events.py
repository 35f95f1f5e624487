"""Keeping sessions and attributed conversions current while event shards stream in.

Each micro-batch of raw event rows is appended to an event log partitioned
by UTC event day and batch id (a replay overwrites its own partitions, so a
batch is never appended twice). The log has the five promoted parameters of
each row in place of its whole list, which is several times as large and would
be shuffled with every recount. Then only what the batch can change is
recomputed, reading only the log days it can depend on:

* Attribution. A row at time ``t`` can change conversions of its user from
  ``t`` to ``t + L`` (its own purchase, or conversions it is now a touch for),
  and those depend on events after ``t - L``. For each user in the batch the
  log is read from ``min(t) - L`` to ``max(t) + L``, attributed, and the
  conversions from ``min(t)`` to ``max(t) + L`` are merged into the attributed
  table by id. Attribution only gains touches as rows arrive, so merged rows
  replace their earlier versions and nothing needs deleting.
* Sessions. A row at ``t`` cannot change the numbers of its user's earlier
  events, but it can merge or split sessions after it and so renumber all
  later events. For each user in the batch, the stored event just before
  ``min(t)`` anchors the recount: its session number and time carry the state
  in, and the user's events from ``min(t)`` on are renumbered and replace the
  stored ones. A batch row with no time sorts before every event, so its
  user is renumbered from the start.

The final tables equal a full batch build over all rows received, whatever
the order and grouping of the shards, and the work per batch is bounded by
the affected users' events in the affected time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcredit import schemas
from clickcredit.functions import columns as C
from clickcredit.operators import attribution as A
from clickcredit.operators import sessions as S
from clickcredit.operators import staging
from clickcredit.sources import tables
from clickcredit.streaming.live import RETRY_DEADLINE_S, retrying, stream_source

USER = "user_pseudo_id"
BATCH = "batch_id"
DAY = "event_day"
SLOTS = staging.EVENT_KEY + staging.PROMOTED
LOG = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField(DAY, T.DateType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
SESSION_COLUMNS = ["user_pseudo_id", "event_at", "event_name", "event_id", "session_number"]
SESSIONS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("session_number", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
RANGES = T.StructType(
    [
        T.StructField("_r_user", T.StringType()),
        T.StructField("_min_ts", T.LongType()),
        T.StructField("_max_ts", T.LongType()),
        T.StructField("_untimed", T.LongType()),
    ]
)


def _paths(out_dir: str) -> dict[str, str]:
    return {
        "log": f"{out_dir}/event_log",
        "ranges": f"{out_dir}/_ranges",
        "mart": f"{out_dir}/mart_conversions_attributed",
        "sessions": f"{out_dir}/sessions",
        "days": f"{out_dir}/_session_days",
        "work": f"{out_dir}/_work",
    }


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSIONS).parquet(path)


def _update_attribution(spark, log: DataFrame, ranges: DataFrame, paths, batch_id: int, lookback_days: int):
    width = A.lookback_us(lookback_days)
    timed = ranges.where(F.col("_r_user").isNotNull() & F.col("_min_ts").isNotNull())
    window = log.join(
        timed,
        (log[USER] == timed["_r_user"])
        & (log["event_timestamp"] > timed["_min_ts"] - F.lit(width))
        & (log["event_timestamp"] < timed["_max_ts"] + F.lit(width)),
        "inner",
    )
    # Rows of one event share its user and time, and so whether it is in range.
    in_range = (F.col("event_timestamp") >= F.col("_min_ts")) & (F.col("event_timestamp") < F.col("_max_ts") + F.lit(width))
    staged = staging.stage_slots(window.select(*SLOTS, in_range.alias("_in_range")), "_in_range")
    changed = A.attribute(staged, lookback_days, convert=F.col("_in_range"))
    batch_path = f"{paths['work']}/attributed/{BATCH}={batch_id}"
    changed.write.mode("overwrite").parquet(batch_path)
    rows = tables.read_attributed(spark, batch_path)
    if rows.limit(1).count():
        tables.upsert_by_key(spark, rows, paths["mart"], f"{paths['work']}/mart_merge")


def _update_sessions(spark, log: DataFrame, ranges: DataFrame, paths, batch_id: int, gap_minutes: int):
    # Users with an untimed batch row are renumbered from their first event.
    starts = ranges.select(
        "_r_user", F.when(F.col("_untimed") > 0, F.lit(None).cast("long")).otherwise(F.col("_min_ts")).alias("_from")
    )
    user_match = F.col(USER).eqNullSafe(F.col("_r_user"))
    from_here = F.col("_from").isNull() | (F.col("event_timestamp") >= F.col("_from"))
    recount = log.join(starts, user_match, "inner").where(from_here).select(*SLOTS)
    staged = staging.stage_slots(recount).withColumn("_anchor", F.lit(False))

    if tables.table_exists(spark, paths["sessions"]):
        anchors = _anchors(spark, starts, paths)
    else:
        anchors = spark.createDataFrame([], f"{USER} string, _base long, _anchor_at timestamp")

    anchor_rows = anchors.where(F.col("_anchor_at").isNotNull()).select(
        USER, F.col("_anchor_at").alias("event_at"), F.lit(True).alias("_anchor")
    )
    combined = staged.unionByName(anchor_rows, allowMissingColumns=True)
    numbered = S.sessionize_detail(combined, gap_minutes)
    shift = F.coalesce(F.col("_base"), F.lit(0)) - F.when(F.col("_anchor_at").isNotNull(), F.lit(1)).otherwise(
        F.lit(0)
    )
    fresh = (
        numbered.where(~F.col("_anchor"))
        .join(anchors.withColumnRenamed(USER, "_a_user"), F.col(USER).eqNullSafe(F.col("_a_user")), "left")
        .select(
            USER,
            "event_at",
            "event_name",
            "event_id",
            (F.col("session_number") + shift).cast("long").alias("session_number"),
            C.utc_date("event_at").alias("event_date"),
        )
    )
    fresh_path = f"{paths['work']}/sessions/{BATCH}={batch_id}"
    fresh.write.mode("overwrite").parquet(fresh_path)
    fresh = spark.read.schema(SESSIONS).parquet(fresh_path)
    _replace_sessions(spark, fresh, starts, paths)


def _anchors(spark, starts: DataFrame, paths) -> DataFrame:
    """Per renumbered user: the last stored session number and event time before its recount.

    Whole days before the recount's first day come from the per-(user, day)
    summary; only the first day itself is read from the session table, so a
    batch never scans the users' full history.
    """
    user_match = F.col(USER).eqNullSafe(F.col("_r_user"))
    timed = starts.where(F.col("_from").isNotNull()).withColumn("_from_day", C.utc_date_of_micros("_from"))
    days = read_session_days(spark, paths["days"])
    earlier_days = days.join(timed, user_match, "inner").where(
        F.col("event_date").isNull() | (F.col("event_date") < F.col("_from_day"))
    )
    bounds = timed.agg(F.min("_from_day").alias("lo"), F.max("_from_day").alias("hi")).first()
    stored = read_sessions(spark, paths["sessions"])
    if bounds["lo"] is not None:
        stored = stored.where(F.col("event_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    same_day = stored.join(timed, user_match, "inner").where(
        (F.col("event_date") == F.col("_from_day")) & (C.micros("event_at") < F.col("_from"))
    )
    candidates = earlier_days.select(USER, F.col("last_number").alias("n"), F.col("last_at").alias("t")).unionByName(
        same_day.select(USER, F.col("session_number").alias("n"), F.col("event_at").alias("t"))
    )
    return candidates.groupBy(USER).agg(F.max("n").alias("_base"), F.max("t").alias("_anchor_at"))


SESSION_DAYS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("last_number", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def read_session_days(spark: SparkSession, path: str) -> DataFrame:
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], SESSION_DAYS)
    return spark.read.schema(SESSION_DAYS).parquet(path)


def _refresh_session_days(spark, days: DataFrame, paths) -> None:
    """Recompute the per-(user, day) summary for the event days just rewritten."""
    stored = read_sessions(spark, paths["sessions"])
    touched = stored.join(days, stored["event_date"].eqNullSafe(days["_day"]), "left_semi")
    (
        touched.groupBy(USER, "event_date")
        .agg(F.max("event_at").alias("last_at"), F.max("session_number").alias("last_number"))
        .select(*SESSION_DAYS.fieldNames())
        .repartition("event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(paths["days"])
    )


def _replace_sessions(spark, fresh: DataFrame, starts: DataFrame, paths) -> None:
    """Swap the renumbered rows in, rewriting only the event days they fall on."""
    path = paths["sessions"]
    days = fresh.select(F.col("event_date").alias("_day")).distinct()
    if not tables.table_exists(spark, path):
        _write_sessions(fresh, path, replace_all=True)
        _refresh_session_days(spark, days, paths)
        return
    stored = read_sessions(spark, path)
    touched = stored.join(days, stored["event_date"].eqNullSafe(days["_day"]), "left_semi")
    marked = starts.withColumn("_hit", F.lit(True))
    recounted = F.col("_hit").isNotNull() & (
        F.col("_from").isNull() | (F.col("event_at").isNotNull() & (C.micros("event_at") >= F.col("_from")))
    )
    kept = (
        touched.join(marked, F.col(USER).eqNullSafe(F.col("_r_user")), "left")
        .where(~recounted)
        .select(*SESSIONS.fieldNames())
    )
    merge_path = f"{paths['work']}/sessions_merge"
    _write_sessions(kept.unionByName(fresh), merge_path, replace_all=True)
    _write_sessions(read_sessions(spark, merge_path), path)
    _refresh_session_days(spark, days, paths)


def _write_sessions(df: DataFrame, path: str, replace_all: bool = False) -> None:
    (
        df.select(*SESSIONS.fieldNames())
        .repartition("event_date")
        .sortWithinPartitions("event_date", USER, "event_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def update_models(
    spark: SparkSession,
    out_dir: str,
    gap_minutes: int = S.DEFAULT_GAP_MINUTES,
    lookback_days: int = A.DEFAULT_LOOKBACK_DAYS,
):
    """The idempotent body of one micro-batch of raw event rows."""
    paths = _paths(out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        # The log is partitioned by UTC event day, then batch: a replayed batch
        # overwrites only its own partitions, and the recounts below read only
        # the days they can need.
        (
            staging.param_slot_values(batch)
            .withColumn(DAY, C.utc_date_of_micros("event_timestamp"))
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .repartition(DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY, BATCH)
            .parquet(paths["log"])
        )
        log = spark.read.schema(LOG).parquet(paths["log"]).where(F.col(BATCH) <= F.lit(batch_id))
        arrived = log.where(F.col(BATCH) == F.lit(batch_id))
        ranges_path = f"{paths['ranges']}/{BATCH}={batch_id}"
        arrived.groupBy(F.col(USER).alias("_r_user")).agg(
            F.min("event_timestamp").alias("_min_ts"),
            F.max("event_timestamp").alias("_max_ts"),
            F.count_if(F.col("event_timestamp").isNull()).alias("_untimed"),
        ).write.mode("overwrite").parquet(ranges_path)
        ranges = spark.read.schema(RANGES).parquet(ranges_path)
        # Two numbers bound the days to read: the earliest new time, and whether
        # any new row has no time (its user is then renumbered from the start).
        bounds = ranges.agg(F.min("_min_ts").alias("earliest"), F.max("_untimed").alias("untimed")).first()
        earliest = bounds["earliest"]
        width = A.lookback_us(lookback_days)
        if earliest is not None:
            attribution_log = log.where(F.col(DAY) >= C.utc_date_of_micros(F.lit(earliest - width)))
            _update_attribution(spark, attribution_log, ranges, paths, batch_id, lookback_days)
        session_log = log
        if earliest is not None and not bounds["untimed"]:
            session_log = log.where(F.col(DAY) >= C.utc_date_of_micros(F.lit(earliest)))
        _update_sessions(spark, session_log, ranges, paths, batch_id, gap_minutes)

    return run


def stream_models(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    deadline_s: float = RETRY_DEADLINE_S,
) -> StreamingQuery:
    """Start the stream that keeps ``sessions`` and the attributed table current below ``out_dir``."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    source = stream_source(spark, source_path, schemas.RAW_EVENTS, **options)
    return (
        source.writeStream.foreachBatch(retrying(update_models(spark, out_dir), deadline_s))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_attributed(spark: SparkSession, out_dir: str) -> DataFrame:
    path = _paths(out_dir)["mart"]
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], schemas.ATTRIBUTED)
    return tables.read_attributed(spark, path)


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    path = _paths(out_dir)["sessions"]
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], SESSIONS).select(*SESSION_COLUMNS)
    return read_sessions(spark, path).select(*SESSION_COLUMNS)
