"""Per-user ordered-sequence primitives that stay balanced when one user is huge.

Both helpers split each user's rows by (user, time bucket) so no task holds a
whole user, and carry state across bucket edges through a per-bucket summary
that has at most one row per user and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions import columns as C

DEFAULT_BUCKET_US = C.BUCKET_US


def with_previous(
    df: DataFrame, key: str, order: list[str], carry: str, bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Add ``prev``: the ``carry`` value of the row just before, per ``key``, in ``order``.

    ``order[0]`` must be a non-NULL bigint time (epoch microseconds); the other
    order columns break ties and must make the order total. ``carry`` may be a
    struct. The first row of a key gets NULL.
    """
    t = order[0]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(carry).alias("_v"))
    rows = df.withColumn("_b", C.floor_div(t, bucket_us)).withColumn("_packed", packed)
    in_bucket = Window.partitionBy(key, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = rows.withColumn("_lag", F.lag(carry).over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == F.lit(1)
    )
    by_bucket = Window.partitionBy("_s_key").orderBy("_s_b")
    summary = (
        rows.groupBy(F.col(key).alias("_s_key"), F.col("_b").alias("_s_b"))
        .agg(F.max("_packed").alias("_last"))
        .select("_s_key", "_s_b", F.lag(F.col("_last._v")).over(by_bucket).alias("_carry_in"))
    )
    joined = rows.join(
        summary, F.col(key).eqNullSafe(F.col("_s_key")) & (F.col("_b") == F.col("_s_b")), "inner"
    )
    prev = F.when(F.col("_first_in_bucket"), F.col("_carry_in")).otherwise(F.col("_lag"))
    return joined.withColumn("prev", prev).drop(
        "_b", "_packed", "_lag", "_first_in_bucket", "_s_key", "_s_b", "_carry_in"
    )


def next_at_or_after(
    targets: DataFrame,
    queries: DataFrame,
    key: str,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """For each query row, the smallest target time at or after its time, per ``key``.

    ``targets`` has (key, t); ``queries`` has (key, t, ...). Returns the query
    rows with ``next_t`` (NULL when no target follows). A running minimum in
    descending time order inside each (key, bucket), plus the minimum of all
    later buckets from a per-bucket summary.
    """
    tagged = targets.select(key, "t", F.lit(True).alias("_target")).unionByName(
        queries.withColumn("_target", F.lit(False)), allowMissingColumns=True
    )
    rows = tagged.withColumn("_b", C.floor_div("t", bucket_us)).withColumn(
        "_tt", F.when(F.col("_target"), F.col("t"))
    )
    desc = Window.partitionBy(key, "_b").orderBy(F.col("t").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = rows.withColumn("_local", F.min("_tt").over(desc))
    later = Window.partitionBy("_s_key").orderBy(F.col("_s_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        rows.groupBy(F.col(key).alias("_s_key"), F.col("_b").alias("_s_b"))
        .agg(F.min("_tt").alias("_min_t"))
        .select("_s_key", "_s_b", F.min("_min_t").over(later).alias("_carry"))
    )
    joined = local.where(~F.col("_target")).join(
        summary, F.col(key).eqNullSafe(F.col("_s_key")) & (F.col("_b") == F.col("_s_b")), "inner"
    )
    return joined.withColumn("next_t", F.least("_local", "_carry")).drop(
        "_target", "_b", "_tt", "_local", "_s_key", "_s_b", "_carry"
    )


def last_at_or_before(
    targets: DataFrame,
    queries: DataFrame,
    key: str,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """For each query row, the largest target time at or before its time, per ``key``.

    The mirror of ``next_at_or_after``: a running maximum in ascending time order
    inside each (key, bucket), plus the maximum of all earlier buckets.
    """
    tagged = targets.select(key, "t", F.lit(True).alias("_target")).unionByName(
        queries.withColumn("_target", F.lit(False)), allowMissingColumns=True
    )
    rows = tagged.withColumn("_b", C.floor_div("t", bucket_us)).withColumn(
        "_tt", F.when(F.col("_target"), F.col("t"))
    )
    asc = Window.partitionBy(key, "_b").orderBy(F.col("t").asc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = rows.withColumn("_local", F.max("_tt").over(asc))
    earlier = Window.partitionBy("_s_key").orderBy(F.col("_s_b").asc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        rows.groupBy(F.col(key).alias("_s_key"), F.col("_b").alias("_s_b"))
        .agg(F.max("_tt").alias("_max_t"))
        .select("_s_key", "_s_b", F.max("_max_t").over(earlier).alias("_carry"))
    )
    joined = local.where(~F.col("_target")).join(
        summary, F.col(key).eqNullSafe(F.col("_s_key")) & (F.col("_b") == F.col("_s_b")), "inner"
    )
    return joined.withColumn("last_t", F.greatest("_local", "_carry")).drop(
        "_target", "_b", "_tt", "_local", "_s_key", "_s_b", "_carry"
    )
