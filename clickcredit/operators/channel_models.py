"""Data-driven channel credit: a first-order Markov model and Shapley values.

Markov (removal effect). Each user's touches, in time order, form journeys;
a conversion ends a journey and the touches after a user's last conversion
form a journey that ends without one. The journeys define transition counts
between states START, one state per channel, CONVERSION and NULL (journey
ended without converting). The transitions are counted by Spark: each
journey step is a row with its predecessor (from a bucketed "previous row"
that never gathers a user in one task), and the end of every user's last
journey is a per-user maximum, a combinable aggregate. Only the count
matrix, whose size is bounded by the number of channel labels, reaches the
driver, where the absorbing chain is solved with numpy. The removal effect
of a channel is the relative drop in START's conversion probability when
every transition into that channel goes to NULL instead; converting
journeys' conversions and revenue are then shared in proportion to the
removal effects.

Shapley. For a conversion, let C be the set of distinct channels on its
eligible path (the touches within the lookback). With the characteristic
function v(S) = revenue of the conversions whose channel set is contained in
S, the Shapley value of a channel splits each conversion's revenue equally
among the channels of its set (the closed form of Zhao et al., 2018, "Shapley
Value Methods for Attribution Modeling in Online Advertising"). That makes
the exact value linear in the size of the set, with no enumeration of
subsets, and the sets themselves are found without pairing touches with
conversions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions import columns as C
from clickcredit.operators import sequences

USER = "user_pseudo_id"
START = "(start)"
CONVERSION = "(conversion)"
NULL_STATE = "(null)"
# State name for touches whose channel label is NULL (a missing medium).
UNLABELLED = "(unlabelled)"


def _label(channel: str) -> F.Column:
    return F.coalesce(F.col(channel), F.lit(UNLABELLED))


def journey_transitions(touches: DataFrame, conversions: DataFrame, bucket_us: int = C.BUCKET_US) -> DataFrame:
    """Counts of (from_state, to_state) over all users' journeys.

    ``touches``: (user_pseudo_id, touchpoint_at, channel), distinct;
    ``conversions``: (user_pseudo_id, conversion_at, purchase_value).
    Users and times must be non-NULL (others never form journeys).
    """
    elements = (
        touches.where(F.col(USER).isNotNull() & F.col("touchpoint_at").isNotNull())
        .select(
            USER,
            C.micros("touchpoint_at").alias("t"),
            F.lit(0).alias("kind"),
            _label("channel").alias("state"),
            F.lit(None).cast("double").alias("value"),
        )
        .unionByName(
            conversions.where(F.col(USER).isNotNull() & F.col("conversion_at").isNotNull()).select(
                USER,
                C.micros("conversion_at").alias("t"),
                F.lit(1).alias("kind"),
                F.lit(CONVERSION).alias("state"),
                F.col("purchase_value").alias("value"),
            )
        )
    )
    # Touches sort before a conversion at the same microsecond (a touch at the
    # conversion's time belongs to its journey); ties among touches by label.
    element = F.struct(F.col("kind").alias("kind"), F.col("state").alias("state"))
    stepped = sequences.with_previous(
        elements.withColumn("_e", element), USER, ["t", "kind", "state"], "_e", bucket_us
    )
    after_touch = F.col("prev").isNotNull() & (F.col("prev.kind") == F.lit(0))
    steps = stepped.where((F.col("kind") == F.lit(0)) | after_touch).select(
        F.when(after_touch, F.col("prev.state")).otherwise(F.lit(START)).alias("from_state"),
        F.col("state").alias("to_state"),
        F.when(F.col("kind") == F.lit(1), F.col("value")).alias("value"),
    )
    last = elements.groupBy(USER).agg(F.max(F.struct("t", "kind", "state")).alias("_last"))
    ends = last.where(F.col("_last.kind") == F.lit(0)).select(
        F.col("_last.state").alias("from_state"),
        F.lit(NULL_STATE).alias("to_state"),
        F.lit(None).cast("double").alias("value"),
    )
    return steps.unionByName(ends).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions"),
        C.money_sum("value").alias("revenue"),
    )


def _conversion_probability(states: list[str], counts: dict[tuple[str, str], int], removed: str | None) -> float:
    transient = [s for s in states if s != removed]
    index = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    q = np.zeros((n, n))
    r = np.zeros(n)
    totals = np.zeros(n)
    for (src, dst), k in counts.items():
        if src == removed or src not in index:
            continue
        i = index[src]
        totals[i] += k
        if dst == CONVERSION:
            r[i] += k
        elif dst in index:
            q[i, index[dst]] += k
        # Transitions to NULL, or into the removed channel, absorb without converting.
    nonzero = totals > 0
    q[nonzero] /= totals[nonzero, None]
    r[nonzero] /= totals[nonzero]
    p = np.linalg.solve(np.eye(n) - q, r)
    return float(p[index[START]])


def markov_credit(transitions: DataFrame) -> DataFrame:
    """Removal effect and shared conversions and revenue per channel."""
    spark = transitions.sparkSession
    rows = transitions.collect()  # one row per observed (state, state) pair
    counts = {(r["from_state"], r["to_state"]): r["transitions"] for r in rows}
    channels = sorted({s for pair in counts for s in pair} - {START, CONVERSION, NULL_STATE})
    schema = T.StructType(
        [
            T.StructField("channel", T.StringType()),
            T.StructField("removal_effect", T.DoubleType()),
            T.StructField("attributed_conversions", T.DoubleType()),
            T.StructField("attributed_revenue", T.DoubleType()),
        ]
    )
    if not channels:
        return spark.createDataFrame([], schema)
    states = [START] + channels
    base = _conversion_probability(states, counts, None)
    effects = {
        c: (1.0 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0 for c in channels
    }
    total_effect = sum(effects.values())
    conversions = sum(r["transitions"] for r in rows if r["to_state"] == CONVERSION)
    revenue = sum(r["revenue"] for r in rows if r["to_state"] == CONVERSION)
    out = []
    for c in channels:
        share = effects[c] / total_effect if total_effect > 0 else 0.0
        out.append((None if c == UNLABELLED else c, effects[c], conversions * share, revenue * share))
    return spark.createDataFrame(out, schema)


def shapley_credit(channel_sets: DataFrame) -> DataFrame:
    """Per conversion and channel on its eligible path: Shapley share and revenue credit.

    ``channel_sets`` has (conversion_id, purchase_value, channel) for each channel
    on the conversion's eligible path; repeats do not matter.
    """
    distinct = channel_sets.select("conversion_id", "purchase_value", "channel").distinct()
    per_conversion = Window.partitionBy("conversion_id")
    share = F.lit(1.0) / F.count(F.lit(1)).over(per_conversion)
    return distinct.select(
        "conversion_id",
        "channel",
        share.alias("shapley_value"),
        (F.col("purchase_value") * share).alias("revenue_credit"),
    )


def eligible_channel_sets(
    touches: DataFrame, conversions: DataFrame, lookback_days: int = 30, bucket_us: int = C.BUCKET_US
) -> DataFrame:
    """(conversion_id, purchase_value, channel) for every channel with an eligible touch.

    Without pairing touches to conversions: each conversion is asked once per
    channel its user ever used (a number bounded by the channel vocabulary),
    and the latest touch of that channel at or before the conversion is found
    with a bucketed running maximum keyed by (user, channel). The channel is on
    the path when that touch lies inside the lookback.
    """
    width = (lookback_days + 1) * C.DAY_US
    timed = touches.where(F.col(USER).isNotNull() & F.col("touchpoint_at").isNotNull())
    key = F.struct(F.col(USER).alias("u"), F.col("channel").alias("c"))
    targets = timed.select(key.alias("_key"), C.micros("touchpoint_at").alias("t"))
    used = timed.select(USER, "channel").distinct()
    convs = conversions.where(F.col(USER).isNotNull() & F.col("conversion_at").isNotNull())
    queries = convs.join(used, on=USER).select(
        key.alias("_key"), C.micros("conversion_at").alias("t"), "conversion_id", "purchase_value", "channel"
    )
    found = sequences.last_at_or_before(targets, queries, "_key", bucket_us)
    return found.where(F.col("last_t") > F.col("t") - F.lit(width)).select(
        "conversion_id", "purchase_value", "channel"
    )
