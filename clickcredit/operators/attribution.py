"""First-click and last-click attribution.

A touchpoint is eligible for a conversion of the same (non-NULL) user when it
happened at the same time or before, and less than ``lookback_days + 1`` whole
days earlier (so at most ``lookback_days`` whole elapsed days). Among eligible
touches ordered by (time, channel), NULL channel first:

* first click is the channel of the first one, NULL if that touch has none;
* last click is the channel of the last one that has a channel.

Two plans compute it.

``pair_touchpoints`` / ``attribute_pairs`` follow the definition literally:
join every touchpoint to every later conversion of the user, filter by the
lookback, aggregate per conversion. Its intermediate size is quadratic per
user, so it is used only where the pairs themselves are the output.

``attribute`` never builds pairs. Touches and conversions become one stream of
rows per user, ordered by position:

* last click: a running ``max(time, channel)`` over touches with a channel,
  read at the conversion's own time, then checked against the lookback;
* first click: a running ``min(time, channel)`` in descending order, read at
  the start of the conversion's lookback window (``c - L + 1``); the earliest
  touch at or after that point is the first click if it is not after ``c``.

Running aggregates are linear, but a per-user window would put a very active
user into one task. The stream is therefore split by (user, time bucket); each
bucket runs its own running aggregate and a per-bucket summary (the bucket's
min and max touch) supplies what earlier or later buckets contribute. One
shuffle on (user, bucket) feeds both windows, and the two answers of each
conversion meet again in a final aggregation by conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit import schemas
from clickcredit.functions import columns as C
from clickcredit.operators import staging

USER = "user_pseudo_id"
DEFAULT_LOOKBACK_DAYS = 30
DEFAULT_BUCKET_US = C.BUCKET_US

CONVERSION_COLUMNS = ["conversion_id", USER, "conversion_at", "purchase_value"]
ATTRIBUTED_COLUMNS = CONVERSION_COLUMNS + ["first_click_channel", "last_click_channel"]


# Of three or more touches, the share of credit that the first and the last have each.
EDGE_CREDIT = 0.4
HALF_LIFE_DAYS = 7


def lookback_us(days: int) -> int:
    """Width of the lookback in microseconds: anything under ``days + 1`` whole days."""
    return (days + 1) * C.DAY_US


# ---------------------------------------------------------------- pair plan


# A user's pairs are dealt over one part for so many conversions, and over more if parts would still
# have too many pairs: then a part's size doesn't depend on how active the user is.
CONVERSIONS_PER_PART = 16
PAIRS_PER_PART = 1 << 22
# Touches are copied to each group of so many conversions, and conversions to each group of touches.
CONVERSIONS_PER_GROUP = 2048
# Parts are dealt by a hash: with as many tasks as parts, some tasks would have several.
TASKS_PER_PART = 4
# Paths are dealt by conversion instead: a part has the paths of so many.
PATHS_PER_PART = 256


def _parts(rows: DataFrame, conversions: DataFrame, size: int) -> DataFrame:
    """``rows`` with the number of parts ``_parts`` of their user, one for each ``size`` conversions."""
    many = conversions.groupBy(USER).count().where(F.col("count") > size)
    # Few users have more conversions than one part takes.
    many = F.broadcast(many.select(USER, F.ceil(F.col("count") / size).cast("int").alias("_many")))
    return rows.join(many, USER, "left").withColumn("_parts", F.coalesce("_many", F.lit(1))).drop("_many")


def _each_part() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))


def count_activity(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Number of ``touches`` and ``conversions`` of each user who has more than one part takes."""
    many = conversions.groupBy(USER).agg(F.count("*").alias("conversions")).where(F.col("conversions") > CONVERSIONS_PER_PART)
    return touches.join(F.broadcast(many), USER).groupBy(USER, "conversions").agg(F.count("*").alias("touches"))


def _groups(activity: DataFrame) -> tuple[DataFrame, int]:
    """Into how many groups to deal the touches and the conversions of active users, and the number of
    tasks for all parts; a part is a group of touches with one of conversions."""
    parts = F.greatest(F.col("conversions") / CONVERSIONS_PER_PART, F.col("touches") * F.col("conversions") / PAIRS_PER_PART)
    groups = activity.withColumn("_of_conversions", F.ceil(F.col("conversions") / CONVERSIONS_PER_GROUP).cast("int"))
    groups = groups.select(USER, F.ceil(parts / F.col("_of_conversions")).cast("int").alias("_of_touches"), "_of_conversions")
    # Few users are that active. Once known, they needn't be counted again for touches and conversions.
    rows, spark = groups.collect(), activity.sparkSession
    tasks = TASKS_PER_PART * sum(row["_of_touches"] * row["_of_conversions"] for row in rows)
    return spark.createDataFrame(rows, groups.schema), max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _copy_to_parts(rows: DataFrame, groups: DataFrame, own: str, other: str, *key: str) -> DataFrame:
    """``rows`` in one of their ``own`` groups, by a hash of ``key``, copied to each of the ``other`` ones.

    ``_part`` tells the parts apart that the groups of touches and of conversions make together."""
    dealt = rows.join(F.broadcast(groups), USER, "left")
    dealt = dealt.withColumn(own, F.pmod(F.hash(*key), F.coalesce(own, F.lit(1))))
    dealt = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
    return dealt.withColumn("_part", F.col("_of_touches").cast("long") * (1 << 31) + F.col("_of_conversions"))


def _deal(rows: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``rows`` by ``keys``. With a number given, Spark doesn't merge partitions that are small before a
    join but large after it."""
    return rows.repartition(tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def pair_touchpoints(
    touchpoints: DataFrame, conversions: DataFrame, days: int | None = None, activity: DataFrame | None = None
) -> DataFrame:
    """Every touchpoint with every conversion of the same user at the same time or later.

    With ``days``, only pairs within that lookback. Then a user's touches are also parted by time, in
    buckets as wide as the lookback: a conversion meets those of its own bucket and of the one before,
    and no older touch is paired at all. A touch is in one bucket; conversions, which are far fewer,
    are copied to both that they meet. Only users with many conversions have several parts.
    ``activity`` may tell how many rows these users have (see ``count_activity``), where counting
    ``touchpoints`` would take longer.
    """
    groups, tasks = _groups(count_activity(touchpoints, conversions) if activity is None else activity)
    tp = _copy_to_parts(touchpoints, groups, "_of_touches", "_of_conversions", "touchpoint_at", "channel")
    cv = _copy_to_parts(conversions, groups, "_of_conversions", "_of_touches", "conversion_id")
    keys = [USER, "_part"]
    if days is not None:
        own = C.floor_div(C.micros("conversion_at"), lookback_us(days))
        tp = tp.withColumn("_bucket", C.floor_div(C.micros("touchpoint_at"), lookback_us(days)))
        cv = cv.withColumn("_bucket", F.explode(F.array(own - 1, own)))
        keys.append("_bucket")
    tp, cv = tp.select(*keys, "session_id", "channel", "touchpoint_at"), cv.select(*keys, "conversion_id", "conversion_at", "purchase_value")
    pairs = _deal(tp, keys, tasks).join(_deal(cv, keys, tasks), keys).where(F.col("touchpoint_at") <= F.col("conversion_at"))
    if days is not None:
        pairs = within_lookback(pairs, days)
    return pairs.select(*schemas.PAIR_COLUMNS)


def count_pairs(touchpoints: DataFrame, conversions: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Touchpoints and conversions, each with the number of ``pairs`` it is in, without making any.

    A touch is paired with the user's conversions from its time on, a conversion with the touches up
    to its own. Running totals inside each (user, time bucket) tell both, with what the buckets after
    and before add. Rows without a user or time are left out. ``is_touch`` tells the two apart; the
    other kind's columns are NULL.
    """
    rows = touchpoints.select("*", F.col("touchpoint_at").alias("_at"), F.lit(True).alias("is_touch")).unionByName(
        conversions.select("*", F.col("conversion_at").alias("_at"), F.lit(False).alias("is_touch")), allowMissingColumns=True
    )
    rows = rows.where(F.col(USER).isNotNull() & F.col("_at").isNotNull()).withColumn("_b", staging.bucket_of(C.micros("_at"), bucket_us))
    touches, others = F.count_if(F.col("is_touch")), F.count_if(~F.col("is_touch"))
    upto = Window.partitionBy("_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.partitionBy("_b").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_bucket = Window.partitionBy("_user").orderBy("_b")
    totals = rows.groupBy("_b").agg(touches.alias("_touches"), others.alias("_others")).withColumn("_user", F.col("_b.user")).select(
        "_b",
        F.coalesce(F.sum("_touches").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_others").over(by_bucket.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("_after"),
    )
    counted = rows.withColumn("_upto", touches.over(upto)).withColumn("_since", others.over(since)).join(totals, "_b")
    pairs = F.when(F.col("is_touch"), F.col("_since") + F.col("_after")).otherwise(F.col("_upto") + F.col("_before"))
    return counted.withColumn("pairs", pairs).drop("_b", "_at", "_upto", "_since", "_before", "_after")


def in_lookback(conversion_at: str | Column, touchpoint_at: str | Column, days: int) -> Column:
    return (C.micros(conversion_at) - C.micros(touchpoint_at)) < F.lit(lookback_us(days))


def within_lookback(pairs: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Pairs whose touch is at most ``days`` whole elapsed days before the conversion."""
    return pairs.where(in_lookback("conversion_at", "touchpoint_at", days))


def days_before_conversion(pairs: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Whole 24-hour days from touch to conversion, and whether the lookback admits the pair."""
    elapsed = C.whole_days("conversion_at", "touchpoint_at")
    return pairs.select(
        "conversion_id",
        "session_id",
        "touchpoint_at",
        "channel",
        elapsed.alias("days"),
        (elapsed <= F.lit(days)).alias("in_lookback"),
    )


def _touch(ts: str, ch: str) -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(ch).alias("channel"))


def attribute_pairs(eligible_pairs: DataFrame) -> DataFrame:
    """Attributed conversions from pairs already limited to the lookback."""
    touch = _touch("touchpoint_at", "channel")
    return (
        eligible_pairs.groupBy(*CONVERSION_COLUMNS)
        .agg(
            F.min(touch).alias("_first"),
            F.max(F.when(F.col("channel").isNotNull(), touch)).alias("_last"),
        )
        .select(
            *CONVERSION_COLUMNS,
            F.col("_first.channel").alias("first_click_channel"),
            F.col("_last.channel").alias("last_click_channel"),
        )
    )


def conversion_paths(touchpoints: DataFrame, conversions: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Each conversion's eligible touch channels in (time, channel) order, NULLs kept.

    Time is cut into buckets as wide as the lookback. A user's touches of a bucket and the one before
    are sorted once, as one list, from which each conversion in the bucket takes its own path. So
    paths are never shuffled, and a list is about twice as long as the longest path from it.
    """
    width, at = lookback_us(days), C.micros("conversion_at")
    own = C.floor_div(C.micros("touchpoint_at"), width)
    touches = touchpoints.where(F.col(USER).isNotNull() & F.col("touchpoint_at").isNotNull())
    lists = (
        touches.select(USER, F.explode(F.array(own, own + 1)).alias("_bucket"), F.struct(C.micros("touchpoint_at").alias("t"), "channel").alias("_touch"))
        .groupBy(USER, "_bucket")
        .agg(F.sort_array(F.collect_list("_touch")).alias("_touches"))
    )
    lists = _parts(lists, conversions, PATHS_PER_PART).withColumn("_part", _each_part()).drop("_parts")
    cv = _parts(conversions, conversions, PATHS_PER_PART).select(
        USER, "conversion_id", at.alias("_at"), C.floor_div(at, width).alias("_bucket"), F.pmod(F.hash("conversion_id"), F.col("_parts")).alias("_part")
    )
    eligible = F.filter("_touches", lambda touch: (touch["t"] <= F.col("_at")) & (touch["t"] > F.col("_at") - width))
    keys = [USER, "_part", "_bucket"]
    paths = _deal(cv, keys).join(_deal(lists, keys), keys).select("conversion_id", F.transform(eligible, lambda touch: touch["channel"]).alias("path"))
    return paths.select("conversion_id", "path", F.size("path").cast("int").alias("touches")).where("touches > 0")


def _channel_totals(touchpoints: DataFrame, conversions: DataFrame, days: int) -> DataFrame:
    """Per conversion and channel of its eligible touches: their number ``_own``, the sum ``_decay`` of
    their weights by age, and the ``_first`` and ``_last`` of them (time, channel). No pairs are made.

    Time is cut into buckets as wide as the lookback, which thus covers the end of one bucket and the
    start of the next. Running totals of each channel, from the end of the one and from the start of
    the other, are read where the lookback starts and where the conversion is.
    """
    width, bucket = lookback_us(days), [USER, "_bucket"]
    at = C.micros("conversion_at")
    touches = touchpoints.where(F.col(USER).isNotNull() & F.col("touchpoint_at").isNotNull()).select(
        USER, "channel", C.micros("touchpoint_at").alias("_pos"), C.floor_div(C.micros("touchpoint_at"), width).alias("_bucket")
    )
    reads = F.array(
        F.struct(C.floor_div(at, width).alias("_bucket"), at.alias("_pos"), F.lit(False).alias("_early")),
        F.struct((C.floor_div(at, width) - 1).alias("_bucket"), (at - width + 1).alias("_pos"), F.lit(True).alias("_early")),
    )
    queries = conversions.select(USER, "conversion_id", "purchase_value", at.alias("_at"), F.explode(reads).alias("_read"))
    queries = queries.select("*", "_read.*").drop("_read").join(touches.select(*bucket, "channel").distinct(), bucket)
    rows = touches.withColumn("_touch", F.col("_pos")).unionByName(queries, allowMissingColumns=True)

    start = F.col("_bucket") * F.lit(width)
    weight = F.pow(F.lit(2.0), (F.col("_touch") - start) / F.lit(float(HALF_LIFE_DAYS * C.DAY_US)))
    key = Window.partitionBy(*bucket, "channel")
    upto, since = (
        key.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow) for order in (F.col("_pos").asc(), F.col("_pos").desc())
    )
    totals = {"_own": F.count("_touch"), "_decay": F.sum("_weight"), "_from": F.min("_touch"), "_to": F.max("_touch")}
    rows = rows.withColumn("_weight", weight)
    for name, total in totals.items():
        rows = rows.withColumn(f"{name}_upto", total.over(upto))
    for name, total in totals.items():
        rows = rows.withColumn(f"{name}_since", total.over(since))
    read = rows.where("conversion_id is not null").select(
        "conversion_id", "purchase_value", "channel", F.pow(F.lit(2.0), (start - F.col("_at")) / F.lit(float(HALF_LIFE_DAYS * C.DAY_US))).alias("_age"),
        *[F.when(F.col("_early"), F.col(f"{name}_since")).otherwise(F.col(f"{name}_upto")).alias(name) for name in totals],
    )
    found = read.where("_own > 0").groupBy("conversion_id", "purchase_value", "channel").agg(
        F.sum("_own").alias("_own"), F.sum(F.col("_decay") * F.col("_age")).alias("_decay"), F.min("_from").alias("_from"), F.max("_to").alias("_to")
    )
    return found.withColumn("_first", _touch("_from", "channel")).withColumn("_last", _touch("_to", "channel"))


def positional_credit(touchpoints: DataFrame, conversions: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Each conversion's credit by channel, over all its touches: by position and by time decay.

    By position, a lone touch has all credit and two have half each; of more, the first and the last
    have 40% each and the others share 20%. By decay, a touch counts half as much for every seven
    days before the conversion. Touches are ordered by (time, channel), NULL first; NULL is a channel
    of its own. A conversion's touches are summed up by channel first, so its final sums run over
    channels only.
    """
    channels = _channel_totals(touchpoints, conversions, days)
    whole = Window.partitionBy("conversion_id")
    touches = F.sum("_own").over(whole)
    edges = [(F.col(edge) == pick(edge).over(whole)).cast("int") for edge, pick in (("_first", F.min), ("_last", F.max))]
    inner = F.try_divide((F.col("_own") - edges[0] - edges[1]) * F.lit(1 - 2 * EDGE_CREDIT), touches - 2)
    position = F.when(touches <= 2, F.col("_own") / touches).otherwise((edges[0] + edges[1]) * F.lit(EDGE_CREDIT) + inner)
    weights = channels.withColumn("position_weight", position).withColumn("decay_weight", F.col("_decay") / F.sum("_decay").over(whole))
    return weights.select(
        "conversion_id",
        "channel",
        "position_weight",
        "decay_weight",
        (F.col("position_weight") * F.col("purchase_value")).alias("position_revenue"),
        (F.col("decay_weight") * F.col("purchase_value")).alias("decay_revenue"),
    )


# ------------------------------------------------------------ pair-free plan

_X = "struct<t:bigint,channel:string>"


def _stream_rows(staged: DataFrame, lookbacks: list[int], convert: Column | None) -> DataFrame:
    """One pass over staged events: a touch row for each event with a source, and two
    query rows per conversion and lookback (the start of its window, and its own time).

    Rows without a user or time never pair; their conversions get query rows with no
    position, so they are reported but never credited.
    """
    t_us = C.micros("event_at")
    timed = F.col(USER).isNotNull() & F.col("event_at").isNotNull()
    is_conversion = (F.col("event_name") == F.lit(C.PURCHASE)) & F.col("purchase_value").isNotNull()
    if convert is not None:
        is_conversion = is_conversion & F.coalesce(convert, F.lit(False))
    x = F.struct(t_us.alias("t"), C.channel("source", "medium").alias("channel"))
    conv = [
        F.col("event_id").alias("conversion_id"),
        F.col("event_at").alias("conversion_at"),
        F.col("purchase_value").alias("purchase_value"),
    ]
    none = [
        F.lit(None).cast("string").alias("conversion_id"),
        F.lit(None).cast("timestamp").alias("conversion_at"),
        F.lit(None).cast("double").alias("purchase_value"),
    ]

    def entry(kind: int, pos: Column, x_value: Column, cols, lookback) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            pos.cast("long").alias("pos"),
            x_value.cast(_X).alias("x"),
            *cols,
            F.lit(lookback).cast("int").alias("lookback_days"),
        )

    entries = [F.when(timed & F.col("source").isNotNull(), entry(0, t_us, x, none, None))]
    for days in lookbacks:
        start = t_us - F.lit(lookback_us(days)) + F.lit(1)
        entries.append(F.when(is_conversion, entry(1, F.when(timed, start), F.lit(None), conv, days)))
        entries.append(F.when(is_conversion, entry(2, F.when(timed, t_us), F.lit(None), conv, days)))
    return (
        staged.select(USER, F.explode(F.array(*entries)).alias("r"))
        .where(F.col("r").isNotNull())
        .select(USER, "r.*")
    )


def attribution_detail(
    staged: DataFrame,
    lookback_days: Sequence[int] = (DEFAULT_LOOKBACK_DAYS,),
    bucket_us: int = DEFAULT_BUCKET_US,
    convert: Column | None = None,
) -> DataFrame:
    """Per conversion of the staged events (and per lookback): the earliest eligible
    touch ``first``, the latest eligible touch with a channel ``last`` and the
    latest touch at or before the conversion ``latest`` (any age), each a struct
    (t, channel) with t in epoch microseconds, or NULL.

    Every staged purchase with an amount is a conversion; ``convert`` optionally
    restricts which ones are reported (touches are never restricted). The staged
    events are read once: touches and conversions become one row stream.
    """
    lookbacks = sorted(set(int(d) for d in lookback_days))
    rows = (
        _stream_rows(staged, lookbacks, convert)
        .withColumn("_b", C.floor_div("pos", bucket_us))
        .withColumn("_xn", F.when(F.col("x.channel").isNotNull(), F.col("x")))
    )
    desc = Window.partitionBy(USER, "_b").orderBy(F.col("pos").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc = Window.partitionBy(USER, "_b").orderBy(F.col("pos").asc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One shuffle on (user, bucket) serves both running aggregates.
    local = (
        rows.repartition(USER, "_b")
        .withColumn("_first_local", F.min("x").over(desc))
        .withColumn("_last_local", F.max("_xn").over(asc))
        .withColumn("_latest_local", F.max("x").over(asc))
    )
    later = Window.partitionBy(USER).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(USER).orderBy(F.col("_b").asc()).rowsBetween(Window.unboundedPreceding, -1)
    # The per-bucket summary aggregates the row stream map-side, so its shuffle
    # carries one small row per (user, bucket) and input partition.
    summary = (
        rows.groupBy(USER, "_b")
        .agg(
            F.min("x").alias("_min_x"),
            F.max("_xn").alias("_max_xn"),
            F.max("x").alias("_max_x"),
            F.max("kind").alias("_has_query"),
        )
        .select(
            F.col(USER).alias("_s_user"),
            F.col("_b").alias("_s_b"),
            F.min("_min_x").over(later).alias("_first_carry"),
            F.max("_max_xn").over(earlier).alias("_last_carry"),
            F.max("_max_x").over(earlier).alias("_latest_carry"),
            "_has_query",
        )
        .where((F.col("_has_query") > F.lit(0)) & F.col("_s_user").isNotNull() & F.col("_s_b").isNotNull())
    )
    queries = local.where(F.col("kind") > F.lit(0))
    joined = queries.join(
        summary,
        (F.col(USER) == F.col("_s_user")) & (F.col("_b") == F.col("_s_b")),
        "left",
    )
    paired = F.col("pos").isNotNull()
    answers = joined.select(
        *CONVERSION_COLUMNS,
        "lookback_days",
        F.when(paired & (F.col("kind") == 1), F.least("_first_local", "_first_carry")).alias("_first"),
        F.when(paired & (F.col("kind") == 2), F.greatest("_last_local", "_last_carry")).alias("_last"),
        F.when(paired & (F.col("kind") == 2), F.greatest("_latest_local", "_latest_carry")).alias("_latest"),
    )
    combined = answers.groupBy(*CONVERSION_COLUMNS, "lookback_days").agg(
        F.max("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_latest").alias("_latest"),
    )
    c_us = C.micros("conversion_at")
    window_start = c_us - (F.col("lookback_days").cast("long") + F.lit(1)) * F.lit(C.DAY_US) + F.lit(1)
    return combined.select(
        *CONVERSION_COLUMNS,
        "lookback_days",
        F.when(F.col("_first.t") <= c_us, F.col("_first")).alias("first"),
        F.when(F.col("_last.t") >= window_start, F.col("_last")).alias("last"),
        F.col("_latest").alias("latest"),
    )


def credited(detail: DataFrame) -> DataFrame:
    """The six attributed columns of the conversions that have an eligible touch."""
    return detail.where(F.col("first").isNotNull()).select(
        *CONVERSION_COLUMNS,
        F.col("first.channel").alias("first_click_channel"),
        F.col("last.channel").alias("last_click_channel"),
    )


def attribute(
    staged: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    bucket_us: int = DEFAULT_BUCKET_US,
    convert: Column | None = None,
) -> DataFrame:
    """One row per conversion with an eligible touch: the six attributed columns."""
    return credited(attribution_detail(staged, [lookback_days], bucket_us, convert))


def attribute_many(
    staged: DataFrame,
    lookback_days: Sequence[int],
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Attributed conversions under several lookbacks at once, with a ``lookback_days`` column."""
    detail = attribution_detail(staged, lookback_days, bucket_us)
    return detail.where(F.col("first").isNotNull()).select(
        "lookback_days",
        *CONVERSION_COLUMNS,
        F.col("first.channel").alias("first_click_channel"),
        F.col("last.channel").alias("last_click_channel"),
    )


def unattributed(
    staged: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Conversions with no eligible touch, and why.

    ``outside_lookback``: some touch of the user precedes it, but all are too old.
    ``no_touchpoint``: none precedes it, which includes NULL users and times.
    """
    detail = attribution_detail(staged, [lookback_days], bucket_us)
    return detail.where(F.col("first").isNull()).select(
        *CONVERSION_COLUMNS,
        F.when(F.col("latest").isNotNull(), F.lit("outside_lookback"))
        .otherwise(F.lit("no_touchpoint"))
        .alias("reason"),
    )
