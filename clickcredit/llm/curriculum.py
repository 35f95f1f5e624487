"""Mixing sources by a curriculum: each source's share of the training text changes over time.

A source has a schedule of weights from the start of training to its end. The area under it, beside
the areas of all sources, is the source's target: how many words the mix takes from it. The area up
to a moment tells how many of them are due by then; turned round, it tells when a document's turn
comes. Sorted by that moment, documents of all sources form the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.texts import read_table
from clickcredit.session import new_run_dir

#: A word: anything between white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A source takes each of its documents this many times at most.
MOST_PASSES = 3
#: Parts that a source's documents are summed up in, so that no task holds a whole source.
PARTS = 4096
#: Weights by rank of a source, repeating. Common sources lead at the start, rare ones at the end.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def _areas(weights: str) -> Column:
    """The area under a schedule up to each of its moments, which divide the time from 0 to 1 evenly."""
    count = F.size(weights)
    trapezoid = lambda at: (F.get(weights, at - 1) + F.get(weights, at)) / (2 * (count - 1))
    pieces = F.transform(F.sequence(F.lit(1), count - 1), trapezoid)
    return F.transform(F.sequence(F.lit(0), count - 1), lambda at: F.aggregate(F.slice(pieces, 1, at), F.lit(0.0), lambda a, b: a + b))


def _moment(area: Column) -> Column:
    """When the area under ``weights`` reaches ``area``; ``areas`` are those up to each moment."""
    count = F.size("weights")
    at = F.least(F.size(F.filter("areas", lambda done: done <= area)), count - 1) - 1
    first, last, rest = F.get("weights", at), F.get("weights", at + 1), area - F.get("areas", at)
    # The weight changes evenly between two moments, so the area is quadratic in time.
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * (count - 1) * rest, F.lit(0.0)))
    return at / (count - 1) + F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0))


def set_targets(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to a stored table of sources (source_size, area): its words in the mix.

    Sources share the sum of all sizes by area. A target stops at ``most_passes`` times the source's
    size, and what is over goes to the others by area until none is above. Only sums reach the driver.
    """
    exact = lambda value: F.sum(value.cast("decimal(38,12)"))
    most = F.col("source_size") * most_passes
    level, full = 0.0, -1
    while True:
        stopped = F.col("area") * level > most
        sums = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, most)).alias("given"),
            exact(F.when(~stopped, F.col("area"))).alias("area"),
        ).first()
        if sums["full"] == full or not sums["area"]:
            break
        level, full = (sums["words"] - (sums["given"] or 0)) / float(sums["area"]), sums["full"]
    return sources.withColumn("target", F.least(F.col("area") * level, most.cast("double")))


def schedule_documents(documents: DataFrame, schedules: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """The training order of ``documents`` (doc_id, source, text) under ``schedules`` (source, weights).

    ``weights`` are two or more numbers from 0 on, evenly spread from the start to the end of
    training. Returns one row for each time that a document is read: doc_id, source, size,
    source_size, target, first (words of its source before it), pass, words and position (the moment,
    from 0 to 1), sorted by position. ``words`` is the document's size, or less where its source's
    target ends inside it. Documents that aren't read have one row at the end, without a position.

    A null text has no words. Null is a source like others; a source without a schedule is left out.
    Repeated rows count and are read as often as they occur. The order inside a source is that of a
    hash of doc_id, so that a rerun gives the same order.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "curriculum")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # In a struct, null equals null.
    origin = F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    draw = F.xxhash64("doc_id")
    rows = stored(documents.select("doc_id", origin, size, draw.alias("draw"), F.pmod(draw, F.lit(PARTS)).alias("part")), "sizes")

    parts = rows.groupBy("origin", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("origin").orderBy("part")) - F.col("part_size")
    parts = stored(parts.withColumn("before", before), "parts")
    areas = schedules.select(origin, "weights", _areas("weights").alias("areas"))
    sources = parts.groupBy("origin").agg(F.sum("part_size").alias("source_size")).join(areas, "origin", "left")
    sources = set_targets(stored(sources.withColumn("area", F.coalesce(F.element_at("areas", -1), F.lit(0.0))), "sources"), most_passes)

    within = Window.partitionBy("origin", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum("size").over(within) - F.col("size"))
    placed = placed.join(parts, ["origin", "part"]).join(sources, "origin").withColumn("first", F.col("before") + F.col("within"))

    begin = lambda number: F.col("first") + number * F.col("source_size")
    due = lambda number: F.least(F.col("size"), F.round("target").cast("long") - begin(number))
    read = F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda number: F.struct(number.alias("pass"), due(number).alias("words")))
    times = placed.withColumn("read", F.explode_outer(F.filter(read, lambda one: one["words"] > 0)))
    share = F.try_divide(begin(F.col("read.pass")), F.col("target"))
    order = times.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "first",
        F.col("read.pass").alias("pass"),
        F.coalesce("read.words", F.lit(0)).alias("words"),
        _moment(share * F.col("area")).alias("position"),
    )
    last = [F.col("position").asc_nulls_last(), "doc_id", "pass"]
    return stored(order.repartitionByRange(*last).sortWithinPartitions(*last), "order")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by SCHEDULES takes from each document, sources ranked by name."""
    documents = read_table(spark, data_dir, "documents")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.array(*map(F.lit, weights)) for weights in SCHEDULES])
    schedules = documents.select("source").distinct().withColumn("weights", F.get(weights, rank % len(SCHEDULES)))
    order = schedule_documents(documents, schedules)
    return order.groupBy("doc_id", "source", "first", "size", "source_size", "target").agg(F.sum("words").alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
