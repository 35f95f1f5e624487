"""Connected components of a link table, without any component in one task or on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.session import new_run_dir


def label_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Every id points to the smallest one that it knows, and in turn its neighbours learn of that one
    and of each other's. A round halves the way to the smallest id; each is stored, so that a lost
    executor costs one round at most. Rounds are stored in ``folder``, or in a new one.
    """
    spark = links.sparkSession
    folder = folder or new_run_dir(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    down = lambda edges: edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, number = stored(down(links), "links"), 0
    while True:
        # Larger neighbours of an id are told its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(down(wide), f"large-{number}")
        # Smaller neighbours of an id, and the id itself, are told the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        near = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        edges = stored(down(near), f"small-{number}")
        number += 1
        # Done when every id has one smaller neighbour, which has none itself.
        chained = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if not chained and not edges.groupBy("a").count().where("count > 1").limit(1).count():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
