"""A Merkle manifest of a dataset: one root for all rows, proofs for each, and versions that share nodes.

The tree is persistent: a changed leaf makes a version that copies only the leaf's ancestors and
shares every other node with the tree as it was. Leaves stand in blocks of equal height; a task
holds one block. The blocks' roots are leaves of the next blocks, up to the root; on the way back
down, each block learns the siblings above it, with which its versions go on to their own roots.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.places import number_rows
from clickcredit.session import new_run_dir

#: Levels of nodes in a block, which has at most two to the power of this many leaves.
HEIGHT = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """Hexadecimal SHA-256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, or a dash for null."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def grow(leaves: list[str], total: int) -> list[list[str]]:
    """Levels of a block from its leaves to its root, in a tree that has ``total`` nodes beside them."""
    levels = [leaves]
    for _ in range(min(HEIGHT, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[at : at + 2]) for at in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The sibling on each level above leaf ``at``, marked by its side; empty where there is none."""
    found = []
    for level in levels[:-1]:
        beside = at ^ 1
        found.append(("<" if beside < at else ">") + level[beside] if beside < len(level) else "")
        at >>= 1
    return found


def copy_path(leaf: str, path: Iterable[str]) -> list[str]:
    """The nodes that a version with this leaf has for its own: the leaf and its ancestors."""
    nodes = [leaf]
    for sibling in path:
        left, right = (sibling[1:], nodes[-1]) if sibling[:1] == "<" else (nodes[-1], sibling[1:])
        nodes.append(digest(left, right))
    return nodes


def _block() -> Column:
    return F.shiftright("place", HEIGHT)


def _blocks_above(nodes: DataFrame) -> DataFrame:
    """The roots of the blocks of ``nodes`` (tree, place, total, digest), as nodes of the next blocks."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        root = grow(rows.sort_values("place")["digest"].tolist(), total)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total >> HEIGHT)], "digest": [root]})

    grouped = nodes.select("tree", "place", "total", "digest", _block().alias("block")).groupBy("tree", "block")
    return grouped.applyInPandas(reduce, "tree string, place long, total long, digest string")


def _climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` and the stored levels of blocks above them; in the last, each tree has one node."""
    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        path = f"{folder}/{len(levels)}"
        _blocks_above(levels[-1]).write.parquet(path)
        levels.append(nodes.sparkSession.read.parquet(path))
    return levels


def _paths(rows: pd.DataFrame, block: pd.DataFrame) -> list[list[str]]:
    """The siblings of each row of a block, by place, from its own level up to the root."""
    levels, upper = grow(rows["digest"].tolist(), int(rows["total"].iloc[0])), list(block["path"].iloc[0])
    return [siblings(levels, at) + upper for at in range(len(rows))]


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, path, roots) of each node, from the same of the blocks' roots in ``above``."""

    def extend(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        roots = [block["roots"].iloc[0]] * len(rows)
        return pd.DataFrame({"tree": rows["tree"].values, "place": rows["place"].values, "path": _paths(rows, block), "roots": roots})

    return _with_blocks(nodes, above).applyInPandas(extend, "tree string, place long, path array<string>, roots array<string>")


def _with_blocks(nodes: DataFrame, above: DataFrame):
    """``nodes`` in blocks, each beside what ``above`` knows of the block's root."""
    blocks = above.select("tree", F.col("place").alias("block"), "path", "roots")
    return nodes.withColumn("block", _block()).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))


def build_manifest(rows: DataFrame) -> DataFrame:
    """Root, proof and version of each row of ``rows`` (key long, part string, digest, changed).

    Each part is a tree of its rows by ascending key (null first; equal keys by digest). The trees'
    roots, by part in order of bytes with null first, are the leaves of the whole tree. A node is the
    digest of two consecutive ones below it, or of one that has no partner; a single leaf is its
    tree's root itself. ``changed`` is the digest that a row would have after a change, else null.

    Returns key, digest, subroot (of its part), root, proof (digest of all siblings from the leaf to
    the root), folded (the root that the row, as changed or else as it is, gives with these siblings)
    and copied: the nodes that the version with the changed row doesn't share, from the leaf to that
    version's root; null without a change. Repeated rows are leaves of their own.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    leaves = number_rows(rows.select("key", tree.alias("tree"), "digest", "changed"), "tree", "key", "digest")
    leaves.withColumn("key", F.col("key").cast("string")).write.parquet(f"{folder}/leaves")
    levels = _climb(spark.read.parquet(f"{folder}/leaves"), f"{folder}/parts")

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    number_rows(subroots, "tree", "part").write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    tops = _climb(subroots, f"{folder}/top")

    none = F.array().cast("array<string>")
    above = tops[-1].select("tree", "place", none.alias("path"), F.array("digest").alias("roots"))
    for nodes in tops[-2::-1]:
        above = _descend(nodes, above)
    named = subroots.select("place", F.col("part").alias("tree"), "digest")
    above = above.select("place", "path", "roots").join(named, "place").select(
        "tree", F.lit(0).cast("long").alias("place"), "path", F.concat(F.array("digest"), "roots").alias("roots")
    )
    for nodes in levels[-2:0:-1]:
        above = _descend(nodes, above)

    def prove(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        paths = _paths(rows, block)
        proofs = [digest(*[sibling[1:] for sibling in path]) for path in paths]
        nodes = [copy_path(changed or own, path) for changed, own, path in zip(rows["changed"], rows["digest"], paths)]
        folded, copied = [each[-1] for each in nodes], [each if changed else None for changed, each in zip(rows["changed"], nodes)]
        subroot, root = block["roots"].iloc[0]
        found = {"digest": rows["digest"].values, "subroot": subroot, "root": root, "proof": proofs, "folded": folded, "copied": copied}
        return pd.DataFrame({"key": rows["key"].values, **found})

    proven = _with_blocks(levels[0], above).applyInPandas(
        prove, "key string, digest string, subroot string, root string, proof string, folded string, copied array<string>"
    )
    return proven.withColumn("key", F.col("key").cast("long"))


def verify_documents(documents: DataFrame) -> DataFrame:
    """The manifest of ``documents`` by language, and whether each document still fits it.

    ``altered`` is a struct of a document's FIELDS as they are found now, or null where nothing is to
    be compared. Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (what the altered row, or
    else the row itself, gives with its siblings) and verified (whether both roots are equal).
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("key"),
        F.col("lang").alias("part"),
        row_digest(*[F.col(name) for name in FIELDS]).alias("digest"),
        F.when(F.col("altered").isNotNull(), row_digest(*[F.col(f"altered.{name}") for name in FIELDS])).alias("changed"),
    )
    return build_manifest(rows).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
