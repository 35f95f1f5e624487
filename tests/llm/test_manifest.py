"""The manifest's digests against a tree built whole in memory, with blocks of a few leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import manifest

SCHEMA = "key long, part string, digest string, changed string"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """(root, siblings of each node in order of levels, with the side that each stands on)."""
    paths, members = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for at in range(0, len(nodes), 2):
            run = nodes[at : at + 2]
            for side, own in enumerate(members[at : at + 2]):
                for leaf in own:
                    paths[leaf].append((side, run[1 - side]) if len(run) == 2 else (0, ""))
            above.append(sha(*run))
            owners.append(sum(members[at : at + 2], []))
        nodes, members = above, owners
    return nodes[0], paths


def climb(leaf, path):
    for side, sibling in path:
        leaf = sha(sibling, leaf) if side else sha(leaf, sibling)
    return leaf


@pytest.mark.parametrize("height", [1, 2, 10])
def test_equals_a_tree_built_in_memory(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    sizes = {None: 1, "": 2, "de": 5, "en": 23, "fr": 8}
    rows, number = [], 0
    for part, size in sizes.items():
        for _ in range(size):
            number += 37 if number % 2 else 10**17
            rows.append((number, part, sha(str(number)), sha("changed", str(number)) if number % 3 == 0 else None))
    found = {row["key"]: row for row in manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()}
    parts = {part: fold([row[2] for row in rows if row[1] == part]) for part in sizes}
    root, tops = fold([parts[part][0] for part in sizes])
    assert len(found) == len(rows)
    for part, top in zip(sizes, tops):
        for row, path in zip([row for row in rows if row[1] == part], parts[part][1]):
            got, path = found[row[0]], path + top
            assert (got["digest"], got["subroot"], got["root"]) == (row[2], parts[part][0], root)
            assert got["proof"] == sha(*[sibling for _, sibling in path])
            assert (got["copied"] or [None])[-1] == (climb(row[3], path) if row[3] else None)
            assert got["folded"] == climb(row[3] or row[2], path)


def test_nulls_repeated_rows_and_an_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, sha("a"), None), (5, None, sha("b"), None), (5, None, sha("b"), None)]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(row["digest"] for row in found) == sorted(row[2] for row in rows)
    assert {row["root"] for row in found} == {sha(sha(sha("a"), sha("b")), sha(sha("b")))}


def test_values_and_their_bounds_count(spark):
    rows = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (1, "-", "")], "a long, b string, c string")
    found = [row[0] for row in rows.select(manifest.row_digest(*[rows[name] for name in rows.columns])).collect()]
    assert found == [sha("1:12:ab1:c"), sha("1:11:a2:bc"), sha("1:1-2:é"), sha("1:11:-0:")]


def test_documents_fail_only_where_changed(clashing):
    texts = {key: "word " * (key % 5) for key in range(60)} | {60: None, 61: "long " * 300_000}
    documents = clashing(texts)
    now = F.struct("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 9 == 0, "other").otherwise(F.col("text")).alias("text"))
    found = manifest.verify_documents(documents.withColumn("altered", F.when(F.col("doc_id") % 3 == 0, now))).collect()
    assert len(found) == 62 and {row["doc_id"] for row in found if not row["verified"]} == {key for key in texts if key % 9 == 0}
