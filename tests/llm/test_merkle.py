"""Merkle trees against a plain recursive construction."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import tessel.llm.merkle as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """(root, paths): every node's siblings (left, right) up to the root."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for leaf in held[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            joined.append(sha("".join(run)))
            members.append([leaf for k in range(len(run)) for leaf in held[at + k]])
        nodes, held = joined, members
    return nodes[0], paths


def expected(rows):
    """{doc_id: (leaf, subroot, root, proof, folded root, verified)} for unique doc_ids and copies without capitals."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(*r) for r in groups[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    out = {}
    for source, top in zip(sources, tops):
        for row, path in zip(groups[source], trees[source][1]):
            node = leaf_of(*row[:4], row[4] and row[4].lower())
            for left, right in path + top:
                node = sha(left + node + right)
            out[row[0]] = (leaf_of(*row), trees[source][0], root, sha("".join(a + b for a, b in path + top)), node, node == root)
    return out


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("copy", F.lower("text"))
    rows = [tuple(r) for r in docs.select(M.COLUMNS).collect()]
    got = M.checked_copies(docs, {"text": "copy"}).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r)[1:] for r in got} == expected(rows)


@pytest.mark.parametrize("count", [1, 2, 16, 17, 257, 4096, 4097, 70000])
def test_group_sizes(spark, count):
    nodes = spark.range(count).select(
        F.lit("g").alias("group"), F.sha2(F.col("id").cast("string"), 256).alias("hash"), F.col("id").alias("held")
    )
    got = {r["held"]: r for r in M.tree_leaves(M.tree_blocks(M.ranked(nodes, ["held"]))).collect()}
    root, paths = tree([sha(str(i)) for i in range(count)])
    assert len(got) == count and {r["root"] for r in got.values()} == {root}
    assert all([tuple(s) for s in got[i]["path"]] == paths[i] for i in range(0, count, max(1, count // 500)))


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "en", 0, ""), (3, "é", None, 9, "Ä A" * 30000), (4, "a", "x", 1, "T"), (5, None, "en", 1, "T")]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, schema).withColumns({"group": F.lit(1), "size": F.lit("x"), "root": F.lower("text")})
    assert {r[0]: tuple(r)[1:] for r in M.checked_copies(docs, {"text": "root"}).collect()} == expected(rows)
    again = spark.createDataFrame([*rows, rows[3], (4, "a", "x", 1, "other"), (None, "a", "x", 1, "T")], schema)
    found = M.merkle_manifest(again).withColumn("folded", M.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 8 and all(r["folded"] == r["root"] for r in found)
    assert M.merkle_manifest(spark.createDataFrame([], schema)).count() == 0
