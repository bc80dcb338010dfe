"""Merkle manifest of a dataset: one root hash, and for each document a proof that leads to it.

A document's leaf is a hash of its columns.  Leaves are ordered within their group, and
while several nodes remain, every 16 consecutive ones become one; the groups' roots form
a tree of the same kind.

The digits of a leaf's rank in base 16 name its place at each level.  Grouping by all but
the last digit nests 16 leaves in their parent, grouping by all but the last two nests the
parents, and so on up to blocks of 4,096.  A block thus holds its whole subtree in one
row, and one transform over it gives all its leaves their siblings.  The blocks are the
leaves of the next such tree, so that no row grows with the dataset.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessel.llm.text import stored

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
NO_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values: ``-`` for a null, else the length in bytes, ``:`` and the value as text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path of (left, right) sibling hashes."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``rank`` within ``group``, from 0, and the group's ``size``.

    Ranges of the order are numbered apart and shifted by the sizes of those before
    them, so that a large group is spread over many tasks.
    """
    placed = nodes.repartitionByRange("group", *order).withColumn("part", F.spark_partition_id())
    placed = stored(placed, "merkle-ranges")
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "group", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(group).alias("size")
    )
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))
    return placed.withColumn("place", place).join(sizes, ["group", "part"]).select(
        "group", (F.col("before") + F.col("place") - 1).alias("rank"), "size", "hash", "held"
    )


def rolled_up(nodes: DataFrame) -> DataFrame:
    """(group, block, size, hash, nodes): ranked nodes, nested in blocks of up to 4,096."""
    digit = lambda level: (F.floor(F.col("rank") / FAN**level) % FAN).cast("int").alias(f"d{level}")
    tree = nodes.select(
        "group", F.floor(F.col("rank") / BLOCK).alias("block"), "size", *map(digit, range(1, LEVELS)),
        F.struct(digit(0).alias("digit"), "hash", "held").alias("node"),
    ).repartition("group", "block")
    for level in range(LEVELS):
        above = [f"d{k}" for k in range(level + 1, LEVELS)]
        tree = tree.groupBy("group", "block", "size", *above).agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        # A level without several nodes left in the group adds no hash.
        joined = F.sha2(F.array_join("nodes.hash", ""), 256)
        tree = tree.withColumn("hash", F.when(F.col("size") > FAN**level, joined).otherwise(F.col("nodes")[0]["hash"]))
        if above:
            node = F.struct(F.col(above[0]).alias("digit"), "hash", "nodes").alias("node")
            tree = tree.select("group", "block", "size", *above[1:], node)
    return tree


def tree_blocks(nodes: DataFrame) -> DataFrame:
    """The blocks of ranked ``nodes`` with the ``path`` from each to its group's ``root``."""
    blocks = stored(rolled_up(nodes), "merkle-blocks")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.withColumns({"path": F.array().cast(NO_PATH), "root": F.col("hash")})
    next_nodes = blocks.select(
        "group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash", F.col("block").alias("held")
    )
    above = tree_leaves(tree_blocks(next_nodes)).select("group", F.col("held").alias("block"), "path", "root")
    return blocks.join(above, ["group", "block"])


def tree_leaves(blocks: DataFrame) -> DataFrame:
    """Each node of the blocks with its whole path, and the blocks' other columns."""

    def beside(nodes: Column, node: Column) -> Column:
        side = lambda keep: F.array_join(F.transform(F.filter(nodes, keep), lambda n: n["hash"]), "")
        return F.struct(
            side(lambda n: n["digit"] < node["digit"]).alias("left"), side(lambda n: n["digit"] > node["digit"]).alias("right")
        )

    def leaves(nodes: Column, level: int, above: list[Column]) -> Column:
        if level == 0:
            return F.transform(nodes, lambda n: F.struct(n["hash"].alias("hash"), n["held"].alias("held"), F.array(beside(nodes, n), *above).alias("near")))
        return F.flatten(F.transform(nodes, lambda n: leaves(n["nodes"], level - 1, [beside(nodes, n), *above])))

    levels = sum((F.col("size") > FAN**level).cast("int") for level in range(LEVELS))
    others = [c for c in blocks.columns if c not in ("block", "size", "hash", "nodes", "path")]
    found = blocks.select(*others, "path", levels.alias("levels"), F.explode(leaves(F.col("nodes"), LEVELS - 1, [])).alias("leaf"))
    return found.select(*others, "leaf.hash", "leaf.held", F.concat(F.slice("leaf.near", F.lit(1), F.col("levels")), "path").alias("path"))


def merkle_manifest(docs: DataFrame, columns: list[str] = COLUMNS, also: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path) and the values ``also`` for each row of ``docs``.

    ``columns`` go into the leaf.  Leaves are grouped by ``source``, null ones first, and
    ordered by ``doc_id``, rows that repeat one by their leaf.  ``path`` holds the
    siblings' hashes on either side, level by level from the leaf to the root.
    """
    also = also or {}
    held = F.struct("doc_id", *(value.alias(name) for name, value in also.items()))
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(group.alias("group"), leaf_hash([F.col(c) for c in columns]).alias("hash"), held.alias("held"), F.col("doc_id").alias("place"))
    blocks = tree_blocks(ranked(stored(leaves, "merkle-leaves"), ["place", "hash"]))
    groups = blocks.where("block = 0").select(F.lit("").alias("group"), F.col("root").alias("hash"), F.col("group").alias("held"))
    top = tree_leaves(tree_blocks(ranked(groups, ["held"]))).select(F.col("held").alias("group"), F.col("path").alias("rest"), F.col("root").alias("top"))
    whole = blocks.withColumnRenamed("root", "subroot").join(top, "group").withColumn("path", F.concat("path", "rest"))
    return tree_leaves(whole.drop("rest")).select(
        "held.doc_id", F.col("hash").alias("leaf"), "subroot", F.col("top").alias("root"), "path", *(f"held.{name}" for name in also)
    )


def checked_copies(docs: DataFrame, copied: dict[str, str], columns: list[str] = COLUMNS) -> DataFrame:
    """Prove each document of ``docs`` from a copy of it: does the copy lead to the root of the originals?

    ``copied`` names the columns that hold a copy's values, by the columns that they
    are copies of; other values are taken from the original.
    """
    copy = leaf_hash([F.col(copied.get(c, c)) for c in columns])
    manifest = merkle_manifest(docs, columns, {"copy": copy})
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("copy"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
