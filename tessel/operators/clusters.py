"""Connected groups of rows that share a key value, followed transitively.

Rows are linked when they hold the same value of any of several key column
sets.  The components of that relation are found by label propagation on
the bipartite graph of rows and key values.  Every row starts with its own
id as label; in each round a key value takes the smallest label of its rows
and offers it to the rows and to the rows' present labels (hooking), and
every row then takes its label's label (pointer jumping).  Groups of labels
merge as wholes, so the rounds grow with the logarithm of the longest chain
and not with its length.
Every round is a few aggregates and joins, never a pairing of rows, so a key
held by a third of all rows costs one partial aggregate per partition
rather than a quadratic number of pairs.  Each round's labels are
checkpointed to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.session import checkpoint_root


def memberships(df: DataFrame, id_col: str, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """(id, key) for every row and key set whose columns are all non-null.

    Key values of different sets never meet: each key is a struct tagged
    with its set's position.
    """
    out: DataFrame | None = None
    for pos, cols in enumerate(key_sets):
        present = None
        for c in cols:
            cond = F.col(c).isNotNull()
            present = cond if present is None else present & cond
        values = [F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(cols)]
        keyed = df.where(present).select(
            F.col(id_col).alias("id"), F.struct(F.lit(pos).alias("set"), *values).alias("key")
        )
        keyed = keyed.select("id", F.to_json("key").alias("key"))
        out = keyed if out is None else out.unionByName(keyed)
    if out is None:
        raise ValueError("no key sets given")
    return out


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) with the smallest id of each id's component.

    ``links`` holds (id, key) rows; ids that share a key are connected.  It
    is read once per round, so pass a checkpointed or stored table.
    """
    checkpoint_root(links.sparkSession)
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        key_min = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        offers = links.join(key_min, "key").groupBy("id").agg(F.min("key_label").alias("offer")).join(labels, "id")
        hooked = (
            offers.select("id", "offer", F.col("label").alias("old"))
            .unionByName(offers.select(F.col("label").alias("id"), "offer", F.lit(None).cast(labels.schema["id"].dataType).alias("old")))
            .groupBy("id")
            .agg(F.min("offer").alias("label"), F.min("old").alias("old"))
            .checkpoint()
        )
        hop = hooked.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        new = (
            hooked.join(hop, "label")
            .select("id", F.col("hop").alias("label"), (F.col("hop") < F.col("old")).alias("moved"))
            .checkpoint()
        )
        labels = new.select("id", "label")
        if new.where("moved").isEmpty():
            return labels


def connected_groups(df: DataFrame, id_col: str, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """(id, cluster_id) for rows linked to at least one other row.

    ``cluster_id`` is the smallest id of the row's component.
    """
    checkpoint_root(df.sparkSession)
    member = memberships(df, id_col, key_sets).distinct()
    shared = member.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    labels = component_labels(member.join(shared, "key").checkpoint())
    return labels.select(F.col("id").alias(id_col), F.col("label").alias("cluster_id"))
