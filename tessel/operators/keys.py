"""Keys: dense ids, uniqueness and reference checks, keep-first dedup, insert-if-absent.

Dense ids follow arrival order.  A global ``row_number`` would pull every row
into one task, so ``assign_ids`` cuts the ordering key into fixed-width
buckets instead.  The key is unique, hence a bucket of width ``W`` holds at
most ``W`` rows whatever the data's skew.  One small aggregate counts the
rows per bucket, a running sum over those counts gives each bucket its
offset, and the id is that offset plus the row's position inside its bucket,
a window per bucket that Spark runs in parallel.
The plan is deterministic, so a task that is recomputed after an executor
loss produces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.session import checkpoint_root

BUCKET_WIDTH = 1 << 20


def assign_ids(
    df: DataFrame,
    order: Sequence[str],
    start: int = 0,
    id_col: str = "id",
    bucket_width: int = BUCKET_WIDTH,
    materialize: bool = False,
) -> tuple[DataFrame, int]:
    """Number rows ``start + 1, start + 2, ...`` in the order of ``order``.

    ``order`` lists group columns followed by one unique whole-number key
    (for example ``["source_rank", "seq"]``); together they must be unique.
    The bucket counts, one row per ``bucket_width`` keys, are the only thing
    that reaches the driver.  Returns the numbered rows and their count, so
    the caller can store the new high-water mark ``start + count``.

    ``materialize`` checkpoints the input first, for inputs that are costly
    to compute, since the counts and the numbering both read it.
    """
    *groups, key = list(order)
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    bucket_cols = [*groups, "_bucket"]
    data = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(bucket_width)))
    counts = data.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n")).collect()
    counts.sort(key=lambda r: tuple(r[c] for c in bucket_cols))
    rows, running = [], 0
    for r in counts:
        rows.append((*[r[c] for c in bucket_cols], running))
        running += r["_n"]
    schema = T.StructType(
        [data.schema[c] for c in groups]
        + [T.StructField("_bucket", T.LongType()), T.StructField("_offset", T.LongType())]
    )
    offsets = df.sparkSession.createDataFrame(rows, schema)
    within = Window.partitionBy(*bucket_cols).orderBy(key)
    out = data.join(F.broadcast(offsets), bucket_cols).withColumn(
        id_col, F.lit(start) + F.col("_offset") + F.row_number().over(within)
    )
    return out.drop("_bucket", "_offset"), running


def with_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str], position: str = "position") -> DataFrame:
    """Number the rows of each group from 0 in the order of ``order``; no group column is null.

    Ranges of the order are numbered apart, then shifted by the sizes of those before
    them, so that a group may hold most of the rows.
    """
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*groups, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    return placed.withColumn("_place", place).join(before, [*groups, "_part"]).select(
        *df.columns, (F.col("_before") + F.col("_place") - 1).alias(position)
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that comes first in ``order``.

    Uses ``min`` over a struct led by the ordering columns, a hash aggregate
    with map-side partial aggregation, so a key holding a third of all rows
    still sends only one partial row per input partition to the reducers.
    Null keys compare equal, as in a grouping.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_first")
    agg = df.groupBy(*keys).agg(packed)
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *others]]).select(*df.columns)


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Non-null key values held by more than one row, with their row count."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key exactly."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("_pk"), "left_anti"
    )


def absent_from(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``stored`` (null-safe match)."""
    stored_keys = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
    cond: Column | None = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return batch.join(stored_keys, cond, "left_anti")


def union_sources(frames: Sequence[DataFrame], rank_col: str = "source_rank") -> DataFrame:
    """Concatenate sources with different columns, tagging each with its rank.

    The rank leads the arrival order, so rows of an earlier source sort before
    every row of a later one.  Duplicates are kept.
    """
    out: DataFrame | None = None
    for rank, frame in enumerate(frames):
        tagged = frame.withColumn(rank_col, F.lit(rank))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources given")
    return out
