"""Dense ids, keep-first dedup and key checks, including a hot key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessel.operators.keys import absent_from, assign_ids, keep_first, orphans, repeated_keys


def test_ids_follow_order_for_any_bucket_width(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"), (F.col("id") % 3).alias("g"))
    want = df.withColumn("want", F.row_number().over(Window.orderBy("g", "seq")) + 10)
    for width in (1, 13, 1 << 20):
        got, n = assign_ids(want, ["g", "seq"], 10, bucket_width=width)
        assert n == 5000
        assert got.where(F.col("id") != F.col("want")).count() == 0


def test_keep_first_with_a_hot_key(spark):
    rows = [(1 if i % 3 else 2, i, i * 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, seq long, v long").repartition(7)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], ["seq"]).collect())
    assert got == [(1, 1, 10), (2, 0, 0)]


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("x", 3, "c")], "k string, seq long, v string")
    got = sorted((r["k"] or "", r["v"]) for r in keep_first(df, ["k"], ["seq"]).collect())
    assert got == [("", "a"), ("x", "c")]


def test_repeated_orphan_and_absent(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in repeated_keys(df, ["k"]).collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    child = spark.createDataFrame([(1, "a"), (2, "A"), (3, None)], "id long, ref string")
    assert [r["id"] for r in orphans(child, parent, "ref", "k").collect()] == [2]
    stored = spark.createDataFrame([("a", None)], "x string, y string")
    batch = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    assert [tuple(r) for r in absent_from(batch, stored, ["x", "y"]).collect()] == [("a", "b")]


def test_double_sums_do_not_depend_on_partitioning(spark):
    from tessel.operators.analytics import column_stats

    values = [0.1 * i + 1e-9 * (i % 7) for i in range(1, 5000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    sums = {column_stats(df.repartition(n), "x").collect()[0]["x_sum"] for n in (1, 3, 17)}
    assert len(sums) == 1
    big = spark.createDataFrame([(1e30,), (1.0,)], "x double")
    assert column_stats(big, "x").collect()[0]["x_sum"] == 1e30


def test_rows_are_numbered_without_moving_them_to_the_offsets(spark):
    numbered, _ = assign_ids(spark.createDataFrame([(5,), (3,)], "seq long"), ["seq"])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
