"""The versioned table store: appends, snapshots, bookkeeping and racing writers."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tessel.sources.tables import TableStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows(store, name):
    return sorted(tuple(r) for r in store.read(name, SCHEMA).collect())


def test_empty_table_reads_with_its_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t", SCHEMA).count() == 0
    assert store.current("t").version == 0
    store.ensure("t", SCHEMA)
    assert store.current("t").version == 1 and store.ensure("t", SCHEMA).version == 1


def test_append_replace_and_bookkeeping(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([(1, "a")], SCHEMA), high_water=1, loaded_files=["f1"])
    store.append("t", spark.createDataFrame([(2, "b")], SCHEMA), high_water=2, loaded_files=["f2"],
                 progress={"last_seq": 9})
    assert rows(store, "t") == [(1, "a"), (2, "b")]
    fresh = TableStore(spark, str(tmp_path))
    c = fresh.current("t")
    assert (c.version, c.high_water, c.loaded_files, c.progress) == (2, 2, ("f1", "f2"), {"last_seq": 9})
    fresh.replace("t", spark.createDataFrame([(3, "c")], SCHEMA))
    assert rows(fresh, "t") == [(3, "c")]
    assert fresh.current("t").high_water == 2


def test_racing_writer_fails_instead_of_overwriting(spark, tmp_path):
    one, two = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    one.append("t", spark.createDataFrame([(1, "a")], SCHEMA))
    two.current("t")
    one.append("t", spark.createDataFrame([(2, "b")], SCHEMA))
    with pytest.raises(Exception):
        two.append("t", spark.createDataFrame([(3, "c")], SCHEMA))
    assert rows(TableStore(spark, str(tmp_path)), "t") == [(1, "a"), (2, "b")]


def test_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.createDataFrame([(2, "b")], SCHEMA).selectExpr("k", "raise_error('boom') as v")
    with pytest.raises(Exception):
        store.append("t", bad)
    assert rows(TableStore(spark, str(tmp_path)), "t") == [(1, "a")]


def test_bucket_replacement_keeps_other_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], SCHEMA).selectExpr("*", "cast(k % 3 as int) b")
    store.replace_buckets("t", df, "b", range(3))
    new = spark.createDataFrame([(100, "x")], SCHEMA).selectExpr("*", "1 as b")
    store.replace_buckets("t", new, "b", [1])
    got = rows(store, "t")
    assert got == sorted([(i, str(i)) for i in range(10) if i % 3 != 1] + [(100, "x")])
    assert sorted(r[0] for r in store.read_buckets("t", [1], SCHEMA).collect()) == [100]


def test_a_record_cut_off_by_a_stop_blocks_nobody(spark, tmp_path):
    from tessel.sources.tables import TableStore

    rows = spark.range(3).toDF("id")
    TableStore(spark, str(tmp_path)).append("t", rows)
    (tmp_path / "t" / "_log" / ".0123").write_text('{"version": 2, "par')
    TableStore(spark, str(tmp_path)).append("t", rows)
    assert TableStore(spark, str(tmp_path)).current("t").version == 2


def test_sums_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from tessel.operators.analytics import exact_sum

    values = spark.range(3000).select((F.col("id") * 0.1 + F.when(F.col("id") % 7 == 0, 1e9).otherwise(0.3)).alias("x"))
    assert len({values.repartition(n).agg(exact_sum(F.col("x"))).collect()[0][0] for n in (1, 3, 7, 16)}) == 1
