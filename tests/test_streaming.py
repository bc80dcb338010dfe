"""Streaming jobs over tables delivered as several files, against their batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessel.plans import music, reviews
from tessel.sources.tables import TableStore
from tessel.streaming import counters, ingest


def split_table(spark, src_dir, name, feed, cuts):
    """Write a table as several files ``<name>_<i>.parquet`` in seq ranges, oldest first."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    bounds = [0, *cuts, 10**12]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        out = feed.parent / f"{name}-{i}"
        part_rows = df.where((F.col("seq") > lo) & (F.col("seq") <= hi))
        part_rows.coalesce(1).write.parquet(str(out))
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        target = feed / f"{name}_{i}.parquet"
        os.link(out / part, target)
        # A file stream delivers files in modification-time order; make it the seq order.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def feed(tmp_path):
    path = tmp_path / "feed"
    os.makedirs(path)
    return path


def test_review_stream_equals_batch_load(spark, sf0001, feed, tmp_path):
    split_table(spark, sf0001, "reviews", feed, [100, 300])
    store = TableStore(spark, str(tmp_path / "s"))
    got = ingest.stream_ingest_reviews(spark, str(feed), store, files_per_batch=1)
    want = reviews.load_reviews(spark, sf0001, TableStore(spark, str(tmp_path / "b")))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    again = ingest.stream_ingest_reviews(spark, str(feed), store, files_per_batch=1)
    assert again.count() == want.count()


def test_review_stream_skips_files_loaded_before(spark, sf0001, feed, tmp_path):
    split_table(spark, sf0001, "reviews", feed, [100])
    store = TableStore(spark, str(tmp_path / "s"))
    raw = spark.read.parquet(f"{sf0001}/reviews.parquet")
    reviews.load_review_files(store, raw)
    assert ingest.stream_ingest_reviews(spark, str(feed), store, files_per_batch=1).count() == raw.count()


def test_track_stream_equals_batch_catalogue(spark, sf0001, feed, tmp_path):
    split_table(spark, sf0001, "track_blocks", feed, [120])
    split_table(spark, sf0001, "track_records", feed, [60, 200])
    got = ingest.stream_ingest_tracks(spark, str(feed), TableStore(spark, str(tmp_path / "s")), files_per_batch=1)
    want = music.catalogue(*music._inputs(spark, sf0001))
    cols = music.MUSIC_COLUMNS[1:]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(
        tuple(r[c] for c in cols) for r in want.collect())
    assert got.select("id").distinct().count() == got.count()


def test_method_counts_stream(spark, sf0001, feed, tmp_path):
    split_table(spark, sf0001, "product_updates", feed, [500, 1500])
    got = counters.stream_update_method_counts(spark, str(feed), TableStore(spark, str(tmp_path / "s")), 1)
    log = spark.read.parquet(os.path.join(sf0001, "product_updates.parquet"))
    want = log.groupBy("method").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_hourly_volume_stream_keeps_late_commands(spark, sf0001, feed, tmp_path):
    split_table(spark, sf0001, "product_updates", feed, [700, 1400])
    got = counters.stream_hourly_update_volume(spark, str(feed), TableStore(spark, str(tmp_path / "s")), 1)
    log = spark.read.parquet(os.path.join(sf0001, "product_updates.parquet")).where("logged_at is not null")
    want = log.groupBy(F.date_trunc("hour", "logged_at").alias("h")).count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_compacted_logs_give_the_same_results(spark, sf0001, feed, tmp_path):
    from tessel.streaming.common import UpsertLog

    split_table(spark, sf0001, "track_blocks", feed, [60, 120, 180])
    split_table(spark, sf0001, "track_records", feed, [60, 120, 180])
    store = TableStore(spark, str(tmp_path / "s"))
    got = ingest.stream_ingest_tracks(spark, str(feed), store, files_per_batch=1, compact_every=2)
    assert len(store.current("catalogue").parts) < 4
    want = music.catalogue(*music._inputs(spark, sf0001))
    cols = music.MUSIC_COLUMNS[1:]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(
        tuple(r[c] for c in cols) for r in want.collect())
    sink = UpsertLog(TableStore(spark, str(tmp_path / "u")), "counts", ["k"], compact_every=2)
    for i in range(5):
        sink(spark.createDataFrame([("a", i), ("b", 10 * i)], "k string, n long"), i)
    current = sorted(tuple(r) for r in sink.current(spark.createDataFrame([], "k string, n long").schema).collect())
    assert current == [("a", 4), ("b", 40)]


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    from tessel.streaming import counters

    spark.read.parquet(f"{sf0001}/product_updates.parquet").repartition(3).write.parquet(f"{tmp_path}/product_updates.parquet")
    got = counters.stream_update_method_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, counters.stream_update_method_counts(spark, sf0001).collect())) != []


def test_replay_loads_products_once_after_a_stop(spark, sf0001, tmp_path):
    from tessel.plans.common import raw_table
    from tessel.plans.products import load_products_into
    from tessel.schemas import PRODUCTS_DATA
    from tessel.sources.tables import TableStore
    from tessel.streaming import replay

    whole = sorted(map(str, replay.stream_replay_product_updates(spark, sf0001, TableStore(spark, f"{tmp_path}/whole")).collect()))
    stopped = TableStore(spark, f"{tmp_path}/ensured")
    stopped.ensure("products_data", PRODUCTS_DATA)
    loaded = TableStore(spark, f"{tmp_path}/loaded")
    load_products_into(loaded, raw_table(spark, sf0001, "product_rows"))
    for store in (stopped, loaded):
        assert sorted(map(str, replay.stream_replay_product_updates(spark, sf0001, store).collect())) == whole
