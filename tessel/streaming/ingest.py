"""Continuous loads: review files and the two music sources as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.operators.keys import assign_ids, keep_first
from tessel.plans import music, reviews
from tessel.plans.common import run_store, source_files_in_order, without_files
from tessel.schemas import MUSIC_DATA, PROPERTY_REVIEWS
from tessel.sources.tables import TableStore
from tessel.streaming.common import run_to_end, table_stream

REVIEW_LINES = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["name", "rating", "convenience", "security", "functionality",
                                                   "comment"]]
)
TEXT_ROWS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("block", T.StringType())]
)
RECORD_ROWS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("record", T.StringType())]
)
CATALOGUE = T.StructType(list(MUSIC_DATA.fields) + [
    T.StructField("source_rank", T.IntegerType()), T.StructField("seq", T.LongType())
])


def review_batch_loader(store: TableStore):
    """foreachBatch handler: load each batch as one commit, with its number.

    A batch that was committed before is skipped, and so are files that were loaded
    before the stream began.  The lines of one file may come in several batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = store.current("property_reviews")
        if base.progress.get("batch", -1) >= batch_id:
            return
        before = base.progress.get("loaded_before", list(base.loaded_files))
        rows = without_files(batch, before)
        files = source_files_in_order(rows)
        if files:
            reviews.load_reviews_into(store, rows, files, {"batch": batch_id, "loaded_before": before})

    return handle


def stream_ingest_reviews(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Load review files as they arrive; return the table after the stream."""
    target = run_store(spark, "review-stream", store)
    target.ensure("property_reviews", PROPERTY_REVIEWS)
    stream = table_stream(spark, data_dir, "reviews", REVIEW_LINES, files_per_batch)
    run_to_end(stream, review_batch_loader(target), f"{target.root}/_stream_checkpoint")
    return target.read("property_reviews", PROPERTY_REVIEWS)


COMPACT_EVERY = 32


def append_tracks(store: TableStore, incoming: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Append a batch's candidate rows, each with a fresh unique id.

    The table keeps every candidate; the catalogue is its first row per key
    (``current_tracks``), so a batch costs its own size, not the table's.
    A batch that was already committed is skipped.  Every ``compact_every``
    versions the candidates are replaced by the winners alone.
    """
    base = store.ensure("catalogue", CATALOGUE)
    if base.progress.get("batch", -1) >= batch_id:
        return
    first = keep_first(music.has_track_key(incoming), music.TRACK_KEYS, ["source_rank", "seq"])
    numbered, n = assign_ids(first, ["source_rank", "seq"], base.high_water, materialize=True)
    done = store.append("catalogue", numbered.select(*CATALOGUE.fieldNames()), high_water=base.high_water + n,
                        progress={"batch": batch_id}, expect_version=base.version)
    if compact_every and done.version % compact_every == 0:
        compact_tracks(store)


def compact_tracks(store: TableStore) -> None:
    """Rewrite the candidate table as its winners, one row per key."""
    rows = store.read("catalogue", CATALOGUE)
    winners = keep_first(rows, music.TRACK_KEYS, ["source_rank", "seq"]).select(*CATALOGUE.fieldNames())
    store.replace("catalogue", winners.checkpoint())


def current_tracks(store: TableStore) -> DataFrame:
    """The catalogue: per (artist, song, year) the candidate with the lowest (source_rank, seq)."""
    rows = store.read("catalogue", CATALOGUE)
    return keep_first(rows, music.TRACK_KEYS, ["source_rank", "seq"]).select(*MUSIC_DATA.fieldNames())


def track_batch_merger(store: TableStore, compact_every: int = COMPACT_EVERY):
    """foreachBatch handler for the unioned music stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = batch.where(F.col("kind") == "block").select("seq", F.col("payload").alias("block"))
        records = batch.where(F.col("kind") == "record").select("seq", F.col("payload").alias("record"))
        append_tracks(store, music.incoming_tracks(blocks, records), batch_id, compact_every)

    return handle


def stream_ingest_tracks(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the catalogue current as both music sources stream in; text wins."""
    target = run_store(spark, "music-stream", store)
    blocks = table_stream(spark, data_dir, "track_blocks", TEXT_ROWS, files_per_batch).select(
        F.lit("block").alias("kind"), "seq", F.col("block").alias("payload")
    )
    records = table_stream(spark, data_dir, "track_records", RECORD_ROWS, files_per_batch).select(
        F.lit("record").alias("kind"), "seq", F.col("record").alias("payload")
    )
    run_to_end(blocks.unionByName(records), track_batch_merger(target, compact_every),
               f"{target.root}/_stream_checkpoint")
    return current_tracks(target)
