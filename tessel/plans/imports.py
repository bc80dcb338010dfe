"""Import job: load the four tables from a folder of source files and tell what each file gave.

The folder has a subfolder per source, named like its raw table: ``listings`` (JSON
arrays), ``reviews`` and ``product_rows`` (``;`` CSV), ``track_blocks`` (``key::value`` text)
and ``track_records`` (pickled lists of dicts).  Files lie there at any depth and under
any name; they arrive in the order of their paths.

Every file is read once, into Parquet, from which the loads take their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.plans import music
from tessel.plans.listings import load_listings_into
from tessel.plans.products import load_products_into
from tessel.plans.reviews import load_reviews_into
from tessel.session import new_run_dir
from tessel.sources import readers
from tessel.sources.files import SourceFiles
from tessel.sources.tables import TableStore

READERS = {
    "listings": readers.read_json_exports,
    "reviews": readers.read_named_csv,
    "track_blocks": readers.read_kv_blocks,
    "track_records": readers.read_pickled_records,
    "product_rows": readers.read_ragged_csv,
}


def import_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load all source files below ``folder`` into the tables of ``store``; one row for each file.

    ``source_file`` is the path below the source's subfolder, ``records`` what the file holds
    without blank text blocks, and ``loaded`` the table rows that came from it, with the first
    and last of their ids.  A load that fails, fails the job; tables loaded before keep
    their rows.
    """
    raw, names = {}, []
    for source, read in READERS.items():
        names += [(source, *file) for file in SourceFiles(spark, f"{folder}/{source}").names.items()]
        path = new_run_dir(spark, f"import-{source}")
        read(spark, f"{folder}/{source}").write.parquet(path)
        raw[source] = spark.read.parquet(path)
    load_listings_into(store, raw["listings"])
    ids = {"listings": raw["listings"].select("source_file", "id")}
    for source, table, load in (("reviews", "property_reviews", load_reviews_into), ("product_rows", "products_data", load_products_into)):
        before = store.current(table).high_water
        load(store, raw[source])
        # All rows are loaded, and ``seq`` is as dense as the ids.
        ids[source] = raw[source].select("source_file", (F.col("seq") + before).alias("id"))
    placed = music.place_tracks(store, music.incoming_tracks(raw["track_blocks"], raw["track_records"]))
    for rank, source in enumerate(["track_blocks", "track_records"]):
        ids[source] = placed.where(F.col("source_rank") == rank).select("seq", "id").join(raw[source], "seq").select("source_file", "id")
    counts = None
    for source in READERS:
        records = raw[source].groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
        loaded = ids[source].groupBy("source_file").agg(
            F.count(F.lit(1)).alias("loaded"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        found = records.join(loaded, "source_file", "left").withColumn("source", F.lit(source))
        counts = found if counts is None else counts.unionByName(found)
    files = spark.createDataFrame(names, "source string, source_file string, name string")
    return files.join(counts, ["source", "source_file"], "left").select(
        "source", F.col("name").alias("source_file"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "loaded")), "first_id", "last_id"
    )
