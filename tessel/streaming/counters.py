"""Running counters over the streamed update log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.plans.common import run_store
from tessel.sources.tables import TableStore
from tessel.streaming.common import UpsertLog, table_stream

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("param", T.StringType()),
    ]
)

# Commands are captured up to two days late; windows stay open a little longer.
LATENESS = "2 days 1 hour"


def method_counts_stream(stream: DataFrame) -> DataFrame:
    """Running command count per method; null is a method of its own."""
    return stream.groupBy("method").agg(F.count(F.lit(1)).alias("commands"))


def hourly_volume_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Commands per UTC hour of capture time, late commands in their own hour."""
    timed = stream.where(F.col("logged_at").isNotNull()).withWatermark("logged_at", lateness)
    per_hour = timed.groupBy(F.window("logged_at", "1 hour")).agg(F.count(F.lit(1)).alias("commands"))
    return per_hour.select(F.col("window.start").alias("window_start"), "commands")


def _run_counter(spark, data_dir, store, label, build, keys, schema, files_per_batch=None) -> DataFrame:
    target = run_store(spark, label, store)
    sink = UpsertLog(target, label, keys)
    stream = build(table_stream(spark, data_dir, "product_updates", LOG_SCHEMA, files_per_batch))
    query = stream.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", f"{target.root}/_stream_checkpoint"
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    return sink.current(schema)


def stream_update_method_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Final running count of commands per method after the whole stream."""
    schema = T.StructType([T.StructField("method", T.StringType()), T.StructField("commands", T.LongType())])
    return _run_counter(spark, data_dir, store, "method_counts", method_counts_stream, ["method"], schema,
                        files_per_batch)


def stream_hourly_update_volume(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Final commands per capture hour after the whole stream."""
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType()), T.StructField("commands", T.LongType())]
    )
    return _run_counter(spark, data_dir, store, "hourly_volume", hourly_volume_stream, ["window_start"], schema,
                        files_per_batch)

