"""Stream sources over the raw tables and a keyed upsert sink for running results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.sources.tables import TableStore


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in ``folder``, oldest first.

    The table is ``<name>.parquet``, a file or a folder of files, and any later
    ``<name>_<part>.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,_*}}.parquet")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now with ``handler(batch_df, batch_id)``, then stop.

    Progress lives in ``checkpoint``; a restart resumes from it.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class UpsertLog:
    """Running results as an append-only log of changed rows per batch.

    Each micro-batch appends its changed rows tagged with the batch id; the
    current result is the latest row per key.  A replayed batch appends the
    same rows again, which leaves the current result unchanged.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str], compact_every: int = 32):
        self.store = store
        self.table = table
        self.keys = list(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.append(self.table, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")))
        if self.compact_every and done.version % self.compact_every == 0:
            self.compact(batch.schema)

    def compact(self, schema: T.StructType) -> None:
        """Replace the change log by the latest row per key, keeping its batch id."""
        log_schema = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        changes = self.store.read(self.table, log_schema)
        values = [c for c in log_schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        flat = latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        self.store.replace(self.table, flat.checkpoint())

    def current(self, schema: T.StructType) -> DataFrame:
        log_schema = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        changes = self.store.read(self.table, log_schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
