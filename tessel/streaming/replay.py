"""Continuous replay of the product update log.

The published products table is itself the replay state: a name's
lowest-id row carries every value a command has set, untouched columns keep
their own values, update counts accumulate and removed names have no rows
left to match.  Replaying a batch of later commands against the table
therefore continues the fold exactly.  Each batch commits the new snapshot
together with the last applied ``seq``, so a restarted batch skips commands
it has already applied and readers only ever see whole batches.

Positions in the log are whole numbers from 1 without gaps, and a stream may deliver
them in any order.  A command is applied once all earlier ones are there; until then it waits in
a table of its own, so that late files change nothing in the result.

The table is kept as one folder per bucket of the name's hash.  Rows and
commands of a name share a bucket, so a batch reads and rewrites only the
buckets its command names fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.operators import changelog
from tessel.plans.common import raw_table, run_store
from tessel.plans.products import load_products_into
from tessel.schemas import PRODUCTS_DATA
from tessel.sources.tables import TableStore
from tessel.streaming.common import run_to_end, table_stream
from tessel.streaming.counters import LOG_SCHEMA


BUCKETS = 64


def name_bucket(col: str = "name", buckets: int = BUCKETS):
    """Bucket number of a name: rows and commands of one name share a bucket."""
    return F.pmod(F.hash(F.col(col)), F.lit(buckets)).cast("int")


def apply_batch_to_buckets(store: TableStore, table: str, commands: DataFrame, buckets: int = BUCKETS) -> bool:
    """Replay a batch against only the buckets its command names fall into.

    Commands after the table's last applied seq are replayed against the
    rows of their names' buckets; those buckets are rewritten and committed
    with the new last seq, and every other bucket is left untouched.
    """
    base = store.current(table)
    last = base.progress.get("last_seq")
    todo = commands if last is None else commands.where(F.col("seq") > F.lit(last))
    touched_rows = todo.select(name_bucket("name", buckets).alias("b"), "seq").groupBy("b").agg(
        F.max("seq").alias("top")
    ).collect()
    if not touched_rows:
        return False
    touched = [r["b"] for r in touched_rows]
    top = max(r["top"] for r in touched_rows)
    rows = store.read_buckets(table, touched, PRODUCTS_DATA)
    replayed = changelog.replay(rows, todo).withColumn("b", name_bucket("name", buckets))
    store.replace_buckets(table, replayed, "b", touched, high_water=base.high_water,
                          progress={**base.progress, "last_seq": int(top)})
    return True


WAITING = "waiting_commands"


def complete_until(waiting: DataFrame, done: int, width: int = changelog.CHUNK_WIDTH) -> int:
    """The last position up to which every one after ``done`` is among ``waiting``.

    Positions are counted in ranges, and only the first range with a gap is looked at row by row.
    """
    place = F.col("seq") - F.lit(done + 1)
    ranges = waiting.groupBy(F.floor(place / width).alias("range")).agg(F.count_distinct("seq").alias("n")).orderBy("range")
    end = done
    for number, (found, n) in enumerate(ranges.toLocalIterator()):
        if found != number:
            break
        if n < width:
            here = waiting.where(F.floor(place / width) == number).select((place - number * width).alias("place")).distinct()
            rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("place")) - 1
            return end + here.withColumn("rank", rank).where("place = rank").count()
        end += width
    return end


def apply_in_order(store: TableStore, table: str, commands: DataFrame, buckets: int = BUCKETS) -> None:
    """Apply a batch of commands that may be early, late or repeated.

    Commands that continue the log are applied at once.  Others are stored first, and
    what they complete is applied with them.
    """
    done = store.current(table).progress.get("last_seq") or 0
    fresh = commands.where(F.col("seq") > done)
    least, most, n, rows = fresh.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count("seq")).first()
    if not n:
        return
    if least == done + 1 and most - done == n == rows and not store.current(WAITING).parts:
        apply_batch_to_buckets(store, table, fresh, buckets)
        return
    store.append(WAITING, fresh.select(*LOG_SCHEMA.fieldNames()))
    if least > done + 1:
        return  # the next position is still missing, and no waiting command has it
    waiting = store.read(WAITING, LOG_SCHEMA).where(F.col("seq") > done)
    end = complete_until(waiting, done)
    ready, later = waiting.where(F.col("seq") <= end), waiting.where(F.col("seq") > end)
    if ready.count() > end - done:
        ready = ready.dropDuplicates(["seq"])
    apply_batch_to_buckets(store, table, ready, buckets)
    # Applied commands are passed over by their positions, so they go only once they are as many as the others.
    if later.count() <= end - done:
        store.replace(WAITING, later)


def waiting_commands(store: TableStore, table: str) -> DataFrame:
    """Commands after the last applied one, each once."""
    done = store.current(table).progress.get("last_seq") or 0
    return store.read(WAITING, LOG_SCHEMA).where(F.col("seq") > done).dropDuplicates(["seq"])


def live_products(store: TableStore, table: str = "products_live") -> DataFrame:
    """The products after all commands that have arrived, also those that still wait for earlier ones."""
    products = store.read(table, PRODUCTS_DATA)
    waiting = waiting_commands(store, table)
    return products if waiting.isEmpty() else changelog.replay(products, waiting)


def _load_once(store: TableStore, product_rows: DataFrame) -> None:
    """Load the products unless a load was committed; a table without ids has none yet."""
    if not store.current("products_data").high_water:
        load_products_into(store, product_rows)


def replay_stream(store: TableStore, product_rows: DataFrame, log: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Load the products, then apply the update log ``log`` as it streams in; return them at its end.

    The published table is kept as one folder per name bucket, so each
    micro-batch rewrites only the buckets its commands touch.
    """
    if not store.exists("products_live"):
        _load_once(store, product_rows)
        loaded = store.read("products_data", PRODUCTS_DATA).withColumn("b", name_bucket("name", buckets))
        store.replace_buckets("products_live", loaded, "b", range(buckets), high_water=store.current("products_data").high_water)
    run_to_end(log, lambda batch, _id: apply_in_order(store, "products_live", batch, buckets), f"{store.root}/_stream_checkpoint")
    return live_products(store)


def stream_replay_product_updates(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                  files_per_batch: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Load the products, then apply the update log as it streams in."""
    target = run_store(spark, "replay-stream", store)
    stream = table_stream(spark, data_dir, "product_updates", LOG_SCHEMA, files_per_batch)
    return replay_stream(target, raw_table(spark, data_dir, "product_rows"), stream, buckets)


def resumable_replay(store: TableStore, log: DataFrame, batches: int = 4, stop_after: int | None = None,
                     buckets: int = BUCKETS) -> DataFrame:
    """Replay the log in ``seq`` ranges with durable progress; publish at the end.

    Progress and the partly replayed table live in a working table kept as
    one folder per name bucket, so a range rewrites only the buckets its
    names fall into; ``products_data`` changes only once the last range is
    applied.  A run stopped at any point resumes from the working table's
    progress.  ``stop_after`` ends the run after that many ranges, as a stop would.
    """
    work = "products_replay_work"
    if not store.exists(work):
        source = store.current("products_data")
        rows = store.read("products_data", PRODUCTS_DATA).withColumn("b", name_bucket("name", buckets))
        store.replace_buckets(work, rows, "b", range(buckets), high_water=source.high_water,
                              progress={"source_version": source.version})
    bounds = log.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()[0]
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        width = max(1, -(-(hi - lo + 1) // batches))
        done = 0
        for start in range(lo, hi + 1, width):
            if stop_after is not None and done >= stop_after:
                return store.read(work, PRODUCTS_DATA)
            part = log.where((F.col("seq") >= start) & (F.col("seq") < start + width))
            if apply_batch_to_buckets(store, work, part, buckets):
                done += 1
    final = store.current(work)
    if final.progress.get("published") is None:
        store.replace("products_data", store.read(work, PRODUCTS_DATA), high_water=final.high_water)
        store.set_progress(work, {**final.progress, "published": True})
    return store.read("products_data", PRODUCTS_DATA)


def resume_product_replay(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the products and replay the log in resumable ranges; return the table."""
    target = run_store(spark, "replay-resume", store)
    if not target.exists("products_replay_work"):
        _load_once(target, raw_table(spark, data_dir, "product_rows"))
    return resumable_replay(target, raw_table(spark, data_dir, "product_updates"))
