"""Benchmark passages in training documents: find them, and cut them or drop the documents.

A benchmark item's windows are its runs of 10 words; a shorter item is one window.
The distinct windows are broadcast by hash.  One pass over the documents looks up
every window of their words, and those whose hash is there are compared word by word.
A document word inside any occurrence of a benchmark window is hit.

A broadcast holds at most ``BROADCAST_BYTES`` of windows: a larger benchmark is split
by hash, and the documents are read once for each part.

Words are runs of digits, letters and other characters beyond ASCII; A-Z are lower-cased.
Everything here is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import stored

WINDOW = 10
BROADCAST_BYTES = 64 << 20
# What separates words: ASCII characters other than digits and letters.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def folded_words(text: str | Column) -> Column:
    """The words of a text as an array; a null text has none."""
    held = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    folded = F.btrim(F.translate(held, string.ascii_uppercase, string.ascii_lowercase), F.lit(GAPS))
    return F.when(folded == "", F.array().cast("array<string>")).otherwise(F.split(folded, f"[{GAP}]+"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(window, items): each distinct window of ``benchmark`` (item_id, text), and the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), folded_words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda at: F.slice("words", at, length))).alias("window")
    )
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _found(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each document (``at`` is -1) and one for each place where a benchmark window stands."""
    places = texts.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    each = F.lit(lengths[0]) if len(lengths) == 1 else F.explode(F.array(*map(F.lit, lengths)))
    places = places.select("*", each.alias("length"))
    inside = (F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.size("words"))
    here = F.slice("words", F.greatest(F.col("at"), F.lit(0)) + 1, F.col("length"))
    return (
        places.where(inside | ((F.col("at") < 0) & (F.col("length") == lengths[0])))
        .withColumn("key", F.when(inside, F.xxhash64(here)))
        .join(F.broadcast(windows.select(F.xxhash64("window").alias("key"), "window", "items")), "key", "left")
        .where((F.col("at") < 0) | (here == F.col("window")))
        .select("doc_id", "version", "n_words", "at", "length", "items")
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(doc_id, version, n_words, hit, items, copies) for each distinct row of ``docs`` (doc_id, text).

    ``hit`` holds the positions of the words inside benchmark windows, ascending from 0,
    and ``items`` the sorted ids of the benchmark items with such windows.  An item
    without an id counts but isn't listed.  ``version`` is a hash of the text, so rows
    that repeat a ``doc_id`` with other texts stay apart, and ``copies`` counts equal rows.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    bulk = F.octet_length(F.to_json(F.struct("window", "items")))
    lengths, size = windows.agg(F.sort_array(F.collect_set(F.size("window"))), F.coalesce(F.sum(bulk), F.lit(0))).first()
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), folded_words("text").alias("words"))
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    parts = -(-size // broadcast_bytes) or 1
    found = None
    for part in range(parts):
        held = windows if parts == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        rows = _found(texts, held, lengths or [window])
        found = rows if found is None else found.unionByName(rows.where("at >= 0"))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1)))
    return (
        found.groupBy("doc_id", "version")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(F.col("at") < 0).alias("copies"),
            F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "length"))).alias("places"),
            F.collect_set("items").alias("items"),
        )
        .select(
            "doc_id", "version", "n_words", F.sort_array(F.array_distinct(covered)).alias("hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"), "copies",
        )
    )


def _without(text: Column, hit: Column) -> Column:
    """``text`` without the words at the positions ``hit``; each takes the characters before it along."""
    # Cut after each word, so that piece i ends with word i; white space at the end may be one more.
    pieces = F.split(text, f"(?<=[^{GAP}])(?=[{GAP}])")
    # Where a run of hit words ends, the kept ones go on until the next run begins.
    ends = F.filter(hit, lambda at, i: ~F.coalesce(F.get(hit, i + 1) == at + 1, F.lit(False)))
    begins = F.filter(hit, lambda at, i: ~F.coalesce(F.get(hit, i - 1) == at - 1, F.lit(False)))
    after, until = F.concat(F.array(F.lit(-1)), ends), F.concat(begins, F.array(F.size(pieces)))
    kept = F.flatten(F.zip_with(after, until, lambda a, b: F.slice(pieces, a + 2, b - a - 1)))
    return F.array_join(kept, "")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, remove: str = "spans", window: int = WINDOW) -> DataFrame:
    """``docs`` without its benchmark passages (``remove="spans"``) or without the documents that have any (``"documents"``).

    Other texts, null ones too, and all other columns stay as they are.
    """
    if remove not in ("spans", "documents"):
        raise ValueError(f"remove must be 'spans' or 'documents', not {remove!r}")
    hits = benchmark_hits(docs, benchmark, window).where(F.size("hit") > 0).select("doc_id", "version", "hit").alias("h")
    rows = docs.select(F.struct("*").alias("row")).alias("d")
    same = F.col("row.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    if remove == "documents":
        return rows.join(hits, same, "left_anti").select("row.*")
    text = F.when(F.col("hit").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("hit")))
    return rows.join(hits, same, "left").select(
        *(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of the ``documents`` table stands in the ``benchmark`` table, and in which items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = benchmark_hits(docs, benchmark)
    return hits.select("*", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"),
    )
