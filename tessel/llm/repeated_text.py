"""Removal of long passages that stand earlier in the corpus.

A window is 20 consecutive words of one document.  Every word in a window whose
word sequence also starts earlier (in a document with a smaller ``doc_id``, or
before it in the same one) is removed; all windows are judged on the input.

Comparing every window would shuffle the corpus several times over, so
recompression finds the few that can repeat.  Symbols are dealt into left and
right ones by their names; each level gives a pair of a left and a right symbol,
runs of equal ones included, one new name.  A name is a hash of its content, so
equal passages get equal symbols inside, whatever stands around them; each symbol
also knows the words on which its shape depends.

1. Every window is represented by one symbol whose words of influence lie
   wholly in it, the same for equal windows.  Spark counts those symbols over the
   corpus; a window with a unique one can't repeat.
2. The windows under shared symbols are compared as wholes, by their hash, and
   the first of each kind stays.

A null or blank text has no words.  Equal rows count as one document, and none of them
as earlier; rows that repeat a ``doc_id`` with other texts stand in the order of a hash of
their texts.  Rows without a ``doc_id`` keep their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.text import mix, span_hashes, stored, text_runs, text_words

WINDOW = 20
LEVELS = 2


def recompress(words: np.ndarray, first: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """(low, high): the words on which each symbol of the last level depends.

    ``words`` are names and document i's are first[i] to first[i + 1].  Symbols
    stand in order and so do both bounds.  A symbol whose shape depends on a
    document's edge has a bound outside the document.
    """
    name, owner = words, np.repeat(np.arange(len(first) - 1), np.diff(first))
    low = np.arange(len(words))
    high = low + 1
    for level in range(levels if len(words) else 0):
        left = (mix(name + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        together = (owner[1:] == owner[:-1]) & ((name[1:] == name[:-1]) | (left[:-1] & ~left[1:]))
        starts = np.flatnonzero(np.append(True, ~together))
        ends = np.append(starts[1:], len(name))
        # What a symbol is also depends on the neighbours that it didn't join.
        before, after = np.maximum(starts - 1, 0), np.minimum(ends, len(name) - 1)
        of = owner[starts]
        low = np.where((starts > 0) & (owner[before] == of), low[before], first[of] - 1)
        high = np.where((ends < len(name)) & (owner[after] == of), high[after], first[of + 1] + 1)
        name, owner = np.where(ends - starts > 1, span_hashes(name, starts, ends), name[starts]), of
    return low, high


def window_keys(words: np.ndarray, first: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, key, place, place_key): each window's first word and key, and each place that gives a key.

    Equal windows have equal keys, taken at the same place in them.  A place
    that several windows share stands once.
    """
    count = np.maximum(np.diff(first) - window + 1, 0)
    done = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(done[-1]) + np.repeat(first[:-1] - done[:-1], count)
    if not len(start):
        return start, start.astype(np.uint64), start, start.astype(np.uint64)
    low, high = recompress(words, first)
    name = span_hashes(words, np.maximum(low, 0), np.minimum(high, len(words)))
    # The least hash among a window's symbols, the leftmost of equals, from a table of minima over 1, 2, 4, ... symbols.
    place_bits = np.uint64((1 << 24) - 1)
    table = [(mix(name) & ~place_bits) | np.arange(len(name), dtype=np.uint64)]
    while len(table[-1]) > 2 ** (len(table) - 1) and 2 ** len(table) <= window:
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    a, b = np.searchsorted(low, start), np.searchsorted(high, start + window, "right")
    symbol = np.full(len(start), -1)
    for k, least in enumerate(table):
        at = np.flatnonzero((b - a >= 2**k) & (b - a < 2 ** (k + 1)))
        symbol[at] = (np.minimum(least[a[at]], least[b[at] - 2**k]) & place_bits).astype(np.int64)
    alone = np.flatnonzero(symbol < 0)
    key = name[symbol]
    key[alone] = span_hashes(words, start[alone], start[alone] + window)
    chosen = np.unique(symbol[symbol >= 0])
    return start, key, np.concatenate([low[chosen], start[alone]]), np.concatenate([name[chosen], key[alone]])


def _key_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_runs(batches):
        words, first, *_ = text_words(texts)
        _, _, place, key = window_keys(words, first)
        owner = np.searchsorted(first, place, "right") - 1
        yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner)), pa.array(key.view(np.int64))], names=["doc_id", "key"])


def _in_document(key: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(key + mix(owner.astype(np.uint64) + np.uint64(1)))


def _window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of neighbouring windows under a shared key; a window that stands earlier in the same run of texts is null.

    The last two columns are the text's version and its shared keys.
    """
    for rows, texts in text_runs(b.filter(b.column(b.num_columns - 1).is_valid()) for b in batches):
        words, first, *_ = text_words(texts)
        start, key, *_ = window_keys(words, first)
        shared = rows.column(rows.num_columns - 1)
        sizes = np.asarray(shared.value_lengths().fill_null(0))
        wanted = _in_document(np.asarray(shared.flatten()).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
        owner = np.searchsorted(first, start, "right") - 1
        at = np.flatnonzero(np.isin(_in_document(key, owner), wanted))
        if not len(at):
            continue
        start, owner, key = start[at], owner[at], key[at]
        doc_id, version = (np.asarray(rows.column(c))[owner] for c in (rows.schema.get_field_index("doc_id"), rows.num_columns - 2))
        window, start = span_hashes(words, start, start + WINDOW), start - first[owner]
        order = np.lexsort((start, version, doc_id))
        _, lead, kind = np.unique(window[order], return_index=True, return_inverse=True)
        lead = order[lead[kind]]
        later = np.empty(len(order), bool)
        later[order] = (doc_id[order] != doc_id[lead]) | (version[order] != version[lead]) | (start[order] != start[lead])
        # Neighbouring windows with one key travel together.  Where all are settled, the key only spreads the rows.
        together = (owner[1:] == owner[:-1]) & (start[1:] == start[:-1] + 1) & (key[1:] == key[:-1])
        cuts = np.flatnonzero(np.append(True, ~together))
        settled = np.logical_and.reduceat(later, cuts)
        key = np.where(settled, mix(doc_id[cuts].astype(np.uint64) + mix(start[cuts].astype(np.uint64))), key[cuts])
        yield pa.RecordBatch.from_pydict({
            "key": key.view(np.int64),
            "doc_id": doc_id[cuts],
            "version": version[cuts],
            "start": start[cuts].astype(np.int32),
            "windows": pa.ListArray.from_arrays(pa.array(np.append(cuts, len(start)), pa.int32()), pa.array(window.view(np.int64), mask=later)),
        })


def _cut_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without the windows whose starts are in the last column; the one before it is the text's version."""
    for rows, texts in text_runs(batches):
        _, first, data, begin, end = text_words(texts)
        names = rows.schema.names
        starts = rows.column(rows.num_columns - 1).to_pylist()
        kept, removed = texts.to_pylist(), np.zeros(len(texts), np.int64)
        for i, windows in enumerate(starts):
            if not windows:
                continue
            steps = np.zeros(first[i + 1] - first[i] + WINDOW + 1, np.int64)
            at = np.unique(np.asarray(windows))
            steps[at] += 1
            np.subtract.at(steps, at + WINDOW, 1)
            gone = np.cumsum(steps)[: first[i + 1] - first[i]] > 0
            removed[i] = gone.sum()
            # A removed word takes the white space after it along.
            words = range(first[i], first[i + 1])
            edges = [*(begin[j] for j in words), end[first[i + 1] - 1]]
            turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            kept[i] = b"".join(data[edges[a] : edges[b]].tobytes() for a, b in zip(turns[::2], turns[1::2], strict=True)).decode()
        out = {c: rows.column(i) for i, c in enumerate(names[:-2])}
        out["text"] = pa.array([None if not v else t for t, v in zip(kept, rows.column(names.index("text")).is_valid().to_pylist(), strict=True)], pa.string())
        yield pa.RecordBatch.from_pydict(out | {"n_words": np.diff(first), "n_removed": removed})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated words cut from ``text``, and the counts ``n_words`` and ``n_removed``.

    A text that loses nothing stays as it is, white space included.  Columns
    of ``docs`` named like the counts are replaced.
    """
    docs = docs.drop("n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    # Names that no column of the table has.
    version, found = (next(n for n in (name + "_" * k for k in count(1)) if n not in docs.columns) for name in ("version", "found"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    docs = docs.withColumn(version, F.xxhash64("text"))
    places = stored(docs.select("doc_id", "text").mapInArrow(_key_rows, "doc_id long, key long"), "passage-keys")
    # A table of its own, so that Spark can split the places of a frequent key in the join.
    shared = stored(places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared-keys")
    keys = places.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias(found))
    # Both joins take the documents in the same form, so that Spark shuffles the texts once.
    windows = docs.join(keys.hint("merge"), "doc_id", "left").mapInArrow(
        _window_rows, "key long, doc_id long, version long, start int, windows array<long>"
    )
    here = F.struct("doc_id", "version", "start")
    repeats = (
        windows.repartition("key")
        .select("key", "doc_id", "version", F.col("start").alias("first"), F.posexplode("windows").alias("at", "window"))
        .select("key", "window", "doc_id", "version", (F.col("first") + F.col("at")).alias("start"))
        .withColumn("lead", F.min(here).over(Window.partitionBy("key", "window")))
        .where(F.col("window").isNull() | (F.col("lead") < here))
        .groupBy("doc_id", "version")
        .agg(F.collect_list("start").alias("starts"))
        # One row per document, since the texts are dealt by ``doc_id`` alone.
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("version", "starts")).alias(found))
    )
    cut = docs.join(repeats.hint("merge"), "doc_id", "left")
    own = F.filter(found, lambda f: f["version"] == F.col(version))
    return cut.withColumn(found, F.get(own, F.lit(0))["starts"]).mapInArrow(_cut_rows, ", ".join([*fields, "n_words long", "n_removed long"]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document of the ``documents`` table has and loses, and a digest of those that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "), F.lit(" "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
