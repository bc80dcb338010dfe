"""Groups of documents whose word shingles have a Jaccard similarity of 0.75 or more.

The join finds every link between different shingle sets without forming the
pairs of a group:

1. Documents with equal sets become one class, so copies cost one row each.
2. Every class keeps its 64 smallest shingle hashes.  Two linked classes share
   at least 16 of them (all but with a probability below 1e-15, as for a
   collision of the hashes themselves); a class with fewer hashes shares
   three quarters of what it has.  With the rarest hashes first, linked classes
   therefore share one before the last 15, and classes connected through such
   hashes form a family.  Passages that many documents quote come last in that
   order and connect nobody.
3. The full sets of a family meet in blocks of bounded size.  One block's sets,
   their shingles in a common order, form a prefix tree; the other block's
   sets walk it together, sharing partial overlaps, and leave a subtree when
   what remains cannot reach the threshold.
4. The links that join new parts of a family are labelled as components.

A null or blank text has no shingles and is linked with nothing.  A document is
a ``doc_id`` with its text, so rows that share an id or lack one are told apart by
their texts.  Equal rows are one document; each still gets its result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import mix, span_hashes, stored, text_runs, text_words
from tessel.operators.clusters import component_labels

WORDS = 5
SKETCH = 64
SHARED = 16
BLOCK_SHINGLES = 1 << 16


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text of fewer than ``words`` words has its whole sequence as its shingle.
    """
    hashes, first, *_ = text_words(texts, fold_case=True)
    length = np.diff(first)
    count = np.where(length > 0, np.maximum(length - words + 1, 1), 0)
    row = np.repeat(np.arange(len(length)), count)
    done = np.concatenate([[0], np.cumsum(count)])
    start = first[:-1][row] + np.arange(done[-1]) - done[row]
    grams = span_hashes(hashes, start, np.minimum(start + words, first[1:][row]))
    for i in range(len(length)):
        yield np.unique(grams[done[i] : done[i + 1]])


def set_name(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingle hashes."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_runs(batches):
        sets = list(shingle_sets(texts))
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows.column(0),
            "document": rows.column(1),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_name(s) for s in sets], pa.int64()),
            "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
        })


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_runs(batches):
        sets = [s.view(np.int64) for s in shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in ("set_id", "family", "part", "parts")), pa.array(sets, pa.list_(pa.int64()))],
            names=["set_id", "family", "part", "parts", "shingles"],
        )


def linked_sets(sets: list[np.ndarray], index: np.ndarray, probes: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``index`` and ``probes`` (positions in ``sets``) that join new parts.

    The result holds a spanning forest of the links 7 * overlap >= 3 * (size +
    size), which is a Jaccard similarity of 0.75.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set only can't overlap; the most common stand first, so that the tree's sets share long paths.
    rank = np.full(len(count), -1)
    common = np.flatnonzero(count > 1)
    rank[common[np.argsort(-count[common], kind="stable")]] = np.arange(len(common))
    at = rank[at]
    owner, at = owner[at >= 0], at[at >= 0]
    holds = np.zeros((len(probes), len(common) + 1), np.int32)
    where = np.full(len(sets), -1)
    where[probes] = np.arange(len(probes))
    inside = where[owner] >= 0
    holds[where[owner[inside]], at[inside] + 1] = 1
    before = np.cumsum(holds, axis=1, dtype=np.int32)
    by_set = np.split(at, np.searchsorted(owner, np.arange(1, len(sets))))
    paths = {i: np.sort(by_set[i]) for i in index}
    order = np.array(sorted(index, key=lambda i: paths[i].astype(">u4").tobytes()))

    part = np.arange(len(sets))
    found: list[tuple[int, int]] = []
    todo = [(0, len(order), 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while todo:
        low, high, depth, alive, overlap = todo.pop()
        joined = part[order[low:high]]
        if (joined == joined[0]).all():
            apart = part[probes[alive]] != joined[0]
            alive, overlap = alive[apart], overlap[apart]
        if not len(alive):
            continue
        a, b = paths[order[low]], paths[order[high - 1]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:n] != b[depth:n])
        end = depth + int(differ[0]) if len(differ) else n
        if end > depth:
            overlap = overlap + holds[np.ix_(alive, a[depth:end] + 1)].sum(axis=1)
        last = a[end - 1] + 1 if end else 0
        members = order[low:high]
        left = np.minimum(max(len(paths[i]) for i in members) - end, before[alive, -1] - before[alive, last])
        able = 7 * (overlap + left) >= 3 * (size[probes[alive]] + size[members].min())
        alive, overlap = alive[able], overlap[able]
        while low < high and len(paths[order[low]]) == end:
            one = order[low]
            hits = probes[alive[7 * overlap >= 3 * (size[probes[alive]] + size[one])]]
            for other, example in zip(*np.unique(part[hits], return_index=True), strict=True):
                if other != part[one]:
                    found.append((int(one), int(hits[example])))
                    part[part == other] = part[one]
            low += 1
        if low < high and len(alive):
            step = np.array([paths[i][end] for i in order[low:high]])
            cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
            todo += [(low + i, low + j, end, alive, overlap) for i, j in zip(cuts, cuts[1:], strict=False)]
    return found


def _join_blocks(block: pa.Table) -> pa.Table:
    names = block.column("set_id").to_numpy()
    part = block.column("part").to_numpy()
    sets = [np.asarray(s, np.int64) for s in block.column("shingles").to_numpy()]
    index = np.flatnonzero(part == part.min())
    probes = np.flatnonzero(part == part.max())
    crossing = block.column("low")[0].as_py() != block.column("high")[0].as_py()
    links = linked_sets(sets, index, probes) if len(sets) > 1 and crossing == (part.min() != part.max()) else []
    return pa.table({
        "a": pa.array([names[i] for i, _ in links], pa.int64()),
        "b": pa.array([names[j] for _, j in links], pa.int64()),
    })


def _families(sets: DataFrame) -> DataFrame:
    """(set_id, document, family, part, parts) for the classes that may have a link."""
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("n_shingles", "sketch")).alias("c"))
    hashes = classes.select("set_id", F.size("c.sketch").alias("kept"), F.explode("c.sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    needed = F.least(F.lit(SHARED), F.ceil(F.col("kept") * 0.75)).cast("int")
    links = (
        hashes.join(shared, "hash")
        .groupBy("set_id", "kept")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "hash"))).alias("rarest"))
        .withColumn("open", F.size("rarest") - needed + 1)
        .where("open > 0")
        .select(F.col("set_id").alias("id"), F.explode(F.slice("rarest", F.lit(1), F.col("open"))).alias("r"))
        .select("id", F.col("r.hash").alias("key"))
    )
    labels = component_labels(stored(links, "rare-shingles"))
    sizes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("document").alias("document"), F.min("n_shingles").alias("n"))
    members = labels.join(sizes, labels["id"] == sizes["set_id"]).select("set_id", "document", "n", F.col("label").alias("family"))
    blocks = (
        members.groupBy("family")
        .agg(F.count(F.lit(1)).alias("members"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
        .where("members > 1")
        .drop("members")
    )
    return members.join(blocks, "family").select(
        "set_id", "document", "family", F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"), "parts"
    )


def document_key() -> Column:
    """Names a document by its ``doc_id`` and ``text``, either of which may be null."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _first(document: str, doc_id: str) -> Column:
    """The document with the smallest id; without any id, the one whose key is smallest."""
    return F.coalesce(F.min_by(document, doc_id), F.min(document))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, document, first_document) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document itself included; it is null if none of them has an id.
    ``document`` is the row's ``document_key`` and ``first_document`` that of the
    document which stands for the group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("document"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_sketch_texts, "doc_id long, document long, n_shingles long, set_id long, sketch array<long>"), "shingle-sketches")
    families = stored(_families(sets), "shingle-families")
    # The families grow with the corpus, so they are never broadcast, however small they look.
    full = (
        texts.drop("doc_id")
        .join(families.hint("merge"), "document")
        .select("set_id", "family", "part", "parts", "text")
        .mapInArrow(_set_rows, "set_id long, family long, part int, parts int, shingles array<long>")
    )
    # Each part of a family meets itself and every other part once.
    pairs = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "set_id", "family", "part", "shingles", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    found = stored(pairs.groupBy("family", "low", "high").applyInArrow(_join_blocks, "a long, b long"), "shingle-links")
    ends = found.select(F.col("a").alias("id"), F.col("a").alias("key")).union(found.select("b", "a"))
    labels = component_labels(ends).withColumnRenamed("id", "set_id")
    filled = sets.where("n_shingles > 0")
    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), _first("document", "doc_id").alias("first_document"))
    classes = firsts.join(labels, "set_id", "left").withColumn("group", F.coalesce("label", "set_id"))
    # Written tables stand on one side of each join, so that Spark can split a large group's rows on the other.
    smallest = stored(
        classes.groupBy("group").agg(F.min("first").alias("component_id"), _first("first_document", "first").alias("first_document")),
        "shingle-components",
    )
    named = stored(classes.select("set_id", "group").join(smallest, "group").drop("group"), "shingle-classes")
    columns = ["doc_id", "n_shingles", "component_id", "document", "first_document"]
    alone = sets.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "first_document": F.col("document")})
    return filled.join(named, "set_id").select(columns).union(alone.select(columns))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest ``doc_id`` stays, once."""
    firsts = near_duplicate_groups(docs).where("document = first_document").select("document").distinct()
    key = next(name for name in ("document" + "_" * k for k in count(1)) if name not in docs.columns)
    kept = docs.withColumn(key, document_key()).join(firsts.withColumnRenamed("document", key).hint("merge"), key, "left_semi")
    return kept.dropDuplicates([key]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
