"""Document fingerprints from closed syncmers.

A k-mer of words is a closed syncmer if the least hash of its inner s-mers stands at
one of its two edges.  That depends on the k-mer alone, so a passage gives the same
anchors wherever it stands, and at most every k - s words there is one.  The anchors
with their positions serve positional matching; the 64 least of their hashes are a
document's fingerprint, whose likeness to another estimates the share of anchors that
both documents have.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.text import stored

WORDS = 5
KEPT = 64


def syncmer_anchors(text: str | Column) -> Column:
    """The closed syncmers of 5 words with inner pairs: an array of (position, hash) in text order.

    A text without one, having few words, gives a single anchor for its whole
    word sequence, and a null or blank text none.
    """
    held = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")
    words = F.transform(F.filter(F.split(held, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def anchors(words: Column) -> Column:
        return bound(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))), lambda pairs: chosen(words, pairs))

    def chosen(words: Column, pairs: Column) -> Column:
        def anchor(pair: Column, i: Column) -> Column:
            edges, inner = F.least(pair, F.get(pairs, i + 3)), F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
            name = F.xxhash64(pair, F.get(pairs, i + 2), F.get(words, i + 4))
            return F.when(edges <= inner, F.struct(i.alias("position"), name.alias("hash")))

        within = F.slice(pairs, F.lit(1), F.greatest(F.size(words) - WORDS + 1, F.lit(0)))
        found = F.array_compact(F.transform(within, anchor))
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(words).alias("hash")))
        return bound(found, lambda a: F.when((F.size(a) > 0) | (F.size(words) == 0), a).otherwise(whole))

    return bound(words, anchors)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(anchors: Column) -> Column:
    """The least distinct anchor hashes, as 32-bit numbers in ascending order."""
    low = F.transform(anchors, lambda a: a["hash"].bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.slice(F.sort_array(F.array_distinct(low)), 1, KEPT)


def fingerprint(kept: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common anchors, from 0 to 1; two empty sketches are alike."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect(a, b), least))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(common / F.size(least))


def next_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, before, longest) for each distinct ``doc_id`` of ``docs`` (doc_id, n_chars).

    In descending order of ``doc_id`` and after the last the first, each document
    follows ``before``, whose longest text has ``longest`` characters.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    placed = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    here = F.struct("doc_id", "n_chars")
    # One row for each range of ids: its least document follows the ranges below it.
    firsts = placed.groupBy("part").agg(F.min(here).alias("first"))
    following = firsts.select(
        "part",
        F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy())).alias("other"),
    )
    above = F.lead(here).over(Window.partitionBy("part").orderBy("doc_id"))
    return (
        placed.withColumn("above", above)
        .join(following, "part")
        .withColumn("above", F.coalesce("above", "other"))
        .select("doc_id", F.col("above.doc_id").alias("before"), F.col("above.n_chars").alias("longest"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of an edited text, and how alike they are.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of ``doc_id``; the first follows the last.  A
    null text is empty.  Rows that repeat a ``doc_id`` are compared each, and
    one of them is the next document; rows without a ``doc_id`` have no place in
    the order and are left out.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = texts.withColumn("sketch", sketch(syncmer_anchors("text")))
    order = next_documents(texts.select("doc_id", F.length("text").alias("n_chars")))
    # Only the part of a text that the document before it needs travels there.
    heads = (
        base.join(order.hint("merge"), "doc_id")
        .select(F.col("before").alias("doc_id"), F.struct(F.left("text", F.floor(F.col("longest") / 3).cast("int")).alias("head"), "sketch").alias("next"))
        .groupBy("doc_id")
        .agg(F.min("next").alias("next"))
    )
    third = F.floor(F.col("n_chars") / 3).cast("int")
    return (
        base.join(heads.hint("merge"), "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next.head", third)))
        .withColumn("edited_sketch", sketch(syncmer_anchors("edited")))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            fingerprint(F.col("sketch")).alias("fingerprint"),
            fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
            likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, and how they hold against edits and tell documents apart."""
    compared = compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )
