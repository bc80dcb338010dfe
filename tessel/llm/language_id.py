"""Language identification by compression.

Every language gets a dictionary of its own raw text.  A text's distinct words, in
lower case, are encoded with zstandard once per dictionary, in blocks, so that the
dictionary counts to a long text's end; the language whose dictionary gives the
fewest bytes wins.  A narrow margin is measured again with a more thorough search
for matches.  The score grows with the margin to the runner-up.  Any two dictionaries
differ by some bytes on a long text, so a text counts as being in none of the languages
by its margin relative to its encoded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.text import text_runs

SAMPLES = 60
SAMPLE_CHARS = 2000
BLOCK_BYTES = 8192
NARROW_LEAD = 0.03
NO_LANGUAGE = "und"
LEVELS = (6, 12)
NARROW = 8
LETTER = regex.compile(r"\p{L}")
WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> bytes:
    """The words of ``text`` in lower case, each once, so that repeats and marks don't count."""
    return f" {' '.join(dict.fromkeys(WORD.findall(text.lower())))} ".encode()


def language_dictionaries(labelled: DataFrame, samples: int = SAMPLES, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Raw text for each non-null ``lang`` of ``labelled`` (doc_id, text, lang).

    At most ``samples`` documents a language give ``sample_chars`` characters
    each, from a place that a hash of ``doc_id`` chooses, so the result is
    bounded by the number of languages.  The most common language stands first.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null")
        .select("doc_id", "lang")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= samples)
        .select("doc_id")
        .distinct()
    )
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .where("lang is not null")
        .select("lang", "doc_id", F.substring(F.col("text"), place, F.lit(sample_chars)).alias("text"))
        .collect()
    )
    common = labelled.where("lang is not null and text is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang")
    texts: dict[str, list[str]] = {r["lang"]: [] for r in common.collect()}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"])):
        texts[r["lang"]].append(r["text"])
    return {lang: b"".join(map(distinct_words, parts)) for lang, parts in texts.items() if any(map(LETTER.search, parts))}


class CompressionClassifier:
    """Chooses the dictionary that encodes a text in the fewest bytes."""

    def __init__(self, dictionaries: dict[str, bytes], levels: tuple[int, int] = LEVELS):
        self.languages = list(dictionaries)
        self.quick, self.thorough = ([self.encoder(dictionaries[lang], level) for lang in self.languages] for level in levels)

    @staticmethod
    def encoder(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False)

    def sizes(self, text: str | None) -> np.ndarray | None:
        """The encoded size of ``text`` by language, or None if it has no letters."""
        if not text or not self.languages or not LETTER.search(text):
            return None
        data = distinct_words(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        for encoders in (self.quick, self.thorough):
            sizes = np.array([sum(len(encoder.compress(b)) for b in blocks) for encoder in encoders])
            extra = np.sort(sizes) - sizes.min()
            if len(extra) == 1 or extra[1] > NARROW:
                break
        return sizes

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score).  The score is 0.5 for a tie of two and nears 1 as the others need more bytes."""
        sizes = self.sizes(text)
        if sizes is None:
            return NO_LANGUAGE, 0.0
        return self.languages[int(sizes.argmin())], float(1 / np.exp2(-np.minimum(sizes - sizes.min(), 60.0)).sum())

    def lead(self, text: str | None) -> float:
        """How many more bytes the runner-up needs, as a share of the fewest; 1 if there is no runner-up."""
        sizes = self.sizes(text)
        if sizes is None:
            return 0.0
        least, *others = np.sort(sizes)
        return float(others[0] / least - 1) if others else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    A text that is null or has no letters gets ``und`` and the score 0; ties go
    to the first of ``dictionaries``, as for texts too short to tell.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(dictionaries)
        for rows, texts in text_runs(batches):
            found = [classifier.predict(t) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW_LEAD) -> DataFrame:
    """The rows of ``docs`` whose language is told apart from the others.

    Texts without letters go, and so do those whose language leads by a share of
    ``narrow`` or less.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(dictionaries)
        for rows, texts in text_runs(batches):
            yield rows.filter(pa.array([classifier.lead(t) > narrow for t in texts.to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = identify_languages(docs, language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
