"""A quality classifier that two views of a document teach each other.

One classifier sees the text's content, the other only the page's metadata: where it
comes from, its language and its size.  Over some rounds each labels the unlabelled
documents of which it is most certain, and the other learns from them.  Each view is
then calibrated on labelled documents that neither has seen, and the calibrated views
together score every document.

Both are trained on bounded samples; scoring covers all documents and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import text_runs, text_words

LABELLED = 6000
UNLABELLED = 4000
ROUNDS = 4
CONFIDENT = 150
WORD_SLOTS = 256
SOURCE_SLOTS = 64
LANGUAGE_SLOTS = 16
MARKS = [b"#*$%&|<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n", b"@/\\_=+~^{}[]"]


def text_view(texts: pa.Array) -> np.ndarray:
    """Content features of whole texts: shares of kinds of characters, repetition, word length, and hashed words."""
    words, first, data, start, end = text_words(texts, fold_case=True)
    n, length = len(texts), np.diff(first)
    text_of = np.repeat(np.arange(n), length)
    ends = np.cumsum(texts.to_pandas().str.encode("utf-8").str.len().to_numpy(np.int64)) if n else np.empty(0, np.int64)
    size = np.maximum(np.diff(ends, prepend=0), 1)
    shares = []
    for marks in MARKS:
        table = np.isin(np.arange(256), list(marks))
        held = np.concatenate([[0], np.cumsum(table[data])])[np.concatenate([[0], ends])]
        shares.append(np.sqrt(np.diff(held) / size))
    kinds = np.unique(np.stack([text_of.astype(np.uint64), words]), axis=1)[0].astype(np.int64) if len(words) else text_of
    count = np.maximum(length, 1)
    distinct = np.bincount(kinds, minlength=n) / count
    letters = np.bincount(text_of, end - start, n) / count
    slots = np.bincount(text_of * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=n * WORD_SLOTS)
    return np.column_stack(
        [*shares, distinct, np.log1p(letters), np.log1p(length), length < 50, np.sqrt(slots.reshape(n, WORD_SLOTS) / count[:, None])]
    ).astype(np.float32)


def page_view(source: np.ndarray, language: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Metadata features from slots for source and language and the size in characters."""
    log = np.log1p(np.maximum(size, 0))
    steps = np.minimum(log, 15).astype(np.int64)
    return np.column_stack([np.eye(SOURCE_SLOTS)[source], np.eye(LANGUAGE_SLOTS)[language], np.eye(16)[steps], log]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one its constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return w


def margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class TwoViews:
    """The views' weights, and those that calibrate and combine their margins."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text margin, page margin, probability of good quality)."""
        a, b = margin(text, self.text), margin(page, self.page)
        return a, b, 1 / (1 + np.exp(-np.clip(margin(np.column_stack([a, b]), self.combined), -30, 30)))


def cotrain(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, rounds: int = ROUNDS, confident: int = CONFIDENT) -> TwoViews:
    """Train on rows of which ``y`` is 1, 0, or -1 where unknown.  A third of the known rows calibrate."""
    known, pool = np.flatnonzero(y >= 0), np.flatnonzero(y < 0)
    held, taught = known[::3], np.setdiff1d(known, known[::3])
    labels = [(taught, y[taught]), (taught, y[taught])]
    for _ in range(rounds):
        weights = [fit_logistic(view[rows], target) for view, (rows, target) in zip(views, labels, strict=True)]
        for i in (0, 1):
            # What one view is most certain of becomes a label for the other, in the proportion of the known labels.
            free = np.setdiff1d(pool, labels[1 - i][0])
            order = free[np.argsort(margin(views[i][free], weights[i]), kind="stable")]
            share = y[taught].mean() if len(taught) else 0.5
            bad, good = order[: int(confident * (1 - share))], order[len(order) - min(int(confident * share), len(order) // 2) :]
            bad = bad[: len(order) // 2]
            rows, target = labels[1 - i]
            labels[1 - i] = (np.concatenate([rows, bad, good]), np.concatenate([target, np.zeros(len(bad)), np.ones(len(good))]))
    text, page = (fit_logistic(view[rows], target) for view, (rows, target) in zip(views, labels, strict=True))
    margins = np.column_stack([margin(views[0][held], text), margin(views[1][held], page)])
    return TwoViews(text, page, fit_logistic(margins, y[held]))


def _slot(name: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(slots)).cast("int").alias(name)


def _views(rows: pa.RecordBatch, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    source, language, size = (rows.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4))
    return text_view(texts), page_view(source, language, size)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_margin, page_margin, score) for every row of ``docs`` (doc_id, text, source, lang, n_chars).

    ``labels`` (doc_id, quality) covers some documents; ``score`` is the
    probability of quality 1.  At most 6,000 labelled and 4,000 other documents,
    chosen by a hash of ``doc_id``, are learned from.  Nulls count as empty.
    """
    held = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), _slot("source", SOURCE_SLOTS), _slot("lang", LANGUAGE_SLOTS),
        F.coalesce(F.col("n_chars").cast("long"), F.lit(0)).alias("n_chars"),
    )
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("doc_id").distinct().join(known, "doc_id", "left").withColumn("order", F.xxhash64("doc_id"))
    chosen = (
        ids.where("quality is not null").orderBy("order", "doc_id").limit(LABELLED)
        .union(ids.where("quality is null").orderBy("order", "doc_id").limit(UNLABELLED))
        .select("doc_id", F.coalesce("quality", F.lit(-1)).cast("int").alias("quality"))
    )

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches):
            text, page = _views(rows, texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(5), pa.array([x.tobytes() for x in text]), pa.array([x.tobytes() for x in page])],
                names=["doc_id", "quality", "content", "page"],
            )

    sample = held.join(F.broadcast(chosen), "doc_id").mapInArrow(features, "doc_id long, quality int, content binary, page binary")
    rows = sample.toArrow().sort_by("doc_id")
    wide = len(MARKS) + 4 + WORD_SLOTS, SOURCE_SLOTS + LANGUAGE_SLOTS + 17
    views = tuple(
        np.frombuffer(b"".join(rows.column(c).to_pylist()), np.float32).reshape(-1, n) for c, n in zip(("content", "page"), wide, strict=True)
    )
    model = docs.sparkSession.sparkContext.broadcast(cotrain(views, rows.column("quality").to_numpy()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches):
            found = model.value.score(*_views(rows, texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(x.astype(float)) for x in found)], names=["doc_id", "text_margin", "page_margin", "score"]
            )

    return held.mapInArrow(score, "doc_id long, text_margin double, page_margin double, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every row of the ``documents`` table, learned from ``labels``."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
