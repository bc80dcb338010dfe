"""Co-training: held-out accuracy, what unlabelled rows add, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import tessel.llm.cotraining as C


def ranked_right(score, y):
    """The share of pairs of a good and a bad document that the score ranks right."""
    order = np.argsort(np.argsort(score)) + 1
    good = y == 1
    return (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    scores = C.quality_scores(docs, labels.where(~held_out))
    assert scores.count() == docs.count()
    rows = scores.join(labels.where(held_out), "doc_id").select("score", "quality").collect()
    score, y = (np.array(x) for x in zip(*rows))
    assert ranked_right(score, y) > 0.9


def test_unlabelled_rows_help_a_weak_view():
    # Made-up rows: the first view tells the classes apart at once, the second only with many examples.
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 3000)
    strong = (truth[:, None] * 4 - 2 + rng.standard_normal((3000, 2))).astype(np.float32)
    weak = (truth[:, None] * 0.5 + rng.standard_normal((3000, 40))).astype(np.float32)
    y = np.where(np.arange(3000) < 60, truth, -1)
    right = [ranked_right(C.margin(weak[60:], C.cotrain((strong, weak), y, rounds=r).page), truth[60:]) for r in (0, 6)]
    assert right[1] > right[0] + 0.02


def test_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, None), (9, None, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, None), (2, ""), (3, "x " * 50000), (3, "é"), (4, " \n")]
    got = C.quality_scores(docs(rows).withColumn("source", F.lit(None)), labels).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 2, 3, 3, 4] and all(0 <= r["score"] <= 1 for r in got)
    assert C.quality_scores(docs([]), labels).count() == 0
    assert C.quality_scores(docs(rows), labels.limit(0)).count() == 5
