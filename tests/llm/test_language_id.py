"""Language identification: held-out accuracy, odd rows and rejection."""

from __future__ import annotations

import random

import tessel.llm.language_id as L


def test_held_out_accuracy(spark, sf001):
    truth = {r[0]: (r[1], len(r[2])) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text").collect()}
    got = L.document_languages(spark, sf001).collect()
    assert len(got) == len(truth)
    held = [r for r in got if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]][0] for r in held) >= 0.97 * len(held) > 0


def test_odd_rows(spark, docs):
    words = {"en": b" the house is on the hill and the river ", "de": " das haus steht über dem fluss und wald ".encode()}
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "The house is on the hill"), (4, "The house is on the hill"), (5, "das Haus steht über dem Fluss " * 5000)]
    got = sorted(tuple(r)[:2] for r in L.identify_languages(docs(rows), words).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    kept = L.with_known_language(docs(rows), words)
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 4, 5] and kept.columns == docs(rows).columns


def test_unknown_languages_go(spark, sf001, docs):
    # Made-up words of Latin letters stand for a language without a dictionary.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") + rng.choice(["", "", "n", "r"]) for _ in range(rng.randint(1, 4)))
    dictionaries = L.language_dictionaries(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = docs([(i, " ".join(word() for _ in range(300))) for i in range(40)])
    assert L.with_known_language(texts, dictionaries).count() <= 2


def test_no_labels(spark, docs):
    empty = docs([])
    assert L.language_dictionaries(empty) == {}
    assert L.identify_languages(empty, {}).count() == 0
    assert L.identify_languages(docs([(1, "text")]), {}).collect()[0]["lang_pred"] == "und"
