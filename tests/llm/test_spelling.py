"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import tessel.llm.spelling as S


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def compared(counts):
    """{word: (form, root, n, near words, form's n)}, by comparing every word with every other."""
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r["word"]: tuple(r)[1:] for r in S.spelling_variants(words).collect()}


def test_random_words(spark):
    choice = random.Random(5)
    words = {"".join(choice.choices("abé", k=choice.randint(2, 9))) for _ in range(1500)}
    counts = {w: 5 ** choice.randint(0, 6) + choice.randint(0, 2) for w in words}
    assert found(spark, counts) == compared(counts)


def test_runs_of_any_size_give_the_same_pairs(spark, monkeypatch):
    choice = random.Random(6)
    counts = {"".join(choice.choices("ab", k=8)) + "c" * (i % 3): i + 1 for i in range(400)}
    want = compared(counts)
    monkeypatch.setattr(S, "RUN_LETTERS", 40)
    rows = S.halves(spark.createDataFrame(list(counts.items()), "word string, n long"))
    batches = rows.coalesce(1).sortWithinPartitions("shorter", "forward", "half").toArrow().to_batches(max_chunksize=7)
    near = Counter()
    for batch in S._near_rows(batches):
        near.update(dict.fromkeys(batch["word"].to_pylist(), 0))
        for word, n in zip(batch["word"].to_pylist(), batch["n_near"].to_pylist()):
            near[word] += n
    assert near == {w: r[3] for w, r in want.items() if r[3]}


def test_words_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    runs = Counter(w for r in docs.select(S.letter_runs("text")).collect() for w in r[0])
    counts = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    words = docs.select(S.F.explode(S.letter_runs("text")).alias("word"))
    got = {r["word"]: tuple(r)[1:] for r in S.spelling_variants(S.vocabulary(words)).collect()}
    assert {w: r[2] for w, r in got.items()} == counts
    # Words one edit apart are equal once each lacks at most one letter.
    cut = lambda word: {word, *(word[:i] + word[i + 1 :] for i in range(len(word)))}
    sharing = {}
    for word in counts:
        for rest in cut(word):
            sharing.setdefault(rest, set()).add(word)
    near = {w: [v for v in set().union(*(sharing[rest] for rest in cut(w))) if one_edit(w, v)] for w in counts}
    assert {w: r[3] for w, r in got.items()} == {w: len(v) for w, v in near.items()}


def test_odd_words(spark, docs):
    assert S.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    long = "é" * 20000
    counts = {"ab": 1, "abc": 5, "xyz": 25, long: 7, long + "e": 2, "aaaa": 1, "aaaaa": 5, "aaa": 5, "日本語": 3, "日本": 15}
    assert found(spark, counts) == compared(counts)
    texts = docs([(1, None), (2, ""), (3, "ÉCOLE école, ×÷ 12a!"), (3, "x")])
    assert [r[0] for r in texts.select(S.letter_runs("text")).collect()] == [[], [], ["École", "école", "×÷", "a"], ["x"]]


@pytest.mark.parametrize("words", [["a", "b"], ["ab", "b"], ["", "a"]])
def test_acceptor_pairs(words):
    lengths = np.array([len(w) for w in words])
    letters = np.array([[ord(c) for c in w.ljust(2, "\0")] for w in words], np.uint32)
    a, b = S.Acceptor(np.zeros(len(words), int), letters, lengths).pairs()
    assert list(zip(a, b)) == [(0, 1)] or list(zip(a, b)) == [(1, 0)]
