"""Language-model scores: exact counts, gradients, windows, and a better held-out score than word counts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np

import tessel.llm.attention_lm as A

FOLDER = os.environ["TOKENIZER_DIR"]


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    words = {i: [*t.encode().lower().split(), None] for i, t in rows}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    c = Counter(w for i, ws in words.items() if i not in held for w in ws)
    n, v = sum(c.values()), len(c)
    got = A.document_scores(spark, sf001).collect()
    assert {r["doc_id"] for r in got} == set(words)
    for r in got:
        mine = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (r["doc_id"] in held, len(mine), sum(c[w] > 0 for w in mine), n)
        assert math.isclose(r["base_score"], sum(math.log10((c[w] + 1) / (n + v + 1)) for w in mine), rel_tol=1e-9)
    # A plain model to beat: corpus shares, with unknown words spelled in one of 60 characters at a time.
    spelled = lambda w: math.log10(c[w] / (n + v)) if c[w] else math.log10(v / (n + v)) - (len(w) + 1) * math.log10(60)
    out = [r for r in got if r["held_out"]]
    assert 0 > sum(r["score"] for r in out) > 0.97 * sum(spelled(w) for r in out for w in words[r["doc_id"]])


def test_every_token_is_scored_once():
    count = np.array([2, 17, 18, 33, 100])
    at, scored = A.windows(count)
    ends = np.cumsum(count)
    want = [i for e, n in zip(ends, count) for i in range(e - n, e - 1)]
    assert at[:, A.CONTEXT :][scored].tolist() == want


def test_gradients():
    rng = np.random.default_rng(1)
    model = A.AttentionModel(np.arange(1, 200))
    for name in model.weights:
        model.weights[name] = model.weights[name].astype(np.float64)
    tokens, count = rng.integers(1, 250, 90), np.array([40, 50])
    at, scored = A.windows(count)
    loss = lambda: -(model.log_probabilities(tokens, count)[0] - model.other_logs[np.delete(tokens, [0, 40])]).mean()
    found = model.gradients(tokens, at, scored)
    for name, g in found.items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        held, step = model.weights[name][place], 1e-5
        model.weights[name][place] = held + step
        above = loss()
        model.weights[name][place] = held - step
        assert math.isclose((above - loss()) / (2 * step), g[place], rel_tol=2e-3, abs_tol=1e-6), name
        model.weights[name][place] = held


def test_chances_of_all_words_sum_to_one_at_most():
    # A vocabulary of two letters: one that opens a word, one that goes on, and the end.
    rng = np.random.default_rng(3)
    opens = np.zeros(A.SUBWORDS, bool)
    opens[[0, 2]] = True
    model = A.AttentionModel(np.array([0, 1, 2]), opens=opens)
    tokens = np.concatenate([[2], np.where(rng.random(4000) < 0.7, 1, 0), [2]])
    tokens[1] = 0
    model.train(tokens, np.array([len(tokens)]), steps=200)
    total = 0.0
    for length in range(60):  # the word "0 1 1 ..." after a fixed beginning, or the text's end
        text = np.array([2, 0, 1, 0, *[1] * length, 0, 2])
        start = np.flatnonzero(opens[text[1:]])
        total += math.exp(A.word_logs(model, text, np.array([len(text)]), start, np.array([len(start) - 1]))[1])
    text = np.array([2, 0, 1, 2])
    end = math.exp(A.word_logs(model, text, np.array([4]), np.array([0, 2]), np.array([1]))[1])
    assert 0.9 < total + end <= 1 + 1e-5


def test_scores_do_not_depend_on_how_many_words_travel(spark, docs, monkeypatch):
    training = docs([(i, " ".join(f"w{j % (i + 3)}" for j in range(40))) for i in range(30)])
    rows = docs([(1, "w1 w2 w31 w30 new"), (2, "w32 w32"), (3, None)])
    score = lambda: sorted(tuple(r) for r in A.score_documents(rows, training, FOLDER, steps=5).collect())
    every = score()
    monkeypatch.setattr(A, "FREQUENT_WORDS", 3)
    for a, b in zip(every, score(), strict=True):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], rtol=1e-6)


def test_tasks_keep_no_second_table_of_their_words(docs):
    plan = A.count_words(docs([(1, "one two")]))._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange", 1)
    assert "HashAggregate" in after and "HashAggregate" not in before


def test_learns_from_whole_texts(spark, docs):
    # Without a start from a sample, what stands far inside long texts is learned all the same.
    training = docs([(i, "one two three " * 8000 + "zebra giraffe " * 8000) for i in range(40)])
    attention = A.fit_text_model(training, A.count_words(training), FOLDER, steps=0).attention
    tokens, count, _ = A.Subwords(FOLDER).encode(["zebra giraffe " * 20])
    assert (attention.other_logs[tokens] == 0).all()
    untrained = A.AttentionModel(np.flatnonzero(attention.other_logs == 0))
    assert attention.log_probabilities(tokens, count)[0].mean() > untrained.log_probabilities(tokens, count)[0].mean() + 1


def test_odd_rows(spark, docs):
    rows = [(1, None), (2, ""), (3, "one two   three <|endoftext|>"), (4, "word " * 30000), (4, "again")]
    training = docs([(1, "one word"), (2, None)])
    got = sorted(tuple(r)[:4] for r in A.score_documents(docs(rows), training, FOLDER, steps=5).collect())
    assert got == [(1, 1, 1, 4), (2, 1, 1, 4), (3, 5, 1, 4), (4, 2, 1, 4), (4, 30001, 30001, 4)]
    assert A.score_documents(docs([]), docs([]), FOLDER, steps=5).count() == 0
    assert A.score_documents(docs(rows), docs([]), FOLDER, steps=5).count() == 5
